"""An optimizer barrier for columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing the given columns.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, so a range check on a parsed point would parse the line several times. Filters on
    generator output are not pushed down, and a single-row generator adds negligible overhead.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )
