"""Plain-text reports. Values are not escaped, and writes fail if the output directory exists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix, separator and suffix for each line style.
_STYLES = {"tuple": ("(", ",", ")"), "colon": ("", ":", ""), "row": ("[", ",", "]")}


def format_line(columns: Sequence[str], style: str) -> Column:
    """Format columns as ``(a,b)``, ``a:b`` or ``[a,b]`` (style ``tuple``, ``colon`` or ``row``)."""
    if style not in _STYLES:
        raise ValueError(f"style must be one of {sorted(_STYLES)}, got {style!r}")
    prefix, separator, suffix = _STYLES[style]
    values = (F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in columns)
    return F.concat(F.lit(prefix), F.concat_ws(separator, *values), F.lit(suffix))


def write_pairs(
    df: DataFrame,
    path: str,
    style: str = "tuple",
    *,
    single_file: bool = False,
    order_by: Sequence[Column | str] = (),
) -> None:
    """Write a two-column DataFrame as ``(key,value)`` or ``key:value`` lines.

    Rows are sorted by ``order_by`` when the files are read in name order. ``single_file`` runs
    the write in a single task, so use it only when downstream consumers require one file.
    """
    if len(df.columns) != 2:
        raise ValueError(f"pairs need two columns, got {df.columns}")
    _write(df, path, style, single_file, order_by)


def write_rows(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    order_by: Sequence[Column | str] = (),
) -> None:
    """Write a DataFrame as ``[a,b,...]`` lines. See :func:`write_pairs` for the options."""
    _write(df, path, "row", single_file, order_by)


def parse_pairs(
    lines: DataFrame, key_col: str, value_col: str, style: str = "tuple"
) -> DataFrame:
    """Parse :func:`write_pairs` output as strings. Only the key may contain the separator."""
    separator = _STYLES[style][1]
    body_df = lines.select(_body(style).alias("body"))
    value = F.substring_index("body", separator, -1)
    key = F.left(F.col("body"), F.length("body") - F.length(value) - len(separator))
    return body_df.select(key.alias(key_col), value.alias(value_col))


def parse_rows(lines: DataFrame, *columns: str) -> DataFrame:
    """Parse :func:`write_rows` output as strings. Only the last column may contain commas."""
    values_df = lines.select(F.split(_body("row"), ",", len(columns)).alias("values"))
    return values_df.select(
        *(F.get("values", i).alias(name) for i, name in enumerate(columns))
    )


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return up to ``n`` rows. Without ``order_by``, the selection is nondeterministic."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _write(
    df: DataFrame,
    path: str,
    style: str,
    single_file: bool,
    order_by: Sequence[Column | str],
) -> None:
    if single_file:
        # Unlike coalesce, repartition preserves the parallelism of upstream stages.
        df = df.repartition(1)
    if order_by:
        df = (
            df.sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
        )
    df.select(format_line(df.columns, style)).write.text(path)


def _body(style: str) -> Column:
    prefix, _, suffix = _STYLES[style]
    return F.substring("line", len(prefix) + 1, F.length("line") - len(prefix + suffix))
