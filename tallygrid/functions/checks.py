"""Row-level checks that either filter out invalid rows or fail the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def require_condition(condition: Column, message: Column) -> Column:
    """Return a predicate that is true where ``condition`` holds and raises ``message`` otherwise.

    Used as a filter, the check runs even when column pruning drops the columns it validates.
    """
    return F.when(condition, True).otherwise(F.raise_error(message))
