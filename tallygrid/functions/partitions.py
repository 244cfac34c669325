"""Column expressions for a row's position within its partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def position_in_partition() -> Column:
    """Return the zero-based row index in the partition, documented as the row id's low 33 bits."""
    return F.monotonically_increasing_id() % (1 << 33)
