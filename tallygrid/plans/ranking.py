"""Top-k ranking and row numbering without sorting an entire group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.partitions import position_in_partition
from tallygrid.plans.scratch import materialize


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order`` in each ``by`` group, with a 1-based ``place``.

    Each task computes a local top ``k`` per group, and only those rows enter the final ranking.
    ``order`` must break all ties for the result to be deterministic.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    if not by:
        return df.orderBy(*order).limit(k).withColumn("place", row_number)
    # Up to this threshold, Spark applies the per-group limit before the shuffle automatically.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_window = Window.partitionBy(*by, F.spark_partition_id()).orderBy(*order)
        df = df.withColumn("place", F.row_number().over(local_window)).filter(
            F.col("place") <= k
        )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def add_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` by ``order`` and add a 1-based global row number as ``place``.

    The sorted data is range-partitioned and checkpointed, which keeps row positions stable. Each
    row number is the position within the partition plus the sizes of all preceding partitions, so
    only one count per partition is collected to the driver.
    """
    sorted_df = materialize(df.orderBy(*order))
    partition_sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})")[
        F.spark_partition_id()
    ]
    return sorted_df.withColumn("place", offset + position_in_partition())
