"""Distance joins between integer locations.

Candidate pairs come from an equi-join on square blocks of side ``2 * radius``. One side of the
join is keyed by each location's own block. The other is replicated to the four blocks that each
location's search radius overlaps.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import int_div
from tallygrid.plans.joins import BROADCAST_ROW_LIMIT

# Block ids are row-major, with a row stride large enough for any 32-bit coordinate.
_BLOCK_ROW = 1 << 31
_NEIGHBOR_BLOCK_OFFSETS = [0, 1, _BLOCK_ROW, _BLOCK_ROW + 1]
_LOCATIONS_PER_TASK = 100_000
# Even a fully occupied region is only about a quarter of the target partition size.
_REGION_SIDE = 160


def partition_by_region(
    locations: DataFrame, radius: int, count: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides of a distance self-join of ``count`` locations by ``task``.

    The first DataFrame assigns each location to the partition of its own block. The second
    replicates it to the partitions of all blocks that its radius overlaps.

    A partition holds whole square regions of blocks, so most locations go to just one partition.
    The 4x block replication can run there, and a join that also matches ``task`` needs no shuffle.
    """
    shuffle_partitions = int(
        locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(count / _LOCATIONS_PER_TASK))

    def get_partition_id(block: Column) -> Column:
        blocks_per_side = max(1, _REGION_SIDE // (2 * radius))
        region = int_div(block, blocks_per_side * _BLOCK_ROW), int_div(
            block % _BLOCK_ROW, blocks_per_side
        )
        return F.pmod(F.hash(*region), F.lit(num_partitions))

    x, y = F.col("x"), F.col("y")
    own_block = _compute_block_id(x, y, radius)
    lower_left = _compute_block_id(x - radius, y - radius, radius)
    partition_ids = F.array_distinct(
        F.array(
            *(
                get_partition_id(lower_left + offset)
                for offset in _NEIGHBOR_BLOCK_OFFSETS
            )
        )
    )
    assigned = locations.withColumn("task", get_partition_id(own_block))
    # Sorting by block improves shuffle compression and speeds up the join's sort of the replicas.
    replicated = locations.sortWithinPartitions(lower_left).withColumn(
        "task", F.explode(partition_ids)
    )
    return assigned.repartitionById(num_partitions, "task"), replicated.repartitionById(
        num_partitions, "task"
    )


def assign_blocks(locations: DataFrame, radius: int) -> DataFrame:
    """Add the ``block`` that contains each location."""
    return locations.withColumn(
        "block", _compute_block_id(F.col("x"), F.col("y"), radius)
    )


def replicate_to_nearby_blocks(locations: DataFrame, radius: int) -> DataFrame:
    """Replicate each location to four ``near_block`` ids, prefixing its columns with ``near_``."""
    lower_left = _compute_block_id(F.col("x") - radius, F.col("y") - radius, radius)
    return locations.withColumn(
        "step", F.explode(F.lit(_NEIGHBOR_BLOCK_OFFSETS))
    ).select(
        (lower_left + F.col("step")).alias("near_block"),
        *(F.col(name).alias(f"near_{name}") for name in locations.columns),
    )


def join_nearby(
    locations: DataFrame,
    candidates: DataFrame,
    radius: int,
    how: str = "inner",
    visitor_count: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each location to the replicated candidates within ``radius`` in the same ``by`` group.

    ``candidates`` is broadcast only if ``visitor_count``, its row count before replication, is
    given and small enough.
    """
    is_within_radius = (F.col("block") == F.col("near_block")) & (
        squared_distance() <= radius * radius
    )
    group_conditions = [F.col(name) == F.col(f"near_{name}") for name in by]
    limit = BROADCAST_ROW_LIMIT // len(_NEIGHBOR_BLOCK_OFFSETS)
    # Spark's size estimates ignore the 4x replication, so it could broadcast millions of rows.
    strategy = (
        "broadcast" if visitor_count is not None and visitor_count <= limit else "merge"
    )
    return locations.join(
        candidates.hint(strategy), [is_within_radius, *group_conditions], how
    )


def squared_distance() -> Column:
    """Return the exact squared distance between the two locations of a joined row."""
    dx, dy = ((F.col(axis) - F.col(f"near_{axis}")).cast("long") for axis in "xy")
    return dx * dx + dy * dy


def _compute_block_id(x: Column, y: Column, radius: int) -> Column:
    """Return the block id of a position on the grid or up to ``radius`` outside it."""
    if radius < 1:
        raise ValueError(f"radius must be positive, got {radius}")
    return int_div(y + radius, 2 * radius) * _BLOCK_ROW + int_div(
        x + radius, 2 * radius
    )
