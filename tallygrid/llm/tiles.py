"""Split pairwise comparisons within a bucket into bounded-size tiles, regardless of bucket size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import Columns, map_batches, iter_run_bounds

# The rows of one tile in columnar form, keyed by column name.
Tile = dict[str, np.ndarray]


def block_count(n_rows: Column, rows_per_block: int) -> Column:
    """Return the number of blocks needed for ``n_rows`` rows, with a minimum of one."""
    return F.greatest(F.ceil(n_rows / rows_per_block), F.lit(1))


def replicate_to_tiles(rows: DataFrame, key: str) -> DataFrame:
    """Add ``tile`` so that each left-right row pair in a bucket appears in exactly one tile.

    ``is_left`` indicates a row's side. Each row is hashed by ``key`` into one of the bucket's
    ``left_blocks`` or ``right_blocks``, then replicated for every block on the other side.
    """
    is_left = F.col("is_left")
    n_left = F.col("left_blocks")
    n_right = F.col("right_blocks")
    block = F.pmod(
        F.xxhash64("bucket", key), F.when(is_left, n_left).otherwise(n_right)
    )
    other_blocks = F.sequence(F.lit(0), F.when(is_left, n_right).otherwise(n_left) - 1)
    other_block = F.col("tile")
    tile_id = F.when(is_left, block * n_right + other_block).otherwise(
        other_block * n_right + block
    )
    replicated = rows.withColumn("tile", F.explode(other_blocks))
    return replicated.withColumn("tile", tile_id).drop("left_blocks", "right_blocks")


def map_tiles(
    rows: DataFrame, work: Callable[[Tile], Columns], schema: str
) -> DataFrame:
    """Apply ``work``, which must return NumPy columns, to each ``(bucket, tile)`` group.

    Most tiles have only a few rows, so they are sent to Python in batches rather than individually.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_tile = None
        for batch in batches:
            table = {name: batch[name].to_numpy(False) for name in batch.schema.names}
            if pending_tile:
                table = {
                    name: np.concatenate([pending_tile[name], table[name]])
                    for name in table
                }
            bounds = iter_run_bounds(table["bucket"], table["tile"])
            *tiles, pending_tile = (select(table, slice(*bound)) for bound in bounds)
            if tiles:
                yield [np.concatenate(column) for column in zip(*map(work, tiles))]
        if pending_tile:
            yield work(pending_tile)

    sorted_rows = rows.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )
    return map_batches(sorted_rows, process_partition, schema)


def select(tile: Tile, rows: slice | np.ndarray) -> Tile:
    """Select rows from a tile by slice, index array or boolean mask."""
    return {name: column[rows] for name, column in tile.items()}


def split_sides(tile: Tile) -> tuple[Tile, Tile]:
    """Split a tile into its left and right rows."""
    return select(tile, tile["is_left"]), select(tile, ~tile["is_left"])
