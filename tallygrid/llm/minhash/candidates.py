"""Generate candidate document pairs from LSH half keys.

A bucket contains the documents that share a table key and can cover much of the corpus, so its
pairs are never fully materialized. They are pruned tile by tile using parity maps, and only pairs
that could still connect two components are emitted.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.llm.batches import Columns
from tallygrid.llm.minhash.sketches import (
    MAX_COLLECTIONS,
    Similarity,
    difference_lower_bounds,
)
from tallygrid.llm.sampling import bounded_sample
from tallygrid.llm.tiles import (
    Tile,
    block_count,
    replicate_to_tiles,
    map_tiles,
    split_sides,
)
from tallygrid.plans.scratch import write_table

_PARTNERS_PER_DIRECTION = 2
_SKEW_SAMPLE_SETS = 2_000


def find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, size, table`` for table keys shared by distinct shingle sets.

    A table key can only be shared if both halves are, so only shared half keys are paired.
    Duplicates collide in nearly every table, so buckets with the same first half key are merged
    when that reduces the pair count. The merged bucket is keyed by the half key paired with itself.
    Buckets with identical members are deduplicated, keeping the lowest table number.

    Half keys that occur in exactly the same sets are equivalent (``twin`` points to the next one).
    The first always uses a merged bucket, because pairing it with the next gives a bucket of the
    same size. That merged bucket covers all other tables that start with any of these keys.
    """
    window = Window.partitionBy("doc_id", "variant", "holders").orderBy("n")
    table_keys = write_table(
        _find_shared_half_keys(sketches)
        .repartition("doc_id", "variant")
        .withColumns(
            {"place": F.row_number().over(window), "twin": F.lead("n").over(window)}
        )
        .groupBy("doc_id", "variant")
        .agg(F.collect_list(F.struct("n", "key", "place", "twin")).alias("halves"))
        .withColumn("first", F.explode("halves"))
        .filter("first.place = 1")
        .withColumn("second", F.explode("halves"))
        .filter(F.col("first.n") <= F.col("second.n"))
        .filter("first.twin IS NULL OR second.n IN (first.n, first.twin)")
        .select(
            F.xxhash64("first.key", "first.key").alias("family"),
            F.xxhash64("first.key", "second.key").alias("bucket"),
            _table_number(F.col("first.n"), F.col("second.n")).alias("table"),
            "doc_id",
            "variant",
        )
    )
    membership_hash = _membership_hash().alias("roster")
    bucket_stats = write_table(
        table_keys.groupBy("family", "bucket", "table")
        .agg(
            F.count("*").alias("size"), F.min("doc_id").alias("lowest"), membership_hash
        )
        .filter("size > 1")
        .withColumn("is_whole", F.col("bucket") == F.col("family"))
    )
    savings = F.sum(F.when(F.col("is_whole"), -1.0).otherwise(1.0) * F.col("size") ** 2)
    merge_flags = write_table(
        bucket_stats.groupBy("family").agg((savings >= 0).alias("is_whole"))
    )
    buckets = write_table(
        bucket_stats.join(merge_flags, ["family", "is_whole"])
        .groupBy("size", "lowest", "roster")
        .agg(F.min_by("bucket", "table").alias("bucket"), F.min("table").alias("table"))
        .select("bucket", "size", "table")
    )
    return write_table(table_keys.select("bucket", "doc_id").join(buckets, "bucket"))


def find_nearest_candidates(
    members: DataFrame, parity_maps: DataFrame, similarity: Similarity, tile_rows: int
) -> DataFrame:
    """Return ``doc_id, other_id`` for each document's top candidates among lower and higher ids.

    Each document is compared within one random block of each of its buckets. This takes linear time
    and is enough to connect most of a duplicate cluster.
    """
    block_id = F.pmod(
        F.xxhash64("bucket", "doc_id"), block_count(F.col("size"), tile_rows)
    )
    blocks = members.select("bucket", block_id.alias("tile"), "doc_id")
    pairs = map_tiles(
        blocks.join(parity_maps.drop("half_keys"), "doc_id"),
        partial(_find_nearest_in_block, similarity),
        "doc_id LONG, other_id LONG, distance DOUBLE",
    )
    direction_window = Window.partitionBy("doc_id", F.col("other_id") < F.col("doc_id"))
    rank = F.dense_rank().over(direction_window.orderBy("distance", "other_id"))
    top_pairs = pairs.withColumn("place", rank).filter(
        F.col("place") <= _PARTNERS_PER_DIRECTION
    )
    return _deduplicate_pairs(top_pairs)


def find_cross_component_pairs(
    members: DataFrame, parity_maps: DataFrame, similarity: Similarity, tile_rows: int
) -> DataFrame:
    """Return ``doc_id, other_id`` for all candidate pairs in a bucket that differ in ``component``.

    Members of a bucket's largest component need no comparison with each other, so only the other
    members are compared with the whole bucket. A pair is emitted only for its first shared table.
    """
    mixed_buckets = write_table(
        members.groupBy("bucket", "size", "component")
        .count()
        .groupBy("bucket", "size")
        .agg(F.max(F.struct("count", "component")).alias("largest"))
        .filter("largest.count < size")
        .select(
            "bucket",
            F.col("largest.component").alias("majority"),
            block_count(F.col("size") - F.col("largest.count"), tile_rows).alias(
                "left_blocks"
            ),
            block_count(F.col("size"), tile_rows).alias("right_blocks"),
        )
    )
    join_sides = F.when(F.col("component") == F.col("majority"), F.lit([False]))
    tiled = replicate_to_tiles(
        members.join(mixed_buckets, "bucket")
        .withColumn("is_left", F.explode(join_sides.otherwise(F.lit([False, True]))))
        .drop("majority")
        .join(parity_maps, "doc_id"),
        "doc_id",
    )
    pairs = map_tiles(
        tiled,
        partial(_find_cross_component_pairs_in_tile, similarity),
        "doc_id LONG, other_id LONG",
    )
    return _deduplicate_pairs(pairs)


def _find_shared_half_keys(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id, variant, n, key, holders`` for half keys shared by multiple shingle sets.

    Rows are grouped by key in a single shuffle. A hot key is almost certain to repeat in a
    fixed-size sample, which proves it is shared, so its rows can be salted to avoid skew. The
    sample only affects partitioning, never which rows are returned.

    Two keys have the same ``holders`` value only if they occur in the same sets.
    """
    sample = bounded_sample(sketches, "fingerprint", _SKEW_SAMPLE_SETS)
    key_counts = (
        sample.select(F.explode("half_keys").alias("key")).groupBy("key").count()
    )
    hot_keys = key_counts.filter("count > 1").select(
        "key", F.lit(True).alias("is_frequent")
    )
    # The variant distinguishes shingle sets when one doc_id has multiple texts.
    variant = F.hash("fingerprint").alias("variant")
    window = Window.partitionBy("key", "salt")
    membership_hash = F.when(
        F.col("salt").isNull(), _membership_hash().over(window)
    ).otherwise(F.col("key"))
    return (
        sketches.select("doc_id", variant, F.posexplode("half_keys").alias("n", "key"))
        .join(F.broadcast(hot_keys), "key", "left")
        .withColumn("salt", F.when(F.col("is_frequent"), F.col("variant")))
        .withColumn("met", F.count("*").over(window))
        .filter("salt IS NOT NULL OR met > 1")
        .select("doc_id", "variant", "n", "key", membership_hash.alias("holders"))
    )


def _membership_hash() -> Column:
    """Return an order-independent hash of the shingle sets in a group."""
    return F.sum(F.xxhash64("doc_id", "variant").cast("decimal(28, 0)"))


def _table_number(
    first: Column | np.ndarray, second: Column | np.ndarray
) -> Column | np.ndarray:
    """Return a table number that sorts by first collection index, then by second."""
    return first * MAX_COLLECTIONS + second


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = ("doc_id", "other_id")
    return (
        pairs.select(F.greatest(*id_cols), F.least(*id_cols)).toDF(*id_cols).distinct()
    )


def _distance_lower_bounds(
    similarity: Similarity, left: Tile, right: Tile
) -> np.ndarray:
    """Return a lower bound on each pair's Dice distance, or infinity if the pair cannot match."""
    n_left = left["n_shingles"][:, None]
    n_right = right["n_shingles"]
    diff = np.maximum(
        difference_lower_bounds(left["parity"], right["parity"]), abs(n_left - n_right)
    )
    return np.where(
        similarity.allows(diff, n_left + n_right), diff / (n_left + n_right), np.inf
    )


def _find_nearest_in_block(similarity: Similarity, tile: Tile) -> Columns:
    ids = tile["doc_id"]
    distances = _distance_lower_bounds(similarity, tile, tile)
    direction_mask = np.concatenate([ids[:, None] > ids, ids[:, None] < ids])
    distances = np.where(direction_mask, np.concatenate([distances, distances]), np.inf)
    min_distances = distances.min(axis=1)
    matched = np.flatnonzero(min_distances < np.inf)
    return (
        ids[matched % len(ids)],
        ids[distances.argmin(axis=1)[matched]],
        min_distances[matched],
    )


def _find_cross_component_pairs_in_tile(similarity: Similarity, tile: Tile) -> Columns:
    left, right = split_sides(tile)
    is_cross_component = left["component"][:, None] != right["component"]
    rows, cols = np.nonzero(
        is_cross_component & (_distance_lower_bounds(similarity, left, right) < np.inf)
    )
    keys = np.stack(tile["half_keys"])
    match_counts = (keys[tile["is_left"]][rows] == keys[~tile["is_left"]][cols]).cumsum(
        axis=1
    )
    (first, second), table = ((match_counts < n).sum(axis=1) for n in (1, 2)), tile[
        "table"
    ][0]
    is_first = (_table_number(first, second) == table) | (
        _table_number(first, first) == table
    )
    return left["doc_id"][rows[is_first]], right["doc_id"][cols[is_first]]
