"""Cluster near-duplicate embeddings by cosine similarity.

Exact duplicates are collapsed into one weighted vector. Each distinct vector is encoded in its
nearest cell and probes enough cells for every similar pair to be compared. This step shuffles only
the codes, once per bucket of cells. Full vectors are fetched for exact verification only when the
upper confidence bound of a pair's estimate reaches the threshold. Pairs are never materialized as
rows: each tile stores its candidates as one bitmask per query, then emits each vector's neighbor
count and a single edge that preserves the connected components.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import Columns, chunks, map_batches, map_column
from tallygrid.llm.embeddings.codes import (
    ROUNDING_MARGIN,
    Codes,
    Quantizer,
    QuantizedQueries,
    exact_cosines,
    l2_normalize,
)
from tallygrid.llm.sampling import bounded_sample
from tallygrid.llm.tiles import (
    Tile,
    block_count,
    replicate_to_tiles,
    map_tiles,
    select,
    split_sides,
)
from tallygrid.plans.graphs import connected_components
from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.scratch import write_table

# A bucket holds cells of one quantizer. Bucket id = vector dimension * _CELL_LIMIT + first cell.
_CELL_LIMIT = 1 << 32
# Must be a multiple of 8 so that each bucket is byte-aligned in the ``asked`` probe mask.
_BUCKET_CELLS = 16
# Each part of a filtered tile becomes its own tile, with id = parent tile * _PART_LIMIT + part.
_PART_LIMIT = 1 << 20


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for the vector index.

    The cell count is the square root of the distinct vector count, capped at ``max_cells``.
    Centroids are fitted on at most ``sample_rows`` vectors and broadcast; every vector is indexed.
    Each vector probes its ``probes`` nearest cells plus any others needed to find a match, so
    similar pairs are compared at any setting. A higher ``confidence`` sends more pairs to exact
    verification. ``tile_rows`` bounds per-task memory and does not affect the result.
    """

    probes: int = 16
    confidence: float = 3.0
    max_cells: int = 4096
    sample_rows: int = 50_000
    tile_rows: int = 1024
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Rows are linked when found to have cosine similarity of at least ``threshold``, with no false
    positives. ``component_id`` is the minimum id in the connected component, and ``kept`` marks
    that vector.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with the same ``vec_id`` count as
    separate vectors but share a component. A row with a null id cannot be referenced, so it has no
    links and a null component, and is kept. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], got {threshold}")
    is_float32 = embeddings_df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.coalesce("embedding", F.array()).cast(
        f"array<{'float' if is_float32 else 'double'}>"
    )
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )
    fingerprinted_df = map_column(
        vectors_df.withColumn("copy", F.col("vector")),
        "copy",
        _fingerprint,
        "fingerprint BINARY",
    ).withColumn(
        "fingerprint", F.when(F.col("vec_id").isNotNull(), F.col("fingerprint"))
    )
    distinct_df = write_table(
        fingerprinted_df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("weight"),
            F.any_value("vector").alias("vector"),
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )

    links_df = write_table(
        _find_links(distinct_df.drop("fingerprint"), threshold, settings)
    )
    neighbor_counts_df = links_df.groupBy("serial").agg(
        F.sum("partners").alias("partners")
    )
    n_links = F.col("weight") - 1 + F.coalesce("partners", F.lit(0))
    canonical_df = write_table(
        distinct_df.join(neighbor_counts_df, "serial", "left").select(
            "fingerprint", F.col("vec_id").alias("other_id"), n_links.alias("n_links")
        )
    )
    link_counts_df = write_table(
        fingerprinted_df.drop("vector").join(canonical_df, "fingerprint", "left")
    )
    edges_df = links_df.select("vec_id", "other_id").union(
        link_counts_df.select("vec_id", "other_id")
    )
    components_df = connected_components(edges_df, "vec_id", "other_id").toDF(
        "vec_id", "root"
    )
    return link_counts_df.join(components_df, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def _find_links(
    distinct_df: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return the total neighbor weight (``partners``) and one ``other_id`` per linked vector and tile."""
    candidates_df = write_table(_find_candidates(distinct_df, threshold, settings))
    candidate_keys_df = broadcast_if_small(
        candidates_df.select("serial"), candidates_df.count()
    )
    # Force a sort-merge join: masks compress so well that Spark would underestimate the table size.
    candidate_vectors_df = candidates_df.hint("merge").join(
        distinct_df.join(candidate_keys_df, "serial", "semi"), "serial"
    )
    schema = "serial LONG, partners LONG, vec_id LONG, other_id LONG"
    return map_tiles(
        candidate_vectors_df, partial(_verify_tile_candidates, threshold), schema
    )


def _find_candidates(
    distinct_df: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return each tile's candidate vectors, with ``slot`` as their index on their side of the tile.

    A query's ``mask`` has a bit set for the slot of each stored vector that it may match.
    """
    quantizers = distinct_df.sparkSession.sparkContext.broadcast(
        _fit_quantizers(distinct_df, settings)
    )
    radii = _measure_radii(distinct_df, quantizers)
    index_df = write_table(
        map_column(
            distinct_df.select("serial", "vec_id", "vector"),
            "vector",
            partial(_encode, quantizers, radii, threshold, settings),
            "bucket LONG, asked BINARY, probes ARRAY<INT>, query_code BINARY, step FLOAT,"
            " code BINARY, correction DOUBLE, offset_norm DOUBLE, centroid_product DOUBLE",
        )
    )
    assigned_cell = F.col("bucket") % _CELL_LIMIT
    stored_df = index_df.drop("probes", "query_code", "step")
    stored_df = stored_df.withColumns(
        {
            "home": assigned_cell,
            "bucket": F.col("bucket") - assigned_cell % _BUCKET_CELLS,
            "is_left": F.lit(False),
        }
    )
    first_cell = F.col("first_cell")
    # To detect mutual probes, a query only needs its own cell to index the other's ``asked`` mask.
    queries_df = index_df.withColumn("first_cell", F.explode("probes")).select(
        "serial",
        "vec_id",
        F.col("query_code").alias("code"),
        "step",
        assigned_cell.alias("home"),
        (F.col("bucket") - assigned_cell + first_cell).alias("bucket"),
        F.substring(
            "asked", (first_cell / 8).cast("int") + 1, _BUCKET_CELLS // 8
        ).alias("asked"),
        F.lit(True).alias("is_left"),
    )
    combined_df = stored_df.unionByName(queries_df, allowMissingColumns=True)
    block_rows = _BUCKET_CELLS * settings.tile_rows
    blocks_df = write_table(
        combined_df.groupBy("bucket").agg(
            block_count(F.count_if("is_left"), block_rows).alias("left_blocks"),
            block_count(F.count_if(~F.col("is_left")), block_rows).alias(
                "right_blocks"
            ),
        )
    )
    return map_tiles(
        replicate_to_tiles(
            combined_df.join(
                broadcast_if_small(blocks_df, blocks_df.count()), "bucket"
            ),
            "serial",
        ),
        partial(_find_tile_candidates, quantizers, threshold, settings),
        "bucket LONG, tile LONG, is_left BOOLEAN, serial LONG, slot LONG, mask BINARY",
    )


def _fit_quantizers(
    distinct_df: DataFrame, settings: IndexSettings
) -> dict[int, Quantizer]:
    """Fit one quantizer per vector dimension in a sample, allocating cells proportionally."""
    sample = bounded_sample(
        distinct_df.select("vector"), "vector", settings.sample_rows
    ).toArrow()
    n_cells = min(settings.max_cells, math.sqrt(distinct_df.count()))
    vectors_by_length = defaultdict(list)
    for vector in sample["vector"].to_numpy():
        vectors_by_length[len(vector)].append(vector)
    return {
        length: Quantizer.fit(
            l2_normalize(np.stack(group)),
            math.ceil(n_cells * len(group) / len(sample)),
            settings.seed,
        )
        for length, group in vectors_by_length.items()
    }


def _measure_radii(
    distinct_df: DataFrame, quantizers: Broadcast
) -> dict[int, np.ndarray]:
    """Compute each quantizer's cell radii over all vectors, since a sample underestimates them."""

    def compute_chunk_radii(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, "vector"):
            for length, _, unit_vectors in _unit_vectors_by_dimension(chunk["vector"]):
                if length in quantizers.value:
                    cell_radii = quantizers.value[length].radii(unit_vectors)
                    yield [
                        length * _CELL_LIMIT + np.arange(len(cell_radii)),
                        cell_radii,
                    ]

    radii_df = map_batches(
        distinct_df.select("vector"), compute_chunk_radii, "bucket LONG, radius DOUBLE"
    )
    radii = {
        length: np.zeros(len(quantizer.centroids))
        for length, quantizer in quantizers.value.items()
    }
    for bucket, radius in radii_df.groupBy("bucket").max("radius").collect():
        length, cell = divmod(bucket, _CELL_LIMIT)
        radii[length][cell] = radius
    return radii


def _get_quantizer(
    length: int, quantizers: Mapping[int, Quantizer], seed: int
) -> Quantizer:
    """Return the fitted quantizer, or one with a single zero centroid for an unsampled dimension."""
    return quantizers.get(length) or Quantizer(np.zeros((1, length)), seed)


def _fingerprint(vectors: pa.ListArray) -> Columns:
    """Hash each finite, non-zero vector and return null for the rest. Null elements arrive as NaN."""
    values = vectors.to_numpy(zero_copy_only=False)
    is_valid = (vector.any() and np.isfinite(vector).all() for vector in values)
    return [
        [
            xxhash.xxh3_128_digest(v) if valid else None
            for v, valid in zip(values, is_valid)
        ]
    ]


def _unit_vectors_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct vector dimension with its row indices and normalized vectors."""
    values = vectors.to_numpy(False)
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        yield length, indices, l2_normalize(np.stack(values[indices]))


def _encode(
    quantizers: Broadcast,
    radii: Mapping[int, np.ndarray],
    threshold: float,
    settings: IndexSettings,
    vectors: pa.ListArray,
) -> Columns:
    encoded = [None] * len(vectors)
    for length, indices, unit_vectors in _unit_vectors_by_dimension(vectors):
        quantizer = _get_quantizer(length, quantizers.value, settings.seed)
        cell_radii = radii.get(length, np.array([math.pi]))
        assigned_cells, is_probed = quantizer.cells_to_ask(
            unit_vectors, cell_radii, threshold, settings.probes
        )
        code, *factors = quantizer.encode(unit_vectors, assigned_cells)
        quantized = quantizer.round_queries(unit_vectors)
        cell_columns = length * _CELL_LIMIT + assigned_cells, map(
            bytes, np.packbits(is_probed, axis=1)
        )
        first_cells = np.arange(0, is_probed.shape[1], _BUCKET_CELLS, dtype=np.int32)
        probes = (
            first_cells[mask]
            for mask in np.logical_or.reduceat(is_probed, first_cells, 1)
        )
        query_columns = probes, map(bytes, quantized.code), quantized.step
        for row, *fields in zip(
            indices, *cell_columns, *query_columns, map(bytes, code), *factors
        ):
            encoded[row] = fields
    return list(zip(*encoded))


def _find_tile_candidates(
    quantizers: Broadcast, threshold: float, settings: IndexSettings, tile: Tile
) -> Columns:
    length = int(tile["bucket"][0]) // _CELL_LIMIT
    cutoff = threshold - ROUNDING_MARGIN
    quantizer = _get_quantizer(length, quantizers.value, settings.seed)
    # Start with an empty batch so a tile with no candidates still returns correctly typed columns.
    candidates = [_to_candidate_columns(select(tile, slice(0)), 0, np.empty(0, object))]
    for part, (queries, stored) in enumerate(
        _iter_candidate_blocks(quantizer, cutoff, settings, tile)
    ):
        estimates, error_bounds = quantizer.estimate(
            *_unpack_queries_and_codes(queries, stored), settings.confidence
        )
        is_candidate = _is_canonical_pair(queries, stored) & (
            estimates + error_bounds >= cutoff
        )
        query_mask = is_candidate.any(axis=1)
        stored_mask = is_candidate.any(axis=0)
        bitmasks = map(
            bytes, np.packbits(is_candidate[np.ix_(query_mask, stored_mask)], axis=1)
        )
        candidates.append(
            _to_candidate_columns(
                select(queries, query_mask), part, np.fromiter(bitmasks, object)
            )
        )
        candidates.append(
            _to_candidate_columns(
                select(stored, stored_mask), part, np.full(stored_mask.sum(), None)
            )
        )
    return [np.concatenate(column) for column in zip(*candidates)]


def _iter_candidate_blocks(
    quantizer: Quantizer, threshold: float, settings: IndexSettings, tile: Tile
) -> Iterator[tuple[Tile, Tile]]:
    """Yield blocks of shortlisted queries and one cell's stored vectors, up to ``tile_rows`` each."""
    queries, stored = split_sides(tile)
    if not len(queries["serial"]) or not len(stored["serial"]):
        return
    for side in (queries, stored):
        side["code"] = _byte_matrix(side["code"])
    is_probed = np.unpackbits(_byte_matrix(queries.pop("asked")), axis=1)
    quantized = {name: queries[name] for name in QuantizedQueries._fields}
    for cell in np.unique(stored["home"]):
        query_indices = np.flatnonzero(is_probed[:, cell % _BUCKET_CELLS])
        if not len(query_indices):
            continue
        for stored_indices in _split_evenly(
            np.flatnonzero(stored["home"] == cell), settings.tile_rows
        ):
            stored_block = select(stored, stored_indices)
            operands = _unpack_queries_and_codes(
                select(quantized, query_indices), stored_block
            )
            shortlisted = query_indices[
                quantizer.shortlist(*operands, settings.confidence, threshold)
            ]
            # Scale block size by selectivity (at least 25%) to spread dense clusters across tasks.
            selectivity = max(len(shortlisted) / len(query_indices), 0.25)
            for block_indices in _split_evenly(
                shortlisted, math.ceil(selectivity * settings.tile_rows)
            ):
                yield select(queries, block_indices), stored_block


def _unpack_queries_and_codes(
    queries: Tile, stored: Tile
) -> tuple[QuantizedQueries, int, Codes]:
    """Return the quantized queries, cell id and stored codes. Stored vectors must share one cell."""
    quantized = QuantizedQueries(*(queries[name] for name in QuantizedQueries._fields))
    return (
        quantized,
        stored["home"][0],
        Codes(*(stored[name] for name in Codes._fields)),
    )


def _split_evenly(rows: np.ndarray, max_rows: int) -> list[np.ndarray]:
    """Split ``rows`` into the fewest evenly sized chunks of at most ``max_rows`` each."""
    return np.array_split(rows, math.ceil(len(rows) / max_rows)) if len(rows) else []


def _to_candidate_columns(side: Tile, part: int, masks: np.ndarray) -> Columns:
    tile_ids = side["tile"] * _PART_LIMIT + part
    slots = np.arange(len(masks))
    return side["bucket"], tile_ids, side["is_left"], side["serial"], slots, masks


def _is_canonical_pair(queries: Tile, stored: Tile) -> np.ndarray:
    """Return a mask that deduplicates mutual probes, keeping the pair whose query has the lower id."""
    is_mutual = (
        np.unpackbits(_byte_matrix(stored["asked"]), axis=1)
        .view(bool)
        .T[queries["home"]]
    )
    query_id = queries["vec_id"][:, None]
    query_serial = queries["serial"][:, None]
    is_lower = np.where(
        query_id == stored["vec_id"],
        query_serial < stored["serial"],
        query_id < stored["vec_id"],
    )
    return is_lower | ~is_mutual


def _verify_tile_candidates(threshold: float, tile: Tile) -> Columns:
    queries, stored = split_sides(select(tile, tile["slot"].argsort()))
    is_candidate = np.unpackbits(
        _byte_matrix(queries["mask"]), axis=1, count=len(stored["slot"])
    )
    cosines = exact_cosines(np.stack(queries["vector"]), np.stack(stored["vector"]))
    is_linked = is_candidate.astype(bool) & (cosines >= threshold)
    neighbor_counts = np.concatenate(
        [is_linked @ stored["weight"], queries["weight"] @ is_linked]
    )
    serials, ids = (
        np.concatenate([queries[name], stored[name]]) for name in ("serial", "vec_id")
    )
    left, right = np.nonzero(is_linked)
    component_ids = _find_component_ids(ids, left, len(is_linked) + right)
    return [
        column[neighbor_counts > 0]
        for column in (serials, neighbor_counts, ids, component_ids)
    ]


def _byte_matrix(values: np.ndarray) -> np.ndarray:
    """Stack equal-length byte strings as the rows of a uint8 matrix."""
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)


def _find_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each entry's connected component, given edges as indices into ``ids``."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    left = nodes[left]
    right = nodes[right]
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return unique_ids[roots[nodes]]
