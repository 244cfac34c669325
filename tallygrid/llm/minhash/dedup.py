"""Cluster and remove near-duplicate documents.

Documents with identical shingle sets are linked to the one with the lowest id, and only that
representative is searched. The search verifies a few likely pairs per document, computes connected
components, and then verifies every remaining cross-component candidate pair. Every true match that
shares a table key therefore ends up in one component, although most pairs within a cluster are
never compared.

Joins on potentially skewed keys have a materialized table on the other side and no downstream
aggregation on the join key. Adaptive query execution (AQE) needs this plan shape to split a hot key
across tasks.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.llm.batches import (
    Columns,
    chunks,
    document_texts,
    map_batches,
    map_column,
)
from tallygrid.llm.minhash import candidates
from tallygrid.llm.minhash.sketches import Banding, Similarity, build_parity_map
from tallygrid.plans.graphs import connected_components
from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.scratch import write_table


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    banding: Banding = Banding(),
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the lowest id in the connected component, and ``kept`` flags that document.
    Every match is verified on the full shingle sets. See :meth:`Banding.miss_probability` for the
    false negative rate; a threshold well below 0.8 needs fewer hashes per collection. ``tile_rows``
    bounds memory per task and does not affect the result.

    Text that is null or has no words produces no shingles and matches nothing. Rows with the same
    ``doc_id`` are one document, which can match on any of its texts. Rows with a null id cannot be
    referenced, so they get a null component and are kept. Empty input gives an empty result.
    """
    texts = document_texts(docs)
    sketches = write_table(
        map_column(
            texts,
            "text",
            partial(_compute_sketches, similarity, banding),
            "n_shingles LONG, fingerprint BINARY, half_keys ARRAY<LONG>",
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = write_table(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.any_value("half_keys").alias("half_keys")
        )
    )
    representatives = distinct_sketches.select(
        "fingerprint", F.col("doc_id").alias("other_id")
    )
    exact_matches = valid_sketches.join(representatives, "fingerprint").select(
        "doc_id", "other_id"
    )

    members = candidates.find_bucket_members(distinct_sketches)
    candidate_docs = _fetch_candidates(texts, members, similarity, banding)
    parity_maps = candidate_docs.drop("text")
    nearest = candidates.find_nearest_candidates(
        members, parity_maps, similarity, max(2, tile_rows // 4)
    )
    edges = _verify_pairs(nearest, candidate_docs, similarity).union(exact_matches)
    components = connected_components(edges, "doc_id", "other_id")

    labelled = write_table(_with_root(members, components, "doc_id", "component"))
    remaining = candidates.find_cross_component_pairs(
        labelled, parity_maps, similarity, tile_rows
    )
    cross_edges = _verify_pairs(remaining, candidate_docs, similarity)
    for id_col in cross_edges.columns:
        cross_edges = _with_root(cross_edges, components, id_col, id_col)
    merged_components = connected_components(cross_edges, "doc_id", "other_id")

    result = _with_root(
        sketches.select("doc_id", "n_shingles"), components, "doc_id", "component_id"
    )
    result = _with_root(result, merged_components, "component_id", "component_id")
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), banding: Banding = Banding()
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per :func:`find_near_duplicates` cluster.

    If multiple rows share the retained id, the one with the lowest text hash is kept. All rows with
    a null id are kept.
    """
    id_counts = (
        find_near_duplicates(docs, similarity, banding)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = write_table(
        id_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    count = duplicate_ids.count()
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    unaffected_rows = rows.join(
        broadcast_if_small(duplicate_ids, count), "doc_id", "anti"
    )
    tied_rows = rows.join(
        broadcast_if_small(duplicate_ids.filter("kept"), count), "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated_rows = (
        tied_rows.withColumn("place", row_number).filter("place = 1").drop("place")
    )
    return unaffected_rows.union(deduplicated_rows).select("row.*")


def _compute_sketches(
    similarity: Similarity, banding: Banding, texts: pa.Array
) -> Columns:
    offsets, hashes = similarity.hashed_sets(texts)
    fingerprints = [xxhash.xxh3_128_digest(h) for h in np.split(hashes, offsets[1:-1])]
    return np.diff(offsets), fingerprints, banding.half_keys(offsets, hashes)


def _fetch_candidates(
    texts: DataFrame, members: DataFrame, similarity: Similarity, banding: Banding
) -> DataFrame:
    """Return the text, parity map and half keys of each document that shares a bucket."""

    def compute_features(chunk: pa.Array) -> Columns:
        offsets, hashes = similarity.hashed_sets(chunk)
        parity_maps = [build_parity_map(h) for h in np.split(hashes, offsets[1:-1])]
        return chunk, np.diff(offsets), parity_maps, banding.half_keys(offsets, hashes)

    ids = write_table(members.select("doc_id").distinct())
    docs = texts.join(broadcast_if_small(ids, ids.count()), "doc_id", "semi").distinct()
    schema = "text STRING, n_shingles LONG, parity BINARY, half_keys ARRAY<LONG>"
    return write_table(
        map_column(docs, "text", compute_features, schema).filter("n_shingles > 0")
    )


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose full, unhashed shingle sets meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Pairs for the same document tend to be consecutive, so a small cache is enough.
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)

        def is_match(text: str, other_text: str) -> bool:
            left = get_shingles(text)
            right = get_shingles(other_text)
            total_size = len(left) + len(right)
            return similarity.allows(total_size - 2 * len(left & right), total_size)

        for chunk in chunks(batches, "text"):
            mask = map(
                is_match, chunk["text"].to_pylist(), chunk["other_text"].to_pylist()
            )
            yield chunk.select(["doc_id", "other_id"]).filter(list(mask)).columns

    texts = candidate_docs.select("doc_id", "text")
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return write_table(
        map_batches(text_pairs, verify_batches, "doc_id LONG, other_id LONG")
    )


def _with_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined = df.join(components, F.col(node_col) == F.col("node"), "left")
    return joined.withColumn(output_col, F.coalesce("root", node_col)).drop(
        "node", "root"
    )
