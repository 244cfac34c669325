"""Filter document rows by their text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import (
    chunks,
    release_freed_memory,
    ship_library,
    text_or_empty,
)
from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.scratch import write_table


def filter_by_text(
    docs_df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows of ``docs_df`` whose text satisfies ``predicate``, with all columns unchanged.

    Runs in a single pass with no shuffle. ``predicate`` receives non-null texts in ~1 MB chunks.
    """
    ship_library(docs_df.sparkSession)

    @F.arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        text_chunks = chunks(pa.table({"text": texts}).to_batches(), "text")
        masks = [predicate(chunk["text"]) for chunk in text_chunks]
        release_freed_memory()
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    return docs_df.filter(is_accepted(text_or_empty()))


def drop_rejected(
    docs_df: DataFrame, find_rejected: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop the rows returned by ``find_rejected`` from ``docs_df``, leaving all columns unchanged.

    Use this for filters that depend on the whole corpus. ``find_rejected`` receives ``key, text``
    and returns the rows to drop. The join key includes a hash of the text, so each row is filtered
    on its own text even when ids are null or duplicated.
    """
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64(text_or_empty()).alias("h")
    )
    rejected_df = find_rejected(docs_df.select(join_key.alias("key"), text_or_empty()))
    rejected_keys_df = write_table(rejected_df.select("key").distinct())
    keyed_df = docs_df.select(join_key.alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(
        broadcast_if_small(rejected_keys_df, rejected_keys_df.count()), "key", "anti"
    ).select("row.*")
