"""Tokenize documents and encode them as sequences of word ids.

Ids start at 1 in descending order of training count; 0 is reserved for out-of-vocabulary words.
A small lookup table then maps ids to counts, so tasks never need the full vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import (
    Columns,
    chunks,
    list_array,
    map_batches,
    lengths_to_offsets,
    text_or_empty,
)
from tallygrid.llm.katz.discounts import Discounts
from tallygrid.llm.katz.shards import Records, pack, unpack
from tallygrid.llm.words import split_words
from tallygrid.plans.ranking import add_global_row_number
from tallygrid.plans.scratch import scoped_scratch_folder, write_table

# Words are never empty, so this is a safe end-of-text marker. It also pads the initial context.
END_TOKEN = ""

_BLOCK_BYTES = 8 << 20
_LISTED_WORDS = 1 << 16
_BLOCK_SCHEMA = (
    "block LONG, doc_ids ARRAY<LONG>, is_training ARRAY<BOOLEAN>, lengths ARRAY<LONG>"
)


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts: ``n_words[i]`` words occur ``counts[i]`` times each.

    Counts are distinct and in descending order, so N tokens need at most sqrt(2 N) entries.
    """

    counts: np.ndarray
    n_words: np.ndarray
    end_id: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts @ self.n_words)

    @property
    def n_distinct(self) -> int:
        """The number of distinct training tokens."""
        return int(self.n_words.sum())

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        return lengths_to_offsets(self.n_words), np.append(0, self.counts)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count for each word id."""
        last_ids, counts = self._steps
        # Most tokens have low ids, for which a dense lookup table is far faster than binary search.
        lookup = counts[
            last_ids.searchsorted(np.arange(min(_LISTED_WORDS, last_ids[-1] + 1)))
        ]
        result = lookup.take(ids, mode="clip")
        rare_idx = np.nonzero(ids >= len(lookup))
        result[rare_idx] = counts[last_ids.searchsorted(ids[rare_idx])]
        return result

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, assigning the discounted mass to the unknown word."""
        discounts = Discounts.estimate(
            dict(zip(self.counts.tolist(), self.n_words.tolist()))
        )
        leftover_mass = discounts.loss(self.counts) @ self.n_words
        counts = self.of(ids)
        mass = np.where(counts > 0, counts - discounts.loss(counts), leftover_mass or 1)
        return mass / (self.n_tokens + (leftover_mass == 0))


@dataclass(frozen=True)
class Vocabulary:
    """A materialized vocabulary table with columns ``word, count, word_id``."""

    words: DataFrame

    @cached_property
    def counts(self) -> WordCounts:
        """A compact summary of the word counts for use in tasks."""
        spectrum = self.words.groupBy("count").agg(F.count("*")).collect()
        counts, n_words = (
            np.array(sorted(spectrum, reverse=True), np.int64).reshape(-1, 2).T
        )
        end_row = self.words.filter(F.col("word") == END_TOKEN).first()
        return WordCounts(counts, n_words, end_row.word_id if end_row else 0)


@dataclass(frozen=True)
class Corpus:
    """Materialized blocks of whole documents.

    A document's serial number is ``block`` plus its index within the block.
    """

    blocks: DataFrame
    vocabulary: Vocabulary

    @cached_property
    def n_tokens(self) -> int:
        """The number of tokens across all documents, including end tokens."""
        lengths_df = self.blocks.select(F.explode("lengths").alias("length"))
        return lengths_df.agg(F.sum("length")).first()[0] or 0

    def windows(
        self, order: int, training_only: bool = False, anchors: range | None = None
    ) -> Records:
        """Return the ``order``-word window ending at each token, with its document serial number.

        If ``anchors`` is given, include only tokens preceded by a word id in that range.
        """
        end_id = self.vocabulary.counts.end_id

        def read_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for block in _iter_blocks(batches):
                ids = block["ids"]
                lengths = block["lengths"].to_numpy()
                doc_mask = block["is_training"].to_numpy(False) | (not training_only)
                token_mask = np.repeat(doc_mask, lengths)
                if anchors is not None:
                    # Rolling across documents is safe: the end token is also the start padding.
                    token_mask &= np.roll(
                        (ids >= anchors.start) & (ids < anchors.stop), 1
                    )
                indices = np.flatnonzero(token_mask)
                offsets = lengths_to_offsets(lengths)
                doc_idx = np.repeat(
                    np.arange(len(lengths)), np.diff(indices.searchsorted(offsets))
                )
                positions = indices - offsets[doc_idx]
                windows = np.empty((order + 1, len(indices)), np.int64)
                for lag in range(order):
                    ids.take(indices - lag, mode="clip", out=windows[-2 - lag])
                    windows[-2 - lag, positions < lag] = end_id
                windows[-1] = block["block"] + doc_idx
                if len(indices):
                    yield windows

        return Records(self.blocks, read_windows)

    def documents(self) -> DataFrame:
        """Return ``serial, doc_id, is_training, n_tokens, n_known, base_score`` per document.

        ``base_score`` is the log10 probability under a unigram model with add-one smoothing.
        """
        word_counts = self.vocabulary.counts
        denominator = word_counts.n_tokens + word_counts.n_distinct + 1

        def compute_document_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for block in _iter_blocks(batches):
                counts = word_counts.of(block["ids"])
                starts = lengths_to_offsets(block["lengths"].to_numpy())[:-1]
                yield (
                    block["block"] + np.arange(len(starts)),
                    block["doc_ids"],
                    block["is_training"],
                    block["lengths"],
                    np.add.reduceat(counts > 0, starts),
                    np.add.reduceat(np.log10((counts + 1) / denominator), starts),
                )

        key_schema = "serial LONG, doc_id LONG, is_training BOOLEAN"
        stats_schema = "n_tokens LONG, n_known LONG, base_score DOUBLE"
        return map_batches(
            self.blocks, compute_document_stats, f"{key_schema}, {stats_schema}"
        )


def index_corpus(
    docs: DataFrame,
    is_training: Column | bool = True,
    vocabulary: Vocabulary | None = None,
) -> Corpus:
    """Encode all documents with ``vocabulary``, building one from the training rows if omitted.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Only the
    distinct words of each block are joined with the vocabulary, so frequent words do not skew the
    join. Rows with a null ``is_training`` are excluded from training.
    """
    training_flag = F.lit(is_training).eqNullSafe(True).alias("is_training")
    texts_df = docs.select(F.col("doc_id").cast("long"), training_flag, text_or_empty())
    with scoped_scratch_folder(docs.sparkSession, "blocks") as tmp_dir:
        schema = f"{_BLOCK_SCHEMA}, ids BINARY, words ARRAY<STRING>, counts ARRAY<INT>"
        tokenized_df = write_table(
            map_batches(texts_df, _split_into_blocks, schema), f"{tmp_dir}/rows"
        )
        vocabulary = vocabulary or _build_vocabulary(tokenized_df)
        id_mapping_df = (
            tokenized_df.select("block", F.posexplode("words").alias("code", "word"))
            .join(vocabulary.words.hint("shuffle_hash"), "word")
            .groupBy("block")
            .agg(
                F.collect_list("code").alias("codes"),
                F.collect_list("word_id").alias("word_ids"),
            )
        )
        joined_df = tokenized_df.drop("words", "counts").join(
            id_mapping_df, "block", "left"
        )
        blocks_df = write_table(
            map_batches(joined_df, _remap_word_ids, f"{_BLOCK_SCHEMA}, ids BINARY")
        )
    return Corpus(blocks_df, vocabulary)


def _build_vocabulary(tokenized_df: DataFrame) -> Vocabulary:
    counts_df = (
        tokenized_df.select(F.inline(F.arrays_zip("words", "counts")))
        .filter("counts > 0")
        .groupBy(F.col("words").alias("word"))
        .agg(F.sum("counts").alias("count"))
    )
    ranked_df = add_global_row_number(write_table(counts_df), [F.desc("count"), "word"])
    return Vocabulary(write_table(ranked_df.withColumnRenamed("place", "word_id")))


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield tokenized blocks whose ids index into a block-local dictionary."""
    serial = TaskContext.get().partitionId() << 33
    for chunk in chunks(batches, "text", _BLOCK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        dictionary = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        lengths = words.lengths + 1
        training_mask = np.repeat(chunk["is_training"].to_numpy(False), lengths)
        counts = np.bincount(codes[training_mask], minlength=len(dictionary))
        metadata = map(
            _to_single_list_array, (chunk["doc_id"], chunk["is_training"], lengths)
        )
        yield [serial], *metadata, [pack(codes[None])], *map(
            _to_single_list_array, (dictionary, counts)
        )
        serial += len(chunk)


def _remap_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        word_ids = np.zeros(block["ids"].max() + 1, np.int64)
        if block["codes"] is not None:
            word_ids[block["codes"].to_numpy()] = block["word_ids"].to_numpy()
        metadata = (
            _to_single_list_array(block[name])
            for name in ("doc_ids", "is_training", "lengths")
        )
        yield [block["block"]], *metadata, [pack(word_ids[block["ids"]][None])]


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, with ids unpacked and list columns as Arrow arrays."""
    for batch in batches:
        for row in zip(*batch.columns):
            fields = dict(zip(batch.schema.names, row))
            block_id, (ids,) = fields.pop("block").as_py(), unpack(
                fields.pop("ids").as_py()
            )
            yield {
                "block": block_id,
                "ids": ids,
                **{name: v.values for name, v in fields.items()},
            }


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return list_array(np.array([0, len(values)]), values)
