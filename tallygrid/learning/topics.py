"""Topic modelling for text files using expectation-maximisation (EM) over all word counts.

Implements probabilistic latent semantic analysis (PLSA). Each iteration distributes the weight of
every cell in the file-word matrix across topics, then aggregates by file and by word. Both
aggregates are stored in a single model DataFrame. Only statistics per topic or topic pair are
collected to the driver.

Cells far outnumber model rows, so they are partitioned into tiles once and never reshuffled. Each
iteration replicates a model row to the tiles containing its cells and computes one partial sum
per tile.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.words import lower_case, split_spellings
from tallygrid.operators.text.counts import word_counts
from tallygrid.plans.joins import broadcast_if_small, salted_join
from tallygrid.plans.ranking import top_k
from tallygrid.plans.scratch import materialize, materialize_with_metrics
from tallygrid.session import temporary_settings

_CELLS_PER_SALT = 100_000
_CELLS_PER_TILE = 2_000_000
_FILES_PER_TILE = 100_000
_WORD_GROUPS = 12
# A checkpoint preserves its partitioning only if adaptive query execution (AQE) is disabled.
_KEEP_PARTITIONING_CONF = {"spark.sql.adaptive.enabled": "false"}
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Weight of a word that is randomly distributed across files.
_MIN_WORD_WEIGHT = 0.002
# Allows a file to gain weight in a topic where its current share is zero.
_SMOOTHING = 0.003
_MIN_MERGE_COSINE = 0.5
_WEAK_TOPIC_SHARE = 0.1
_REFINEMENT_PASSES = 3


@dataclass(frozen=True)
class Topics:
    """Top words per topic, topic ``shares`` per file and topic ``weights`` per word."""

    leading_words: list[list[str]]
    mixes: DataFrame
    words: DataFrame

    def report(self) -> DataFrame:
        """Return one row per file and ``topic_no`` with its ``share`` and the topic's top words."""
        labels = F.lit([" ".join(words) for words in self.leading_words])
        shares_df = self.mixes.select(
            "file_name", F.posexplode("shares").alias("topic", "share")
        )
        return shares_df.select(
            "file_name",
            (F.col("topic") + 1).alias("topic_no"),
            "share",
            F.get(labels, "topic").alias("leading_words"),
        )


@dataclass(frozen=True)
class _Model:
    """EM state: one row per file and one per word, with topic weights in ``t0``, ``t1``, ...

    Each row also lists the ``tiles`` that contain its cells.
    """

    rows: DataFrame
    totals: list[float]
    n_files: int
    n_words: int

    @property
    def topics(self) -> list[str]:
        return [f"t{i}" for i in range(len(self.totals))]

    @property
    def files(self) -> DataFrame:
        size_expr = f"{' + '.join(self.topics)} AS size"
        return self.rows.filter("word IS NULL").drop("word").selectExpr("*", size_expr)

    @property
    def words(self) -> DataFrame:
        return self.rows.filter("word IS NOT NULL").drop("file_name")


def learn_topics(
    lines_df: DataFrame,
    max_topics: int = 24,
    leading: int = 10,
    passes: int = 5,
    seed: int = 0,
) -> Topics:
    """Fit a topic model on all lowercased words and compute each file's topic distribution.

    Set ``max_topics`` well above the expected number of topics. Each topic is seeded from one file.
    After ``passes`` iterations, similar topics are merged and each weak topic is merged into its
    nearest neighbour, preserving the total weight. A file with no words gets a uniform
    distribution, and a corpus with no words yields a single topic.
    """
    cells_df, smoothing, n_file_groups = _build_weighted_cells(lines_df)
    seed_files = _sample_seed_files(cells_df, max_topics, seed)
    cells_df, n_tiles = _partition_into_tiles(cells_df, n_file_groups)
    seed_factors = (
        F.when(F.col("file_name") == name, 1.0).otherwise(1e-12)
        for name in seed_files or [None]
    )
    initial_weights = {
        f"t{i}": F.col("weight") * factor for i, factor in enumerate(seed_factors)
    }
    model = _run_m_step(
        cells_df.withColumns(initial_weights), list(initial_weights), pass_no=1
    )
    pass_numbers = itertools.count(2)
    for n_passes in (passes, _REFINEMENT_PASSES):
        if len(model.totals) > 1:
            for pass_no in itertools.islice(pass_numbers, n_passes):
                with temporary_settings(
                    lines_df.sparkSession, _COPARTITIONED_JOIN_CONF
                ):
                    assignments_df = _run_e_step(cells_df, n_tiles, model, smoothing)
                    model = _run_m_step(assignments_df, model.topics, pass_no)
            model = _merge_similar_topics(model)

    shares = F.array(*(F.col(topic) / F.col("size") for topic in model.topics))
    uniform_shares = F.lit([1 / len(model.totals)] * len(model.totals))
    files_df = (
        lines_df.select("file_name").distinct().join(model.files, "file_name", "left")
    )
    mixture = (
        F.when(F.col("size").isNotNull(), shares)
        .otherwise(uniform_shares)
        .alias("shares")
    )
    words_df = model.words.select("word", F.array(*model.topics).alias("weights"))
    top_words = _get_top_words(words_df, len(model.totals), leading)
    return Topics(top_words, files_df.select("file_name", mixture), words_df)


def _build_weighted_cells(lines_df: DataFrame) -> tuple[DataFrame, float, int]:
    """Return the weighted cells with salt counts, the mean token weight and the file group count.

    Words are weighted by burstiness: how much more likely than chance two occurrences are to fall
    in the same file. Words found in only one file are down-weighted. Common words therefore get
    low weights, but no word is dropped.
    """
    tokens_df = lines_df.withColumn("word", F.explode(split_spellings(F.col("line"))))
    count = F.col("word_count")
    n_salts = F.ceil(F.count("*") / _CELLS_PER_SALT)
    counts_df, (n_tokens, n_cells) = materialize_with_metrics(
        word_counts(
            tokens_df.withColumn("word", lower_case(F.col("word"))), "file_name"
        ),
        F.zeroifnull(F.sum(count)),
        F.count("*"),
    )
    files_df, (n_files,) = materialize_with_metrics(
        counts_df.groupBy("file_name").agg(
            F.sum(count).alias("size"), n_salts.alias("file_name_salts")
        ),
        F.count("*"),
    )
    counts_df = materialize(
        salted_join(counts_df, files_df, "file_name", _CELLS_PER_SALT)
    )

    same_file_pairs = F.sum(count / F.col("size") * (count - 1)) * n_tokens
    all_pairs = F.sum(count) * (F.sum(count) - 1.0) + 1
    burstiness = F.log(F.greatest(same_file_pairs / all_pairs, F.lit(1.0)))
    factor = burstiness * (1 - 0.9 / F.count("*")) + _MIN_WORD_WEIGHT
    words_df = counts_df.groupBy("word").agg(
        factor.alias("factor"), n_salts.alias("word_salts")
    )
    cells_df = salted_join(counts_df, words_df, "word", _CELLS_PER_SALT).selectExpr(
        "file_name",
        "word",
        "file_name_salts",
        "word_salts",
        "word_count * factor AS weight",
    )
    cells_df, (total_weight,) = materialize_with_metrics(
        cells_df, F.zeroifnull(F.sum("weight"))
    )
    n_file_groups = max(
        1, n_cells / _WORD_GROUPS / _CELLS_PER_TILE, n_files / _FILES_PER_TILE
    )
    return cells_df, total_weight / max(1, n_tokens), math.ceil(n_file_groups)


def _partition_into_tiles(
    cells_df: DataFrame, n_file_groups: int
) -> tuple[DataFrame, int]:
    """Materialize the cells with one partition per ``tile`` and return them with the tile count.

    A tile is a (file group, word group) pair. To limit skew, a common word is spread across file
    groups, and a large file across word groups and, through salting, several file groups.
    """
    salt = F.pmod(F.xxhash64("word", "file_name"), F.col("file_name_salts"))
    file_group = F.pmod(F.xxhash64("file_name", salt), F.lit(n_file_groups))
    tile = file_group * _WORD_GROUPS + F.pmod(F.xxhash64("word"), F.lit(_WORD_GROUPS))
    n_tiles = n_file_groups * _WORD_GROUPS
    tiled_df = cells_df.select(
        tile.cast("int").alias("tile"), "file_name", "word", "weight"
    )
    with temporary_settings(cells_df.sparkSession, _KEEP_PARTITIONING_CONF):
        partitioned_df = tiled_df.repartitionById(n_tiles, "tile").sortWithinPartitions(
            "tile", "word"
        )
        return materialize(partitioned_df), n_tiles


def _sample_seed_files(cells_df: DataFrame, n_samples: int, seed: int) -> list:
    """Sample the files used to initialise topics.

    Half are sampled by vocabulary size, and the rest by the weight of their words that the first
    half does not cover.
    """

    def sample_files(
        df: DataFrame, sampling_weight: Column, n: int, round_no: int
    ) -> list:
        file_hash = F.xxhash64("file_name", F.lit(seed), F.lit(round_no))
        uniform = (F.pmod(file_hash, F.lit(1 << 40)) + 1) / (1 << 40)
        files_df = df.groupBy("file_name").agg(
            (sampling_weight + 1e-12).alias("appeal")
        )
        sampled_df = files_df.orderBy(
            -F.log(uniform) / F.col("appeal"), "file_name"
        ).limit(n)
        return [row.file_name for row in sampled_df.collect()]

    first_sample = sample_files(
        cells_df, F.count("*"), n_samples - n_samples // 2, round_no=1
    )
    is_sampled = F.col("file_name").isin(first_sample)
    coverage_df = cells_df.groupBy("word", "word_salts").agg(
        F.bool_or(is_sampled).alias("is_covered")
    )
    coverage_df, (n_words,) = materialize_with_metrics(coverage_df, F.count("*"))
    remaining_df = _join_with_salt(
        cells_df.filter(~is_sampled), coverage_df, n_words, "word", salt_by="file_name"
    )
    uncovered_weight = F.sum(
        F.when(F.col("is_covered"), 0.0).otherwise(F.col("weight"))
    )
    return first_sample + sample_files(
        remaining_df,
        uncovered_weight**3 / F.sum("weight") ** 2,
        n_samples // 2,
        round_no=2,
    )


def _run_e_step(
    cells_df: DataFrame, n_tiles: int, model: _Model, smoothing: float
) -> DataFrame:
    """Run the expectation step: distribute each cell's weight across topics.

    A file's own contribution is subtracted from each topic before its words are scored
    (leave-one-out). Otherwise, every file would stay assigned to the topic that has overfitted to
    it. Squaring the shares keeps the topic distributions sparse.
    """
    topic_cols = model.topics
    total_smoothing = smoothing * model.n_words
    files_df, words_df = (
        _replicate_to_tiles(df, n_tiles) for df in (model.files, model.words)
    )
    files_df = files_df.withColumn("peak", F.greatest(*topic_cols)).selectExpr(
        "tile",
        "file_name",
        *(f"{t} / size AS share_{t}" for t in topic_cols),
        *(
            f"(pow({t} / peak, 2) + {_SMOOTHING}D) / ({total + total_smoothing}D - {t}) AS pull_{t}"
            for t, total in zip(topic_cols, model.totals)
        ),
    )
    joined_df = cells_df.join(words_df.hint("merge"), ["tile", "word"])
    joined_df = joined_df.join(files_df.hint("shuffle_hash"), ["tile", "file_name"])
    score_exprs = (
        f"pull_{t} * (greatest({t} - weight * share_{t}, 0) + {smoothing}D) AS {t}"
        for t in topic_cols
    )
    return (
        joined_df.selectExpr(*cells_df.columns, *score_exprs)
        .selectExpr("*", f"weight / ({' + '.join(topic_cols)}) AS scale")
        .selectExpr(*cells_df.columns, *(f"{t} * scale AS {t}" for t in topic_cols))
    )


def _replicate_to_tiles(model_df: DataFrame, n_tiles: int) -> DataFrame:
    replicated_df = model_df.withColumn("tile", F.explode("tiles")).drop("tiles")
    return replicated_df.repartitionById(n_tiles, "tile")


def _join_with_salt(
    cells_df: DataFrame, lookup_df: DataFrame, n_rows: int, join_key: str, salt_by: str
) -> DataFrame:
    """Join cells to a file or word lookup table, replicating rows for skewed keys once per salt."""
    n_salts = F.col(f"{join_key}_salts")
    salt_col = f"{join_key}_salt"
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(n_salts)
    salted_df = cells_df.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), n_salts))
    return salted_df.join(
        broadcast_if_small(replicated_df, n_rows * len(lookup_df.columns) // 4),
        [join_key, salt_col],
    )


def _run_m_step(
    assignments_df: DataFrame, topic_cols: list[str], pass_no: int
) -> _Model:
    """Run the maximisation step: sum the topic weights by file and by word."""
    keys = ["file_name", "word"]
    sum_exprs = [F.sum(topic).alias(topic) for topic in topic_cols]
    # Use explode because grouping sets would lose the partitioning by tile.
    exploded_df = assignments_df.withColumn(
        "by_file", F.explode(F.lit([True, False]))
    ).selectExpr(
        "tile",
        "if(by_file, file_name, NULL) AS file_name",
        "if(by_file, NULL, word) AS word",
        *topic_cols,
    )
    partial_sums_df = exploded_df.groupBy("tile", *keys).agg(*sum_exprs)
    sums_df = partial_sums_df.groupBy(*keys).agg(
        F.collect_list("tile").alias("tiles"), *sum_exprs
    )
    # Halve the totals because each weight is counted in both a file row and a word row.
    total_exprs = (F.expr(f"coalesce(sum({topic}), 0) / 2") for topic in topic_cols)
    model_df, (n_files, n_words, *totals) = materialize_with_metrics(
        sums_df, F.count("file_name"), F.count("word"), *total_exprs, pass_no=pass_no
    )
    return _Model(model_df, totals, n_files, n_words)


def _merge_similar_topics(model: _Model) -> _Model:
    """Greedily merge weak or similar topics by cosine similarity and sort by descending weight."""
    topic_cols = model.topics
    exploded_df = model.words.select(
        "*", F.posexplode(F.array(*topic_cols)).alias("topic", "own")
    )
    dot_products_df = exploded_df.groupBy("topic").agg(
        *(F.sum(F.col("own") * F.col(t)) for t in topic_cols)
    )
    gram = np.array(sorted(dot_products_df.collect()))[:, 1:]
    max_shares = np.array(
        model.files.selectExpr(*(f"max({t} / size)" for t in topic_cols)).first()
    )

    groups = np.eye(len(topic_cols))
    while len(groups) > 1:
        merged_gram = groups @ gram @ groups.T
        is_weak = groups @ max_shares < _WEAK_TOPIC_SHARE
        norms = np.sqrt(np.diag(merged_gram))
        merge_scores = np.triu(
            merged_gram / norms / norms[:, None] + (is_weak | is_weak[:, None]), 1
        )
        if merge_scores.max() < _MIN_MERGE_COSINE:
            break
        target, source = np.unravel_index(merge_scores.argmax(), merge_scores.shape)
        groups[target] += groups[source]
        groups = np.delete(groups, source, axis=0)

    groups = groups[np.argsort(-groups @ model.totals, kind="stable")]
    sum_exprs = (
        f"{' + '.join(np.compress(group, topic_cols))} AS t{i}"
        for i, group in enumerate(groups)
    )
    model_df = model.rows.selectExpr(*model.rows.drop(*topic_cols).columns, *sum_exprs)
    return _Model(
        model_df, (groups @ model.totals).tolist(), model.n_files, model.n_words
    )


def _get_top_words(
    words_df: DataFrame, n_topics: int, n_top_words: int
) -> list[list[str]]:
    weights_df = words_df.select(
        "word", F.posexplode("weights").alias("topic", "weight")
    )
    ranked_df = top_k(weights_df, n_top_words, [F.desc("weight"), "word"], by=["topic"])
    top_words = [[] for _ in range(n_topics)]
    for topic, _, word in sorted(ranked_df.select("topic", "place", "word").collect()):
        top_words[topic].append(word)
    return top_words
