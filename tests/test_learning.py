import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygrid.learning.centers import fit_point_centers
from tallygrid.learning.classifier import (
    backtest_classifier,
    score_transactions,
    train_classifier,
)
from tallygrid.learning.segments import segment_customers
from tallygrid.learning.topics import learn_topics
from tallygrid.queries import models, spatial_sql, text_sql
from tallygrid.queries.models_sql import LAST_WEEK_TRANSACTIONS, SEGMENTED_CUSTOMERS
from tallygrid.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    create_lines_df,
    create_points_df,
    collect_sorted_rows,
    get_shuffle_write_bytes,
    fetch_sql_rows,
)


def squared_distances(rows, centers):
    return ((np.array(rows, float)[:, None] - np.array(centers, float)) ** 2).sum(
        axis=2
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def test_centers_converge_and_outperform_uniform_grid(spark, filled_dir):
    points = np.array(
        [row[:2] for row in fetch_sql_rows(filled_dir, spatial_sql.VALID_POINTS)]
    )
    center_ids, xs, ys, counts, squared_errors = zip(
        *collect_sorted_rows(models.point_centers(spark, filled_dir))
    )
    centers = list(zip(xs, ys, strict=True))
    assert (center_ids, centers) == (tuple(range(1, 17)), sorted(centers))
    distances = squared_distances(points, centers)
    nearest = distances.argmin(axis=1)
    assert counts == tuple(np.bincount(nearest))
    assert min(counts) > 0
    assert squared_errors == pytest.approx(np.bincount(nearest, distances.min(axis=1)))
    next_iteration_cost = sum(
        points[nearest == i].var(axis=0).sum() * n for i, n in enumerate(counts)
    )
    assert next_iteration_cost >= 0.99 * sum(squared_errors)
    grid_centers = list(product([1250, 3750, 6250, 8750], repeat=2))
    assert (
        sum(squared_errors) <= squared_distances(points, grid_centers).min(axis=1).sum()
    )


@pytest.mark.parametrize("count", [0, 1, 5, 16])
def test_at_most_k_locations_yield_one_center_each(spark, count):
    locations = [(x, 7) for x in range(1, count + 1)]
    centers_df = fit_point_centers(create_points_df(spark, locations * 3))
    assert collect_sorted_rows(centers_df) == [(x, x, y, 3, 0) for x, y in locations]


def test_segments_converge_with_low_within_cluster_variance(spark, filled_dir):
    segmented_df = models.customer_segments(spark, filled_dir)
    assert_matches_sql(segmented_df.drop("segment"), filled_dir, SEGMENTED_CUSTOMERS)
    _, base_count, high_count, avg_total, segment = np.array(
        collect_sorted_rows(segmented_df)
    ).T
    features = np.column_stack(
        [np.log(base_count), np.log(avg_total), high_count / base_count]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {1, 2, 3, 4, 5}
    centroids = [
        features[segment == segment_id].mean(axis=0) for segment_id in range(1, 6)
    ]
    distances = squared_distances(features, centroids)
    assigned_distances = distances[np.arange(len(segment)), segment.astype(int) - 1]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert assigned_distances.sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize("kinds", [0, 1, 3, 5])
def test_customers_with_identical_features_share_a_segment(spark, kinds):
    rows = [
        (10 * profile + i, 210.1 + profile)
        for profile in range(kinds)
        for i in range(7)
    ]
    segmented_df = segment_customers(
        spark.createDataFrame(rows, "cust_id INT, trans_total DOUBLE")
    )
    pairs = {(row.cust_id // 10, row.segment) for row in segmented_df.collect()}
    assert sorted(segment for _, segment in pairs) == list(range(1, kinds + 1))


def test_classifier_scores_every_row_of_holdout_week(spark, data_dir):
    scored_df = models.high_value_classifier(spark, data_dir)
    assert_matches_sql(scored_df.drop("probability"), data_dir, LAST_WEEK_TRANSACTIONS)
    predictions = {
        (row.trans_num_items, row.trans_desc, row.probability)
        for row in scored_df.collect()
    }
    assert len(predictions) == len({prediction[:2] for prediction in predictions})
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_classifier_meets_auc_and_calibration_targets_on_holdout_week(
    spark, sample_dir
):
    scored_df = models.high_value_classifier(spark, sample_dir).select(
        "is_high", "probability"
    )
    is_high, probability = np.array(scored_df.collect()).T
    pairwise_diffs = probability[is_high == 1][:, None] - probability[is_high == 0]
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.87
    assert probability.mean() == pytest.approx(is_high.mean(), abs=0.02)


def test_holdout_totals_do_not_leak_into_model(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "transaction_records")
    shift = F.when(F.to_date("trans_at") >= "2025-03-31", 1000).otherwise(0)
    shifted_df = records_df.withColumn("trans_total", F.col("trans_total") + shift)
    original_scores, shifted_scores = (
        [
            p
            for (p,) in collect_sorted_rows(
                backtest_classifier(df, f"{tmp_path}/{n}").select("probability")
            )
        ]
        for n, df in enumerate([records_df, shifted_df])
    )
    assert original_scores == pytest.approx(shifted_scores)


def test_saved_model_trained_on_empty_input_scores_unlabeled_rows(
    spark, empty_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    train_df = read_table(spark, empty_dir, "transaction_records")
    train_classifier(train_df, model_path)
    unlabeled_df = spark.createDataFrame(
        [(None, None), (3, "a")], ["trans_num_items", "trans_desc"]
    )
    assert collect_sorted_rows(score_transactions(unlabeled_df, model_path)) == [
        (None, None, 0.5),
        (3, "a", 0.5),
    ]
    with pytest.raises(FileExistsError):
        train_classifier(train_df, model_path)


def test_recovers_synthetic_topics_with_skewed_file_sizes(spark):
    rng = random.Random(0)
    themes = ["sea", "farm", "city"]

    def generate_line(theme):
        return " ".join(["The", *(f"{theme}{rng.randrange(30)}," for _ in range(10))])

    rows = [
        (f"{t}-{n}", generate_line(t))
        for t in themes
        for n in range(15)
        for _ in range(10)
    ]
    rows += [("sea-giant", generate_line("sea")) for _ in range(3000)]
    report_df = learn_topics(
        spark.createDataFrame(rows, ["file_name", "line"])
    ).report()
    true_topic_share = defaultdict(float)
    for name, _, share, top_words in report_df.collect():
        if all(word.startswith(name.split("-")[0]) for word in top_words.split()):
            true_topic_share[name] += share
    assert len(true_topic_share) == 46
    assert min(true_topic_share.values()) > 0.9


def test_every_file_has_complete_topic_distribution(spark, data_dir):
    report_df = models.text_topics(spark, data_dir)
    grouped_by_file = report_df.groupBy("file_name")
    topic_count = report_df.agg(F.max("topic_no")).first()[0]
    files = [row[0] for row in fetch_sql_rows(data_dir, text_sql.FILE_SUMMARY)]
    totals = collect_sorted_rows(
        grouped_by_file.agg(F.count_distinct("topic_no"), F.sum("share"))
    )
    assert totals == [(name, topic_count, pytest.approx(1)) for name in files]


def test_file_halves_have_same_dominant_topic(spark, sample_dir):
    split_file_name = F.concat(
        "file_name", F.pmod(F.hash("line_id"), F.lit(2)).cast("string")
    )
    split_df = read_table(spark, sample_dir, "text_lines").withColumn(
        "file_name", split_file_name
    )
    topics = np.array(
        [
            np.argmax(shares)
            for _, shares in collect_sorted_rows(learn_topics(split_df).mixes)
        ]
    )
    first, second = topics[0::2], topics[1::2]
    assert np.mean(first == second) >= 0.8
    assert np.mean(first[:, None] == second) <= 0.2


def generate_topic_lines(names, lines_per_file, n_words=30):
    """Generate (file_name, line) rows whose topic words are the name before any dash plus a number."""
    rng = random.Random(0)

    def generate_line(theme):
        return " ".join(
            ["the", *(f"{theme}{rng.randrange(n_words)}" for _ in range(10))]
        )

    return [
        (name, generate_line(name.split("-")[0]))
        for name in names
        for _ in range(lines_per_file)
    ]


def get_dominant_topic_per_file(model):
    themes = [
        {word.rstrip("0123456789") for word in words} for words in model.leading_words
    ]
    return {name: themes[np.argmax(shares)] for name, shares in model.mixes.collect()}


@pytest.mark.parametrize(
    ("names", "lines_per_file"),
    [
        (["sea", "farm", "city"], 20),
        ([f"{theme}-{n}" for theme in ("sea", "farm", "city") for n in range(400)], 2),
    ],
    ids=["three files", "1200 files"],
)
def test_learns_one_topic_per_theme_regardless_of_file_count(
    spark, names, lines_per_file
):
    rows = generate_topic_lines(names, lines_per_file)
    model = learn_topics(
        spark.createDataFrame(rows, ["file_name", "line"]), max_topics=12
    )
    assert len(model.leading_words) == 3
    assert get_dominant_topic_per_file(model) == {
        name: {name.split("-")[0]} for name in names
    }


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_recovers_rare_word_topic_with_salted_joins(spark, monkeypatch):
    monkeypatch.setattr("tallygrid.plans.joins.BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr("tallygrid.learning.topics._CELLS_PER_SALT", 10_000)
    common = " ".join(f"common{n}" for n in range(51_000))
    rare = " ".join(f"rare{n}" for n in range(2_000))
    rows = [("common-1", common), ("common-2", common)] * 3
    rows += [("rare-1", rare), ("rare-2", rare)] * 2
    model = learn_topics(spark.createDataFrame(rows, ["file_name", "line"]), passes=2)
    assert model.words.count() == 53_000
    assert get_dominant_topic_per_file(model) == {name: {name[:-2]} for name, _ in rows}


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_training_passes_shuffle_model_but_not_document_term_matrix(spark, monkeypatch):
    monkeypatch.setattr("tallygrid.plans.joins.BROADCAST_ROW_LIMIT", 0)
    names = [f"{theme}-{n}" for theme in ("sea", "farm", "city") for n in range(60)]
    rows = generate_topic_lines(names, 100, n_words=500)
    n_matrix_entries = len(
        {(name, word) for name, line in rows for word in line.split()}
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    model = learn_topics(spark.createDataFrame(rows, ["file_name", "line"]))
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before < 250 * n_matrix_entries
    )
    assert get_dominant_topic_per_file(model) == {
        name: {name.split("-")[0]} for name in names
    }


def test_topics_are_independent_of_tile_count(spark, monkeypatch):
    rows = generate_topic_lines(
        [f"{theme}-{n}" for theme in ("sea", "farm") for n in range(4)], 5
    )
    lines_df = spark.createDataFrame(rows, ["file_name", "line"])
    monkeypatch.setattr("tallygrid.learning.topics._WORD_GROUPS", 1)
    single_tile_model = learn_topics(lines_df, max_topics=4, passes=1)
    for name, value in {
        "_WORD_GROUPS": 2,
        "_FILES_PER_TILE": 3,
        "_CELLS_PER_SALT": 10,
    }.items():
        monkeypatch.setattr(f"tallygrid.learning.topics.{name}", value)
    multi_tile_model = learn_topics(lines_df, max_topics=4, passes=1)
    for actual_df, expected_df in (
        (multi_tile_model.mixes, single_tile_model.mixes),
        (multi_tile_model.words, single_tile_model.words),
    ):
        assert collect_sorted_rows(actual_df) == [
            (key, pytest.approx(row)) for key, row in collect_sorted_rows(expected_df)
        ]


def test_file_without_words_has_uniform_topic_distribution(spark):
    texts = ["sea " * 50, "sea " * 50, "farm " * 50, "farm " * 50, "... !"]
    model = learn_topics(
        spark.createDataFrame(enumerate(texts), ["file_name", "line"]), passes=1
    )
    assert sorted(words[0] for words in model.leading_words) == ["farm", "sea"]
    assert collect_sorted_rows(model.mixes)[-1] == (4, [0.5, 0.5])


def test_single_file_yields_one_topic_with_most_frequent_words(spark):
    report_df = learn_topics(
        create_lines_df(spark, ["b a b", "c B a"] * 1500), leading=2
    ).report()
    assert collect_sorted_rows(report_df) == [("a.txt", 1, 1.0, "b a")]
