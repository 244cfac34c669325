import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallygrid.llm.quality.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tallygrid.llm.quality.rules import RULES, keep_good_documents, score_quality
from tallygrid.llm.queries import quality_verdicts, read_table
from tallygrid.llm.queries_sql import QUALITY_COUNTS
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_junk_text(seed):
    """Return three kinds of synthetic low-quality text, none of them repetitive."""
    words = generate_prose(seed).split()
    keyword_list = " | ".join(word for word in words if len(word) > 4)
    return [keyword_list, "### ".join(words), "!! ".join(words).upper()]


def test_edge_case_text_counts_match_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "x x x",
        "x x x x",
        "a b",
        "c a b",
        "c",
        generate_prose(0, 49),
        generate_prose(0, 50),
    ]
    texts += [
        generate_prose(0, 30_000),
        "\n".join(
            [generate_prose(1, 25), generate_prose(2, 50), generate_prose(1, 25)]
        ),
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    scores_df = score_quality(
        documents(spark, enumerate(texts), "n_words", "votes", "kept")
    )
    assert_matches_sql(
        scores_df.select("doc_id", *COUNT_COLUMNS), str(tmp_path), QUALITY_COUNTS
    )


def test_sample_matches_sql_and_unseen_labels(spark, sample_dir):
    scores_df = quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        scores_df.select("doc_id", *COUNT_COLUMNS), sample_dir, QUALITY_COUNTS
    )
    assert scores_df.filter("base_failed AND kept").isEmpty()
    predictions_df = scores_df.filter("NOT base_failed").select("doc_id", "kept")
    labelled_rows = predictions_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.kept == row.quality for row in labelled_rows]) > 0.98


def test_label_model_recovers_rule_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    rule_accuracies = np.array([0.97, 0.9, 0.9, 0.6, 0.6, 0.55, 0.5])
    true_labels = np.where(rng.random(20_000) < 0.6, GOOD, BAD)[:, None]
    votes = np.where(
        rng.random((20_000, 7)) < rule_accuracies, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracy.mean(axis=0) == pytest.approx(rule_accuracies, abs=0.07)
    is_good = true_labels[:, 0] == GOOD
    model_accuracy = np.mean((model.posterior(votes) > 0.5) == is_good)
    assert model_accuracy > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.05


def test_filter_tolerates_single_bad_vote_and_drops_junk_per_row(spark):
    good_rows = [(n, generate_prose(n)) for n in range(100, 160)] + [
        (99, generate_prose(99).replace(".", ""))
    ]
    junk_rows = [
        (doc_id, text)
        for doc_id in (None, 100, 200)
        for text in generate_junk_text(doc_id or 0)
    ]
    docs_df = documents(
        spark, [*good_rows, *junk_rows, *make_edge_case_rows()], "key", "row", "a.b"
    )
    assert BAD in score_quality(docs_df).filter("doc_id = 99").first().votes
    expected_df = documents(
        spark,
        [*good_rows, *make_edge_case_rows()[len(EDGE_CASE_TEXTS) :]],
        "key",
        "row",
        "a.b",
    )
    assert collect_sorted_rows(keep_good_documents(docs_df)) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("is_good", [True, False])
def test_single_class_corpus_gets_uniform_predictions(spark, is_good):
    texts = [
        text
        for n in range(20)
        for text in ([generate_prose(n, 60 + n)] if is_good else generate_junk_text(n))
    ]
    scores = score_quality(documents(spark, enumerate(texts))).collect()
    assert {row.kept for row in scores} == {is_good}


def test_handles_empty_input_and_rejects_too_many_rules(spark):
    assert score_quality(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="rules"):
        score_quality(documents(spark, []), RULES * 2)
