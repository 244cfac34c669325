import pytest

from tallygrid.operators.text import counts, tokens
from tests.helpers import create_lines_df, collect_sorted_rows
from tests.samples import TEXT_LINES


@pytest.mark.parametrize(
    ("delimiters", "expected"),
    [
        (" ", {"a": 3, "b": 2, "": 3, "A,b": 1, "a\tb": 1}),
        (" ,", {"a": 3, "b": 3, "": 3, "A": 1, "a\tb": 1}),
    ],
)
def test_empty_tokens_are_counted_unless_trailing(spark, delimiters, expected):
    lines_df = create_lines_df(spark, TEXT_LINES)
    assert dict(counts.word_report(lines_df, delimiters).collect()) == expected
    expected_sizes = (sum(expected.values()), 5)
    assert collect_sorted_rows(counts.vocabulary_size(lines_df, delimiters)) == [
        (None, *expected_sizes),
        ("a.txt", *expected_sizes),
    ]


def test_line_count_includes_blank_lines(spark):
    assert collect_sorted_rows(
        counts.line_count(create_lines_df(spark, TEXT_LINES))
    ) == [(6,)]


def test_tokenize_round_trips_except_trailing_spaces(spark):
    rows = collect_sorted_rows(tokens.tokenize(create_lines_df(spark, TEXT_LINES)))
    for line_id, line in enumerate(TEXT_LINES):
        assert " ".join(row[-1] for row in rows if row[0] == line_id) == line.rstrip(
            " "
        )


def test_space_only_file_has_empty_vocabulary_and_no_top_words(spark):
    lines_df = create_lines_df(spark, ["  ", " "])
    assert collect_sorted_rows(counts.vocabulary_size(lines_df)) == [
        (None, 0, 0),
        ("a.txt", 0, 0),
    ]
    assert counts.top_words_per_file(lines_df).isEmpty()


def test_ties_are_ordered_by_code_point_not_by_utf_16(spark):
    ranked_df = counts.ranked_vocabulary(create_lines_df(spark, ["🧭 ～ a Z é é"]))
    assert [row.word for row in ranked_df.collect()] == ["é", "Z", "a", "～", "🧭"]


def test_bigrams_overlap_skip_extra_spaces_and_do_not_span_lines(spark):
    bigrams_df = counts.word_pair_counts(
        create_lines_df(spark, [" a a  a b", "c", "", "a c"])
    )
    assert collect_sorted_rows(bigrams_df) == [
        ("a", "a", 2, 0.5),
        ("a", "b", 1, 0.25),
        ("a", "c", 1, 0.25),
    ]


def test_coverage_accumulates_in_descending_frequency_order(spark):
    spectrum_df = counts.word_frequency_spectrum(
        create_lines_df(spark, ["a a a a b b c d"])
    )
    assert collect_sorted_rows(spectrum_df) == [(1, 2, 1.0), (2, 1, 0.75), (4, 1, 0.5)]
