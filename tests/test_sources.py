import struct
from collections import Counter

import pytest
import xxhash
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tallygrid import Grid
from tallygrid.jobs.words import validate_input_files
from tallygrid.operators.text.counts import file_summary
from tallygrid.sources import points, reports, text, transactions
from tests.helpers import (
    create_lines_df,
    list_part_files,
    create_points_df,
    collect_sorted_rows,
    write_text,
    read_output_lines,
)
from tests.samples import TEXT_LINES


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_read_lines_includes_file_name(spark, tmp_path, ending):
    file_names = ["plain.txt", "a b+c%20.txt"]
    for name in file_names:
        write_text(tmp_path / name, TEXT_LINES, ending)
    expected = sorted((line, name) for name in file_names for line in TEXT_LINES)
    assert collect_sorted_rows(text.read_lines(spark, str(tmp_path))) == expected


def test_lines_round_trip_unchanged(spark, tmp_path):
    lines = ["\ufeffmarked", "\ufeff", *TEXT_LINES, '"quoted"', "\x00"]
    text.write_lines(create_lines_df(spark, lines).coalesce(1), str(tmp_path / "out"))
    assert [
        row.line for row in text.read_lines(spark, str(tmp_path / "out")).collect()
    ] == lines


@pytest.mark.parametrize("partitions", [1, 4])
def test_write_files_preserves_boms_and_file_names_across_partitions(
    spark, output, partitions
):
    bom, escape_char = chr(0xFEFF), chr(0xFDD0)
    lines_by_file = {
        "marks": ["x", *[bom] * 400],
        "__HIVE_DEFAULT_PARTITION__": [f"{bom}abc"],
        "": ["", escape_char, f"{escape_char}{bom}"],
        "007": [" "],
        "_a/ü?>%20=" * 10: ["ab", ""],
    }
    rows = [(name, line) for name, lines in lines_by_file.items() for line in lines]
    df = spark.createDataFrame(rows, "file_name STRING, line STRING")
    text.write_files(df.repartition(partitions), output)
    assert collect_sorted_rows(file_summary(text.read_files(spark, output))) == [
        ("", 3, 1, 2),
        ("007", 1, 0, 1),
        ("__HIVE_DEFAULT_PARTITION__", 1, 0, 4),
        ("_a/ü?>%20=" * 10, 2, 1, 2),
        ("marks", 401, 0, 1),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_validate_input_files_reports_skipped_hidden_files(spark, tmp_path, ending):
    for name in ("a.txt", "_b.txt", ".c.txt", "_SUCCESS"):
        write_text(tmp_path / name, ["one", "", "  "], ending)
    with pytest.warns(UserWarning, match="2 files"):
        summary_df = validate_input_files(spark, str(tmp_path))
    null_stats = (None, None, None)
    assert collect_sorted_rows(summary_df) == [
        (".c.txt", *null_stats),
        ("_b.txt", *null_stats),
        ("a.txt", 3, 1, 3),
    ]


def test_ingest_points_accepts_parentheses_whitespace_and_extra_fields(spark):
    lines_df = create_lines_df(spark, ["1,2", "((1, 2)", "1,2,3", " +1.\t,02e0,"])
    assert (
        collect_sorted_rows(
            points.ingest_points(lines_df, strict=True).select("x", "y")
        )
        == [(1, 2)] * 4
    )


@pytest.mark.parametrize("line", ["", "5", "a,b", "1,", "NaN,1"])
def test_malformed_point_is_dropped_or_raises_in_strict_mode(spark, line):
    lines_df = create_lines_df(spark, ["1,2", line])
    assert points.ingest_points(lines_df).count() == 1
    with pytest.raises(SparkRuntimeException, match="unreadable point line"):
        points.ingest_points(lines_df, strict=True).count()


def test_ingest_transactions_treats_quotes_literally_and_nulls_invalid_numbers(spark):
    lines_df = create_lines_df(
        spark, ["1,1,10,2,", "2, 1,abc,02,\td ,e", '3,,10,2.5,"a,b"']
    )
    assert collect_sorted_rows(
        transactions.ingest_transactions(lines_df.select("line"), strict=True)
    ) == [
        ("1", "1", 10, 2, ""),
        ("2", " 1", None, 2, "d"),
        ("3", "", 10, None, '"a'),
    ]


def test_transaction_with_missing_fields_is_dropped_or_raises_in_strict_mode(spark):
    lines_df = create_lines_df(spark, ["1,1,10,2", "1,1,10,2,a"])
    assert transactions.ingest_transactions(lines_df).count() == 1
    with pytest.raises(SparkRuntimeException, match="short transaction line: 1,1,10,2"):
        transactions.ingest_transactions(lines_df, strict=True).count()


def test_generated_points_depend_only_on_seed_and_row_number(spark):
    def compute_coordinate(row_number, axis, extent):
        hash_value = 42
        for hash_input in (struct.pack("<q", 5), struct.pack("<q", row_number), axis):
            hash_value = xxhash.xxh64_intdigest(hash_input, hash_value)
        return (hash_value - (hash_value >> 63 << 64)) % extent + 1

    expected = [
        (compute_coordinate(n, b"x", 300), compute_coordinate(n, b"y", 70))
        for n in range(200)
    ]
    for rows_per_task in (3, 1000):
        points_df = points.generate_points(
            spark, 200, Grid(300, 70, 1), 5, rows_per_task
        )
        assert points_df.collect() == expected


def test_generated_points_are_uniformly_distributed(spark):
    counts_df = (
        points.generate_points(spark, 100_000, Grid(10, 10, 1))
        .groupBy("x", "y")
        .count()
    )
    rows = collect_sorted_rows(counts_df)
    assert [row[:2] for row in rows] == [
        (x, y) for x in range(1, 11) for y in range(1, 11)
    ]
    # With 99 degrees of freedom, the chi-square statistic falls outside this range 0.1% of the time.
    assert 59 < sum((n - 1000) ** 2 / 1000 for *_, n in rows) < 153


def test_write_points_appends_to_existing_output_and_round_trips(spark, tmp_path):
    path = str(tmp_path / "points")
    points.write_points(create_points_df(spark, [(1.9, 2), (0, 5)]), path)
    points.write_points(create_points_df(spark, [(1, 2), (10_000.5, 7)]), path)
    assert Counter(read_output_lines(path)) == {"1,2": 2, "10000,7": 1}
    assert points.ingest_points(text.read_lines(spark, path), strict=True).count() == 3
    with pytest.raises(AnalysisException, match="already exists"):
        points.write_points(create_points_df(spark, [(1, 2)]), path, append=False)


@pytest.mark.parametrize(("style", "first_line"), [("tuple", "(,0)"), ("colon", ":0")])
def test_pairs_round_trip_with_special_characters_in_keys(
    spark, tmp_path, style, first_line
):
    pairs = [(key, str(n)) for n, key in enumerate(["", "(a,b)", ",", "k:1", "🧭"])]
    path = str(tmp_path / "pairs")
    df = spark.createDataFrame(pairs, ["key", "n"])
    reports.write_pairs(df, path, style, single_file=True, order_by=["n"])
    assert len(list_part_files(path)) == 1
    assert read_output_lines(path)[0] == first_line
    assert (
        collect_sorted_rows(
            reports.parse_pairs(text.read_lines(spark, path), "key", "n", style)
        )
        == pairs
    )


@pytest.mark.usefixtures("many_partitions")
def test_write_rows_formats_nulls_and_preserves_order_across_files(spark, tmp_path):
    df = spark.range(100).select(
        "id", F.lit(None).alias("none"), F.lit(0.5).alias("half")
    )
    reports.write_rows(df, str(tmp_path / "rows"), order_by=[F.desc("id")])
    assert len(list_part_files(tmp_path / "rows")) > 1
    assert read_output_lines(tmp_path / "rows") == [
        f"[{n},null,0.5]" for n in reversed(range(100))
    ]


def test_reports_reject_invalid_arguments_and_existing_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="two columns"):
        reports.write_pairs(spark.range(1), str(tmp_path / "new"))
    with pytest.raises(ValueError, match="style"):
        reports.format_line(["id"], "json")
    with pytest.raises(AnalysisException, match="already exists"):
        reports.write_rows(spark.range(1), str(tmp_path))
