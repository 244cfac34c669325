import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallygrid.jobs.errors import BadLinesError
from tallygrid.jobs.hotspots import run_hotspot_job
from tallygrid.jobs.ingest import land_points, land_transactions
from tallygrid.jobs.maps import DailyHotspotTable, store_density_pyramid
from tallygrid.jobs.transactions import run_transaction_job
from tallygrid.jobs.words import WordCountRun, write_vocabulary, run_word_count_job
from tallygrid.operators.spatial.maps import ZOOM_LEVELS
from tallygrid.sources.tables import read_table
from tests.helpers import (
    list_part_files,
    create_points_df,
    collect_sorted_rows,
    write_text,
    read_output_lines,
)
from tests.samples import POINT_LINES, POINTS, TEXT_LINES, TRANSACTION_LINES


@pytest.fixture
def point_file(tmp_path):
    return write_text(tmp_path / "points.txt", [*POINT_LINES, "x,y", "0,5"])


@pytest.fixture
def transaction_file(tmp_path):
    return write_text(
        tmp_path / "sales.txt", [*TRANSACTION_LINES, "short", "10,5,700,many,"]
    )


def test_hotspot_job_writes_both_reports_to_one_timestamped_folder(
    spark, point_file, output, capsys
):
    run = run_hotspot_job(spark, point_file, output, k=3)
    assert re.fullmatch(r"\d{4}(\.\d\d){5}", Path(run.folder).name)
    assert run.skipped_lines == 2
    assert "Skipped lines: 2" in capsys.readouterr().out
    assert read_output_lines(f"{run.folder}/P2_B") == [
        "(249001,2.5)",
        "(249002,1.6)",
        "(249501,1.5)",
    ]
    assert len(list_part_files(f"{run.folder}/P2_C")) == 1
    last_line = "(249501,{249001:2.5};{249002:1.6};{249502:1.0})"
    assert read_output_lines(f"{run.folder}/P2_C")[2:] == [last_line]


def test_rerun_in_same_second_writes_to_new_folder(
    spark, point_file, output, monkeypatch
):
    timestamps = iter(["2025.03.03.00.00.00"] * 2 + ["2025.03.03.00.00.01"])
    monkeypatch.setattr("tallygrid.jobs.hotspots.strftime", lambda _: next(timestamps))
    first_run = run_hotspot_job(spark, point_file, output, k=1)
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(first_run.folder).rglob("*")
    }
    second_run = run_hotspot_job(spark, point_file, output, k=2)
    assert second_run.folder.endswith("00.00.01")
    assert {
        path: path.stat().st_mtime_ns for path in Path(first_run.folder).rglob("*")
    } == mtimes
    with pytest.raises(FileExistsError):
        run_hotspot_job(spark, point_file, output, run_id=Path(first_run.folder).name)


def test_transaction_job_shows_six_stages_and_writes_two_files(
    spark, transaction_file, output, capsys
):
    assert run_transaction_job(spark, transaction_file, output) == 1
    assert re.findall(r"^T(\d): ", capsys.readouterr().out, re.MULTILINE) == list(
        "123456"
    )
    assert [len(list_part_files(f"{output}/{name}")) for name in ("T2", "T6")] == [1, 1]
    assert read_output_lines(f"{output}/T2") == [
        "[null,700.0,700.0,700.0,700.0]",
        "[1,600.0,600.0,600.0,600.0]",
        "[2,1200.0,600.0,200.0,1000.0]",
        "[3,1150.5,383.5,250.0,600.5]",
    ]
    assert sorted(read_output_lines(f"{output}/T6")) == ["[1]", "[5]"]


def test_legacy_transaction_reports_ignore_thresholds(spark, transaction_file, output):
    assert run_transaction_job(spark, transaction_file, output, as_written=True) == 2
    assert (
        read_output_lines(f"{output}/T2")[1] == f"[2,1299.5,{1299.5 / 3},1000.0,99.5]"
    )
    assert sorted(read_output_lines(f"{output}/T6")) == ["[1]", "[2]", "[3]", "[4]"]


def test_transaction_job_writes_nothing_if_either_report_exists(
    spark, transaction_file, output
):
    Path(output, "T6").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        run_transaction_job(spark, transaction_file, output)
    assert not Path(output, "T2").exists()


def test_strict_jobs_fail_before_writing(spark, point_file, transaction_file, output):
    with pytest.raises(BadLinesError, match="^2 "):
        run_hotspot_job(spark, point_file, output, strict=True)
    with pytest.raises(BadLinesError, match="^1 "):
        run_transaction_job(spark, transaction_file, output, strict=True)
    assert not Path(output).exists()


def test_word_count_job_counts_lines_and_fails_if_output_exists(
    spark, tmp_path, output
):
    input_path = write_text(tmp_path / "text.txt", TEXT_LINES)
    assert run_word_count_job(spark, input_path, output) == WordCountRun(
        line_count=6, vocabulary_size=5
    )
    assert sorted(read_output_lines(output)) == [
        "(,3)",
        "(A,b,1)",
        "(a\tb,1)",
        "(a,3)",
        "(b,2)",
    ]
    with pytest.raises(FileExistsError):
        run_word_count_job(spark, input_path, output)


@pytest.mark.usefixtures("many_partitions")
def test_vocabulary_is_globally_sorted_across_part_files(spark, sample_dir, output):
    vocabulary_df = write_vocabulary(
        read_table(spark, sample_dir, "text_lines"), output
    )
    assert len(list_part_files(output)) > 1
    assert read_output_lines(output) == [
        entry for _, entry in collect_sorted_rows(vocabulary_df)
    ]


@pytest.mark.parametrize(
    ("land", "table"),
    [(land_points, "point_lines"), (land_transactions, "transaction_lines")],
)
def test_every_line_is_ingested_or_rejected_unchanged(
    spark, awkward_dir, output, land, table
):
    lines_df = read_table(spark, awkward_dir, table)
    with pytest.raises(BadLinesError) as exc_info:
        land(lines_df, output, strict=True)
    result = land(lines_df, output)
    assert collect_sorted_rows(result.rejects) == collect_sorted_rows(
        lines_df.join(result.table, "line_id", "left_anti")
    )
    assert result.table.count() + exc_info.value.count == lines_df.count()
    clean_result = land(
        lines_df.exceptAll(result.rejects), f"{output}-clean", strict=True
    )
    assert (
        collect_sorted_rows(clean_result.table),
        collect_sorted_rows(clean_result.rejects),
    ) == (collect_sorted_rows(result.table), [])


def test_backfill_overwrites_only_requested_dates(spark, awkward_dir, output):
    points_df = read_table(spark, awkward_dir, "points")
    table = DailyHotspotTable(spark, output, k=3)
    table.backfill(points_df)
    rows_before = collect_sorted_rows(table.read())
    doubled_date = date(2025, 3, 4)
    deleted_date = date(2025, 3, 10)
    corrected_df = points_df.union(points_df).filter(
        F.to_date("seen_at") != deleted_date
    )
    table.backfill(corrected_df, dates=[doubled_date, deleted_date])
    assert {doubled_date, deleted_date} < {row[0] for row in rows_before}
    assert collect_sorted_rows(table.read()) == [
        (day, cell, rank, count * (2 if day == doubled_date else 1), score)
        for day, cell, rank, count, score in rows_before
        if day != deleted_date
    ]


def test_each_zoom_level_partition_can_be_read_independently(spark, output):
    store_density_pyramid(create_points_df(spark, POINTS), output)
    for cell_size in ZOOM_LEVELS:
        level_df = spark.read.parquet(f"{output}/cell_size={cell_size}")
        assert level_df.agg(F.sum("point_count")).first()[0] == len(POINTS)
