import subprocess
import sys
from pathlib import Path

import pytest

from tallygrid.cli import main
from tallygrid.queries.transactions_sql import HIGH_VALUE_CUSTOMERS
from tallygrid.sources.tables import read_table, get_table_path
from tallygrid.streaming.sinks import read_live_table
from tests.helpers import (
    assert_matches_sql,
    collect_sorted_rows,
    write_text,
    read_output_lines,
)
from tests.samples import POINT_LINES, TRANSACTION_LINES


@pytest.mark.parametrize("command", ["hotspots", "transactions", "words", "vocabulary"])
def test_missing_path_argument_prints_usage(command):
    arguments = [sys.executable, "-m", "tallygrid", command, "only-one-path"]
    root = Path(__file__).parents[1]
    result = subprocess.run(
        arguments, capture_output=True, text=True, cwd=root, check=False
    )
    assert result.returncode == 2
    assert result.stderr.startswith(f"usage: tallygrid {command}")


@pytest.mark.usefixtures("spark")
def test_hotspots_command_reads_generated_points(tmp_path, output):
    points_dir = str(tmp_path / "points")
    grid_args = ["--grid", "100,60,10"]
    for _ in range(2):
        assert main(["generate-points", points_dir, "--count", "500", *grid_args]) == 0
    assert len(read_output_lines(points_dir)) == 1000
    assert main(["hotspots", points_dir, output, "--strict", *grid_args]) == 0
    [run_dir] = Path(output).iterdir()
    assert len(read_output_lines(run_dir / "P2_B")) == 60


@pytest.mark.usefixtures("spark")
def test_fill_command_stops_at_target_size(output):
    size_args = ["--min-bytes", "100", "--batch-points", "10"]
    assert main(["fill-points", output, *size_args, "--grid", "9,9,3"]) == 0
    assert len(read_output_lines(output)) == 30


@pytest.mark.usefixtures("spark")
def test_commands_forward_options_and_report_failures(tmp_path, output, capsys):
    sales_path = write_text(
        tmp_path / "sales.txt", [*TRANSACTION_LINES, "short", "10,5,700,1,a"]
    )
    assert main(["transactions", sales_path, output, "--strict"]) == 1
    assert "1 input lines cannot be used" in capsys.readouterr().err
    assert main(["transactions", sales_path, output, "--high-total", "800"]) == 0
    assert read_output_lines(f"{output}/T6") == ["[1]"]
    assert main(["words", sales_path, output]) == 1
    assert main(["vocabulary", sales_path, f"{output}/words", "--style", "colon"]) == 0
    assert "extra:1" in read_output_lines(f"{output}/words")


def test_query_command_writes_result(spark, awkward_dir, output):
    assert main(["query", "hotspots", awkward_dir, "--output", output]) == 0
    assert spark.read.parquet(output).count() == 100


@pytest.mark.usefixtures("spark")
def test_merge_command_processes_each_file_once(tmp_path, output, capsys):
    write_text(tmp_path / "inbox/points.txt", POINT_LINES)
    for new_file_count in (1, 0):
        assert main(["merge-points", str(tmp_path / "inbox"), output]) == 0
        assert capsys.readouterr().out == f"New files: {new_file_count}\n"


def test_stream_command_resumes_text_stream(spark, tmp_path, output):
    for name in ("1.txt", "2.txt"):
        write_text(tmp_path / "inbox" / name, ["a b a"])
        assert main(["stream", "words", str(tmp_path / "inbox"), output]) == 0
    assert collect_sorted_rows(read_live_table(spark, output)) == [("a", 4), ("b", 2)]


def test_stream_command_reads_parquet(spark, awkward_dir, tmp_path, output):
    input_dir = str(tmp_path / "inbox")
    read_table(spark, awkward_dir, "transaction_records").write.parquet(input_dir)
    assert main(["stream", "high-value-customers", input_dir, output]) == 0
    assert_matches_sql(
        read_live_table(spark, output), awkward_dir, HIGH_VALUE_CUSTOMERS
    )


def test_score_command_uses_model_from_train_command(
    spark, awkward_dir, tmp_path, output
):
    records_path = get_table_path(awkward_dir, "transaction_records")
    model_path = str(tmp_path / "model")
    assert main(["train-classifier", records_path, model_path]) == 0
    assert (
        main(["score-transactions", records_path, model_path, "--output", output]) == 0
    )
    scored_df = spark.read.parquet(output).filter("probability BETWEEN 0 AND 1")
    assert scored_df.count() == spark.read.parquet(records_path).count()


def test_query_store_option_persists_table(spark, awkward_dir, output):
    assert main(["query", "ingest_points", awkward_dir, "--store", output]) == 0
    lines_df = read_table(spark, awkward_dir, "point_lines")
    assert spark.read.parquet(output).count() == lines_df.count()
    with pytest.raises(SystemExit):
        main(["query", "hotspots", awkward_dir, "--store", output])


@pytest.mark.usefixtures("spark")
def test_upsert_command_rejects_duplicate_load_name(awkward_dir, output):
    records_path = get_table_path(awkward_dir, "transaction_records")
    assert [
        main(["upsert-transactions", records_path, output, "monday"]) for _ in range(2)
    ] == [0, 1]
