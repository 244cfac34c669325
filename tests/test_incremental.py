import pytest
from pyspark.sql import functions as F

from tallygrid.jobs.incremental import (
    CellCountTable,
    TransactionTable,
    assign_load_ids,
    stage_loads,
)
from tallygrid.queries.files_sql import CELL_COUNTS_OF_LINES
from tallygrid.queries.transactions import upsert_transactions
from tallygrid.queries.transactions_sql import CURRENT_TRANSACTIONS
from tallygrid.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    crash_at_commit,
    create_lines_df,
    recorded_plans,
    collect_sorted_rows,
    write_text,
)


def test_overlapping_loads_count_every_file_once(spark, data_dir, tmp_path):
    lines_df = read_table(spark, data_dir, "point_lines")
    file_bucket = F.abs(F.hash("file_name") % 4)
    new_file_counts = [
        CellCountTable(spark, str(tmp_path)).merge(
            lines_df.filter(file_bucket.isin(load_buckets))
        )
        for load_buckets in ([3], [0, 1], [1, 2, 3], [0, 1])
    ]
    assert (sum(new_file_counts), new_file_counts[-1]) == (
        lines_df.select("file_name").distinct().count(),
        0,
    )
    assert_matches_sql(
        CellCountTable(spark, str(tmp_path)).read(), data_dir, CELL_COUNTS_OF_LINES
    )


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_merge_can_be_retried(spark, tmp_path, after):
    table = CellCountTable(spark, str(tmp_path))
    lines = ["1,10000", "1,10000", "junk"]
    table.merge(create_lines_df(spark, lines, "a.txt"))
    with crash_at_commit(1, after=after), pytest.raises(InterruptedError):
        table.merge(create_lines_df(spark, lines, "b.txt"))
    assert collect_sorted_rows(table.read()) == [(1, 4 if after else 2)]
    table.merge(create_lines_df(spark, lines, "b.txt"))
    assert collect_sorted_rows(table.read()) == [(1, 4)]


def test_merge_folder_does_not_reread_processed_files(spark, tmp_path):
    table = CellCountTable(spark, str(tmp_path / "table"))
    input_dir = tmp_path / "inbox"
    spark.sql("SELECT '1,10000'").write.option("compression", "gzip").text(
        str(input_dir)
    )
    write_text(input_dir / "no points.txt", ["x,y"])
    assert table.merge_folder(str(input_dir)) == 2
    # Corrupt the processed file so that rereading it would fail the job.
    [processed_file] = input_dir.glob("*.gz")
    processed_file.write_bytes(b"no longer gzip")
    write_text(input_dir / "new [1]+{%41}*.txt", ["1,10000", "21,10000"])
    assert [table.merge_folder(str(input_dir)) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 1)]
    expected_files = [
        ("new [1]+{%41}*.txt", 2),
        ("no points.txt", 0),
        (processed_file.name, 1),
    ]
    assert collect_sorted_rows(table.files()) == expected_files


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 2, 1, 0]])
def test_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, order
):
    records_df = read_table(spark, awkward_dir, "transaction_records")
    table = TransactionTable(spark, str(tmp_path))
    for load_id in order:
        table.upsert(
            records_df.filter(F.abs(F.hash(*records_df.columns) % 3) == load_id),
            f"load {load_id}",
        )
    assert_matches_sql(table.read(), awkward_dir, CURRENT_TRANSACTIONS)
    assert (
        table.without_id().count() == records_df.filter("trans_id IS NULL").count() > 0
    )


@pytest.mark.parametrize("commit_no", [1, 2])
def test_interrupted_upsert_can_be_retried(spark, awkward_dir, tmp_path, commit_no):
    records_df = read_table(spark, awkward_dir, "transaction_records")
    table = TransactionTable(spark, str(tmp_path))
    with crash_at_commit(commit_no), pytest.raises(InterruptedError):
        table.upsert(records_df, "all")
    assert table.read().isEmpty()
    table.upsert(records_df, "all")
    assert_matches_sql(table.read(), awkward_dir, CURRENT_TRANSACTIONS)
    assert table.without_id().count() == records_df.filter("trans_id IS NULL").count()


def test_merge_folder_batches_files_and_reads_each_once(spark, tmp_path, output):
    for n in range(5):
        write_text(tmp_path / f"inbox/{n}.txt", ["1,10000"] * (n + 1))
    table = CellCountTable(spark, output)
    with recorded_plans(spark) as plans:
        assert table.merge_folder(str(tmp_path / "inbox"), files_per_load=2) == 5
    assert sum("Scan text" in plan for plan in plans) == 3
    assert collect_sorted_rows(table.read()) == [(1, 15)]


def test_upsert_returns_false_for_duplicate_load_name(spark, awkward_dir, output):
    records_df = read_table(spark, awkward_dir, "transaction_records")
    table = TransactionTable(spark, output)
    predicates = ("trans_id % 2 = 0", "trans_id % 2 <> 0")
    assert [
        table.upsert(records_df.filter(predicate), "monday") for predicate in predicates
    ] == [True, False]
    assert table.read().filter(predicates[1]).isEmpty()


def test_upsert_scans_input_once_and_rewrites_only_affected_buckets(
    spark, awkward_dir, output
):
    records_df = read_table(spark, awkward_dir, "transaction_records")
    table = TransactionTable(spark, output)
    with recorded_plans(spark) as plans:
        table.upsert(records_df, "all")
    assert sum("transaction_records.parquet" in plan for plan in plans) == 1
    files_before = set(table.read().inputFiles())
    table.upsert(records_df.filter("trans_id IS NOT NULL").limit(1), "one")
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        16,
        1,
    )
    with pytest.raises(ValueError, match="not divided by"):
        TransactionTable(spark, output, buckets=4).upsert(records_df, "other buckets")


def test_loads_are_non_empty_when_all_arrival_times_are_equal(spark):
    df = spark.range(4).withColumn("arrived", F.lit(0))
    assert [
        load_df.count() for load_df in stage_loads(assign_load_ids(df, ["arrived"], 3))
    ] == [2, 1, 1]
