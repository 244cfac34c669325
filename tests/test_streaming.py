from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallygrid.queries import files_sql, spatial_sql, text_sql, transactions_sql
from tallygrid.sources.tables import SCHEMAS, read_table, get_table_path
from tallygrid.streaming import jobs
from tallygrid.streaming.sinks import read_live_table
from tallygrid.streaming.sources import replay_table, stream_lines
from tests.helpers import (
    assert_matches_sql,
    crash_at_commit,
    collect_sorted_rows,
    write_text,
)

RECORDS_TABLE = "transaction_records"
JOBS = {
    jobs.stream_hotspots: ("point_lines", files_sql.HOTSPOTS_OF_LINES),
    jobs.stream_daily_cell_counts: ("points", spatial_sql.DAILY_CELL_COUNTS),
    jobs.stream_basket_report: (RECORDS_TABLE, transactions_sql.SLIDING_BASKET_REPORT),
    jobs.stream_high_value_customers: (
        RECORDS_TABLE,
        transactions_sql.HIGH_VALUE_CUSTOMERS,
    ),
    jobs.stream_distinct_transactions: (
        RECORDS_TABLE,
        transactions_sql.DISTINCT_TRANSACTIONS,
    ),
    jobs.stream_word_counts: ("text_lines", text_sql.WORD_COUNTS),
}


@pytest.mark.parametrize("job", JOBS)
def test_writes_exactly_once_despite_crashes_before_and_after_commit(
    spark, awkward_dir, tmp_path, job
):
    table_name, sql = JOBS[job]
    stream_df = replay_table(spark, awkward_dir, table_name, batches=4)
    path = str(tmp_path)
    for after_commit in (False, True):
        with crash_at_commit(2, after=after_commit), pytest.raises(
            StreamingQueryException, match="crash"
        ):
            job(stream_df, path).result()
    assert_matches_sql(job(stream_df, path).result(), awkward_dir, sql)
    assert_matches_sql(read_live_table(spark.newSession(), path), awkward_dir, sql)
    assert len(list(tmp_path.glob("_commits/**/commit=*"))) == 4


def test_read_live_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_live_table(spark, str(tmp_path))


def test_customers_are_inserted_updated_deleted_and_reinserted(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    schema = SCHEMAS[RECORDS_TABLE]
    snapshots = []
    for total in (700.0, 300.0, 300.0, 700.0):
        row = (1, 9, total, 1, "", None, datetime(2025, 3, 3))
        spark.createDataFrame([row], schema).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        live_table = jobs.stream_high_value_customers(stream_df, f"{tmp_path}/list")
        snapshots.append(collect_sorted_rows(live_table.result()))
    assert snapshots == [[(9, 1, 1)], [(9, 2, 1)], [], [(9, 4, 2)]]


def test_active_stream_replaces_ranking_as_files_arrive(spark, tmp_path):
    write_text(tmp_path / "inbox/1.txt", ["1,10000", "junk", "21,10000"])
    lines_df = stream_lines(spark, str(tmp_path / "inbox"))
    live_table = jobs.stream_hotspots(
        lines_df, str(tmp_path / "ranking"), k=1, every="100 milliseconds"
    )
    try:
        live_table.query.processAllAvailable()
        assert collect_sorted_rows(live_table.read()) == [(2, 1, 5.0)]
        write_text(tmp_path / "2.txt", ["1,10000"] * 3)
        (tmp_path / "2.txt").rename(tmp_path / "inbox/2.txt")
        live_table.query.processAllAvailable()
        assert collect_sorted_rows(live_table.read()) == [(1, 1, 12.0)]
    finally:
        live_table.query.stop()


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    live_table = jobs.stream_word_counts(
        replay_table(spark, awkward_dir, "text_lines"), str(tmp_path)
    )
    live_table.result()
    assert len(live_table.query.recentProgress) == 3
    assert (
        "rocksdbGetCount"
        in live_table.query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_replay_table_streams_multi_file_table_in_place(spark, awkward_dir, tmp_path):
    table_path = get_table_path(str(tmp_path), "text_lines")
    read_table(spark, awkward_dir, "text_lines").repartition(4).write.parquet(
        table_path
    )
    stream_df = replay_table(spark, str(tmp_path), "text_lines")
    live_table = jobs.stream_word_counts(stream_df, str(tmp_path / "counts"))
    assert_matches_sql(live_table.result(), awkward_dir, text_sql.WORD_COUNTS)
    assert len(live_table.query.recentProgress) >= 3
    assert table_path in live_table.query.lastProgress.sources[0].description
