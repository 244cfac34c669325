from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tallygrid.sources.store import MergeTable, PartitionedTable
from tests.helpers import crash_at_commit, collect_sorted_rows

SCHEMA = "key STRING, n BIGINT"


def create_sum_table(spark, path, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(spark, str(path), SCHEMA, sum_by_key, **options)


def create_updates_df(spark, **amounts):
    return spark.createDataFrame(list(amounts.items()), SCHEMA).coalesce(1)


def test_merge_is_idempotent_per_label_across_runs(spark, tmp_path):
    assert collect_sorted_rows(create_sum_table(spark, tmp_path).read()) == []
    labels = ["odd_label: a/b%", "second", "odd_label: a/b%", "second"]
    applied = [
        create_sum_table(spark, tmp_path).merge(
            create_updates_df(spark, a=1, b=2), label
        )
        for label in labels
    ]
    assert applied == [True, True, False, False]
    assert collect_sorted_rows(create_sum_table(spark, tmp_path).read()) == [
        ("a", 2),
        ("b", 4),
    ]


def test_read_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    table.merge(create_updates_df(spark, a=1), "1")
    snapshot_df = table.read()
    table.replace(create_updates_df(spark, b=5), "2")
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("b", 5)],
    )


def test_merge_conforms_updates_to_schema_before_writing(spark, tmp_path):
    table = create_sum_table(spark, tmp_path, fan_in=2)
    for label in "ab":
        table.merge(spark.sql("SELECT 1 AS n, 'unused' AS note, 'a' AS key"), label)
    with pytest.raises(AnalysisException):
        table.merge(spark.sql("SELECT 'a' AS key, 'one' AS n"), "c")
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    with crash_at_commit(1), pytest.raises(InterruptedError):
        table.merge(create_updates_df(spark, a=100), "1")
    table.merge(create_updates_df(spark, a=1), "1")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    schema = "n BIGINT, day DATE"
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    table = PartitionedTable(spark, str(tmp_path / "table"), schema, "day")
    assert collect_sorted_rows(table.read()) == []
    table.replace(spark.createDataFrame([(1, day1), (2, day2), (3, day3)], schema))
    table.replace(spark.createDataFrame([(20, day2)], schema), values=[day2, day3])
    assert collect_sorted_rows(table.read()) == [(1, day1), (20, day2)]


def test_commit_expires_after_all_its_partitions_are_replaced(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "n", retention_seconds=0)
    commit_dir_counts = []
    for updates in ({"a": 1, "b": 2}, {"c": 1}, {"d": 2}):
        table.replace(create_updates_df(spark, **updates))
        commit_dir_counts.append(len(list(tmp_path.glob("commit=*"))))
    assert (commit_dir_counts, collect_sorted_rows(table.read())) == (
        [1, 2, 2],
        [("c", 1), ("d", 2)],
    )
