"""Exactly-once table sinks for streaming aggregations."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygrid.session import temporary_settings
from tallygrid.sources.store import MergeTable

# Column order for upserted rows: keys, these two metadata columns, then values.
_BATCH_ID = "_batch_id"
_IS_PRESENT = "_present"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and its output table."""

    query: StreamingQuery
    table: MergeTable

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read().drop(_BATCH_ID, _IS_PRESENT)

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.read()


def state_partitions(
    spark: SparkSession, num_partitions: int | None = None
) -> AbstractContextManager[None]:
    """Set the number of state partitions for streams first started in this context.

    Defaults to one per core. Spark fixes the number permanently on the first start, and adaptive
    query execution does not coalesce state partitions.
    """
    num_partitions = num_partitions or spark.sparkContext.defaultParallelism
    return temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stream's output table as of its last committed batch, from any application."""
    return (
        MergeTable(spark, path, None, _get_current_rows)
        .read()
        .drop(_BATCH_ID, _IS_PRESENT)
    )


def publish_to_table(
    aggregated_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    path: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Overwrite the table after each batch with ``build_report`` applied to the full aggregation.

    Suitable for small state. With a ``trigger_interval`` such as ``"1 minute"``, the query runs
    until stopped. Without one, it processes all available input and stops.
    """
    spark = aggregated_df.sparkSession
    table = MergeTable(
        spark,
        path,
        build_report(spark.createDataFrame([], aggregated_df.schema)).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return table.replace(build_report(batch_df), batch_id)

    return _start_stream(
        aggregated_df, "complete", table, write_batch, path, trigger_interval
    )


def upsert_into_table(
    updates_df: DataFrame,
    key_cols: Sequence[str],
    path: str,
    trigger_interval: str | None = None,
    keep: Column | None = None,
) -> LiveTable:
    """Upsert only the rows whose aggregates changed in each micro-batch.

    A key is treated as deleted while its latest row does not satisfy ``keep``.
    """
    value_cols = [name for name in updates_df.columns if name not in key_cols]
    is_present = (F.lit(True) if keep is None else keep).alias(_IS_PRESENT)

    def add_metadata(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.select(
            *key_cols,
            F.lit(batch_id).cast("long").alias(_BATCH_ID),
            is_present,
            *value_cols,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return table.merge(add_metadata(batch_df, batch_id), batch_id)

    table = MergeTable(
        updates_df.sparkSession,
        path,
        add_metadata(updates_df, 0).schema,
        _get_current_rows,
    )
    return _start_stream(
        updates_df, "update", table, write_batch, path, trigger_interval
    )


def append_to_table(
    updates_df: DataFrame, path: str, trigger_interval: str | None = None
) -> LiveTable:
    """Append each micro-batch to the table."""
    table = MergeTable(updates_df.sparkSession, path, updates_df.schema)
    return _start_stream(
        updates_df, "update", table, table.merge, path, trigger_interval
    )


def _start_stream(
    stream_df: DataFrame,
    output_mode: str,
    table: MergeTable,
    write_batch: Callable[[DataFrame, int], bool],
    path: str,
    trigger_interval: str | None,
) -> LiveTable:
    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # Already committed before a crash. Run the batch anyway so Spark saves its state.
            batch_df.write.format("noop").mode("append").save()

    # Store the checkpoint in the table directory so their batch IDs stay in sync.
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(write_idempotently)
    )
    spark = stream_df.sparkSession
    with temporary_settings(
        spark, _get_rocksdb_settings(spark) if output_mode == "update" else {}
    ):
        return LiveTable(writer.start(), table)


def _get_current_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row per key, excluding tombstones. Non-upsert data is returned as is."""
    if _BATCH_ID not in rows.columns:
        return rows
    key_cols = rows.columns[: rows.columns.index(_BATCH_ID)]
    latest_values = (
        F.max_by(name, _BATCH_ID).alias(name) for name in rows.columns[len(key_cols) :]
    )
    return rows.groupBy(*key_cols).agg(*latest_values).filter(_IS_PRESENT)


def _get_rocksdb_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB settings not already configured in the session.

    RocksDB supports state that is too large for the JVM heap.
    """
    return {
        key: value
        for key, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
