"""Tables maintained by incremental loads.

Each load commits atomically, so an interrupted load can safely be retried.
"""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.functions.numbers import int_div
from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.cells import cell_id_or_null
from tallygrid.operators.transactions.versions import clean_totals, get_latest_versions
from tallygrid.plans.ranking import add_global_row_number
from tallygrid.plans.scratch import materialize_with_metrics, create_scratch_folder
from tallygrid.sources import filesystem
from tallygrid.sources.points import parse_points
from tallygrid.sources.store import MergeTable, PartitionedTable
from tallygrid.sources.tables import SCHEMAS
from tallygrid.sources.text import list_files, read_lines


class CellCountTable:
    """Point counts per cell across all merged files, deduplicated by file name.

    The table stores one row per cell and one row per merged file. Both are written in a single
    commit, so the counts are always consistent with the list of processed files.
    """

    def __init__(
        self, spark: SparkSession, path: str, grid: Grid = DEFAULT_GRID
    ) -> None:
        schema = "cell_id BIGINT, file_name STRING, point_count BIGINT"
        self._spark = spark
        self._table = MergeTable(spark, path, schema, combine=_sum_counts)
        self._grid = grid

    def merge_folder(self, folder: str, files_per_load: int = 10_000) -> int:
        """Merge a folder's new files, identified by name, without opening processed files.

        Files are merged in batches of ``files_per_load`` to bound the size of each path list.
        """
        new_files = list_files(self._spark, folder).join(
            self.files(), "file_name", "left_anti"
        )
        new_files, (new_file_count,) = materialize_with_metrics(new_files, F.count("*"))
        file_iter = new_files.repartition(
            new_file_count // files_per_load + 1
        ).toLocalIterator()
        merged_count = 0
        while paths := [file.path for file in islice(file_iter, files_per_load)]:
            merged_count += self.merge(read_lines(self._spark, paths))
        return merged_count

    def merge(self, lines: DataFrame) -> int:
        """Merge complete files, given as ``file_name`` and ``line``; return the new file count.

        The input is scanned once. Counts from previously merged files are discarded.
        """
        point_count = F.sum(
            F.when(F.col("cell_id").isNotNull(), F.col("count")).otherwise(0)
        )
        counts, (new_file_count,) = materialize_with_metrics(
            parse_points(lines)
            .groupBy(cell_id_or_null(self._grid), "file_name")
            .count()
            .join(self.files(), "file_name", "left_anti")
            .groupingSets([["cell_id"], ["file_name"]], "cell_id", "file_name")
            .agg(point_count.alias("point_count")),
            F.count("file_name"),
        )
        if new_file_count:
            self._table.merge(counts)
        return new_file_count

    def read(self) -> DataFrame:
        """Return the ``cell_id`` and ``point_count`` of each non-empty cell."""
        return self._rows_of("cell_id")

    def files(self) -> DataFrame:
        """Return the ``file_name`` of each merged file and the ``point_count`` it contributed."""
        return self._rows_of("file_name")

    def _rows_of(self, key: str) -> DataFrame:
        return (
            self._table.read().filter(F.col(key).isNotNull()).select(key, "point_count")
        )


class TransactionTable:
    """The latest version of each transaction, independent of load order.

    Transactions are hash-partitioned by id into ``buckets`` buckets; the first load fixes that
    number. Each load rewrites the affected buckets (copy-on-write), so a read is a plain scan.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16) -> None:
        self._bucket = f"bucket_of_{buckets}"
        self._bucket_of_id = F.pmod(F.xxhash64("trans_id"), F.lit(buckets))
        schema = (
            "trans_id BIGINT, cust_id BIGINT, trans_total DOUBLE, trans_num_items INT,"
            f" trans_desc STRING, arrived_at TIMESTAMP_NTZ, {self._bucket} BIGINT"
        )
        self._current = PartitionedTable(spark, f"{path}/current", schema, self._bucket)
        self._without_id = MergeTable(
            spark, f"{path}/without_id", SCHEMAS["transaction_records"]
        )

    def upsert(self, records: DataFrame, load_name: str) -> bool:
        """Upsert records by id and quarantine those with a null id, scanning the input once.

        Returns False without making changes if ``load_name`` has already been applied.
        """
        if self._current.has(load_name):
            return False
        has_id = F.col("trans_id").isNotNull()
        cleaned = clean_totals(
            records.to(StructType.fromDDL(SCHEMAS["transaction_records"]))
        )
        bucket_ids = F.collect_set(F.when(has_id, self._bucket_of_id))
        updates, (affected_buckets,) = materialize_with_metrics(cleaned, bucket_ids)
        existing = self._current.read(affected_buckets).drop(self._bucket)
        self._without_id.merge(updates.filter(~has_id), load_name)

        latest = get_latest_versions(
            existing.unionByName(updates.filter(has_id).select(existing.columns))
        )
        bucketed = latest.withColumn(self._bucket, self._bucket_of_id)
        self._current.replace(bucketed.hint("rebalance", self._bucket), label=load_name)
        return True

    def read(self) -> DataFrame:
        """Return the five fields of each transaction's latest version."""
        return self._current.read().drop("arrived_at", self._bucket)

    def without_id(self) -> DataFrame:
        """Return the rows quarantined for having a null transaction id."""
        return self._without_id.read()


def assign_load_ids(df: DataFrame, order_by: Sequence[str], n_loads: int) -> DataFrame:
    """Add a ``load`` id that splits the sorted rows evenly. Given enough rows, no load is empty."""
    numbered = add_global_row_number(df, order_by)
    load_id = int_div((F.col("place") - 1) * n_loads, max(1, numbered.count()))
    return numbered.withColumn("load", load_id).drop("place")


def stage_loads(df: DataFrame) -> list[DataFrame]:
    """Stage rows partitioned by ``load``, so each returned DataFrame scans only its partition."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'loads')}/rows"
    df.write.partitionBy("load").parquet(path)
    partitions = (
        name for name in filesystem.list_names(spark, path) if name.startswith("load=")
    )
    reader = spark.read.schema(df.drop("load").schema)
    return [reader.parquet(f"{path}/{name}") for name in sorted(partitions, key=len)]


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cell_id", "file_name").agg(
        F.sum("point_count").alias("point_count")
    )
