"""Streaming sources for directories and tables."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.plans.scratch import create_scratch_folder
from tallygrid.sources.tables import SCHEMAS, read_table, get_table_path


def stream_lines(
    spark: SparkSession, source_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new text files in a directory as a single ``line`` column."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(source_dir)
        .toDF("line")
    )


def stream_rows(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files in a directory using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = 3
) -> DataFrame:
    """Replay a table in at least ``batches`` micro-batches, for example to backfill a new job.

    Micro-batches consist of whole files. A table with enough files is streamed in place;
    otherwise it is first repartitioned into a scratch directory.
    """
    df = read_table(spark, data_dir, table_name)
    source_dir = get_table_path(data_dir, table_name)
    file_count = len(df.inputFiles())
    if file_count < batches:
        source_dir = f"{create_scratch_folder(spark, 'replay')}/{table_name}"
        file_count = batches * max(1, df.rdd.getNumPartitions())
        df.repartition(file_count).write.parquet(source_dir)
    return stream_rows(
        spark, source_dir, table_name, files_per_batch=file_count // batches
    )
