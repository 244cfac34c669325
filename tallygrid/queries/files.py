"""Queries that read or write text files.

The line tables store text files as one row per line. For a job that reads files, those lines are
staged unchanged in a folder of text files, and the result is read back from the job's reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.jobs.generation import fill_point_folder
from tallygrid.jobs.hotspots import read_hotspot_reports, run_hotspot_job
from tallygrid.jobs.ingest import land_points, land_transactions
from tallygrid.jobs.transactions import read_transaction_reports, run_transaction_job
from tallygrid.jobs.words import SPACES_AND_COMMAS, read_word_counts, run_word_count_job
from tallygrid.operators.text.counts import file_summary, word_report
from tallygrid.operators.transactions.customers import customer_counts
from tallygrid.plans.scratch import get_path_or_scratch, create_scratch_folder
from tallygrid.sources import points, reports, text, transactions
from tallygrid.sources.tables import read_table


def hotspot_job(
    spark: SparkSession, data_dir: str, *, as_written: bool = False
) -> DataFrame:
    """Run the hotspot job and return the top 100 cells with their neighbours' scores."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "point_lines")
    job_run = run_hotspot_job(spark, input_path, output_path, as_written=as_written)
    return read_hotspot_reports(spark, job_run.folder, as_written=as_written)


def hotspot_job_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hotspot job in legacy-compatible mode to reconcile with legacy reports."""
    return hotspot_job(spark, data_dir, as_written=True)


def transaction_job(
    spark: SparkSession, data_dir: str, *, as_written: bool = False
) -> DataFrame:
    """Run the transaction job and return totals per item count and high-value customers."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "transaction_lines")
    run_transaction_job(spark, input_path, output_path, as_written=as_written)
    return read_transaction_reports(spark, output_path, as_written=as_written)


def transaction_job_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction job in legacy-compatible mode to reconcile with legacy reports."""
    return transaction_job(spark, data_dir, as_written=True)


def word_count_job(
    spark: SparkSession, data_dir: str, delimiters: str = " "
) -> DataFrame:
    """Run the word count job on the text files."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "text_lines")
    run_word_count_job(spark, input_path, output_path, delimiters)
    return read_word_counts(spark, output_path)


def vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job with both spaces and commas as delimiters."""
    return word_count_job(spark, data_dir, SPACES_AND_COMMAS)


def point_file_job(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Fill the point folder to 100 MiB with uniform points and summarise each stored batch."""
    path = get_path_or_scratch(spark, store)
    read_table(spark, data_dir, "point_lines").select("line").write.text(path)
    return fill_point_folder(spark, path, seed=0)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text files and count lines per file to confirm that a delivery is complete."""
    path = f"{create_scratch_folder(spark, 'delivery')}/files"
    text.write_files(read_table(spark, data_dir, "text_lines"), path)
    return file_summary(text.read_files(spark, path))


def ingest_points(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest point lines into a typed table, quarantining malformed lines."""
    path = get_path_or_scratch(spark, store)
    return land_points(read_table(spark, data_dir, "point_lines"), path).table


def ingest_transactions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest transaction lines into a typed table, quarantining lines with too few fields."""
    path = get_path_or_scratch(spark, store)
    return land_transactions(
        read_table(spark, data_dir, "transaction_lines"), path
    ).table


def validate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which point files contain lines that the hotspot job would skip, and why."""
    return points.validate_point_files(read_table(spark, data_dir, "point_lines"))


def validate_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which transaction files contain lines that would be skipped or only partly parsed."""
    return transactions.validate_transaction_files(
        read_table(spark, data_dir, "transaction_lines")
    )


def write_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the morning and later batches to one text folder and count each line's occurrences."""
    path = f"{create_scratch_folder(spark, 'export')}/points"
    points_df = read_table(spark, data_dir, "points")
    is_morning = F.hour("arrived_at") < 12
    for batch_filter in (is_morning, ~is_morning):
        points.write_points(points_df.filter(batch_filter), path)
    return (
        text.read_lines(spark, path).groupBy("line").agg(F.count("*").alias("copies"))
    )


def write_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word frequencies as ``(word,count)`` lines, and return the lines."""
    path = f"{create_scratch_folder(spark, 'export')}/words"
    reports.write_pairs(word_report(read_table(spark, data_dir, "text_lines")), path)
    return text.read_lines(spark, path).select("line")


def write_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer counts as ``[customer,qualifying,high]`` lines, and return the lines."""
    path = f"{create_scratch_folder(spark, 'export')}/customers"
    reports.write_rows(
        customer_counts(read_table(spark, data_dir, "transaction_records")), path
    )
    return text.read_lines(spark, path).select("line")


def _prepare_job_folders(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, str]:
    """Stage a line table as text files and return the input path and an unused output path."""
    job_folder = create_scratch_folder(spark, "job")
    text.write_lines(read_table(spark, data_dir, table), f"{job_folder}/input")
    return f"{job_folder}/input", f"{job_folder}/output"
