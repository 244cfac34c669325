"""Parquet input tables for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

_LINES = "line_id BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "points": "x FLOAT, y FLOAT, seen_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ",
    "transaction_records": (
        "trans_id BIGINT, cust_id BIGINT, trans_total DOUBLE, trans_num_items INT,"
        " trans_desc STRING, trans_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ"
    ),
    "point_lines": _LINES,
    "transaction_lines": _LINES,
    "text_lines": _LINES,
    "documents": "doc_id BIGINT, text STRING, lang STRING",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, so no files are opened until the query runs."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
