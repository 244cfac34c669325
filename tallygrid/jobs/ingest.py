"""Ingest raw lines, with ``line_id`` and ``file_name``, into a typed table and rejected rows.

A single write produces both as partitions, ``accepted=true`` and ``accepted=false``. The input is
therefore read once, and every line ends up in exactly one partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.jobs.errors import BadLinesError
from tallygrid.sources.points import parse_points
from tallygrid.sources.transactions import FIELDS, parse_transactions


@dataclass(frozen=True)
class IngestResult:
    """The output of an ingestion run: typed rows and raw rejected lines."""

    table: DataFrame
    rejects: DataFrame


def land_points(lines: DataFrame, path: str, *, strict: bool = False) -> IngestResult:
    """Write ``x`` and ``y`` for each parseable line, without checking grid bounds."""
    return _write_parsed_rows(parse_points(lines), ["x", "y"], path, strict)


def land_transactions(
    lines: DataFrame, path: str, *, strict: bool = False
) -> IngestResult:
    """Write the five typed transaction fields for each parseable line."""
    return _write_parsed_rows(parse_transactions(lines), FIELDS, path, strict)


def _write_parsed_rows(
    parsed: DataFrame, fields: Sequence[str], path: str, strict: bool
) -> IngestResult:
    is_rejected = ~F.col("accepted")
    if strict and (rejected_count := parsed.filter(is_rejected).count()):
        raise BadLinesError(rejected_count)
    rejected_line = F.when(is_rejected, F.col("line")).alias("line")
    output_df = parsed.select(
        "line_id", "file_name", *fields, rejected_line, "accepted"
    )
    output_df.write.partitionBy("accepted").parquet(path)
    stored_df = output_df.sparkSession.read.schema(output_df.schema).parquet(path)
    return IngestResult(
        table=stored_df.filter(~is_rejected).select("line_id", *fields),
        rejects=stored_df.filter(is_rejected).select("line_id", "file_name", "line"),
    )
