"""Parse, validate, generate and write points in text format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.checks import require_condition
from tallygrid.functions.numbers import parse_decimal, truncate
from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.plans.barriers import block_filter_pushdown


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add the ``x``, ``y`` and ``accepted`` columns.

    Parentheses are ignored anywhere in the line. The first two comma-separated fields must be
    decimals that are finite as 32-bit floats; extra fields are ignored. A field that cannot be
    parsed becomes null, and ``accepted`` is false for that line.
    """
    stripped_line = F.replace(F.replace(F.col("line"), F.lit("(")), F.lit(")"))
    parsed_df = (
        lines.withColumn("_fields", F.split(stripped_line, ",", 3))
        .withColumn("x", parse_decimal(F.get("_fields", 0), "float"))
        .withColumn("y", parse_decimal(F.get("_fields", 1), "float"))
        .drop("_fields")
    )
    is_valid = F.col("x").isNotNull() & F.col("y").isNotNull()
    return block_filter_pushdown(parsed_df, "x", "y").withColumn("accepted", is_valid)


def ingest_points(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Replace ``line`` with ``x`` and ``y``. Drop malformed lines, or fail if ``strict``."""
    is_valid = F.col("accepted")
    if strict:
        is_valid = require_condition(
            is_valid, F.concat(F.lit("unreadable point line: "), "line")
        )
    return parse_points(lines).filter(is_valid).drop("line", "accepted")


def validate_point_files(lines: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Count lines per file and validation status, with each group's first line ID for debugging.

    The ``verdict`` column is one of ``short`` (no comma), ``not_numeric``, ``off_grid`` or ``ok``.
    """
    status = (
        F.when(~F.col("line").contains(","), "short")
        .when(~F.col("accepted"), "not_numeric")
        .when(~grid.contains(F.col("x"), F.col("y")), "off_grid")
        .otherwise("ok")
    )
    return (
        parse_points(lines)
        .groupBy("file_name", status.alias("verdict"))
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def generate_points(
    spark: SparkSession,
    count: int,
    grid: Grid = DEFAULT_GRID,
    seed: int = 0,
    points_per_task: int = 10_000_000,
) -> DataFrame:
    """Generate ``count`` integer grid points, sampled uniformly with replacement.

    Each point is a hash of the seed and its row number. Unlike ``rand``, this is deterministic
    across clusters and task retries.
    """
    if count < 0:
        raise ValueError(f"count must not be negative, got {count}")

    def generate_coordinate(axis: str, extent: int) -> Column:
        row_hash = F.xxhash64(F.lit(seed).cast("long"), "id", F.lit(axis))
        return (F.pmod(row_hash, F.lit(extent)) + 1).cast("int").alias(axis)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // points_per_task
    )
    ids = spark.range(count, numPartitions=num_partitions)
    return ids.select(
        generate_coordinate("x", grid.width), generate_coordinate("y", grid.height)
    )


def write_points(
    points: DataFrame,
    path: str,
    grid: Grid = DEFAULT_GRID,
    *,
    append: bool = True,
    file_prefix: str = "part",
) -> None:
    """Write the points within the grid as ``x,y`` lines, truncated to integers.

    Existing data is preserved; if ``append`` is false, the directory must not exist. New file
    names start with ``file_prefix`` followed by a hyphen.
    """
    x, y = F.col("x"), F.col("y")
    lines = points.filter(grid.contains(x, y)).select(
        F.concat_ws(",", truncate(x), truncate(y))
    )
    writer = lines.write.option("mapreduce.output.basename", file_prefix)
    writer.mode("append" if append else "errorifexists").text(path)
