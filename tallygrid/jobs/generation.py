"""Generate uniform random points as text input of a target size for the hotspot job."""

import random
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.sources.points import generate_points, write_points
from tallygrid.sources.text import file_sizes, read_lines

DEFAULT_MIN_BYTES = 100 << 20
DEFAULT_BATCH_POINTS = 500_000


def fill_point_folder(
    spark: SparkSession,
    path: str,
    min_bytes: int = DEFAULT_MIN_BYTES,
    batch_points: int = DEFAULT_BATCH_POINTS,
    grid: Grid = DEFAULT_GRID,
    seed: int | None = None,
) -> DataFrame:
    """Append one or more batches of ``x,y`` lines until the folder has ``min_bytes`` of text.

    The folder need not exist. Existing lines are kept and count towards the size, so an interrupted
    run can be restarted. Without a ``seed``, each run generates different points. The cumulative
    point count is printed after each batch.

    Returns ``batch_no, line_count, byte_count, mean_x, mean_y`` as read back from the folder.
    Batch 0 represents the pre-existing data and has null means.
    """
    if batch_points < 1:
        raise ValueError(f"batch_points must be positive, got {batch_points}")
    rng = random.Random(seed)
    prefix = f"part-{uuid.uuid4().hex}-batch"
    n_batches = stored_bytes = 0
    while not n_batches or stored_bytes < min_bytes:
        n_batches += 1
        batch = generate_points(spark, batch_points, grid, rng.getrandbits(63))
        write_points(batch, path, grid, file_prefix=f"{prefix}{n_batches}")
        stored_bytes = file_sizes(spark, path).agg(F.sum("byte_count")).first()[0]
        print(
            f"Generated {n_batches * batch_points} points; the folder has {stored_bytes} bytes"
        )
    return _compute_batch_stats(spark, path, prefix)


def _compute_batch_stats(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    parsed_batch_no = F.regexp_extract("file_name", f"^{prefix}([0-9]+)-", 1).try_cast(
        "int"
    )
    batch_no = F.zeroifnull(parsed_batch_no).alias("batch_no")
    coordinates = F.when(F.col("batch_no") > 0, F.split("line", ",").cast("array<int>"))
    lines = (
        read_lines(spark, path)
        .select(batch_no, "line")
        .withColumn("point", coordinates)
    )
    sizes = file_sizes(spark, path).select(batch_no, "byte_count")
    # Add a placeholder row so that batch 0 is reported even if it has no files.
    placeholder = spark.range(1).select(
        F.lit(0).alias("batch_no"), F.lit(0).alias("byte_count")
    )
    return (
        lines.unionByName(sizes.union(placeholder), allowMissingColumns=True)
        .groupBy("batch_no")
        .agg(
            F.count("line").alias("line_count"),
            F.sum("byte_count").alias("byte_count"),
            F.avg(F.col("point")[0]).alias("mean_x"),
            F.avg(F.col("point")[1]).alias("mean_y"),
        )
    )
