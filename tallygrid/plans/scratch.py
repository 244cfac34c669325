"""Checkpoints and scratch storage for intermediate results that must survive executor loss."""

import tempfile
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallygrid.session import temporary_settings
from tallygrid.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ITERATIONS_PER_TABLE = 4


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` eagerly and truncate its lineage with a reliable checkpoint.

    Use this for an aggregate that is read more than once. Spark reuses the computation only when
    the consumers' plans are identical; one inferred null filter is enough to scan the input twice.
    """
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column, pass_no: int = 1
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and collect aggregate metrics over all its rows in the same Spark job."""
    observation = Observation()
    metric_cols = (
        aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates)
    )
    materialized_df = materialize_iteration(
        df.observe(observation, *metric_cols), pass_no
    )
    metrics = observation.get
    return materialized_df, [metrics[f"value_{i}"] for i in range(len(aggregates))]


def materialize_iteration(df: DataFrame, pass_no: int) -> DataFrame:
    """Materialize the result of loop iteration ``pass_no`` (1-based); see :func:`materialize`.

    A checkpoint inherits its plan's size estimate. Iterative self-joins raise that estimate to a
    power on every iteration, until query planning spends minutes on arithmetic. Every few
    iterations, the result is therefore written to Parquet instead, which resets the estimate to
    the actual size.
    """
    return materialize(df) if pass_no % _ITERATIONS_PER_TABLE else write_table(df)


def write_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path``, or to a scratch folder, and read it back.

    Unlike a checkpoint, the table is compact, supports column pruning and gives the planner
    accurate size statistics. Upstream shuffle files are no longer needed and are cleaned up
    immediately.
    """
    spark = df.sparkSession
    path = get_path_or_scratch(spark, path)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and removed when the application ends."""
    return filesystem.make_temporary_folder(
        spark, _get_checkpoint_folder(spark), purpose
    )


def get_path_or_scratch(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given, or an unused scratch path that lasts until the application ends."""
    return path or f"{create_scratch_folder(spark, 'table')}/rows"


def scoped_scratch_folder(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Like :func:`create_scratch_folder`, but remove the folder when the ``with`` block exits."""
    return filesystem.temporary_folder(spark, _get_checkpoint_folder(spark), purpose)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        if not current_dir.startswith(
            filesystem.qualify_path(spark, configured_dir).rstrip("/") + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        sc.setCheckpointDir(_get_local_fallback_folder(spark))
    return sc.getCheckpointDir()


def _get_local_fallback_folder(spark: SparkSession) -> str:
    """Create a temporary checkpoint folder when none is configured. Allowed only in local mode."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    parent_dir = f"file:{Path(tempfile.gettempdir()).resolve()}"
    return filesystem.make_temporary_folder(spark, parent_dir, "tallygrid")
