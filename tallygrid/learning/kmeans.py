"""Weighted k-means with one aggregation per iteration.

MLlib's ``KMeans`` neither accepts initial centres nor guarantees non-empty clusters, and
downstream reports need both.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Center = tuple[float, ...]


@dataclass(frozen=True)
class Cluster:
    """A cluster centre with the total weight, mean and squared error of its assigned rows."""

    center: Center
    weight: int
    mean: Center
    squared_error: float


def nearest_center(features: Sequence[str], centers: Sequence[Center]) -> Column:
    """Return the 1-based index of each row's nearest centre, breaking ties by lowest index."""
    distances = _squared_distances(features, centers)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_clusters(
    df: DataFrame,
    features: Sequence[str],
    weight: Column,
    row_id: Column,
    k: int,
    initial_centers: Sequence[Center],
    tolerance: float = 0.005,
    max_reassigned: float = 0.02,
    max_iterations: int = 500,
) -> list[Cluster]:
    """Fit ``k`` non-empty clusters from ``initial_centers`` and return them sorted by centre.

    Fewer clusters are returned only if there are fewer than ``k`` distinct rows. The fit converges
    when moving the centres to their means would reduce the error by at most the fraction
    ``tolerance`` and reassign at most the fraction ``max_reassigned`` of the weight. The error
    never increases. ``df`` is scanned on every iteration, so it should be materialized. Missing
    centres are sampled using a hash of ``row_id``, which makes the fit independent of partitioning.
    """
    if not 1 <= len(initial_centers) <= k:
        raise ValueError(
            f"expected 1 to {k} centres to start from, got {len(initial_centers)}"
        )
    df = df.select(*features, weight.alias("weight"), row_id.alias("row_id"))
    centers = sorted(initial_centers)
    prev_clusters = []
    for iteration in range(max_iterations):
        clusters, reassigned = _assign_clusters(df, features, centers, prev_clusters)
        if not clusters:
            return []
        if (
            prev_clusters
            and reassigned <= max_reassigned
            and _has_converged(prev_clusters, tolerance)
        ):
            return prev_clusters
        active_centers = [cluster.center for cluster in clusters]
        new_centers = _sample_centers(
            df, features, active_centers, k - len(active_centers), iteration
        )
        if new_centers:
            centers = sorted(active_centers + new_centers)
            prev_clusters = []
        else:
            centers = sorted(cluster.mean for cluster in clusters)
            prev_clusters = clusters
    raise RuntimeError(f"k-means did not settle within {max_iterations} passes")


def _assign_clusters(
    df: DataFrame,
    features: Sequence[str],
    centers: list[Center],
    prev_clusters: list[Cluster],
) -> tuple[list[Cluster], float]:
    """Assign each row to its nearest centre.

    Returns the non-empty clusters and the fraction of the total weight that changed cluster.
    """
    weight = F.col("weight")
    is_reassigned = F.lit(False)
    if prev_clusters:
        index_mapping = F.lit(
            [centers.index(cluster.mean) + 1 for cluster in prev_clusters]
        )
        prev_index = nearest_center(
            features, [cluster.center for cluster in prev_clusters]
        )
        is_reassigned = F.col("number") != F.element_at(index_mapping, prev_index)
    stats = (
        df.select(
            "*",
            nearest_center(features, centers).alias("number"),
            F.array_min(_squared_distances(features, centers)).alias("distance"),
        )
        .groupBy("number")
        .agg(
            F.sum(weight).alias("weight"),
            F.array(
                *(F.sum(weight * F.col(f)) / F.sum(weight) for f in features)
            ).alias("mean"),
            F.sum(weight * F.col("distance")).alias("error"),
            F.sum(F.when(is_reassigned, weight).otherwise(0)).alias("moved"),
        )
        .collect()
    )
    clusters = [
        Cluster(centers[row.number - 1], row.weight, tuple(row.mean), row.error)
        for row in sorted(stats)
    ]
    return clusters, sum(row.moved for row in stats) / max(
        1, sum(row.weight for row in stats)
    )


def _has_converged(clusters: list[Cluster], tolerance: float) -> bool:
    error_reduction = sum(c.weight * math.dist(c.center, c.mean) ** 2 for c in clusters)
    # If every cluster consists of identical rows, the remaining error is floating-point noise.
    is_stable = all(math.dist(c.center, c.mean) < 1e-9 for c in clusters)
    return is_stable or error_reduction <= tolerance * sum(
        c.squared_error for c in clusters
    )


def _sample_centers(
    df: DataFrame,
    features: Sequence[str],
    centers: list[Center],
    n_samples: int,
    seed: int,
) -> list[Center]:
    """Sample up to ``n_samples`` rows as new centres, weighted by error as in k-means++."""
    if n_samples == 0:
        return []
    error = F.col("weight") * F.array_min(_squared_distances(features, centers))
    uniform = F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(2**53)) / 2**53
    sampled_df = (
        df.filter(error > 0).orderBy(-F.log1p(-uniform) / error).limit(n_samples)
    )
    return list(
        {tuple(map(float, row)) for row in sampled_df.select(*features).collect()}
    )


def _squared_distances(features: Sequence[str], centers: Sequence[Center]) -> Column:
    def build_distance_sql(center: Center) -> str:
        diffs = (
            f"(`{name}` - {value!r}D)"
            for name, value in zip(features, center, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(f"array({', '.join(map(build_distance_sql, centers))})")
