"""Detect periods of unusually high cell activity using the Kulldorff (1997) scan statistic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.timeline import daily_cell_counts
from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.running import running_totals
from tallygrid.plans.scratch import materialize, materialize_with_metrics


def cell_surges(
    points: DataFrame, grid: Grid = DEFAULT_GRID, min_score: float = 12.0
) -> DataFrame:
    """Return each cell's highest-scoring period if its ``score`` exceeds ``min_score``.

    A period runs from ``first_day`` to ``last_day``, both dates on which the cell has points. Its
    ``expected_count`` assumes the cell follows the global distribution of points over time.
    A ``point_count`` above that is scored by its log-likelihood ratio. Ties are broken by earliest
    start, then earliest end. Points with a null timestamp are skipped.

    Points are pre-aggregated into one row per cell with an array entry per date, so the search
    cost depends on the number of cells and dates, not on the number of points.
    """
    if min_score < 0:
        raise ValueError(f"min_score must not be negative, got {min_score}")
    days = F.col("days")

    def find_best_period(start: Column, index: Column) -> Column:
        end_days = F.slice(days, index + 1, F.size(days))
        return F.array_min(
            F.transform(end_days, lambda end: _compute_period_stats(start, end))
        )

    best = F.array_min(F.transform(days, find_best_period))
    # The generator blocks filter pushdown, which would otherwise evaluate the search again.
    periods = _build_cell_histories(points, grid).select(
        "cell_id", F.inline(F.array(best))
    )
    scored = periods.withColumn("score", -F.col("negated_score")).drop("negated_score")
    return scored.filter(F.col("score") > min_score)


def _build_cell_histories(points: DataFrame, grid: Grid) -> DataFrame:
    """Build one row per cell with ``cell_points``, ``map_points`` and a ``days`` array.

    Each entry of ``days`` holds the cumulative counts for the cell and for the whole grid.
    """
    counts = materialize(daily_cell_counts(points, grid))
    per_date = counts.groupBy("seen_on").agg(F.sum("point_count").alias("date_points"))
    daily_totals, [n_dates] = materialize_with_metrics(
        running_totals(per_date, {"points": F.col("date_points")}, ["seen_on"]),
        F.count("*"),
    )
    running_count = F.sum("point_count").over(
        Window.partitionBy("cell_id").orderBy("seen_on")
    )
    day = F.struct(
        "seen_on",
        (running_count - F.col("point_count")).alias("own_before"),
        running_count.alias("own_after"),
        (F.col("running_points") - F.col("date_points")).alias("map_before"),
        F.col("running_points").alias("map_after"),
    )
    return (
        counts.join(broadcast_if_small(daily_totals, n_dates), "seen_on")
        .withColumn("day", day)
        .groupBy("cell_id", F.col("overall_points").alias("map_points"))
        .agg(
            F.sum("point_count").alias("cell_points"),
            F.sort_array(F.collect_list("day")).alias("days"),
        )
    )


def _compute_period_stats(start: Column, end: Column) -> Column:
    """Compute a cell's statistics from ``start`` to ``end``; the highest score sorts first."""
    total = F.col("cell_points")
    observed = end["own_after"] - start["own_before"]
    global_count = (end["map_after"] - start["map_before"]).cast("double")
    expected = total * global_count / F.col("map_points")
    rest = total - observed
    outside_term = F.when(rest > 0, rest * F.log(rest / (total - expected))).otherwise(
        0.0
    )
    score = F.when(
        observed > expected, observed * F.log(observed / expected) + outside_term
    )
    return F.struct(
        (-score.otherwise(0.0)).alias("negated_score"),
        start["seen_on"].alias("first_day"),
        end["seen_on"].alias("last_day"),
        observed.alias("point_count"),
        expected.alias("expected_count"),
    )
