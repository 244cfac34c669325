"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallygrid.jobs.hotspots import run_hotspot_job
from tallygrid.jobs.transactions import run_transaction_job
from tallygrid.operators.spatial.cells import cell_counts
from tallygrid.plans.running import running_totals
from tallygrid.queries import files, spatial, text, transactions
from tallygrid.sources.points import ingest_points
from tallygrid.sources.tables import read_table
from tests.helpers import get_executed_plan, recorded_plans, write_text
from tests.samples import POINT_LINES, TRANSACTION_LINES

pytestmark = pytest.mark.usefixtures("no_automatic_broadcast")

FORBIDDEN_OPERATOR_PATTERN = "Python|InPandas|InArrow|CartesianProduct|NestedLoop"
EXPECTED_SHUFFLES = {
    spatial.assign_cells: 0,
    spatial.cell_counts: 1,
    spatial.hotspots: 2,
    spatial.hotspots_fine_grid: 2,
    spatial.hotspots_wide_neighborhood: 2,
    spatial.smoothed_density: 2,
    spatial.hotspots_per_block: 3,
    spatial.hotspots_by_cell_size: 4,
    spatial.hotspot_persistence: 4,
    transactions.basket_report: 1,
    transactions.high_value_customers: 1,
    transactions.description_word_stats: 1,
    transactions.basket_report_by_day: 2,
    transactions.high_value_threshold_sweep: 2,
    transactions.approx_active_customers: 2,
    transactions.basket_report_by_customer_class: 3,
    transactions.weekly_high_value_movement: 3,
    transactions.repeated_transaction_ids: 3,
    files.validate_point_files: 1,
    files.validate_transaction_files: 1,
    text.tokenize: 0,
    text.word_report: 1,
    text.document_word_counts: 1,
    text.folded_word_counts: 2,
    text.approx_frequent_words: 2,
    text.vocabulary_size: 4,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udf_or_cross_join(
    spark, sample_dir, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange ") <= EXPECTED_SHUFFLES[query]
    assert not re.search(FORBIDDEN_OPERATOR_PATTERN, plan)


@pytest.mark.parametrize(
    "query",
    [
        spatial.expand_neighbors,
        spatial.hotspot_neighbors,
        spatial.location_density,
        spatial.hotspot_significance,
        transactions.top_customers,
        transactions.total_by_items_fit,
        text.word_pair_counts,
    ],
)
def test_reused_aggregate_does_not_rescan_source(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not re.search(f"FileScan|{FORBIDDEN_OPERATOR_PATTERN}", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    points_plan = get_executed_plan(spatial.hotspots(spark, sample_dir))
    assert "GreaterThanOrEqual(x,1.0)" in points_plan
    assert "ReadSchema: struct<x:float,y:float>" in points_plan
    transactions_plan = get_executed_plan(
        transactions.high_value_customers(spark, sample_dir)
    )
    assert "GreaterThanOrEqual(trans_total,200.0)" in transactions_plan
    assert "ReadSchema: struct<cust_id:bigint,trans_total:double>" in transactions_plan


@pytest.mark.parametrize(
    "query", [spatial.hotspot_persistence, text.top_words_per_file]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, sample_dir))
    )


def test_point_lines_are_parsed_once_despite_downstream_filters(spark, sample_dir):
    plan = get_executed_plan(
        cell_counts(ingest_points(read_table(spark, sample_dir, "point_lines")))
    )
    assert (plan.count("split("), plan.count("RLIKE")) == (1, 2)


def test_neighbor_report_computes_cell_scores_once(spark, sample_dir):
    with recorded_plans(spark) as plans:
        spatial.hotspot_neighbors(spark, sample_dir).collect()
    assert ["sum(" in plan for plan in plans] == [True, False]


def test_hotspot_job_ranks_cells_once(spark, tmp_path, output):
    with recorded_plans(spark) as plans:
        run_hotspot_job(spark, write_text(tmp_path / "points.txt", POINT_LINES), output)
    assert sum("TakeOrderedAndProject" in plan for plan in plans) == 1


def test_transaction_job_runs_one_full_scan_of_input(spark, tmp_path, output):
    with recorded_plans(spark) as plans:
        run_transaction_job(
            spark, write_text(tmp_path / "sales.txt", TRANSACTION_LINES), output
        )
    assert (
        sum("Scan text" in plan and "CollectLimit" not in plan for plan in plans) == 1
    )


def test_running_totals_shuffle_input_rows_once(spark):
    with recorded_plans(spark) as plans:
        totals_df = running_totals(spark.range(1000), {"sum": F.col("id")}, ["id"])
    assert not any("Exchange" in plan for plan in plans)
    # One exchange shuffles the input rows; the other shuffles one partial sum per range partition.
    assert get_executed_plan(totals_df).count("- Exchange ") == 2
