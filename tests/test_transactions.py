import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tallygrid import ValueRule
from tallygrid.operators.transactions import baskets, customers, history, rule, views
from tallygrid.queries.transactions import distinct_customers
from tallygrid.sources.tables import SCHEMAS, read_table, get_table_path
from tallygrid.sources.transactions import ingest_transactions
from tests.helpers import create_lines_df, collect_sorted_rows
from tests.samples import TRANSACTION_LINES

MONDAY = datetime(2025, 3, 3)
# In the third rule a transaction can be high-value without qualifying.
RULES = [ValueRule(), ValueRule().without_thresholds(), ValueRule(700, 100, 1)]


@pytest.fixture(scope="module")
def sample(spark):
    return ingest_transactions(
        create_lines_df(spark, TRANSACTION_LINES).select("line"), strict=True
    )


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return read_table(spark, awkward_dir, "transaction_records")


def create_transactions_df(spark, rows):
    """Create a transactions DataFrame from (customer ID, total, item count, hours since MONDAY)."""
    records = [
        (
            i,
            customer_id,
            float(total),
            item_count,
            "",
            MONDAY + timedelta(hours=hours),
            MONDAY,
        )
        for i, (customer_id, total, item_count, hours) in enumerate(rows)
    ]
    return spark.createDataFrame(records, SCHEMAS["transaction_records"])


def test_qualifying_threshold_is_inclusive_and_high_value_threshold_is_exclusive(
    sample,
):
    assert [
        row[0] for row in collect_sorted_rows(rule.qualifying_transactions(sample))
    ] == list("124678")
    assert [
        row[0] for row in collect_sorted_rows(rule.high_value_transactions(sample))
    ] == list("16")


def test_basket_report(sample):
    assert collect_sorted_rows(baskets.basket_report(sample)) == [
        (1, 600, 600, 600, 600),
        (2, 1200, 600, 200, 1000),
        (3, 1150.5, 383.5, 250, 600.5),
    ]


def test_string_totals_compare_lexicographically(spark):
    untyped_df = ingest_transactions(
        create_lines_df(spark, TRANSACTION_LINES), typed=False
    )
    assert collect_sorted_rows(baskets.item_count_stats(untyped_df)) == [
        ("1", 849.5, 849.5 / 3, "199.5", "600"),
        ("2", 1299.5, 1299.5 / 3, "1000.0", "99.5"),
        ("3", 1150.5, 383.5, "250", "600.5"),
    ]


def test_high_value_ratio_must_exceed_one_third(sample):
    assert collect_sorted_rows(customers.customer_counts(sample)) == [
        ("1", 2, 1),
        ("2", 1, 0),
        ("3", 3, 1),
    ]
    assert collect_sorted_rows(customers.high_value_customers(sample)) == [("1", 2, 1)]


def test_without_thresholds_every_customer_is_high_value(sample):
    high_value_df = customers.high_value_customers(
        sample, ValueRule().without_thresholds()
    )
    assert collect_sorted_rows(high_value_df) == [
        ("1", 3, 3),
        ("2", 2, 2),
        ("3", 3, 3),
        ("4", 1, 1),
    ]


@pytest.mark.parametrize("value_rule", RULES)
def test_single_aggregation_matches_joined_aggregations(awkward, value_rule):
    high_value_counts_df = customers.high_value_counts(awkward, value_rule)
    qualifying_counts_df = customers.qualifying_counts(awkward, value_rule)
    joined_rows = collect_sorted_rows(
        customers.compare_customer_counts(
            high_value_counts_df, qualifying_counts_df, value_rule
        )
    )
    assert joined_rows
    assert (
        collect_sorted_rows(customers.high_value_customers(awkward, value_rule))
        == joined_rows
    )


@pytest.mark.parametrize("value_rule", RULES)
def test_registered_view_row_counts_match_view_sizes(spark, awkward, value_rule):
    view_names = views.register_transaction_views(awkward, value_rule)
    row_counts = {
        name: spark.sql(f"SELECT count(*) FROM {name}").first()[0]
        for name in view_names
    }
    assert dict(views.view_sizes(awkward, value_rule).collect()) == row_counts


def test_threshold_sweep_matches_individual_rules(awkward):
    sweep_rows = customers.high_value_threshold_sweep(
        awkward, [199.99, 700], [600], [1, 3]
    ).collect()
    assert len(sweep_rows) == 4
    for *rule_params, _, flagged_count in sweep_rows:
        assert (
            customers.high_value_customers(awkward, ValueRule(*rule_params)).count()
            == flagged_count
        )


@pytest.mark.usefixtures("many_partitions")
def test_quantiles_for_group_spanning_multiple_partitions(spark):
    totals = [200 + n // 3 for n in range(1001)]
    rows = [(1, total, None, 0) for total in totals] + [(1, 250, 2, 0)]
    quantiles_df = baskets.basket_quantiles(
        create_transactions_df(spark, rows), percents=[1, 50, 100]
    )
    expected = [
        (None, 1001, totals[10], totals[500], totals[-1]),
        (2, 1, 250, 250, 250),
    ]
    assert collect_sorted_rows(quantiles_df) == expected


@pytest.mark.usefixtures("many_partitions")
def test_status_changes_for_history_spanning_multiple_partitions(spark):
    rng = random.Random(3)
    rows = [(7, [700, 300, 300][hour % 3], 1, hour) for hour in range(900)]
    rows += [
        (rng.randrange(20), rng.choice([300, 300, 700]), 1, 1000 + i)
        for i in range(300)
    ]
    qualifying_counts = Counter()
    high_value_counts = Counter()
    change_counts = Counter()
    expected = []
    for customer_id, total, _, hour in rows:
        qualifying_counts[customer_id] += 1
        high_value_counts[customer_id] += total > 600
        if (
            is_high_value := 3 * high_value_counts[customer_id]
            > qualifying_counts[customer_id]
        ) != change_counts[customer_id] % 2:
            change_counts[customer_id] += 1
            day = (MONDAY + timedelta(hours=hour)).date()
            expected.append(
                (
                    customer_id,
                    change_counts[customer_id],
                    day,
                    is_high_value,
                    qualifying_counts[customer_id],
                    high_value_counts[customer_id],
                )
            )
    assert change_counts[7] >= 600
    assert collect_sorted_rows(
        history.high_value_status_changes(create_transactions_df(spark, rows))
    ) == sorted(expected)


def test_status_changes_apply_same_timestamp_transactions_together(spark):
    rows = [(1, 700, 1, 5), (1, 300, 1, 5), (1, 300, 1, 5)]
    assert history.high_value_status_changes(
        create_transactions_df(spark, rows)
    ).isEmpty()


def test_weekly_movement_compares_with_previous_calendar_week(spark):
    hours_per_week = 7 * 24
    rows = [
        (1, 700, 1, 0),
        (2, 700, 1, hours_per_week - 1),
        (1, 700, 1, hours_per_week),
        (1, 700, 1, 3 * hours_per_week),
    ]
    assert collect_sorted_rows(
        history.weekly_high_value_movement(create_transactions_df(spark, rows))
    ) == [
        (date(2025, 3, 3), 2, 0, 0),
        (date(2025, 3, 10), 0, 1, 1),
        (date(2025, 3, 24), 1, 0, 0),
    ]


def test_linear_fit_requires_two_distinct_item_counts(spark):
    same_item_count_rows = [(1, 300, 3, 0), (1, 500, 3, 0)]
    assert collect_sorted_rows(
        baskets.total_by_items_fit(create_transactions_df(spark, same_item_count_rows))
    ) == [(2, *[None] * 3)]
    fit_df = baskets.total_by_items_fit(
        create_transactions_df(
            spark, [*same_item_count_rows, (1, 400, 5, 0), (1, 600, 5, 0)]
        )
    )
    assert tuple(fit_df.first()) == pytest.approx((4, 250, 50, 100))


def test_linear_fit_residuals_are_numerically_stable_with_extreme_value(spark):
    rows = [
        (300.0 + 50 * item_count + error, item_count)
        for item_count in (1, 2, 3)
        for error in (-1, 1)
    ] * 50
    rows.append((300.0 + 50 * 10**8, 10**8))
    transactions_df = spark.createDataFrame(
        rows, "trans_total DOUBLE, trans_num_items INT"
    )
    assert baskets.total_by_items_fit(transactions_df).first() == pytest.approx(
        (301, 300, 50, 0.99834), 1e-5
    )


def test_distinct_customers_excludes_null_ids(spark, tmp_path):
    transactions_df = spark.createDataFrame(
        [(None, 700.0), (5, 700.0)], "cust_id LONG, trans_total DOUBLE"
    )
    transactions_df.write.parquet(get_table_path(str(tmp_path), "transaction_records"))
    assert collect_sorted_rows(distinct_customers(spark, str(tmp_path))) == [(5,)]
