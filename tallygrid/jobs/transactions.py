"""Build reports of totals per item count and high-value customers from transaction text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.numbers import parse_decimal
from tallygrid.jobs.errors import report_skipped
from tallygrid.operators.transactions.rule import (
    DEFAULT_RULE,
    ValueRule,
    high_value_transactions,
    qualifying_transactions,
)
from tallygrid.plans.scratch import materialize, materialize_with_metrics
from tallygrid.sources import filesystem
from tallygrid.sources.reports import parse_rows, preview, write_rows
from tallygrid.sources.text import read_lines
from tallygrid.sources.transactions import FIELDS, parse_amounts, split_transactions

# Output folder names expected by downstream consumers.
BASKETS_FOLDER = "T2"
CUSTOMERS_FOLDER = "T6"


def run_transaction_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rule: ValueRule = DEFAULT_RULE,
    *,
    strict: bool = False,
    as_written: bool = False,
    single_file: bool = True,
) -> int:
    """Preview each stage, write both reports and return the skipped line count.

    The reports have ``[items,sum,avg,min,max]`` and ``[customer]`` lines, and each is one file.
    Set ``single_file=False`` to write a large customer list in parallel.

    ``as_written`` reproduces legacy reports: neither report applies the thresholds, item counts
    and min/max totals are strings, and lines that end in an empty description are skipped.
    """
    baskets_path = f"{output_path}/{BASKETS_FOLDER}"
    customers_path = f"{output_path}/{CUSTOMERS_FOLDER}"
    filesystem.require_absent(spark, baskets_path, customers_path)

    raw_df = split_transactions(
        read_lines(spark, input_path), drop_trailing_empty=as_written
    )
    typed_df = parse_amounts(raw_df)
    input_df, effective_rule = (
        (raw_df, rule.without_thresholds()) if as_written else (typed_df, rule)
    )

    # This is the only full scan of the input. Skipped lines have a null customer id.
    is_skipped = F.col("cust_id").isNull()
    agg_df, (skipped_count,) = materialize_with_metrics(
        _aggregate_transactions(input_df, effective_rule, totals_are_text=as_written),
        F.zeroifnull(F.sum(F.when(is_skipped, F.col("lines")))),
    )
    report_skipped(skipped_count, strict=strict)

    transactions = typed_df.filter("accepted").select(*FIELDS)
    agg_df = agg_df.filter(~is_skipped)
    sum_exprs = (F.sum(name).alias(name) for name in ("base_count", "high_count"))
    counts = materialize(agg_df.groupBy("cust_id").agg(*sum_exprs))
    baskets = materialize(_build_basket_report(agg_df))
    customers = counts.filter(effective_rule.flags()).select("cust_id")
    stages = {
        "T1: qualifying transactions": qualifying_transactions(transactions, rule),
        "T2: totals per item count": baskets,
        "T3: qualifying transactions per customer": _filter_positive_counts(
            counts, "base_count"
        ),
        "T4: high-value transactions": high_value_transactions(transactions, rule),
        "T5: high-value transactions per customer": _filter_positive_counts(
            counts, "high_count"
        ),
        "T6: high-value customers": customers,
    }
    for title, stage in stages.items():
        print(title)
        preview(stage).show()

    write_rows(baskets, baskets_path, single_file=True, order_by=["trans_num_items"])
    write_rows(customers, customers_path, single_file=single_file)
    return skipped_count


def read_transaction_reports(
    spark: SparkSession, output_path: str, *, as_written: bool = False
) -> DataFrame:
    """Read and union both reports. ``group_key`` is the raw item count or customer id string."""
    min_max_type = "string" if as_written else "double"
    column_types = {
        "group_key": "string",
        "sum_total": "double",
        "avg_total": "double",
        "min_total": min_max_type,
        "max_total": min_max_type,
    }

    def read_report(folder: str, *columns: str) -> DataFrame:
        df = parse_rows(read_lines(spark, f"{output_path}/{folder}"), *columns)
        typed_columns = (
            F.col(name).try_cast(column_types[name]).alias(name) for name in columns
        )
        return df.select(F.lit(folder).alias("report"), *typed_columns)

    return read_report(BASKETS_FOLDER, *column_types).unionByName(
        read_report(CUSTOMERS_FOLDER, "group_key"), allowMissingColumns=True
    )


def _aggregate_transactions(
    df: DataFrame, rule: ValueRule, *, totals_are_text: bool
) -> DataFrame:
    """Pre-aggregate the metrics for both reports by customer and item count."""
    total = F.when(rule.qualifies(), F.col("trans_total"))
    return (
        df.withColumn("amount", parse_decimal(total) if totals_are_text else total)
        .groupBy("cust_id", "trans_num_items")
        .agg(
            F.count("*").alias("lines"),
            *rule.counts(),
            F.count("amount").alias("amounts"),
            F.sum("amount").alias("sum_total"),
            F.min(total).alias("min_total"),
            F.max(total).alias("max_total"),
        )
    )


def _build_basket_report(agg_df: DataFrame) -> DataFrame:
    return (
        agg_df.filter(F.col("base_count") > 0)
        .groupBy("trans_num_items")
        .agg(
            F.sum("sum_total").alias("sum_total"),
            F.try_divide(F.sum("sum_total"), F.sum("amounts")).alias("avg_total"),
            F.min("min_total").alias("min_total"),
            F.max("max_total").alias("max_total"),
        )
    )


def _filter_positive_counts(counts: DataFrame, count_column: str) -> DataFrame:
    return counts.select("cust_id", count_column).filter(F.col(count_column) > 0)
