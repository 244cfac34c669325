"""Parse transaction text: five comma-separated fields, with no header or quoting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.checks import require_condition
from tallygrid.functions.numbers import parse_decimal, parse_int
from tallygrid.functions.words import strip_padding
from tallygrid.plans.barriers import block_filter_pushdown

FIELDS = ("trans_id", "cust_id", "trans_total", "trans_num_items", "trans_desc")


def split_transactions(
    lines: DataFrame, *, drop_trailing_empty: bool = False
) -> DataFrame:
    """Add the five fields as raw strings, plus ``field_count`` (capped at 6) and ``accepted``.

    A line is accepted if it has at least five fields; otherwise all its fields are null.
    Spark's CSV reader is avoided because it strips quotes and converts empty fields to null.
    With ``drop_trailing_empty``, trailing empty fields are ignored.
    """
    line = F.rtrim("line", F.lit(",")) if drop_trailing_empty else F.col("line")
    accepted = F.size("_fields") >= len(FIELDS)
    fields = {
        name: F.when(accepted, F.get("_fields", i)) for i, name in enumerate(FIELDS)
    }
    return (
        block_filter_pushdown(
            lines.withColumn("_fields", F.split(line, ",", len(FIELDS) + 1)), "_fields"
        )
        .withColumns({**fields, "field_count": F.size("_fields"), "accepted": accepted})
        .drop("_fields")
    )


def parse_amounts(df: DataFrame) -> DataFrame:
    """Parse the total and item count as numbers. Invalid values become null."""
    amounts = {
        "trans_total": parse_decimal(F.col("trans_total")),
        "trans_num_items": parse_int(F.col("trans_num_items")),
    }
    return block_filter_pushdown(df.withColumns(amounts), "trans_total")


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding the five typed fields and an ``accepted`` flag.

    Both IDs remain raw strings. Padding is stripped from the other fields before parsing.
    """
    trimmed_cols = {name: strip_padding(F.col(name)) for name in FIELDS[2:]}
    return parse_amounts(split_transactions(lines).withColumns(trimmed_cols)).drop(
        "field_count"
    )


def ingest_transactions(
    lines: DataFrame, *, typed: bool = True, strict: bool = False
) -> DataFrame:
    """Replace ``line`` with its five fields.

    Lines with too few fields are dropped, or fail the job if ``strict`` is set.
    If ``typed`` is false, the total and item count remain raw strings.
    """
    is_valid = F.col("accepted")
    if strict:
        is_valid = require_condition(
            is_valid, F.concat(F.lit("short transaction line: "), "line")
        )
    if typed:
        parsed_df = parse_transactions(lines)
    else:
        description = strip_padding(F.col("trans_desc"))
        parsed_df = split_transactions(lines).withColumn("trans_desc", description)
    return parsed_df.filter(is_valid).drop("line", "field_count", "accepted")


def validate_transaction_files(lines: DataFrame) -> DataFrame:
    """Count the lines in each file that a job would skip or only partially parse."""
    accepted = F.col("accepted")
    return (
        parse_amounts(split_transactions(lines))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~accepted).alias("short_lines"),
            F.count_if(F.col("field_count") > len(FIELDS)).alias("long_lines"),
            F.count_if(F.col("cust_id") == "").alias("empty_customers"),
            F.count_if(accepted & F.col("trans_total").isNull()).alias("bad_totals"),
            F.count_if(accepted & F.col("trans_num_items").isNull()).alias(
                "bad_item_counts"
            ),
        )
    )
