"""Segment customers by clustering their purchase behaviour instead of applying a fixed rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.learning.kmeans import fit_clusters, nearest_center
from tallygrid.operators.transactions.rule import (
    DEFAULT_RULE,
    ValueRule,
    drop_null_rows,
    qualifying_transactions,
)
from tallygrid.plans.scratch import materialize


def segment_customers(
    transactions_df: DataFrame, rule: ValueRule = DEFAULT_RULE, k: int = 5
) -> DataFrame:
    """Assign a ``segment`` from 1 to ``k`` to each customer with a qualifying transaction.

    Segments are k-means clusters over three standardised features: log transaction count, log
    average total and the fraction of transactions that are high-value.
    """
    if rule.min_total is None or rule.min_total <= 0:
        raise ValueError(
            "segments take the logarithm of totals, so min_total must be positive"
        )
    customers_df = materialize(
        drop_null_rows(qualifying_transactions(transactions_df, rule), "cust_id")
        .groupBy("cust_id")
        .agg(*rule.counts(), F.avg("trans_total").alias("avg_total"))
    )
    features = {
        "frequency": F.ln("base_count"),
        "size": F.ln("avg_total"),
        "high_share": F.col("high_count") / F.col("base_count"),
    }
    stat_exprs = (F.array(F.avg(f), F.stddev_pop(f)) for f in features.values())
    stats = customers_df.agg(*stat_exprs).first()
    scaled_df = customers_df.withColumns(
        {
            name: (feature - mean) / stddev if stddev else F.lit(0.0)
            for (name, feature), (mean, stddev) in zip(
                features.items(), stats, strict=True
            )
        }
    )
    initial_centers = [(0.0,) * len(features)]
    clusters = fit_clusters(
        scaled_df, list(features), F.lit(1), F.col("cust_id"), k, initial_centers
    )
    segment = nearest_center(
        list(features), [cluster.center for cluster in clusters] or initial_centers
    )
    return scaled_df.select(*customers_df.columns, segment.alias("segment"))
