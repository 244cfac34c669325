"""Join helpers for size-aware broadcasting and skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 500_000
FREQUENT_KEY_LIMIT = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``max_rows`` is within the broadcast limit.

    ``max_rows`` must be a guaranteed upper bound on the row count. Above the limit, no hint is
    added and the join falls back to a shuffle.
    """
    return F.broadcast(df) if max_rows <= BROADCAST_ROW_LIMIT else df


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, rows_per_salt: int = 100_000
) -> DataFrame:
    """Inner-join ``df`` to ``lookup_df`` (unique on ``join_key``), salting skewed keys.

    A key with more than ``rows_per_salt`` rows is split into salt buckets of about that size, and
    its lookup row is replicated for each bucket. Adaptive query execution cannot handle the skew
    when either side ends in an aggregate. Only the ``FREQUENT_KEY_LIMIT`` most frequent keys are
    salted; each remaining key accounts for less than ``1 / FREQUENT_KEY_LIMIT`` of the rows.

    ``df`` is read twice, so it should come from a shuffle or a checkpoint.
    """
    skewed_keys = F.broadcast(
        df.groupBy(join_key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), join_key)
        .limit(FREQUENT_KEY_LIMIT)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*df.columns), num_salts)
    exploded_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = df.join(skewed_keys, join_key, "left").select(
        *df.columns, row_salt.alias("_salt")
    )
    salted_lookup_df = lookup_df.join(skewed_keys, join_key, "left").select(
        *lookup_df.columns, exploded_salt.alias("_salt")
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"]).drop("_salt")
