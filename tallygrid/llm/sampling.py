"""Bounded-size sampling for fitting small models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest key hashes (all rows if fewer), in hash order.

    The input is prefiltered to about ``2 * max_rows`` rows, so no task sorts more than that.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 100) / max(1, df.count()))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
