"""Counting and key lookups over flight rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_keys(df: DataFrame, keys: Sequence[str], name: str = "on_time_count") -> DataFrame:
    """Row count per key combination; null is a key value of its own.

    Spark plans this as a partial hash aggregate before the shuffle and a final one
    after it, so a hot key sends one partial count per map task, not its rows.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null key combinations present in ``df``."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).select(*keys).distinct()


def key_lookup(counts: DataFrame, key_row: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Restrict ``counts`` to the key combination(s) in ``key_row`` (a bounded, tiny frame)."""
    return counts.join(key_row.select(*keys), on=list(keys), how="left_semi")
