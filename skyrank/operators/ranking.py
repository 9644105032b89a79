"""Global and per-group rankings by count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNT = "on_time_count"


def sort_by_count(counts: DataFrame, key: str, count_col: str = COUNT) -> DataFrame:
    """Sort by count descending, then by the ranked key ascending with null last."""
    return counts.orderBy(F.desc(count_col), F.asc_nulls_last(key))


def top_k(counts: DataFrame, key: str, k: int = 10, count_col: str = COUNT) -> DataFrame:
    """The first ``k`` rows of :func:`sort_by_count`; Spark runs it as a TakeOrderedAndProject."""
    return sort_by_count(counts, key, count_col).limit(k)


def top_k_per_group(
    counts: DataFrame,
    keys: Sequence[str],
    member: str,
    k: int = 10,
    count_col: str = COUNT,
    pos: str = "pos",
) -> DataFrame:
    """Keep the best ``k`` members of each key group, numbered 1..k in ``pos``.

    Order is count descending, then member ascending (code-point order, null last); ties at the
    cut are not extended. The ``row_number <= k`` filter lets Spark insert a partial
    WindowGroupLimit before the shuffle, so at most k rows per group and map task move.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(count_col), F.asc_nulls_last(member))
    return counts.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def ranked_list(ranked: DataFrame, keys: Sequence[str], member: str, name: str, pos: str = "pos") -> DataFrame:
    """Pack each group's ranked members into a best-first array, dropping the counts.

    ``collect_list`` has no order of its own, so members travel with their position and
    the array is sorted on it. Each group holds at most k entries after
    :func:`top_k_per_group`, and the grouping reuses the window's partitioning.
    """
    return ranked.groupBy(*keys).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col(pos), F.col(member)))),
            lambda s: s[member],
        ).alias(name)
    )


def top_members_per_group(
    df: DataFrame,
    keys: Sequence[str],
    member: str,
    name: str,
    k: int = 10,
    weight: str | None = None,
) -> DataFrame:
    """Count rows per (keys, member), skipping null keys and members, and list the top ``k``.

    With ``weight`` the rows are pre-aggregated counts and are summed instead; groups
    whose total is zero are dropped.
    """
    cond = F.col(member).isNotNull()
    for key in keys:
        cond = cond & F.col(key).isNotNull()
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(cond).groupBy(*keys, member).agg(total.alias(COUNT)).where(F.col(COUNT) > 0)
    return ranked_list(top_k_per_group(counts, keys, member, k), keys, member, name)
