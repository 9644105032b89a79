"""Live rankings in bounded memory: the most frequent keys of a stream, with a stated error.

A summary holds at most ``size`` counters. When a micro-batch's counts are added and more keys
than that remain, the largest count that no longer fits is taken off all counters, and those left
with nothing go. Every key's true count then lies between its counter and the counter plus
all that was ever taken off, which is at most the stream's rows divided by ``size + 1``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators.flights import on_time_arrivals
from skyrank.operators.ranking import top_k_per_group
from skyrank.sources.files import delete_tree
from skyrank.sources.keyed import latest_snapshot
from skyrank.streaming import rankings as S

ROUTE_CARRIER = ("origin", "dest", "carrier")


def shortened(counts: DataFrame, size: int) -> tuple[DataFrame, int]:
    """At most ``size`` rows of ``counts`` (column ``n``), and what was taken off each of them."""
    beyond = counts.select("n").orderBy(F.desc("n")).offset(size).limit(1).first()
    off = beyond.n if beyond else 0
    return counts.withColumn("n", F.col("n") - off).where("n > 0"), off


def add_counts(spark: SparkSession, new: DataFrame, keys: Sequence[str], root: str, version: int, size: int) -> None:
    """Add ``new`` (the keys and ``n``) to the newest summary under ``root`` that is older than ``version``.

    The result is written as ``version``; writing it again from the same rows changes nothing.
    """
    both, off = new.select(*keys, "n"), 0
    last = latest_snapshot(spark, f"{root}/counters", below=version)
    if last:
        both = both.union(spark.read.parquet(last[0]).select(*keys, "n"))
        off = spark.read.parquet(f"{root}/off/batch={last[1]}").first().off
    whole = f"{root}/counts/batch={version}"
    both.groupBy(*keys).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(whole)
    kept, more = shortened(spark.read.parquet(whole), size)
    spark.range(1).select(F.lit(off + more).cast("long").alias("off")).write.mode("overwrite").parquet(f"{root}/off/batch={version}")
    kept.coalesce(1).write.mode("overwrite").parquet(f"{root}/counters/batch={version}")
    delete_tree(spark, whole)


def frequent_route_carriers(spark: SparkSession, messages: DataFrame, root: str, k: int = 10, size: int = 10_000,
                            state_partitions: int | None = None) -> DataFrame:
    """Per route, up to ``k`` carriers by on-time arrivals, from a summary of ``size`` counters over the whole stream.

    Columns ``origin, dest, pos, carrier, at_least, at_most``: the true count lies between the last two.
    A carrier and route that is not counted has at most ``at_most - at_least`` on-time arrivals.
    Messages without a route or carrier do not count. A restart goes on from the checkpoint under ``root``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        flights = on_time_arrivals(S.decoded_flights(batch)).select(*[F.col(c.capitalize()).alias(c) for c in ROUTE_CARRIER]).dropna()
        add_counts(spark, flights.groupBy(*ROUTE_CARRIER).agg(F.count("*").alias("n")), ROUTE_CARRIER, root, batch_id, size)

    writer = messages.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
    S.bounded_run(S.start_with_partitions(writer, messages.sparkSession, state_partitions))
    last = latest_snapshot(spark, f"{root}/counters")
    if last is None:
        return spark.createDataFrame([], "origin string, dest string, pos int, carrier string, at_least long, at_most long")
    off = spark.read.parquet(f"{root}/off/batch={last[1]}").first().off
    best = top_k_per_group(spark.read.parquet(last[0]), ["origin", "dest"], "carrier", k, count_col="n")
    return best.select("origin", "dest", F.col("pos").cast("int").alias("pos"), "carrier", F.col("n").alias("at_least"), (F.col("n") + off).alias("at_most"))
