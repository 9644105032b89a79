"""Streaming punctuality rankings.

Counting happens in Structured Streaming state; ranking does not, because Spark
rejects ``row_number`` and ``collect_list`` over a stream. By default the counts run
in *complete* mode and each micro-batch's complete table is ranked inside
``foreachBatch`` (update mode would deliver only changed counts, and unchanged
leaders would drop out of the lists). Windowed counts can instead carry a watermark
and run in *append* mode: every closed window then arrives once, complete, and is
ranked once, and its state is dropped. Writes made from ``foreachBatch`` are keyed by
the batch id and overwrite that batch's own output, so a batch replayed after a
failure writes the same rows again.

Message time (the topic's ``timestamp`` column) stands in for processing time so a
replay gives the same windows; pass ``time_col=None`` to window on the wall clock.
"""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyrank.functions.messages import decode_flight_messages
from skyrank.functions.parse import parse_decimal, parse_whole
from skyrank.operators.flights import on_time, on_time_arrivals, on_time_departures
from skyrank.operators.ranking import COUNT, ranked_list, top_k_per_group
from skyrank.sources.keyed import SnapshotRetention, write_upsert

WINDOW_COLUMNS = ("window_start", "window_end")


def decoded_flights(messages: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """The 14 decoded flight fields of each message, with its time column kept."""
    return decode_flight_messages(messages, keep=(time_col,))


def tumbling_counts(flights: DataFrame, keys: Sequence[str], duration: str,
                    time_col: str | None = "timestamp") -> DataFrame:
    """Rows per tumbling window (aligned to the epoch, start inclusive) and key.

    ``time_col=None`` stamps each row with the processing time instead.
    """
    t = F.current_timestamp() if time_col is None else F.col(time_col)
    return (
        flights.groupBy(F.window(t, duration).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias(COUNT))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                *keys, COUNT)
    )


def running_counts(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key since the stream began."""
    return flights.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


# -- the five counted streams ------------------------------------------------------


def _watermarked(flights: DataFrame, time_col: str | None, watermark: str | None) -> DataFrame:
    return flights.withWatermark(time_col or "timestamp", watermark) if watermark else flights


def airline_window_counts(messages: DataFrame, duration: str = "1800 seconds",
                          time_col: str | None = "timestamp", watermark: str | None = None) -> DataFrame:
    """On-time arrivals per window and airline id (AirlineId text; null is a group)."""
    flights = _watermarked(on_time_arrivals(decoded_flights(messages, time_col or "timestamp")), time_col, watermark)
    return tumbling_counts(flights.withColumnRenamed("AirlineId", "airline_id"), ["airline_id"], duration, time_col)


def weekday_window_counts(messages: DataFrame, duration: str = "4 seconds",
                          time_col: str | None = "timestamp", watermark: str | None = None) -> DataFrame:
    """On-time arrivals per window and weekday code (unparseable codes are null)."""
    flights = _watermarked(on_time_arrivals(decoded_flights(messages, time_col or "timestamp")), time_col, watermark)
    return tumbling_counts(flights.withColumn("day_of_week", parse_whole("DayOfWeek")),
                           ["day_of_week"], duration, time_col)


def airport_carrier_window_counts(messages: DataFrame, duration: str = "60 seconds",
                                  time_col: str | None = "timestamp", watermark: str | None = None) -> DataFrame:
    """On-time departures per window, origin airport and carrier; null airports or carriers skipped.

    With ``watermark`` (a delay such as ``"2 hours"``) the counts are on message time and
    a window's state is dropped once the watermark passes its end.
    """
    flights = on_time_departures(decoded_flights(messages, time_col or "timestamp"))
    flights = _watermarked(flights.where(F.col("Origin").isNotNull() & F.col("Carrier").isNotNull()),
                           time_col, watermark)
    return tumbling_counts(flights.withColumnRenamed("Origin", "airport"), ["airport", "Carrier"], duration, time_col)


def airport_destination_counts(messages: DataFrame) -> DataFrame:
    """Running on-time departures per (origin airport, destination); nulls skipped."""
    flights = on_time_departures(decoded_flights(messages))
    flights = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    return running_counts(flights.withColumnRenamed("Origin", "airport"), ["airport", "Dest"])


def route_carrier_counts(messages: DataFrame) -> DataFrame:
    """Running on-time arrivals per (origin, dest, carrier); nulls skipped."""
    flights = on_time_arrivals(decoded_flights(messages))
    flights = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("Carrier").isNotNull())
    return running_counts(flights.withColumnRenamed("Origin", "origin").withColumnRenamed("Dest", "dest"),
                          ["origin", "dest", "Carrier"])


def route_carrier_window_counts(messages: DataFrame, duration: str = "1800 seconds", watermark: str = "2 hours") -> DataFrame:
    """On-time arrivals per window, directed route and carrier, for append mode.

    Every message moves the watermark, on time or not. A filter would be pushed below the
    watermark and hold it back, so all flights are grouped and zero counts are left to the
    ranking.
    """
    flights = decoded_flights(messages.withWatermark("timestamp", watermark))
    return (flights.groupBy(F.window("timestamp", duration).alias("window"), F.col("Origin").alias("origin"),
                            F.col("Dest").alias("dest"), "Carrier")
            .agg(F.count_if(on_time(flights, "ArrDelayMinutes")).alias(COUNT))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "origin", "dest", "Carrier", COUNT))


def airport_punctuality(messages: DataFrame, duration: str = "1800 seconds") -> DataFrame:
    """Per window and origin airport: ``departures`` with a known delay, and how many were ``on_time``."""
    flights = decoded_flights(messages).where(F.col("Origin").isNotNull() & parse_decimal("DepDelayMinutes").isNotNull())
    return (flights.groupBy(F.window("timestamp", duration).alias("window"), F.col("Origin").alias("airport"))
            .agg(F.count("*").alias("departures"), F.count_if(on_time(flights, "DepDelayMinutes")).alias("on_time"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "airport", "departures", "on_time"))


# -- per-micro-batch rankings ------------------------------------------------------


def top_airlines_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airline ids with most on-time arrivals in each window (null id last on ties)."""
    return top_k_per_group(counts, list(WINDOW_COLUMNS), "airline_id", k).drop("pos")


def carrier_lists_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per window and airport, the best-first list of up to ``k`` carriers."""
    keys = [*WINDOW_COLUMNS, "airport"]
    return ranked_list(top_k_per_group(counts, keys, "Carrier", k), keys, "Carrier", "top10carriers")


def latest_window_lists(lists: DataFrame) -> DataFrame:
    """Each airport's list from its latest window, with that window's start."""
    return (lists.groupBy("airport")
            .agg(F.max_by(F.struct("top10carriers", "window_start"), "window_start").alias("l"))
            .select("airport", "l.top10carriers", "l.window_start"))


def destination_lists(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per origin airport, the best-first list of up to ``k`` destinations."""
    return ranked_list(top_k_per_group(counts, ["airport"], "Dest", k), ["airport"], "Dest", "top10ontimedest")


def route_carrier_lists(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per directed route, the best-first list of up to ``k`` carriers."""
    keys = ["origin", "dest"]
    return ranked_list(top_k_per_group(counts, keys, "Carrier", k), keys, "Carrier", "carriers")


# -- sinks and runs ----------------------------------------------------------------


def snapshot_writer(spark: SparkSession, root: str,
                    transform: Callable[[DataFrame], DataFrame] | None = None,
                    keep: int | None = None, complete: bool = True) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's (transformed) complete table to ``root/batch=<id>``.

    With ``keep``, only the newest ``keep`` snapshots written by this run are kept, so a
    long run does not accumulate one table copy per trigger. That needs ``complete`` tables:
    in append mode every batch holds other windows, and none may be deleted.
    """
    if keep and not complete:
        raise ValueError("batches of closed windows must all be kept")
    retention = SnapshotRetention(spark, keep) if keep else None

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        path = f"{root.rstrip('/')}/batch={batch_id}"
        out.write.mode("overwrite").parquet(path)
        if retention:
            retention.record(path)
    return write


def keyed_writer(spark: SparkSession, root: str, keys: Sequence[str],
                 transform: Callable[[DataFrame], DataFrame], newest_by: str | None = None,
                 initial: DataFrame | None = None, keep: int | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function upserting each batch's lists into the keyed table under ``root``.

    Version ``batch_id`` is computed from the newest snapshot before it, so a replayed
    batch rewrites the same snapshot instead of applying its rows twice. Versions are the
    query's batch ids, so ``root`` belongs to one query and its checkpoint. ``keep`` bounds
    the snapshots this run leaves behind, as in :func:`snapshot_writer`.
    """
    retention = SnapshotRetention(spark, keep) if keep else None

    def write(batch: DataFrame, batch_id: int) -> None:
        path = write_upsert(spark, transform(batch), keys, root, version=batch_id, initial=initial,
                            newest_by=newest_by)
        if retention:
            retention.record(path)
    return write


def show_first(order: Sequence, rows: int = 20) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function printing the first ``rows`` rows by ``order``; only those reach the driver."""
    return lambda batch, batch_id: batch.orderBy(*order).show(rows, truncate=False)


def start_with_partitions(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` shuffle (and state store) partitions.

    A streaming query copies the session settings when it starts and records the
    partition count in its checkpoint, so the setting is applied around ``start`` only
    and the caller's session is left as it was.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def start_counts(counts: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                   fmt: str | None = None, query_name: str | None = None, sort: bool = False,
                   available_now: bool = True, processing_time: str | None = None,
                   mode: str = "complete", state_partitions: int | None = None) -> StreamingQuery:
    """Start a counting query; in complete mode every trigger re-emits the whole (optionally sorted) table.

    With ``sink`` the table goes to that ``foreachBatch`` function, else to format ``fmt``;
    without either, the first rows are printed. Progress and state live in ``checkpoint``. ``mode="append"``
    suits watermarked windows: each closed window's counts are delivered exactly once.
    ``state_partitions`` sizes the state store (default: the session's shuffle partitions).
    """
    if not sink and not fmt:
        sink, sort = show_first([F.desc(COUNT)]), False
    if sort:
        counts = counts.orderBy(F.desc(COUNT))
    writer = counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.foreachBatch(sink) if sink else writer.format(fmt)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(writer, counts.sparkSession, state_partitions)


def bounded_run(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for the query to consume its input; raise its error, or TimeoutError after ``timeout_seconds``."""
    run_together([query], timeout_seconds, until_consumed=True)
    return query


def run_together(queries: Sequence[StreamingQuery], timeout_seconds: float | None, until_consumed: bool) -> None:
    """Let ``queries`` run until one shared deadline, then stop them; the first error is raised.

    With ``until_consumed`` they end on their own, and reaching the deadline before that raises
    TimeoutError, so a partial result never passes for a whole one. Otherwise the deadline is
    the normal end, and a query that ends earlier has failed. Other queries of the session
    play no part.
    """
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    active = [q for q in queries if q.isActive]
    while active and (deadline is None or time.monotonic() < deadline):
        if any(not q.isActive and (q.exception() is not None or not until_consumed) for q in queries):
            break
        active[0].awaitTermination(0.2 if deadline is None else max(0.01, min(0.2, deadline - time.monotonic())))
        active = [q for q in queries if q.isActive]
    failed = next((q.exception() for q in queries if q.exception() is not None), None)
    for q in active:
        q.stop()
    if failed is not None:
        raise failed
    if active and until_consumed:
        raise TimeoutError(f"{len(active)} of {len(queries)} streams had input left after {timeout_seconds} seconds")


def stop_after_batches(query: StreamingQuery, batches: int, timeout_seconds: float = 600) -> int:
    """Stop ``query`` once ``batches`` micro-batches have completed; returns the batches seen."""
    deadline = time.monotonic() + timeout_seconds
    done = 0
    while query.isActive and time.monotonic() < deadline:
        done = len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])
        if done >= batches:
            break
        time.sleep(0.2)
    query.stop()
    return done


def start_watermarked_airline_counts(messages: DataFrame, path: str, checkpoint: str,
                                     duration: str = "1800 seconds", delay: str = "2 hours",
                                     fmt: str = "parquet", available_now: bool = True,
                                     state_partitions: int | None = None) -> StreamingQuery:
    """Windowed on-time arrivals per airline on message time, emitted once per window when it closes.

    The watermark trails the newest message time by ``delay``; a window is written in
    append mode when the watermark passes its end, and its state is dropped. Messages
    older than the watermark are ignored. The file sink's metadata log makes the
    output exactly-once across restarts.
    """
    counts = airline_window_counts(messages, duration, watermark=delay)
    writer = (counts.writeStream.outputMode("append").format(fmt)
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(writer, messages.sparkSession, state_partitions)
