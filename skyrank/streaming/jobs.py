"""Streaming ranking jobs: start, run over the available messages, and read the final tables.

Each job takes a streaming DataFrame of messages in the Kafka source schema (from
:func:`skyrank.sources.messages.stream_messages` or landed files) and a work root
on the shared file system holding its checkpoint and its output tables.
``state_partitions`` sizes the state store of the streaming aggregation; it is fixed
when a query first starts and kept in its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.functions.messages import sort_messages
from skyrank.functions.parse import parse_decimal
from skyrank.operators.flights import on_time
from skyrank.operators.ranking import COUNT, top_members_per_group
from skyrank.schema import FLIGHT_COLUMNS
from skyrank.sources.keyed import read_keyed
from skyrank.streaming import rankings as S


def _final(spark: SparkSession, root: str) -> DataFrame:
    table = read_keyed(spark, root)
    if table is None:
        raise RuntimeError(f"the stream produced no output under {root}")
    return table


def airline_ranking(spark: SparkSession, messages: DataFrame, root: str,
                    duration: str = "1800 seconds", k: int | None = None,
                    timeout_seconds: float | None = None, state_partitions: int | None = None,
                    watermark: str | None = None) -> DataFrame:
    """Per window and airline id, on-time arrivals; with ``k``, only each window's top ``k``.

    Every trigger writes the complete table sorted by count (or the per-window top ``k``,
    cut inside the micro-batch). The run ends when the available messages are consumed; if
    that takes more than ``timeout_seconds``, it stops with a TimeoutError. Returns the final table, sorted by count descending.
    With ``watermark``, each window is written once when it closes (append mode) and its
    state is dropped; the result then holds the closed windows only.
    """
    counts = S.airline_window_counts(messages, duration, watermark=watermark)
    transform = (lambda b: S.top_airlines_per_window(b, k)) if k else None
    S.bounded_run(S.start_counts(counts, f"{root}/checkpoint", sort=not (k or watermark),
                                   sink=S.snapshot_writer(spark, f"{root}/table", transform),
                                   mode="append" if watermark else "complete",
                                   state_partitions=state_partitions), timeout_seconds)
    table = spark.read.parquet(f"{root}/table/batch=*") if watermark else _final(spark, f"{root}/table")
    return table.orderBy(F.desc(COUNT), F.asc_nulls_last("airline_id"))


def weekday_ranking(spark: SparkSession, messages: DataFrame, root: str, duration: str = "4 seconds",
                    timeout_seconds: float | None = None, state_partitions: int | None = None) -> DataFrame:
    """Per window and weekday, on-time arrivals; every trigger writes the complete table sorted by count."""
    counts = S.weekday_window_counts(messages, duration)
    S.bounded_run(S.start_counts(counts, f"{root}/checkpoint", sort=True,
                                   sink=S.snapshot_writer(spark, f"{root}/table"),
                                   state_partitions=state_partitions), timeout_seconds)
    return _final(spark, f"{root}/table").orderBy(F.desc(COUNT), F.asc_nulls_last("day_of_week"))


def airport_lists_writer(spark: SparkSession, lists_root: str | None, keyed_root: str, k: int = 10,
                         keep: int | None = None):
    """``foreachBatch`` function: rank windowed counts, write per-window lists, upsert newest lists."""
    lists_writer = S.snapshot_writer(spark, lists_root, keep=keep) if lists_root else None
    keyed = S.keyed_writer(spark, keyed_root, ["airport"], S.latest_window_lists, newest_by="window_start", keep=keep)

    def write(batch, batch_id):
        lists = S.carrier_lists_per_window(batch, k).persist()
        try:
            if lists_writer:
                lists_writer(lists, batch_id)
            keyed(lists, batch_id)
        finally:
            lists.unpersist()
    return write


def top_carriers_by_airport(spark: SparkSession, messages: DataFrame, root: str,
                            duration: str = "60 seconds", k: int = 10,
                            watermark: str | None = None,
                            state_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Per window and airport the carrier list, and the airport-keyed table of latest-window lists.

    Each micro-batch ranks the windowed counts, writes the per-window lists and upserts
    every airport's newest list into the keyed table; an older window never replaces a
    newer one. Without ``watermark`` the counts run in complete mode and every batch
    re-ranks all windows. With it, windows are ranked once, when the watermark closes
    them, and their state is evicted, so state and work per batch stay bounded on a long
    run; windows still open when the input ends are not ranked.
    """
    counts = S.airport_carrier_window_counts(messages, duration, watermark=watermark)
    lists_root, keyed_root = f"{root}/lists", f"{root}/keyed"
    S.bounded_run(S.start_counts(counts, f"{root}/checkpoint",
                                   sink=airport_lists_writer(spark, lists_root, keyed_root, k),
                                   mode="append" if watermark else "complete",
                                   state_partitions=state_partitions))
    if watermark:
        # Append mode delivers each window once, so the lists are the union of all batches.
        return spark.read.parquet(f"{lists_root}/batch=*"), _final(spark, keyed_root)
    return _final(spark, lists_root), _final(spark, keyed_root)


def top_destinations_by_airport(spark: SparkSession, messages: DataFrame, root: str, k: int = 10,
                                state_partitions: int | None = None) -> DataFrame:
    """The airport-keyed destination table after the stream: running counts, top ``k`` per airport."""
    counts = S.airport_destination_counts(messages)
    sink = S.keyed_writer(spark, f"{root}/keyed", ["airport"], lambda b: S.destination_lists(b, k))
    S.bounded_run(S.start_counts(counts, f"{root}/checkpoint", sink=sink, state_partitions=state_partitions))
    return _final(spark, f"{root}/keyed")


def route_ranking_query(spark: SparkSession, messages: DataFrame, root: str, k: int = 10,
                        processing_time: str | None = None, state_partitions: int | None = None):
    """Start the running route ranking (counts in state, lists upserted per micro-batch)."""
    counts = S.route_carrier_counts(messages)
    sink = S.keyed_writer(spark, f"{root}/keyed", ["origin", "dest"], lambda b: S.route_carrier_lists(b, k))
    return S.start_counts(counts, f"{root}/checkpoint", sink=sink, processing_time=processing_time,
                            state_partitions=state_partitions)


def top_carriers_by_route(spark: SparkSession, messages: DataFrame, root: str, k: int = 10,
                          state_partitions: int | None = None) -> DataFrame:
    """The route-keyed carrier table after the stream."""
    S.bounded_run(route_ranking_query(spark, messages, root, k, state_partitions=state_partitions))
    return _final(spark, f"{root}/keyed")


def top_carriers_by_route_with_restart(spark: SparkSession, messages_factory, root: str, k: int = 10,
                                       stop_after: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Run the route ranking, stop it after ``stop_after`` micro-batches, restart it from its
    checkpoint and run it to the end. ``messages_factory()`` opens the message stream.

    Progress and counts come back from the checkpoint, so every message is counted once.
    """
    # A long trigger interval makes the stop land between micro-batches, not inside one.
    first = route_ranking_query(spark, messages_factory(), root, k, processing_time="30 seconds",
                                state_partitions=state_partitions)
    S.stop_after_batches(first, stop_after)
    S.bounded_run(route_ranking_query(spark, messages_factory(), root, k))
    return _final(spark, f"{root}/keyed")


def watermarked_airline_counts(spark: SparkSession, messages: DataFrame, root: str,
                               duration: str = "1800 seconds", delay: str = "2 hours",
                               state_partitions: int | None = None) -> DataFrame:
    """Closed windows of on-time arrivals per airline, each written once (append mode)."""
    S.bounded_run(S.start_watermarked_airline_counts(messages, f"{root}/table", f"{root}/checkpoint",
                                                     duration, delay, state_partitions=state_partitions))
    return spark.read.parquet(f"{root}/table")


def route_rankings_of_closed_windows(spark: SparkSession, messages: DataFrame, root: str, duration: str = "1800 seconds",
                                     delay: str = "2 hours", k: int = 10, state_partitions: int | None = None) -> DataFrame:
    """Per window and directed route, the best-first list of up to ``k`` carriers by on-time arrivals.

    A window is ranked and written once, when the newest message is ``delay`` past its end;
    its state is then dropped. Windows still open when the input ends are not in the result.
    """
    keys = [*S.WINDOW_COLUMNS, "origin", "dest"]
    sink = S.snapshot_writer(spark, f"{root}/lists", lambda b: top_members_per_group(b, keys, "Carrier", "carriers", k, weight=COUNT))
    S.bounded_run(S.start_counts(S.route_carrier_window_counts(messages, duration, delay), f"{root}/checkpoint", sink=sink,
                                 mode="append", state_partitions=state_partitions))
    return spark.read.parquet(f"{root}/lists/batch=*")


def punctuality_against_history(spark: SparkSession, messages: DataFrame, history: DataFrame, root: str,
                                duration: str = "1800 seconds", state_partitions: int | None = None) -> DataFrame:
    """Per window and origin airport, the on-time share of departures beside the airport's usual share.

    The usual shares come from ``history`` (flight records), are computed once before the
    stream starts, and are joined to every micro-batch's table. An airport without
    departures in the history has none.
    """
    known = history.where(parse_decimal("DepDelayMinutes").isNotNull())
    usual = known.groupBy(F.col("Origin").alias("airport")).agg(
        (F.count_if(on_time(known, "DepDelayMinutes")) / F.count("*")).alias("usual_share"))
    usual.write.parquet(f"{root}/usual")
    usual = spark.read.schema(usual.schema).parquet(f"{root}/usual")

    def compare(batch: DataFrame) -> DataFrame:
        return batch.join(usual, "airport", "left").select(
            *S.WINDOW_COLUMNS, "airport", "departures", (F.col("on_time") / F.col("departures")).alias("on_time_share"), "usual_share")

    S.bounded_run(S.start_counts(S.airport_punctuality(messages, duration), f"{root}/checkpoint",
                                 sink=S.snapshot_writer(spark, f"{root}/table", compare), state_partitions=state_partitions))
    return _final(spark, f"{root}/table")


def land_flights(spark: SparkSession, messages_factory, root: str, timeout_seconds: float | None = None,
                 state_partitions: int | None = None) -> DataFrame:
    """Land the stream as a table of cleaned flights, each once, in ``root/flights``.

    Messages that agree in all 15 columns are one flight, however far apart they arrive, so
    the state holds every flight seen; choose Spark's RocksDB state store for long runs.
    Messages without a flight (no value, malformed, or none of the columns) go to
    ``root/set_aside`` with the reason. A later call with the same ``root`` continues where the
    last one stopped: both tables are written exactly once per message.
    """
    def sorted_messages() -> DataFrame:
        found = sort_messages(messages_factory(), FLIGHT_COLUMNS)
        empty = F.coalesce(*[F.col(c) for c in FLIGHT_COLUMNS]).isNull()
        return found.withColumn("reason", F.when(F.col("reason").isNull() & empty, "no_fields").otherwise(F.col("reason")))

    def start(rows: DataFrame, name: str):
        writer = (rows.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
                  .option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/checkpoints/{name}"))
        return S.start_with_partitions(writer, spark, state_partitions)

    flights = sorted_messages().where("reason is null").select(*FLIGHT_COLUMNS).dropDuplicates()
    aside = sorted_messages().where("reason is not null").select("topic", "partition", "offset", "value_text", "reason")
    S.run_together([start(flights, "flights"), start(aside, "set_aside")], timeout_seconds, until_consumed=True)
    return spark.read.schema(flights.schema).parquet(f"{root}/flights")


# Names of the keyed tables the streaming job keeps (airport carriers, airport destinations,
# route carriers), as existing readers of the store expect them.
KEYED_STREAM_TABLES = ("otdperf_tasks2", "otdestperf_tasks2", "source_destination_airline2_tasks2")


def streaming_rankings_job(spark: SparkSession, messages_factory, root: str, timeout_seconds: float | None = 900,
                           console: bool = True, k: int = 10, processing_time: str = "10 seconds",
                           watermark: str | None = None, available_now: bool = False,
                           state_partitions: int | None = None, keep_snapshots: int | None = 3):
    """Keep the five rankings current for a bounded run.

    The airline and weekday rankings print the first rows of the sorted tables on the console
    (or write them whole to ``root`` when ``console`` is false); the three list rankings are upserted
    into keyed tables under ``root`` (named in :data:`KEYED_STREAM_TABLES`). The queries
    run side by side with a ``processing_time`` trigger until ``timeout_seconds``, then
    stop; with ``available_now`` each consumes the messages present at start and ends on
    its own, and a run that does not get that far in ``timeout_seconds`` (None: no limit)
    raises TimeoutError. With ``watermark`` every window is ranked once, when it closes, and
    its state is evicted; the two printed rankings then write one batch of closed windows
    after the other. Each complete table keeps the newest ``keep_snapshots`` snapshots this run wrote (None keeps all).
    Returns the queries.
    """
    trigger = {"available_now": True} if available_now else {"processing_time": processing_time}

    def leaderboard(counts, name):
        sink = None if console else S.snapshot_writer(spark, f"{root}/{name}", keep=None if watermark else keep_snapshots,
                                                      complete=not watermark)
        return S.start_counts(counts, f"{root}/checkpoints/{name}", sink=sink, query_name=name, sort=not watermark,
                              mode="append" if watermark else "complete", state_partitions=state_partitions, **trigger)

    airport_tables, dest_table, route_table = KEYED_STREAM_TABLES
    queries = [
        leaderboard(S.airline_window_counts(messages_factory(), "1800 seconds", watermark=watermark), "airline_ranking"),
        leaderboard(S.weekday_window_counts(messages_factory(), "4 seconds", watermark=watermark), "weekday_ranking"),
        S.start_counts(S.airport_carrier_window_counts(messages_factory(), "60 seconds", watermark=watermark),
                         f"{root}/checkpoints/carriers_by_airport",
                         sink=airport_lists_writer(spark, None, f"{root}/{airport_tables}", k, keep_snapshots),
                         mode="append" if watermark else "complete", state_partitions=state_partitions,
                         **trigger),
        S.start_counts(S.airport_destination_counts(messages_factory()),
                         f"{root}/checkpoints/destinations_by_airport",
                         sink=S.keyed_writer(spark, f"{root}/{dest_table}", ["airport"],
                                             lambda b: S.destination_lists(b, k), keep=keep_snapshots),
                         state_partitions=state_partitions, **trigger),
        S.start_counts(S.route_carrier_counts(messages_factory()),
                         f"{root}/checkpoints/carriers_by_route",
                         sink=S.keyed_writer(spark, f"{root}/{route_table}", ["origin", "dest"],
                                             lambda b: S.route_carrier_lists(b, k), keep=keep_snapshots),
                         state_partitions=state_partitions, **trigger),
    ]
    S.run_together(queries, timeout_seconds, until_consumed=available_now)
    return queries
