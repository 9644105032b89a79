import datetime
import json
import time

import pytest
from pyspark.sql import functions as F

from skyrank.functions.messages import decode_flight_messages
from skyrank.operators import punctuality as P
from skyrank.schema import MESSAGE_SCHEMA
from skyrank.sources.keyed import read_keyed
from skyrank.sources.messages import stream_landed_messages
from skyrank.streaming import jobs
from skyrank.streaming import rankings as S
from tests.helpers import rows

BASE = datetime.datetime(2024, 2, 1, 0, 0, 0)


def _messages(n=240):
    """Made-up flight messages: a few airports, carriers and delays, some malformed, spread over an hour."""
    out = []
    for i in range(n):
        flight = {"FlightDate": "2008-01-01", "Carrier": f"C{i % 4}", "Origin": f"A{i % 3}", "Dest": f"A{(i + 1) % 5}",
                  "AirlineId": str(100 + i % 4), "DayOfWeek": str(1 + i % 7),
                  "DepDelayMinutes": "0.00" if i % 2 else "5.00", "ArrDelayMinutes": "0" if i % 3 else "7.00"}
        value = json.dumps(flight, separators=(",", ":"))
        if i % 37 == 0:
            value = value[:25]
        out.append((b"2008", value.encode(), "t", i % 2, i, BASE + datetime.timedelta(seconds=15 * i), 0))
    return out


@pytest.fixture()
def landed(spark, workdir):
    df = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    df.repartition(3).write.parquet(f"{workdir}/landed")
    return df, f"{workdir}/landed"


def test_running_route_ranking_equals_batch(spark, landed, workdir):
    batch, folder = landed
    out = jobs.top_carriers_by_route(spark, stream_landed_messages(spark, folder, 1), f"{workdir}/route")
    expected = P.top_carriers_by_route(decode_flight_messages(batch))
    assert rows(out.collect()) == rows(expected.collect())


def test_restart_counts_every_message_once(spark, landed, workdir):
    batch, folder = landed
    root = f"{workdir}/restart"
    first = jobs.route_ranking_query(spark, stream_landed_messages(spark, folder, 1), root, processing_time="30 seconds")
    seen = S.stop_after_batches(first, 1)
    assert 1 <= seen < 3
    S.bounded_run(jobs.route_ranking_query(spark, stream_landed_messages(spark, folder, 1), root))
    expected = P.top_carriers_by_route(decode_flight_messages(batch))
    assert rows(read_keyed(spark, f"{root}/keyed").collect()) == rows(expected.collect())


def test_windowed_airline_counts_equal_batch(spark, landed, workdir):
    batch, folder = landed
    out = jobs.airline_ranking(spark, stream_landed_messages(spark, folder, 1), f"{workdir}/air", "1800 seconds")
    flights = P.on_time_arrivals(S.decoded_flights(batch))
    expected = flights.groupBy(F.window("timestamp", "1800 seconds").start.alias("window_start"),
                               F.col("AirlineId").alias("airline_id")).count()
    assert rows(out.select("window_start", "airline_id", "on_time_count").collect()) == rows(expected.collect())
    counts = [r.on_time_count for r in out.collect()]
    assert counts == sorted(counts, reverse=True)


def test_latest_window_lists(spark, landed, workdir):
    batch, folder = landed
    lists, keyed = jobs.top_carriers_by_airport(spark, stream_landed_messages(spark, folder, 1), f"{workdir}/ap")
    latest = {r.airport: r.window_start for r in lists.groupBy("airport").agg(F.max("window_start").alias("window_start")).collect()}
    got = {r.airport: r.window_start for r in keyed.collect()}
    assert got == latest


def test_watermark_emits_closed_windows_once(spark, landed, workdir):
    _, folder = landed
    out = jobs.watermarked_airline_counts(spark, stream_landed_messages(spark, folder, 1), f"{workdir}/wm",
                                          "600 seconds", "0 seconds")
    keyed = out.groupBy("window_start", "airline_id").count()
    assert keyed.where("count > 1").count() == 0
    assert out.count() > 0


def test_watermarked_lists_equal_complete_lists_for_closed_windows(spark, workdir):
    # Land the messages in time order, one file per third of the hour, so none is late.
    folder = f"{workdir}/ordered"
    df = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    for lo, hi in [(0, 80), (80, 160), (160, 240)]:
        df.where(f"offset >= {lo} AND offset < {hi}").coalesce(1).write.mode("append").parquet(folder)
    complete, _ = jobs.top_carriers_by_airport(spark, stream_landed_messages(spark, folder, 1), f"{workdir}/c")
    closed, keyed = jobs.top_carriers_by_airport(spark, stream_landed_messages(spark, folder, 1), f"{workdir}/w",
                                                 watermark="0 seconds")
    assert closed.count() > 0
    assert rows(closed.collect()) == rows(complete.join(closed.select("window_start"), "window_start", "left_semi")
                                          .distinct().collect())
    latest = closed.groupBy("airport").agg(F.max("window_start").alias("window_start"))
    assert rows(keyed.select("airport", "window_start").collect()) == rows(latest.collect())


def test_restart_with_more_input_continues_counts(spark, workdir):
    folder, root = f"{workdir}/grow", f"{workdir}/grow-run"
    df = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    df.where("offset < 120").coalesce(1).write.mode("append").parquet(folder)
    S.bounded_run(jobs.route_ranking_query(spark, stream_landed_messages(spark, folder, 1), root))
    first = P.top_carriers_by_route(decode_flight_messages(df.where("offset < 120")))
    assert rows(read_keyed(spark, f"{root}/keyed").collect()) == rows(first.collect())
    df.where("offset >= 120").coalesce(1).write.mode("append").parquet(folder)
    S.bounded_run(jobs.route_ranking_query(spark, stream_landed_messages(spark, folder, 1), root))
    assert rows(read_keyed(spark, f"{root}/keyed").collect()) == rows(
        P.top_carriers_by_route(decode_flight_messages(df)).collect())


def test_combined_job_tables_equal_batch_rankings(spark, landed, workdir):
    batch, folder = landed
    root = f"{workdir}/job"
    jobs.streaming_rankings_job(spark, lambda: stream_landed_messages(spark, folder, 1), root,
                                timeout_seconds=300, console=False, available_now=True, state_partitions=4)
    flights = decode_flight_messages(batch)
    airport_table, dest_table, route_table = jobs.KEYED_STREAM_TABLES
    assert rows(read_keyed(spark, f"{root}/{route_table}").collect()) == rows(
        P.top_carriers_by_route(flights).collect())
    assert rows(read_keyed(spark, f"{root}/{dest_table}").collect()) == rows(
        P.top_destinations_by_airport(flights).collect())
    airline = read_keyed(spark, f"{root}/airline_ranking")
    assert airline.groupBy().sum("on_time_count").first()[0] == P.on_time_arrivals(flights).count()
    assert read_keyed(spark, f"{root}/{airport_table}").count() == P.top_carriers_by_airport(flights).count()


def test_watermarked_top_k_equals_complete_top_k_for_closed_windows(spark, workdir):
    # Time-ordered landing, as in the watermarked list test, so no message is late.
    folder = f"{workdir}/ordered-k"
    df = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    for lo, hi in [(0, 80), (80, 160), (160, 240)]:
        df.where(f"offset >= {lo} AND offset < {hi}").coalesce(1).write.mode("append").parquet(folder)
    complete = jobs.airline_ranking(spark, stream_landed_messages(spark, folder, 1), f"{workdir}/ck", "600 seconds", k=2)
    closed = jobs.airline_ranking(spark, stream_landed_messages(spark, folder, 1), f"{workdir}/wk", "600 seconds", k=2,
                                  watermark="0 seconds")
    assert closed.count() > 0
    expected = complete.join(closed.select("window_start").distinct(), "window_start", "left_semi")
    assert rows(closed.collect()) == rows(expected.select(*closed.columns).collect())


def test_processing_time_windows_count_every_on_time_message(spark, landed, workdir):
    batch, folder = landed
    counts = S.airline_window_counts(stream_landed_messages(spark, folder, 1), "1800 seconds", time_col=None)
    S.bounded_run(S.start_counts(counts, f"{workdir}/pt/ck", sink=S.snapshot_writer(spark, f"{workdir}/pt/t")))
    table = read_keyed(spark, f"{workdir}/pt/t")
    assert table.groupBy().sum("on_time_count").first()[0] == P.on_time_arrivals(S.decoded_flights(batch)).count()
    assert table.where(F.col("window_start") < F.lit(datetime.datetime(2025, 1, 1))).count() == 0


def test_timed_run_ignores_streams_that_ended_before(spark, landed, workdir):
    batch, folder = landed
    jobs.top_carriers_by_route(spark, stream_landed_messages(spark, folder, 3), f"{workdir}/earlier")
    began = time.monotonic()
    jobs.streaming_rankings_job(spark, lambda: stream_landed_messages(spark, folder, 1), f"{workdir}/timed", timeout_seconds=40,
                                processing_time="1 second", state_partitions=2, watermark="10 minutes")
    assert 40 <= time.monotonic() - began < 60
    expected = P.top_carriers_by_route(decode_flight_messages(batch))
    assert rows(read_keyed(spark, f"{workdir}/timed/source_destination_airline2_tasks2").collect()) == rows(expected.collect())


def test_run_that_is_too_short_says_so(spark, landed, workdir):
    _, folder = landed
    with pytest.raises(TimeoutError):
        jobs.streaming_rankings_job(spark, lambda: stream_landed_messages(spark, folder, 1), f"{workdir}/short", timeout_seconds=0.5,
                                    console=False, available_now=True, state_partitions=2)


def test_closed_windows_are_never_deleted(spark, workdir):
    with pytest.raises(ValueError):
        S.snapshot_writer(spark, workdir, keep=3, complete=False)


def _landed_in_order(spark, folder, messages):
    """One file per third of the messages, oldest first, so that none is late."""
    df = spark.createDataFrame(messages, MESSAGE_SCHEMA)
    for part in range(3):
        df.where(F.floor(F.col("offset") * 3 / len(messages)) == part).coalesce(1).write.mode("append").parquet(folder)
    return df


def test_weekday_counts_equal_batch(spark, landed, workdir):
    batch, folder = landed
    out = jobs.weekday_ranking(spark, stream_landed_messages(spark, folder, 1), f"{workdir}/weekday", "60 seconds")
    flights = P.on_time_arrivals(S.decoded_flights(batch))
    expected = flights.groupBy(F.window("timestamp", "60 seconds").start.alias("window_start"), F.col("DayOfWeek").cast("int")).count()
    assert rows(out.select("window_start", "day_of_week", "on_time_count").collect()) == rows(expected.collect())


def test_route_lists_of_closed_windows(spark, workdir):
    def message(n, minute, carrier, late="0.00"):
        value = json.dumps({"Origin": "A1", "Dest": "A2", "Carrier": carrier, "ArrDelayMinutes": late}).encode()
        return (b"2008", value, "t", 0, n, BASE + datetime.timedelta(minutes=minute), 0)

    # Made-up messages: the last one is late itself, yet its time closes the windows before it.
    minutes = [(1, "K2"), (2, "K2"), (3, "K1"), (31, "K1"), (32, "K0"), (61, "K1")]
    _landed_in_order(spark, f"{workdir}/in", [*(message(n, *m) for n, m in enumerate(minutes)), message(6, 180, "K1", "5.00")])
    out = jobs.route_rankings_of_closed_windows(spark, stream_landed_messages(spark, f"{workdir}/in", 1), f"{workdir}/out")
    got = {(r.window_start - BASE).total_seconds() / 60: r.carriers for r in out.where("origin = 'A1' and dest = 'A2'").collect()}
    assert got == {0: ["K2", "K1"], 30: ["K0", "K1"]}


def test_punctuality_against_history(spark, landed, workdir):
    batch, folder = landed
    history = spark.createDataFrame([("A0", "0.00"), ("A0", "0"), ("A0", "3.00"), ("A0", "NA"), ("A1", None), (None, "0.00")],
                                    "Origin string, DepDelayMinutes string")
    out = jobs.punctuality_against_history(spark, stream_landed_messages(spark, folder, 1), history, f"{workdir}/usual")
    assert {(r.airport, r.usual_share) for r in out.collect()} == {("A0", 2 / 3), ("A1", None), ("A2", None)}
    flights = S.decoded_flights(batch).where("DepDelayMinutes is not null")
    expected = flights.groupBy(F.window("timestamp", "1800 seconds").start, "Origin").agg(
        F.count("*"), F.avg((F.col("DepDelayMinutes") == "0.00").cast("int")))
    assert rows(out.select("window_start", "airport", "departures", "on_time_share").collect()) == rows(expected.collect())


def test_landed_flights_once_and_the_rest_set_aside(spark, workdir):
    flight, other = b'{"Year":"2008","Carrier":"K1","ArrDelayMinutes":0.50}', b'{"Year":"2008","Carrier":"k1"}'
    # Made-up messages: a flight sent again much later, one spelled differently, and four without a flight.
    first = [flight, other, b"{}", None]
    then = [flight, b'{"Carrier":', b'{"AirlineID":"7"}', b'{"AirlineId":"7"}']

    def land(values, start):
        messages = [(b"2008", v, "t", 0, start + i, BASE + datetime.timedelta(days=start), 0) for i, v in enumerate(values)]
        spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        return jobs.land_flights(spark, lambda: stream_landed_messages(spark, f"{workdir}/in"), f"{workdir}/out", state_partitions=2)

    columns = "Year", "Carrier", "ArrDelayMinutes", "AirlineId"
    assert rows(land(first, 0).select(*columns).collect()) == rows([("2008", "K1", "0.50", None), ("2008", "k1", None, None)])
    assert rows(land(then, 4).select(*columns).collect()) == rows(
        [("2008", "K1", "0.50", None), ("2008", "k1", None, None), (None, None, None, "7")])
    aside = spark.read.parquet(f"{workdir}/out/set_aside").select("offset", "reason")
    assert rows(aside.collect()) == [(2, "no_fields"), (3, "null_value"), (5, "malformed_json"), (6, "no_fields")]
