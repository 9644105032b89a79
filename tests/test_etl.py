import json

import pytest
from pyspark.sql import functions as F

from skyrank.functions.messages import decode_flight_messages, encode_flight_messages, message_decode_failures
from skyrank.operators.flights import project_flight_columns, typed_flights
from skyrank.plans import etl as E
from skyrank.schema import FLIGHT_COLUMNS, MESSAGE_SCHEMA, STREAM_FIELDS
from skyrank.sources.csv import read_all_years, read_csv, read_one_year, write_csv
from tests.golden import golden_raw
from tests.helpers import duck, rows

# Made-up text values that stress a CSV round trip.
AWKWARD = [" ABC", "abc", "Boston, MA", 'say "hi"', "back\\slash", 'ends with \\"', "Zürich ÅÄÖ ünïcödé",
           "x" * 3000, "", None, "a,b,\"c\"", "trailing "]


def test_csv_round_trip_keeps_values(spark, workdir):
    data = [tuple(v if i == j else "1" for j in range(3)) for v in AWKWARD for i in range(3)]
    df = spark.createDataFrame(data, "a string, b string, c string")
    write_csv(df, f"{workdir}/out")
    assert rows(read_csv(spark, f"{workdir}/out").collect()) == rows(df.collect())


def test_csv_write_fails_when_destination_exists(spark, workdir):
    df = spark.createDataFrame([("1",)], "a string")
    write_csv(df, f"{workdir}/out")
    with pytest.raises(Exception):
        write_csv(df, f"{workdir}/out")


def test_year_folders(spark, workdir):
    df = spark.createDataFrame([("2007", "a"), ("2008", "b"), ("2008", "b")], "Year string, v string")
    write_csv(df.where("Year = '2007'"), f"{workdir}/2007")
    write_csv(df.where("Year = '2008'"), f"{workdir}/2008")
    assert rows(read_all_years(spark, workdir).collect()) == rows(df.collect())
    assert rows(read_one_year(spark, workdir, 2008).collect()) == [("2008", "b"), ("2008", "b")]


def test_reordered_header_fails_instead_of_shifting(spark, workdir):
    write_csv(spark.createDataFrame([("1", "2")], "a string, b string").coalesce(1), f"{workdir}/p1")
    write_csv(spark.createDataFrame([("4", "3")], "b string, a string").coalesce(1), f"{workdir}/p2")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, f"{workdir}/p*").collect()


def test_projection_ignores_case_and_drops_extra_columns(spark):
    out = project_flight_columns(golden_raw(spark))
    assert out.columns == list(FLIGHT_COLUMNS)
    assert out.where("AirlineId = '1'").count() == 5


def test_typed_flights_never_fail(spark):
    typed = typed_flights(project_flight_columns(golden_raw(spark)))
    bad = typed.where(F.col("Origin").isNull()).collect()[0]
    assert bad.FlightDate is None and bad.DepTime is None and bad.ArrDelay == -1.0
    assert typed.where("DepTime = 2400").count() == 1
    assert typed.count() == 12


def test_messages_round_trip(spark):
    flights = project_flight_columns(golden_raw(spark))
    messages = encode_flight_messages(flights)
    for r in messages.collect():
        obj = json.loads(r.value)
        assert list(obj) == [c for c in FLIGHT_COLUMNS if c in obj]
        assert r.key == obj.get("Year")
    landed = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                             F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                             F.monotonically_increasing_id().alias("offset"))
    decoded = decode_flight_messages(landed, keep=())
    assert rows(decoded.collect()) == rows(flights.select(*STREAM_FIELDS).collect())


def test_escaping(spark):
    # Made-up carrier text holding a quote, a backslash and control characters.
    df = spark.createDataFrame([("2024", 'a"b\\c\n\té')], "Year string, Carrier string")
    (row,) = encode_flight_messages(df, columns=["Year", "Carrier"]).collect()
    assert row.value == '{"Year":"2024","Carrier":"a\\"b\\\\c\\n\\té"}'


def test_decode_edge_cases(spark):
    # Made-up message values: the member spellings and malformed texts a topic may carry.
    values = [
        ('{"Year":"2024","AirlineId":"1","ArrDelayMinutes":"0.00"}', ("1", "0.00"), None),
        ('{"AirlineId":"1","ArrDelayMinutes":0.0}', ("1", "0.0"), None),
        ('{"AirlineID":"1","ArrDelayMinutes":"0.00"}', (None, "0.00"), None),
        ('{"AirlineId":"1"}', ("1", None), None),
        ("{}", (None, None), None),
        ('{"AirlineId":"1","Remarks":"ünïcödé"}', ("1", None), None),
        ('{"AirlineId":"1","Dest', (None, None), "malformed_json"),
        ("{bad", (None, None), "malformed_json"),
        ('[{"AirlineId":"1"}]', (None, None), "malformed_json"),
        ("123", (None, None), "malformed_json"),
        ('{"AirlineId":"1"} tail', (None, None), "malformed_json"),
        ("{'AirlineId':'1'}", (None, None), "malformed_json"),
        ('{"AirlineId":"1"}{"AirlineId":"2"}', (None, None), "malformed_json"),
        ('{"AirlineId":"1"},{"AirlineId":"2"}', (None, None), "malformed_json"),
        ('{"AirlineId":"1","ArrDelayMinutes":NaN}', (None, None), "malformed_json"),
        ('{"AirlineId":"1","ArrDelayMinutes":1.50}', ("1", "1.50"), None),
        ('{"AirlineId": 1e2 ,"ArrDelayMinutes":-0.0}', ("1e2", "-0.0"), None),
        (None, (None, None), "null_value"),
    ]
    df = spark.createDataFrame(
        [(None if v is None else bytearray(v.encode()), "t", 0, i, None, 0) for i, (v, _, _) in enumerate(values)],
        "value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    df = df.withColumn("key", F.lit(None).cast("binary")).select(*MESSAGE_SCHEMA.fieldNames())
    decoded = {r.offset: (r.AirlineId, r.ArrDelayMinutes) for r in decode_flight_messages(df).collect()}
    assert decoded == {i: exp for i, (_, exp, _) in enumerate(values)}
    failures = {r.offset: r.reason for r in message_decode_failures(df).collect()}
    assert failures == {i: reason for i, (_, _, reason) in enumerate(values) if reason}


RESULT_SQL = [
    ("typed_flights", E.TYPED_FLIGHTS_SQL), ("flight_parse_failures", E.FLIGHT_PARSE_FAILURES_SQL),
    ("clean_flights", E.CLEAN_FLIGHTS_SQL), ("publish_flights", E.PUBLISH_FLIGHTS_SQL),
    ("decode_flight_messages", E.DECODE_FLIGHT_MESSAGES_SQL),
    ("message_decode_failures", E.MESSAGE_DECODE_FAILURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", RESULT_SQL, ids=[n for n, _ in RESULT_SQL])
def test_matches_result_sql(spark, data_dir, folder, name, sql):
    path = f"{data_dir}/{folder}"
    assert rows(getattr(E, name)(spark, path).collect()) == rows(duck(path).sql(sql).fetchall())


def test_clean_publish_decode_chain(spark, workdir):
    """Raw CSV by year -> cleaned CSV -> published messages -> decoded fields equal the cleaned rows."""
    raw = golden_raw(spark)
    write_csv(raw, f"{workdir}/raw/2024")
    E.clean_flights_job(spark, f"{workdir}/raw", f"{workdir}/clean")
    with pytest.raises(Exception):
        E.clean_flights_job(spark, f"{workdir}/raw", f"{workdir}/clean")
    cleaned = read_csv(spark, f"{workdir}/clean")
    assert rows(cleaned.collect()) == rows(project_flight_columns(raw).collect())
    E.publish_flights_job(spark, f"{workdir}/clean", "flights", fmt="parquet", options={"path": f"{workdir}/topic"})
    landed = spark.read.parquet(f"{workdir}/topic").select(
        F.col("value").cast("binary").alias("value"), F.lit("flights").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    decoded = decode_flight_messages(landed, keep=())
    assert rows(decoded.collect()) == rows(cleaned.select(*STREAM_FIELDS).collect())


def test_quarantine_keeps_malformed_lines_apart(spark, workdir):
    import os
    os.makedirs(f"{workdir}/bad")
    # Made-up CSV with one line that has too many fields.
    with open(f"{workdir}/bad/part-0.csv", "w") as fh:
        fh.write("a,b\n1,2\n3,4,5\n6,\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{workdir}/bad").collect()
    got = read_csv(spark, f"{workdir}/bad", corrupt_column="_bad").cache()
    assert rows(got.where("_bad IS NULL").select("a", "b").collect()) == [("1", "2"), ("6", None)]
    assert [r._bad for r in got.where("_bad IS NOT NULL").collect()] == ["3,4,5"]


def test_decode_job_keeps_failures_apart(spark, data_dir, workdir):
    path = f"{data_dir}/sf0.01"
    messages = spark.read.parquet(f"{path}/flight_messages.parquet")
    E.decode_messages_job(messages, f"{workdir}/decoded")
    decoded = spark.read.parquet(f"{workdir}/decoded/status=decoded")
    quarantined = spark.read.parquet(f"{workdir}/decoded/status=quarantined")
    assert decoded.count() + quarantined.count() == messages.count()
    assert rows(quarantined.select("topic", "partition", "offset", "value_text", "reason").collect()) == rows(
        E.message_decode_failures(spark, path).collect())
    good = E.decode_flight_messages(spark, path).join(quarantined.select("topic", "partition", "offset"),
                                                       ["topic", "partition", "offset"], "left_anti")
    assert rows(decoded.select(*good.columns).collect()) == rows(good.collect())


def test_spread_partitions_balances_one_key(spark):
    from skyrank.sources.messages import spread_partitions
    # Made-up messages that all carry the same key, as a single year would.
    df = spark.range(4000).select(F.lit("2008").alias("key"), F.col("id").cast("string").alias("value"))
    counts = [r["count"] for r in spread_partitions(df, 8).groupBy("partition").count().collect()]
    assert len(counts) == 8 and min(counts) > 350


def test_years_with_different_headers(spark, workdir):
    raw = golden_raw(spark)
    write_csv(raw, f"{workdir}/raw/2007")
    later = raw.select(F.lit("x").alias("Remarks"), *reversed(raw.columns)).withColumnRenamed("AirlineID", "AIRLINEID")
    write_csv(later, f"{workdir}/raw/2008")
    E.clean_flights_job(spark, f"{workdir}/raw", f"{workdir}/cleaned")
    expected = project_flight_columns(raw).collect()
    assert rows(read_csv(spark, f"{workdir}/cleaned").collect()) == rows(expected * 2)


def test_no_year_folders(spark, workdir):
    with pytest.raises(ValueError):
        E.clean_flights_job(spark, workdir, f"{workdir}/cleaned")
