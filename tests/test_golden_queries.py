"""Queries over the twelve hand-written flights, moved to 2008, against results counted by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from skyrank.plans import etl, rankings, trips
from skyrank.sources.csv import write_csv
from skyrank.sources.keyed import read_keyed
from tests.golden import golden_raw
from tests.helpers import rows

FEB_28, FEB_29, MAR_1 = datetime.date(2008, 2, 28), datetime.date(2008, 2, 29), datetime.date(2008, 3, 1)
AA10 = ("BOS", "ORD", 800, FEB_28, "AA10", -5.0)
UA20 = ("BOS", "ORD", 1200, FEB_28, "UA20", -5.0)
DL30 = ("BOS", "ORD", 1201, FEB_28, "DL30", -30.0)
UA21 = ("ORD", "SFO", 1200, MAR_1, "UA21", 3.0)
AA11 = ("ORD", "SFO", 1500, MAR_1, "AA11", 10.0)
DL33 = ("ORD", "SFO", 1159, MAR_1, "DL33", -20.0)
AA12 = ("ORD", "SFO", 1500, FEB_29, "AA12", -25.0)
AA13 = ("ORD", "BOS", 2400, MAR_1, "AA13", 0.0)
UNTIMED = [(None, "SFO", None, None, "UA22", -1.0), ("BOS", "ORD", 900, FEB_28, "DL31", None), ("BOS", "ORD", None, FEB_28, "DL32", None)]

EXPECTED = {
    etl.flight_parse_failures: [("DepTime", "n/a", 1), ("FlightDate", "not-a-date", 1)],
    rankings.hub_carrier_lookup: [("AA", 2), ("DL", 1), ("UA", 1)],
    rankings.busiest_route_carrier_lookup: [("AA", 2), ("DL", 1), ("UA", 1)],
    rankings.on_time_departures_by_origin_carrier: [
        ("BOS", "AA", 2), ("BOS", "DL", 1), ("BOS", "UA", 1), ("ORD", "AA", 2), ("ORD", "DL", 1), ("ORD", "UA", 1), (None, "UA", 1)],
    rankings.on_time_departures_by_origin_dest: [("BOS", "ORD", 4), ("ORD", "SFO", 3), ("ORD", "BOS", 1), (None, "SFO", 1)],
    rankings.on_time_arrivals_by_route_carrier: [
        ("BOS", "ORD", "AA", 2), ("BOS", "ORD", "DL", 1), ("BOS", "ORD", "UA", 1), ("ORD", "SFO", "AA", 1), ("ORD", "SFO", "DL", 1),
        ("ORD", "BOS", "AA", 1), (None, "SFO", "UA", 1)],
    rankings.airports_with_on_time_departures: [("BOS",), ("ORD",)],
    rankings.routes_with_on_time_arrivals: [("BOS", "ORD"), ("ORD", "SFO"), ("ORD", "BOS")],
    trips.distinct_legs: [AA10, UA20, DL30, UA21, AA11, DL33, AA12, AA13, *UNTIMED],
    trips.morning_legs: [AA10, UA20, DL33, UA21],
    trips.afternoon_legs: [UA20, DL30, UA21, AA11, AA12, AA13],
    trips.least_delayed_legs: [DL30, DL33, AA12, AA13],
}


def flights_of_2008(spark):
    moved = golden_raw(spark).withColumn("Year", F.lit("2008"))
    return moved.withColumn("FlightDate", F.regexp_replace("FlightDate", "2024", "2008"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    flights_of_2008(spark).write.parquet(f"{path}/ontime_raw.parquet")
    return path


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_query_by_hand(spark, folder, query):
    assert rows(query(spark, folder).collect()) == rows(EXPECTED[query])


def test_batch_job_writes_the_destination_table(spark, workdir):
    raw, cleaned = f"{workdir}/raw", f"{workdir}/cleaned"
    write_csv(flights_of_2008(spark), f"{raw}/2008")
    etl.clean_flights_job(spark, raw, cleaned)
    rankings.batch_rankings_job(spark, cleaned, f"{workdir}/out", show=False)
    table, _ = rankings.KEYED_RANKINGS["top_destinations_by_airport"]
    assert rows(read_keyed(spark, f"{workdir}/out/{table}").collect()) == rows([("BOS", ["ORD"]), ("ORD", ["SFO", "BOS"])])
