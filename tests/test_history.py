"""Curated flights and rankings that follow changes of the flight files."""

import datetime

import pytest
from pyspark.sql import functions as F

from skyrank.plans import history
from skyrank.sources.tables import raw_flights
from tests.golden import golden_raw
from tests.helpers import duck, rows


def test_curated_flights_by_hand(spark, workdir):
    raw = golden_raw(spark).withColumn("Month", F.lit("3")).withColumn("DayofMonth", F.lit("1"))
    other = raw.where("FlightNum = '10'").limit(1)
    data = raw.union(other.withColumn("Origin", F.lit(" bos"))).union(other.withColumn("Dest", F.lit("ORDX"))).union(raw.where("FlightNum = '11'"))
    got = {(r.FlightNum, r.Origin, r.Dest, r.FlightDate, r.DepTime, r.ArrDelay) for r in history.curate_flights(data, workdir + "/out").collect()}
    assert ("10", "BOS", "ORD", datetime.date(2024, 2, 28), 800, -5.0) in got and ("13", "ORD", "BOS", datetime.date(2024, 3, 1), 2400, 0.0) in got
    table = spark.read.parquet(workdir + "/out/flights")
    assert table.count() == 12 and {"flight_year", "flight_month"} <= set(table.columns)  # each note makes a row of its own, the repaired one too
    assert rows(spark.read.parquet(workdir + "/out/set_aside").select("FlightNum", "FlightDate", "Dest", "reason").collect()) == rows(
        [("22", "not-a-date", "SFO", "bad_origin"), ("10", "2024-02-28", "ORDX", "bad_destination")])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_curated_flights_match_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert rows(history.curate_flight_history(spark, path).collect()) == rows(duck(path).sql(history.CURATED_FLIGHTS_SQL).fetchall())


def test_rankings_follow_the_files(spark, data_dir, workdir):
    raw = raw_flights(spark, f"{data_dir}/sf0.001").select("Year", "Month", "Origin", "Dest", "Carrier", "ArrDelayMinutes")
    paths = {}
    for n in range(4):
        paths[str(n)] = f"{workdir}/in{n}"
        raw.where(F.col("Month") % 4 == n).write.parquet(paths[str(n)])
    table = lambda names, root: rows(history.refresh_route_rankings(spark, {n: paths[n] for n in names}, f"{workdir}/{root}").collect())
    first = table("012", "kept")
    assert table("012", "kept") == first == table("012", "afresh-1")
    moved = dict(paths)
    paths["1"] = paths["3"]  # the same name, other files
    assert table("13", "kept") == table("13", "afresh-2") != first
    paths.update(moved)
    assert table("012", "kept") == first
    assert table("", "kept") == []
