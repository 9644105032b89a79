import datetime
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyrank.operators import legs as L
from skyrank.operators import trips as T
from skyrank.operators.flights import project_flight_columns
from skyrank.plans import trips as P
from tests.golden import golden_raw
from tests.helpers import duck, physical_plan, rows


@pytest.fixture(scope="module")
def golden_legs(spark):
    return L.flight_legs(L.year_rows(project_flight_columns(golden_raw(spark)), "2024"))


def test_best_trips_golden(golden_legs):
    got = rows(T.best_two_leg_trips(golden_legs).collect())
    assert got == rows([
        ("BOS", "ORD", "BOS", "28/02", -5.0, "AA10", "AA13"),
        ("BOS", "ORD", "BOS", "28/02", -5.0, "UA20", "AA13"),
        ("BOS", "ORD", "SFO", "28/02", -2.0, "AA10", "UA21"),
        ("BOS", "ORD", "SFO", "28/02", -2.0, "UA20", "UA21"),
    ])


def naive_trips(legs, gap=2, cutoff=1200):
    """Join every first leg with every second leg, then keep the minimum: the brute-force definition."""
    legs = T.trip_legs(legs).distinct()
    a, b = legs.alias("a"), legs.alias("b")
    pairs = a.join(b, (F.col("a.dest") == F.col("b.origin"))
                   & (F.datediff(F.col("b.flight_date"), F.col("a.flight_date")) == gap)) \
        .where((F.col("a.dep_time") <= cutoff) & (F.col("b.dep_time") >= cutoff)) \
        .select(F.col("a.origin").alias("x"), F.col("a.dest").alias("y"), F.col("b.dest").alias("z"),
                F.col("a.flight_date").alias("d"), (F.col("a.arr_delay") + F.col("b.arr_delay")).alias("arr_delay"),
                F.col("a.flight_label").alias("x_y_flight"), F.col("b.flight_label").alias("y_z_flight"))
    w = Window.partitionBy("x", "y", "z", "d")
    return pairs.withColumn("m", F.min("arr_delay").over(w)).where("arr_delay = m").select(
        "x", "y", "z", F.date_format("d", "dd/MM").alias("dt"), "arr_delay", "x_y_flight", "y_z_flight").distinct()


def test_reduced_plan_equals_brute_force(spark, data_dir):
    legs = L.flight_legs(L.year_rows(project_flight_columns(
        spark.read.parquet(f"{data_dir}/sf0.01/ontime_raw.parquet")), "2008"))
    assert rows(T.best_two_leg_trips(legs).collect()) == rows(naive_trips(legs).collect())


def test_pair_counts_equal_brute_force(golden_legs, spark, data_dir):
    legs = L.flight_legs(L.year_rows(project_flight_columns(
        spark.read.parquet(f"{data_dir}/sf0.01/ontime_raw.parquet")), "2008"))
    t = T.trip_legs(legs).distinct()
    a, b = t.alias("a"), t.alias("b")
    brute = a.join(b, (F.col("a.dest") == F.col("b.origin"))
                   & (F.date_add("a.flight_date", 2) == F.col("b.flight_date"))) \
        .where("a.dep_time <= 1200 AND b.dep_time >= 1200") \
        .groupBy(F.col("a.dest").alias("hub"), F.col("a.flight_date").alias("flight_date")).count()
    assert rows(T.two_day_connection_pairs(legs).collect()) == rows(brute.collect())


def test_noon_leg_is_both_first_and_second(spark):
    # Made-up legs: one noon flight into Y and one noon flight out of Y two days later.
    data = [("2008", "2008-01-01", "X", "Y", "1200", "ZZ", "1", "5.00"),
            ("2008", "2008-01-03", "Y", "Z", "1200", "ZZ", "2", "-1.00")]
    df = spark.createDataFrame(data, "Year string, FlightDate string, Origin string, Dest string, "
                                     "DepTime string, UniqueCarrier string, FlightNum string, ArrDelay string")
    legs = L.flight_legs(df)
    assert rows(T.best_two_leg_trips(legs).collect()) == [("X", "Y", "Z", "01/01", 4.0, "ZZ1", "ZZ2")]
    assert rows(T.connection_pairs_per_hub(legs).collect()) == [("Y", 1, 1, 1)]


RESULT_SQL = [
    ("distinct_legs", P.DISTINCT_LEGS_SQL), ("morning_legs", P.MORNING_LEGS_SQL),
    ("afternoon_legs", P.AFTERNOON_LEGS_SQL), ("least_delayed_legs", P.LEAST_DELAYED_LEGS_SQL),
    ("connection_pairs_per_hub", P.CONNECTION_PAIRS_PER_HUB_SQL),
    ("two_day_connection_pairs", P.TWO_DAY_CONNECTION_PAIRS_SQL),
    ("best_two_leg_trips", P.BEST_TWO_LEG_TRIPS_SQL),
    ("best_two_leg_trips_every_year", P.BEST_TWO_LEG_TRIPS_EVERY_YEAR_SQL),
    ("store_best_two_leg_trips", P.STORE_BEST_TWO_LEG_TRIPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", RESULT_SQL, ids=[n for n, _ in RESULT_SQL])
def test_matches_result_sql(spark, data_dir, folder, name, sql):
    path = f"{data_dir}/{folder}"
    assert rows(getattr(P, name)(spark, path).collect()) == rows(duck(path).sql(sql).fetchall())


def test_store_keeps_one_row_per_key_and_saved_nulls(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    out = P.store_best_two_leg_trips(spark, path)
    assert out.count() == out.select("x", "y", "z", "dt").distinct().count()
    saved = spark.read.parquet(f"{path}/trips_saved.parquet")
    untouched = saved.join(P.best_two_leg_trips(spark, path).select("x", "y", "z", "dt"),
                           ["x", "y", "z", "dt"], "left_anti")
    assert untouched.exceptAll(out).count() == 0


def test_sql_over_leg_views_equals_dataframe_plan(spark, data_dir):
    legs = L.flight_legs(L.year_rows(project_flight_columns(
        spark.read.parquet(f"{data_dir}/sf0.01/ontime_raw.parquet")), "2008"))
    assert rows(T.best_two_leg_trips_sql(legs).collect()) == rows(T.best_two_leg_trips(legs).collect())


def test_year_folder_job_stores_one_row_per_key(spark, workdir):
    from skyrank.sources.csv import write_csv
    from skyrank.sources.keyed import read_keyed
    write_csv(golden_raw(spark), f"{workdir}/raw/2024")
    found = P.best_two_leg_trips_job(spark, f"{workdir}/raw", 2024, keyed_root=f"{workdir}/trips")
    assert found.count() == 4
    stored = rows(read_keyed(spark, f"{workdir}/trips").collect())
    assert stored == rows([("BOS", "ORD", "BOS", "28/02", -5.0, "AA10", "AA13"),
                           ("BOS", "ORD", "SFO", "28/02", -2.0, "AA10", "UA21")])


def test_best_trip_per_key_equals_smallest_tie(spark, data_dir):
    legs = L.flight_legs(L.year_rows(project_flight_columns(
        spark.read.parquet(f"{data_dir}/sf0.01/ontime_raw.parquet")), "2008"))
    direct = T.best_trip_per_key(legs)
    via_ties = T.one_trip_per_key(T.best_two_leg_trips(legs))
    assert rows(direct.collect()) == rows(via_ties.select(*direct.columns).collect())


def test_typed_year_partitions_give_same_trips_and_prune(spark, data_dir, workdir):
    from skyrank.plans.etl import clean_flights_job, typed_flights_job
    from skyrank.sources.csv import write_csv
    raw = spark.read.parquet(f"{data_dir}/sf0.01/ontime_raw.parquet")
    for year in ("2007", "2008"):
        write_csv(raw.where(f"Year = '{year}'"), f"{workdir}/raw/{year}")
    clean_flights_job(spark, f"{workdir}/raw", f"{workdir}/clean")
    typed_flights_job(spark, f"{workdir}/clean", f"{workdir}/typed")
    typed = spark.read.parquet(f"{workdir}/typed")
    from_typed = T.best_two_leg_trips(L.flight_legs(L.year_rows(typed, 2008)))
    from_text = T.best_two_leg_trips(L.flight_legs(L.year_rows(project_flight_columns(raw), "2008")))
    assert rows(from_typed.collect()) == rows(from_text.collect())
    scan = physical_plan(L.year_rows(typed, 2008))
    assert "PartitionFilters: [isnotnull(Year" in scan and "(Year#" in scan


def legs_frame(spark, data):
    return spark.createDataFrame(
        [(o, d, t, datetime.date.fromisoformat(day), label, delay) for o, d, t, day, label, delay in data],
        "origin string, dest string, dep_time int, flight_date date, flight_label string, arr_delay double")


def test_trips_of_two_years_meet_in_one_row(spark):
    legs = legs_frame(spark, [
        ("A", "B", 800, "2007-03-01", "ZZ1", 1.0), ("B", "C", 1300, "2007-03-03", "ZZ2", 2.0),
        ("A", "B", 900, "2008-03-01", "ZZ1", 2.0), ("B", "C", 1300, "2008-03-03", "ZZ2", 1.0),
        ("A", "B", 900, "2008-03-01", "ZZ1", 2.0), ("B", "D", 1300, "2008-03-03", None, 4.0),
        ("E", "B", 700, "2008-03-01", None, -0.0), ("B", "F", 1400, "2008-03-03", "ZZ3", -0.0),
    ])
    got = T.best_two_leg_trips(legs).where("x = 'A' or z = 'F'").collect()
    assert rows(got) == rows([
        ("A", "B", "C", "01/03", 3.0, "ZZ1", "ZZ2"), ("A", "B", "D", "01/03", 6.0, "ZZ1", None),
        ("A", "B", "F", "01/03", 2.0, "ZZ1", "ZZ3"), ("E", "B", "F", "01/03", 0.0, None, "ZZ3"),
    ])
    assert [math.copysign(1, r.arr_delay) for r in got if r.x == "E"] == [1.0]


def test_best_trip_of_two_years_is_the_one_with_the_smallest_labels(spark):
    legs = legs_frame(spark, [
        ("A", "B", 800, "2007-03-01", "ZZ2", 1.0), ("B", "C", 1300, "2007-03-03", "ZZ1", 1.0),
        ("A", "B", 900, "2008-03-01", "ZZ1", 5.0), ("B", "C", 1300, "2008-03-03", "ZZ3", 5.0),
        ("A", "B", 900, "2008-03-01", "ZZ1", 5.0), ("B", "C", 1300, "2008-03-03", "ZZ4", 5.0),
        ("E", "B", 700, "2008-03-01", None, -0.0), ("E", "B", 700, "2008-03-01", "ZZ9", 0.0),
    ])
    assert rows(T.best_trip_per_key(legs).collect()) == rows([
        ("A", "B", "C", "01/03", 10.0, "ZZ1", "ZZ3"), ("E", "B", "C", "01/03", 5.0, None, "ZZ3")])


@pytest.mark.parametrize("find", [T.best_two_leg_trips, T.best_trip_per_key])
def test_trips_of_one_date_are_not_compared_after_the_join(spark, data_dir, find):
    legs = L.flight_legs(project_flight_columns(spark.read.parquet(f"{data_dir}/sf0.001/ontime_raw.parquet")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(find(legs))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    after_join = plan[:plan.index("SortMergeJoin")]
    assert "Exchange" not in after_join and "Aggregate" not in after_join
