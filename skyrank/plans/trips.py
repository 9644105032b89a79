"""Batch jobs over flight legs: de-duplicated legs, least-delayed legs and two-leg trips."""

from pyspark.sql import DataFrame, SparkSession

from skyrank.operators import legs as L
from skyrank.operators import trips as T
from skyrank.operators.flights import project_flight_columns
from skyrank.session import scratch_path
from skyrank.sources.csv import read_one_year
from skyrank.sources.keyed import upsert, write_changed, write_snapshot, write_to_store
from skyrank.sources.tables import raw_flights, read_table

TRIP_YEAR = "2008"
GAP_DAYS = 2
CUTOFF = 1200
TRIP_KEYS = ("x", "y", "z", "dt")

# DuckDB text of one leg per flight row, the parse rules of skyrank.functions.parse.
_LEG_SELECT_SQL = r"""
  Origin AS origin, Dest AS dest,
  CASE WHEN regexp_full_match(DepTime, '[+-]?[0-9]+') THEN TRY_CAST(DepTime AS INTEGER) END AS dep_time,
  CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END
    AS flight_date,
  UniqueCarrier || FlightNum AS flight_label,
  CASE WHEN regexp_full_match(ArrDelay, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(ArrDelay AS DOUBLE) END
    AS arr_delay"""


def _year_legs(spark: SparkSession, folder: str, year: str = TRIP_YEAR) -> DataFrame:
    return L.flight_legs(L.year_rows(project_flight_columns(raw_flights(spark, folder)), year))


def _all_legs(spark: SparkSession, folder: str, with_year: bool = False) -> DataFrame:
    return L.flight_legs(project_flight_columns(raw_flights(spark, folder)), with_year=with_year)


DISTINCT_LEGS_SQL = f"SELECT DISTINCT {_LEG_SELECT_SQL} FROM ontime_raw"


def distinct_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct legs over all years."""
    return _all_legs(spark, folder).distinct()


_USABLE_SQL = "origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL AND arr_delay IS NOT NULL"
MORNING_LEGS_SQL = f"""
SELECT DISTINCT * FROM (SELECT {_LEG_SELECT_SQL} FROM ontime_raw WHERE Year = '2008')
WHERE {_USABLE_SQL} AND dep_time <= 1200
"""
AFTERNOON_LEGS_SQL = f"""
SELECT DISTINCT * FROM (SELECT {_LEG_SELECT_SQL} FROM ontime_raw WHERE Year = '2008')
WHERE {_USABLE_SQL} AND dep_time >= 1200
"""


def morning_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct 2008 legs departing at or before noon."""
    return L.morning_legs(_year_legs(spark, folder), CUTOFF)


def afternoon_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct 2008 legs departing at or after noon."""
    return L.afternoon_legs(_year_legs(spark, folder), CUTOFF)


LEAST_DELAYED_LEGS_SQL = f"""
SELECT DISTINCT * FROM (SELECT {_LEG_SELECT_SQL} FROM ontime_raw)
WHERE {_USABLE_SQL}
QUALIFY arr_delay = min(arr_delay) OVER (PARTITION BY origin, dest, flight_date)
"""


def least_delayed_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and day, the legs with the smallest arrival delay, ties kept."""
    return L.least_delayed_legs(_all_legs(spark, folder))


_TRIP_LEGS_SQL = f"""
legs AS (
  SELECT DISTINCT * FROM (SELECT {_LEG_SELECT_SQL} FROM ontime_raw WHERE Year = '2008')
  WHERE {_USABLE_SQL} AND dep_time IS NOT NULL
)"""

CONNECTION_PAIRS_PER_HUB_SQL = f"""
WITH {_TRIP_LEGS_SQL},
f AS (SELECT dest AS hub, count(*) AS first_legs FROM legs WHERE dep_time <= 1200 GROUP BY 1),
s AS (SELECT origin AS hub, count(*) AS second_legs FROM legs WHERE dep_time >= 1200 GROUP BY 1)
SELECT hub, first_legs, second_legs, first_legs * second_legs AS pairs FROM f JOIN s USING (hub)
"""

TWO_DAY_CONNECTION_PAIRS_SQL = f"""
WITH {_TRIP_LEGS_SQL}
SELECT a.dest AS hub, a.flight_date, count(*) AS pairs
FROM legs a JOIN legs b ON b.origin = a.dest AND b.flight_date = a.flight_date + 2
WHERE a.dep_time <= 1200 AND b.dep_time >= 1200
GROUP BY 1, 2
"""


def connection_pairs_per_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Per hub, 2008 morning arrivals times afternoon departures, dates ignored."""
    return T.connection_pairs_per_hub(_year_legs(spark, folder), CUTOFF)


def two_day_connection_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per hub and first-leg date in 2008, the pairs whose second leg leaves two days later."""
    return T.two_day_connection_pairs(_year_legs(spark, folder), GAP_DAYS, CUTOFF)


# Joins first and minimizes afterwards, the naive plan, independent of the reduce-first job.
BEST_TWO_LEG_TRIPS_SQL = f"""
WITH {_TRIP_LEGS_SQL},
trips AS (
  SELECT a.origin AS x, a.dest AS y, b.dest AS z, a.flight_date AS d, a.arr_delay + b.arr_delay AS arr_delay,
         a.flight_label AS x_y_flight, b.flight_label AS y_z_flight
  FROM legs a JOIN legs b ON b.origin = a.dest AND b.flight_date = a.flight_date + 2
  WHERE a.dep_time <= 1200 AND b.dep_time >= 1200
  QUALIFY a.arr_delay + b.arr_delay
    = min(a.arr_delay + b.arr_delay) OVER (PARTITION BY a.origin, a.dest, b.dest, a.flight_date)
)
SELECT DISTINCT x, y, z, strftime(d, '%d/%m') AS dt, arr_delay, x_y_flight, y_z_flight FROM trips
"""


def best_two_leg_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The least-delayed 2008 two-leg trips with a two-day gap, per start date, ties kept."""
    return T.best_two_leg_trips(_year_legs(spark, folder), GAP_DAYS, CUTOFF)


BEST_TWO_LEG_TRIPS_EVERY_YEAR_SQL = f"""
WITH legs AS (
  SELECT DISTINCT * FROM (
    SELECT CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS year,
           {_LEG_SELECT_SQL} FROM ontime_raw)
  WHERE year IS NOT NULL AND {_USABLE_SQL} AND dep_time IS NOT NULL
), trips AS (
  SELECT a.year, a.origin AS x, a.dest AS y, b.dest AS z, a.flight_date AS d,
         a.arr_delay + b.arr_delay AS arr_delay, a.flight_label AS x_y_flight, b.flight_label AS y_z_flight
  FROM legs a JOIN legs b ON b.year = a.year AND b.origin = a.dest AND b.flight_date = a.flight_date + 2
  WHERE a.dep_time <= 1200 AND b.dep_time >= 1200
  QUALIFY a.arr_delay + b.arr_delay
    = min(a.arr_delay + b.arr_delay) OVER (PARTITION BY a.year, a.origin, a.dest, b.dest, a.flight_date)
)
SELECT DISTINCT year, x, y, z, strftime(d, '%d/%m') AS dt, arr_delay, x_y_flight, y_z_flight FROM trips
"""


def best_two_leg_trips_every_year(spark: SparkSession, folder: str) -> DataFrame:
    """The least-delayed two-leg trips of every year in one run; both legs share the year."""
    legs = _all_legs(spark, folder, with_year=True).where("year IS NOT NULL")
    return T.best_two_leg_trips(legs, GAP_DAYS, CUTOFF, by=["year"])


STORE_BEST_TWO_LEG_TRIPS_SQL = f"""
WITH new AS (
  SELECT x, y, z, dt, arg_min(arr_delay, (x_y_flight, y_z_flight)) AS arr_delay,
         min((x_y_flight, y_z_flight)) AS f
  FROM ({BEST_TWO_LEG_TRIPS_SQL}) GROUP BY 1, 2, 3, 4
)
SELECT x, y, z, dt, arr_delay, f[1] AS x_y_flight, f[2] AS y_z_flight FROM new
UNION ALL
SELECT * FROM trips_saved s WHERE NOT EXISTS (
  SELECT 1 FROM new n WHERE n.x = s.x AND n.y = s.y AND n.z = s.z AND n.dt = s.dt)
"""


def store_best_two_leg_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The saved trip table after upserting the 2008 best trip per (x, y, z, dt).

    The merged table is written as a new snapshot (the saved table is never overwritten)
    and read back.
    """
    new = T.best_trip_per_key(_year_legs(spark, folder), GAP_DAYS, CUTOFF)
    merged = upsert(read_table(spark, folder, "trips_saved"), new, TRIP_KEYS)
    out = scratch_path(spark, "trips")
    write_snapshot(merged, out)
    return spark.read.parquet(out)


def best_two_leg_trips_job(spark: SparkSession, raw_root: str, year: str | int = TRIP_YEAR,
                           keyed_root: str | None = None, keyspace: str | None = None,
                           store_format: str | None = None) -> DataFrame:
    """Read one year's raw flight CSVs (``raw_root/<year>/*.csv``), find the best trips and store them.

    The trip table is keyed by (x, y, z, dt) with one row per key (the tied row with the
    smallest flight labels). It goes to a store connector when ``keyspace`` is given
    (table ``x_y_z_tbl``, the name existing readers of the store expect), else to the files
    under ``keyed_root``, of which only the parts with changed trips are written. Returns the trips with all ties as a lazy
    DataFrame; reading it scans the year's files again.
    """
    legs = L.flight_legs(project_flight_columns(read_one_year(spark, raw_root, year)))
    found = T.best_two_leg_trips(legs, GAP_DAYS, CUTOFF)
    per_key = T.best_trip_per_key(legs, GAP_DAYS, CUTOFF)
    if keyspace:
        write_to_store(per_key, "x_y_z_tbl", keyspace, **({"fmt": store_format} if store_format else {}))
    elif keyed_root:
        write_changed(spark, per_key, TRIP_KEYS, keyed_root)
    return found
