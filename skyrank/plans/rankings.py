"""Batch punctuality rankings over raw flight records.

All jobs read ``ontime_raw`` and reduce it to the cleaned columns they need; the
Parquet scan then reads only those columns.
"""

from pyspark.sql import DataFrame, SparkSession

from skyrank.operators import punctuality as P
from skyrank.operators.flights import on_time_arrivals as _arrivals
from skyrank.operators.flights import on_time_departures as _departures
from skyrank.operators.flights import project_flight_columns
from skyrank.session import scratch_path, shared_root
from skyrank.sources.csv import read_csv
from skyrank.sources.keyed import write_to_store, write_upsert
from skyrank.sources.tables import raw_flights, read_table

# DuckDB predicates shared by the result SQL below: text that is a decimal number equal to zero.
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
ARRIVED_ON_TIME_SQL = f"(regexp_full_match(ArrDelayMinutes, {_NUMBER}) AND TRY_CAST(ArrDelayMinutes AS DOUBLE) = 0)"
DEPARTED_ON_TIME_SQL = f"(regexp_full_match(DepDelayMinutes, {_NUMBER}) AND TRY_CAST(DepDelayMinutes AS DOUBLE) = 0)"

CLEANED_COLUMNS_SQL = (
    "Year, FlightDate, Carrier, Flights, Origin, Dest, AirlineID AS AirlineId, DepTime, DepDelayMinutes, "
    "ArrTime, ArrDelayMinutes, DayOfWeek, FlightNum, UniqueCarrier, ArrDelay"
)


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return project_flight_columns(raw_flights(spark, folder))


TOP_AIRLINES_SQL = f"""
SELECT AirlineID AS airline_id, count(*) AS on_time_count
FROM ontime_raw WHERE {ARRIVED_ON_TIME_SQL}
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""


def top_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten airline ids with the most on-time arrivals, in rank order."""
    return P.top_airlines(_flights(spark, folder), 10)


AIRLINE_LEADERBOARD_SQL = f"""
SELECT AirlineID AS airline_id, count(*) AS on_time_count
FROM ontime_raw WHERE {ARRIVED_ON_TIME_SQL}
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""


def on_time_arrivals_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Every airline id with its on-time arrival count, in rank order, no cut."""
    return P.airline_leaderboard(_flights(spark, folder))


WEEKDAY_RANKING_SQL = f"""
SELECT CASE WHEN regexp_full_match(DayOfWeek, '[+-]?[0-9]+') THEN TRY_CAST(DayOfWeek AS INTEGER) END
         AS day_of_week,
       count(*) AS on_time_count
FROM ontime_raw WHERE {ARRIVED_ON_TIME_SQL}
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""


def weekday_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays by on-time arrivals, in rank order."""
    return P.weekday_ranking(_flights(spark, folder))


def _top_list_sql(keys: list[tuple[str, str]], member: str, name: str, predicate: str) -> str:
    key_src = ", ".join(src for src, _ in keys)
    key_out = ", ".join(f"{src} AS {out}" for src, out in keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in [*(src for src, _ in keys), member])
    return f"""
WITH counts AS (
  SELECT {key_src}, {member}, count(*) AS n
  FROM ontime_raw WHERE {predicate} AND {not_null}
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key_src} ORDER BY n DESC, {member}) AS pos FROM counts
)
SELECT {key_out}, list({member} ORDER BY pos) AS {name}
FROM ranked WHERE pos <= 10 GROUP BY ALL
"""


TOP_CARRIERS_BY_AIRPORT_SQL = _top_list_sql([("Origin", "airport")], "Carrier", "top10carriers", DEPARTED_ON_TIME_SQL)
TOP_DESTINATIONS_BY_AIRPORT_SQL = _top_list_sql([("Origin", "airport")], "Dest", "top10ontimedest", DEPARTED_ON_TIME_SQL)
TOP_CARRIERS_BY_ROUTE_SQL = _top_list_sql(
    [("Origin", "origin"), ("Dest", "dest")], "Carrier", "carriers", ARRIVED_ON_TIME_SQL)


def top_carriers_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin airport, up to ten carriers by on-time departures."""
    return P.top_carriers_by_airport(_flights(spark, folder), 10)


def top_destinations_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin airport, up to ten destinations by on-time departures."""
    return P.top_destinations_by_airport(_flights(spark, folder), 10)


def top_carriers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route, up to ten carriers by on-time arrivals."""
    return P.top_carriers_by_route(_flights(spark, folder), 10)


ON_TIME_ARRIVAL_ROWS_SQL = f"SELECT {CLEANED_COLUMNS_SQL} FROM ontime_raw WHERE {ARRIVED_ON_TIME_SQL}"
ON_TIME_DEPARTURE_ROWS_SQL = f"SELECT {CLEANED_COLUMNS_SQL} FROM ontime_raw WHERE {DEPARTED_ON_TIME_SQL}"


def on_time_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """All cleaned flight rows that arrived on time, values unchanged."""
    return _arrivals(_flights(spark, folder))


def on_time_departures(spark: SparkSession, folder: str) -> DataFrame:
    """All cleaned flight rows that departed on time, values unchanged."""
    return _departures(_flights(spark, folder))


DEPARTURES_BY_ORIGIN_CARRIER_SQL = f"""
SELECT Origin AS origin, Carrier AS carrier, count(*) AS on_time_count
FROM ontime_raw WHERE {DEPARTED_ON_TIME_SQL} GROUP BY 1, 2
"""
DEPARTURES_BY_ORIGIN_DEST_SQL = f"""
SELECT Origin AS origin, Dest AS dest, count(*) AS on_time_count
FROM ontime_raw WHERE {DEPARTED_ON_TIME_SQL} GROUP BY 1, 2
"""
ARRIVALS_BY_ROUTE_CARRIER_SQL = f"""
SELECT Origin AS origin, Dest AS dest, Carrier AS carrier, count(*) AS on_time_count
FROM ontime_raw WHERE {ARRIVED_ON_TIME_SQL} GROUP BY 1, 2, 3
"""


def on_time_departures_by_origin_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """On-time departure counts for every (origin, carrier) pair."""
    return P.departures_by_origin_carrier(_flights(spark, folder))


def on_time_departures_by_origin_dest(spark: SparkSession, folder: str) -> DataFrame:
    """On-time departure counts for every directed (origin, dest) pair."""
    return P.departures_by_origin_dest(_flights(spark, folder))


def on_time_arrivals_by_route_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """On-time arrival counts for every (origin, dest, carrier) triple."""
    return P.arrivals_by_route_carrier(_flights(spark, folder))


AIRPORTS_WITH_ON_TIME_DEPARTURES_SQL = f"""
SELECT DISTINCT Origin AS airport FROM ontime_raw WHERE {DEPARTED_ON_TIME_SQL} AND Origin IS NOT NULL
"""
ROUTES_WITH_ON_TIME_ARRIVALS_SQL = f"""
SELECT DISTINCT Origin AS origin, Dest AS dest FROM ontime_raw
WHERE {ARRIVED_ON_TIME_SQL} AND Origin IS NOT NULL AND Dest IS NOT NULL
"""


def airports_with_on_time_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Origin airports with at least one on-time departure."""
    return P.airports_with_on_time_departures(_flights(spark, folder))


def routes_with_on_time_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Directed routes with at least one on-time arrival."""
    return P.routes_with_on_time_arrivals(_flights(spark, folder))


HUB_CARRIER_LOOKUP_SQL = f"""
WITH hub AS (
  SELECT Origin FROM ontime_raw WHERE Origin IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT Carrier AS carrier, count(*) AS on_time_count
FROM ontime_raw WHERE Origin = (SELECT Origin FROM hub) AND Carrier IS NOT NULL AND {DEPARTED_ON_TIME_SQL}
GROUP BY 1 ORDER BY 2 DESC, 1
"""
BUSIEST_ROUTE_CARRIER_LOOKUP_SQL = f"""
WITH route AS (
  SELECT Origin, Dest FROM ontime_raw WHERE Origin IS NOT NULL AND Dest IS NOT NULL
  GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1
)
SELECT Carrier AS carrier, count(*) AS on_time_count
FROM ontime_raw JOIN route USING (Origin, Dest)
WHERE Carrier IS NOT NULL AND {ARRIVED_ON_TIME_SQL}
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def hub_carrier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """On-time departures by carrier from the busiest origin airport."""
    return P.hub_carrier_lookup(_flights(spark, folder))


def busiest_route_carrier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """On-time arrivals by carrier on the busiest directed route."""
    return P.busiest_route_carrier_lookup(_flights(spark, folder))


# Keys of the three keyed ranking tables.
AIRPORT_KEYS = ("airport",)
ROUTE_KEYS = ("origin", "dest")

UPSERT_AIRPORT_RANKINGS_SQL = f"""
WITH new AS ({TOP_CARRIERS_BY_AIRPORT_SQL})
SELECT airport, top10carriers FROM new
UNION ALL
SELECT * FROM airport_rankings_saved s WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.airport = s.airport)
"""

UPSERT_ROUTE_RANKINGS_SQL = f"""
WITH new AS ({TOP_CARRIERS_BY_ROUTE_SQL})
SELECT origin, dest, carriers FROM new
UNION ALL
SELECT * FROM route_rankings_saved s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.origin = s.origin AND n.dest = s.dest)
"""


def _upsert_into_saved(spark: SparkSession, folder: str, saved: str, new: DataFrame, keys) -> DataFrame:
    root = scratch_path(spark, saved)
    return spark.read.parquet(
        write_upsert(spark, new, keys, root, initial=read_table(spark, folder, saved)))


def upsert_airport_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The saved airport-keyed carrier table after upserting the current rankings (a new snapshot)."""
    return _upsert_into_saved(spark, folder, "airport_rankings_saved",
                              top_carriers_by_airport(spark, folder), AIRPORT_KEYS)


def upsert_route_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The saved route-keyed carrier table after upserting the current rankings (a new snapshot)."""
    return _upsert_into_saved(spark, folder, "route_rankings_saved",
                              top_carriers_by_route(spark, folder), ROUTE_KEYS)


# Keyed tables written by the batch rankings job (names as existing readers of the store
# expect them), with their keys.
KEYED_RANKINGS = {
    "top_carriers_by_airport": ("otdperf", AIRPORT_KEYS),
    "top_destinations_by_airport": ("otdestperf2", AIRPORT_KEYS),
    "top_carriers_by_route": ("source_destination_airline2", ROUTE_KEYS),
}


def batch_rankings_job(spark: SparkSession, cleaned_path: str, out_root: str | None = None,
                       k: int = 10, keyspace: str | None = None, store_format: str | None = None,
                       show: bool = True) -> dict[str, DataFrame]:
    """Read the cleaned CSV folder once, print two rankings and upsert three into keyed tables.

    The flights are reduced once to :func:`on_time_summary`, which is checkpointed to
    the shared folder: it is small, it cuts the lineage back to the CSV scan, and all
    five rankings read it. Keyed tables go to a store connector when ``keyspace`` is
    given, else to file snapshots under ``out_root``. Returns the five rankings.
    """
    shared_root(spark)
    summary = P.on_time_summary(project_flight_columns(read_csv(spark, cleaned_path))).checkpoint()
    results = P.rankings_from_summary(summary, k)
    if show:
        results["top_airlines"].show(k, truncate=False)
        results["weekday_ranking"].show(k, truncate=False)
    for name, (table, keys) in KEYED_RANKINGS.items():
        if keyspace:
            write_to_store(results[name], table, keyspace, **({"fmt": store_format} if store_format else {}))
        else:
            write_upsert(spark, results[name], keys, f"{(out_root or scratch_path(spark, 'rankings'))}/{table}")
    return results
