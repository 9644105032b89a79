"""Jobs on the order of flights in time, and on the route network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators import network, timetable
from skyrank.sources.tables import raw_flights

_CLOCK = r"'([01]?[0-9]|2[0-3])[0-5][0-9]|[0-5]?[0-9]|2400'"
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_DEPARTS = f"""CASE WHEN regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND regexp_full_match(CRSDepTime, {_CLOCK})
  THEN TRY_CAST(FlightDate AS DATE)::TIMESTAMP + to_minutes(CRSDepTime::INT // 100 * 60 + CRSDepTime::INT % 100) END"""


def _number(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, {_NUMBER}) THEN {column}::DOUBLE END"


def earliest_arrivals_any_legs(spark: SparkSession, folder: str, year: str = "2008") -> DataFrame:
    """For each day of ``year`` and pair of airports, the earliest arrival by the timetable, with any number of changes."""
    return timetable.earliest_arrivals(raw_flights(spark, folder).where(F.col("Year") == year))


DELAY_CHAINS_SQL = f"""
WITH flights AS (
  SELECT TailNum, {_DEPARTS} AS moment, {_number("DepDelayMinutes")} AS late, coalesce({_number("ArrDelayMinutes")}, 0) AS arrived
  FROM (SELECT DISTINCT * FROM ontime_raw)
), moments AS (
  SELECT TailNum, moment, max(arrived) AS arrived FROM flights WHERE TailNum IS NOT NULL AND moment IS NOT NULL AND late IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT *, lag(moment) OVER w AS before, lag(arrived) OVER w AS handed_on FROM moments WINDOW w AS (PARTITION BY TailNum ORDER BY moment)
), chains AS (
  SELECT *, coalesce(moment - before <= INTERVAL 12 HOURS, false) AS linked,
         count(*) FILTER (NOT coalesce(moment - before <= INTERVAL 12 HOURS, false)) OVER (PARTITION BY TailNum ORDER BY moment) AS chain FROM steps
)
SELECT TailNum AS tail_num, min(moment) AS chain_start, count(*) AS flights, sum(late) AS late_minutes,
       sum(CASE WHEN linked THEN least(late, handed_on) ELSE 0 END) AS inherited_minutes
FROM chains JOIN (SELECT TailNum, moment, late FROM flights WHERE late IS NOT NULL) USING (TailNum, moment) GROUP BY TailNum, chain
"""


def delay_chains_by_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft and chain of flights without a rest of over twelve hours, its delays and how much of them was handed on."""
    return timetable.delay_chains(raw_flights(spark, folder))


LAST_KNOWN_DELAY_SQL = f"""
WITH left_at AS (
  SELECT Origin, {_DEPARTS} + to_microseconds(({_number("DepDelay")} * 60000000)::BIGINT) AS moment, max({_number("DepDelay")}) AS delay
  FROM ontime_raw GROUP BY 1, 2
), asked AS (SELECT *, {_DEPARTS} AS planned FROM ontime_raw)
SELECT FlightDate, UniqueCarrier, FlightNum, a.Origin, Dest, CRSDepTime, moment AS last_departure, delay AS last_delay
FROM asked a ASOF LEFT JOIN (SELECT * FROM left_at WHERE moment IS NOT NULL) l ON a.Origin = l.Origin AND a.planned > l.moment
"""


def flights_with_last_known_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight with the delay of the latest departure from its airport, as known at its own planned departure."""
    columns = ["FlightDate", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime"]
    return timetable.with_last_known_delay(raw_flights(spark, folder).select(*columns, "DepDelay")).drop("DepDelay")


def airport_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Airports by their PageRank in the network of all flights."""
    return network.importance(raw_flights(spark, folder))
