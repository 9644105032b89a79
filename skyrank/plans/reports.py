"""Carrier reports over raw flight records: shares and medians beside the count rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.functions.parse import is_zero_text, parse_decimal, parse_whole
from skyrank.plans.rankings import ARRIVED_ON_TIME_SQL
from skyrank.sources.tables import raw_flights

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

ON_TIME_SHARE_BY_CARRIER_SQL = f"""
SELECT Carrier AS carrier, count(*) AS arrivals, count(*) FILTER ({ARRIVED_ON_TIME_SQL}) AS on_time_count,
       count(*) FILTER ({ARRIVED_ON_TIME_SQL}) / count(*) AS on_time_share
FROM ontime_raw WHERE regexp_full_match(ArrDelayMinutes, {_NUMBER}) GROUP BY 1
"""


def on_time_share_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier code, its arrivals, how many were on time, and their share; duplicates count each time."""
    arrivals = raw_flights(spark, folder).where(parse_decimal("ArrDelayMinutes").isNotNull())
    counts = arrivals.groupBy(F.col("Carrier").alias("carrier")).agg(
        F.count("*").alias("arrivals"), F.count_if(is_zero_text("ArrDelayMinutes")).alias("on_time_count"))
    return counts.withColumn("on_time_share", F.col("on_time_count") / F.col("arrivals"))


MONTHLY_CARRIER_REPORT_SQL = f"""
WITH months AS (
  SELECT Carrier AS carrier, TRY_CAST(Year AS INTEGER) AS year, TRY_CAST(Month AS INTEGER) AS month, count(*) AS flights,
         count(*) FILTER (TRY_CAST(Cancelled AS DOUBLE) = 1) AS cancelled,
         count(*) FILTER ({ARRIVED_ON_TIME_SQL}) / nullif(count(*) FILTER (regexp_full_match(ArrDelayMinutes, {_NUMBER})), 0)
           AS on_time_share,
         median(CASE WHEN regexp_full_match(ArrDelay, {_NUMBER}) THEN CAST(ArrDelay AS DOUBLE) END) AS median_arr_delay
  FROM ontime_raw WHERE regexp_full_match(Year, '[+-]?[0-9]+') AND regexp_full_match(Month, '[+-]?[0-9]+') GROUP BY 1, 2, 3
)
SELECT a.*, b.on_time_share AS previous_on_time_share
FROM months a LEFT JOIN months b ON a.carrier IS NOT DISTINCT FROM b.carrier AND a.year * 12 + a.month = b.year * 12 + b.month + 1
"""


def monthly_carrier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and month: flights, cancellations, on-time share beside the month before, median arrival delay.

    The exact median comes from counts per distinct delay, which are combined before the
    shuffle, so a large carrier sends one row per delay value and not one per flight. A month
    without a row or a share leaves the next month's comparison null.
    """
    keys = ["carrier", "year", "month"]
    rows = raw_flights(spark, folder).select(
        F.col("Carrier").alias("carrier"), parse_whole("Year").alias("year"), parse_whole("Month").alias("month"),
        parse_decimal("ArrDelay").alias("delay"), parse_decimal("Cancelled").alias("cancelled"),
        parse_decimal("ArrDelayMinutes").alias("late")).where("year is not null and month is not null")
    by_delay = rows.groupBy(*keys, "delay").agg(
        F.count("*").alias("n"), F.count_if(F.col("cancelled") == 1).alias("cancelled"), F.count("late").alias("arrivals"),
        F.count_if(F.col("late") == 0).alias("on_time"))
    months = by_delay.groupBy(*keys).agg(
        F.sum("n").alias("flights"), F.sum("cancelled").alias("cancelled"),
        F.try_divide(F.sum("on_time"), F.sum("arrivals")).alias("on_time_share"),
        F.percentile("delay", F.lit(0.5), F.col("n")).alias("median_arr_delay"))
    number = F.col("year").cast("long") * 12 + F.col("month")
    before = months.select(F.col("carrier").alias("of"), (number + 1).alias("next"),
                           F.col("on_time_share").alias("previous_on_time_share"))
    same = F.col("carrier").eqNullSafe(F.col("of")) & (number == F.col("next"))
    return months.join(before, same, "left").drop("of", "next")


PUNCTUALITY_LEVELS_SQL = f"""
SELECT grouping(carrier) = 0 AS by_carrier, grouping(airport) = 0 AS by_airport, grouping(year) = 0 AS by_month, carrier, airport, year, month,
       count(*) AS departures, count(*) FILTER (late = 0) AS on_time_count, count(*) FILTER (late = 0) / count(*) AS on_time_share
FROM (
  SELECT Carrier AS carrier, Origin AS airport, CASE WHEN regexp_full_match(Year, '[+-]?[0-9]+') THEN TRY_CAST(Year AS INT) END AS year,
         CASE WHEN regexp_full_match(Month, '[+-]?[0-9]+') THEN TRY_CAST(Month AS INT) END AS month, DepDelayMinutes::DOUBLE AS late
  FROM ontime_raw WHERE regexp_full_match(DepDelayMinutes, {_NUMBER})
)
GROUP BY GROUPING SETS ((carrier, airport, year, month), (carrier, airport), (carrier, year, month), (airport, year, month), (carrier), (airport), (year, month), ())
"""


def punctuality_levels(flights: DataFrame) -> DataFrame:
    """On-time share of departures for every combination of carrier, airport and month, down to the grand total.

    ``by_carrier``, ``by_airport`` and ``by_month`` tell a total from a group of null values. Flights are counted per
    cell first, so the eight levels are built from the cells and not from the flights.
    """
    month = ["year", "month"]
    cells = (flights.select(F.col("Carrier").alias("carrier"), F.col("Origin").alias("airport"), parse_whole("Year").alias("year"),
                            parse_whole("Month").alias("month"), parse_decimal("DepDelayMinutes").alias("late"))
             .where("late is not null").groupBy("carrier", "airport", *month)
             .agg(F.count("*").alias("n"), F.count_if(F.col("late") == 0).alias("on_time")))
    levels = [c + a + m for c in (["carrier"], []) for a in (["airport"], []) for m in (month, [])]
    sums = cells.groupingSets([[F.col(c) for c in level] for level in levels], "carrier", "airport", *month).agg(
        (F.grouping("carrier") == 0).alias("by_carrier"), (F.grouping("airport") == 0).alias("by_airport"), (F.grouping("year") == 0).alias("by_month"),
        F.sum("n").alias("departures"), F.sum("on_time").alias("on_time_count"))
    return (sums.where("departures > 0").withColumn("on_time_share", F.col("on_time_count") / F.col("departures"))
            .select("by_carrier", "by_airport", "by_month", "carrier", "airport", *month, "departures", "on_time_count", "on_time_share"))


def punctuality_at_every_level(spark: SparkSession, folder: str) -> DataFrame:
    """One report from single cells of carrier, airport and month to the grand total."""
    return punctuality_levels(raw_flights(spark, folder))
