"""What delays do to passengers: connections that break, and the chance of a late arrival."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.functions.parse import parse_clock, parse_date, parse_decimal
from skyrank.operators.flights import record_key
from skyrank.sources.tables import raw_flights, staged

_CLOCK = r"'([01]?[0-9]|2[0-3])[0-5][0-9]|[0-5]?[0-9]|2400'"
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

MISSED_CONNECTIONS_SQL = f"""
WITH flights AS (
  SELECT Origin, Dest, date_diff('day', DATE '1970-01-01', TRY_CAST(FlightDate AS DATE)) * 1440 AS day,
         CASE WHEN regexp_full_match(CRSDepTime, {_CLOCK}) THEN CRSDepTime::INT // 100 * 60 + CRSDepTime::INT % 100 END AS dep,
         CASE WHEN regexp_full_match(CRSArrTime, {_CLOCK}) THEN CRSArrTime::INT // 100 * 60 + CRSArrTime::INT % 100 END AS arr,
         CASE WHEN regexp_full_match(DepDelay, {_NUMBER}) THEN DepDelay::DOUBLE END AS dep_delay,
         CASE WHEN regexp_full_match(ArrDelay, {_NUMBER}) THEN ArrDelay::DOUBLE END AS arr_delay
  FROM (SELECT DISTINCT * FROM ontime_raw) WHERE regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), inbound AS (
  SELECT Dest AS airport, day + dep + CASE WHEN arr % 1440 > dep % 1440 THEN arr % 1440 - dep % 1440
                                           ELSE arr % 1440 - dep % 1440 + 1440 END AS at, arr_delay
  FROM flights WHERE arr_delay IS NOT NULL
), outbound AS (SELECT Origin AS airport, day + dep AS at, dep_delay FROM flights WHERE dep_delay IS NOT NULL)
SELECT airport, count(*) AS connections, count(*) FILTER (o.at + dep_delay < i.at + arr_delay) AS missed,
       count(*) FILTER (o.at + dep_delay < i.at + arr_delay) / count(*) AS missed_share
FROM inbound i JOIN outbound o USING (airport) WHERE o.at BETWEEN i.at + 60 AND i.at + 180 GROUP BY 1
"""


def missed_connections(flights: DataFrame, least: int = 60, most: int = 180) -> DataFrame:
    """Per airport, the scheduled connections of ``least`` to ``most`` minutes and how many the delays broke.

    A connection is missed when the second flight really left before the first one really
    arrived. Repeated rows count once; a flight without a readable time that its part needs
    connects with nothing.

    Repeated rows are found by a key of the whole row, which moves once with the times and delays. The
    join is on the airport and a slot as long as the range of waiting times, of which each arrival
    meets two. Flights that agree in airport, scheduled minute and delay are counted where they meet
    for the join, so its size follows the time span rather than the number of flights.
    """
    clock_dep, clock_arr = parse_clock("CRSDepTime"), parse_clock("CRSArrTime")
    departs = F.unix_date(parse_date("FlightDate")).cast("long") * 1440 + clock_dep
    arrives = departs + 1 + F.pmod(clock_arr - clock_dep - 1, F.lit(1440))
    timed = flights.select(record_key(flights).alias("record"), "Origin", "Dest", departs.alias("departs"), arrives.alias("arrives"),
                           parse_decimal("DepDelay").alias("dep_delay"), parse_decimal("ArrDelay").alias("arr_delay"))
    timed = staged(timed.where("departs is not null").distinct().drop("record"), "timed-flights")
    length = most - least + 1

    def counted(airport: str, at: str, delay: str, name: str, slot: Column) -> DataFrame:
        known = timed.where(F.col(airport).isNotNull() & F.col(at).isNotNull() & F.col(delay).isNotNull())
        return (known.select(F.col(airport).alias("airport"), slot.alias("slot"), F.col(at).alias(f"{name}_at"), (F.col(at) + F.col(delay)).alias(f"{name}_really"))
                .repartition("airport", "slot").groupBy("airport", "slot", f"{name}_at", f"{name}_really").agg(F.count("*").alias(f"{name}_flights")))

    first = F.floor((F.col("arrives") + least) / length)
    inbound = counted("Dest", "arrives", "arr_delay", "in", F.explode(F.array(first, first + 1)))
    outbound = counted("Origin", "departs", "dep_delay", "out", F.floor(F.col("departs") / length))
    pairs = F.col("in_flights") * F.col("out_flights")
    return (inbound.join(outbound, ["airport", "slot"]).where((F.col("out_at") - F.col("in_at")).between(least, most))
            .groupBy("airport")
            .agg(F.sum(pairs).alias("connections"),
                 F.sum(F.when(F.col("out_really") < F.col("in_really"), pairs).otherwise(0)).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("connections")))


def missed_connections_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Connections of one to three hours per airport over all flights, and the share that the delays broke."""
    return missed_connections(raw_flights(spark, folder))


def late_chances(flights: DataFrame, known: DataFrame, weight: float = 50.0) -> DataFrame:
    """Add ``late_chance`` to departed ``flights``: how likely each arrives late, learned from ``known`` flights.

    The delay at departure tells most, so the chance is the late share of known flights that
    left with the same delay (in whole minutes, from 30 early to 120 late), drawn towards
    the carrier's own share at that delay as far as the carrier has flights there: ``weight``
    is the number of flights at which both count the same. A delay never seen takes the
    overall share, and without any known flight the chance is one half.

    The learned tables have one row per delay and carrier, whatever the number of flights.
    """
    delay = parse_decimal("DepDelay")
    minutes = F.when(delay.isNotNull(), F.round(F.greatest(F.lit(-30.0), F.least(F.lit(120.0), delay))).cast("int"))
    late = parse_decimal("ArrDelayMinutes") > 0
    counts = (known.select(minutes.alias("delay"), F.col("UniqueCarrier").alias("carrier"), late.cast("int").alias("late"))
              .where("delay is not null and late is not null")
              .groupBy("delay", "carrier").agg(F.count("*").alias("n"), F.sum("late").alias("late")))
    overall = counts.agg(F.coalesce(F.try_divide(F.sum("late"), F.sum("n")), F.lit(0.5)).alias("overall"))
    by_delay = counts.groupBy(F.col("delay").alias("of_delay")).agg((F.sum("late") / F.sum("n")).alias("share"))
    own = counts.select(F.col("delay").alias("own_delay"), F.col("carrier").alias("own_carrier"), F.col("n").alias("own_n"),
                        F.col("late").alias("own_late"))
    share = F.coalesce("share", F.lit(overall.first()[0]))
    n, n_late = F.coalesce("own_n", F.lit(0)), F.coalesce("own_late", F.lit(0))
    return (flights.join(by_delay, minutes == F.col("of_delay"), "left")
            .join(own, (minutes == F.col("own_delay")) & F.col("UniqueCarrier").eqNullSafe(F.col("own_carrier")), "left")
            .select(*flights.columns, ((n_late + weight * share) / (n + weight)).alias("late_chance")))


def predict_late_arrivals(spark: SparkSession, folder: str, learn_year: str = "2007", year: str = "2008") -> DataFrame:
    """Every departed flight of ``year`` with its chance of a late arrival, learned from ``learn_year``, and what came true."""
    flights = raw_flights(spark, folder)
    departed = flights.where((F.col("Year") == year) & parse_decimal("DepDelay").isNotNull())
    minutes = parse_decimal("ArrDelayMinutes")
    return late_chances(departed, flights.where(F.col("Year") == learn_year)).select(
        "FlightDate", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime",
        F.when(minutes >= 0, minutes > 0).alias("was_late"), "late_chance")
