"""Jobs that keep derived tables right while flight files arrive, change and vanish."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.functions.parse import parse_date
from skyrank.operators.flights import on_time_arrivals, project_flight_columns, typed_flights
from skyrank.operators.ranking import COUNT, top_members_per_group
from skyrank.schema import FLIGHT_COLUMNS
from skyrank.session import scratch_path
from skyrank.sources.files import file_marks
from skyrank.sources.keyed import latest_snapshot
from skyrank.sources.tables import raw_flights

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _whole(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN TRY_CAST({column} AS INT) END"


def _decimal(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN {column}::DOUBLE END"


CURATED_FLIGHTS_SQL = f"""
WITH repaired AS (
  SELECT * REPLACE (
    translate(trim(Origin), '{_LOWER}', '{_UPPER}') AS Origin, translate(trim(Dest), '{_LOWER}', '{_UPPER}') AS Dest,
    coalesce(CASE WHEN regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(FlightDate AS DATE) END,
             TRY_CAST(Year || '-' || lpad(Month, 2, '0') || '-' || lpad(DayofMonth, 2, '0') AS DATE)) AS FlightDate)
  FROM (SELECT DISTINCT * FROM ontime_raw)
)
SELECT {_whole("Year")} AS Year, FlightDate, Carrier, {_decimal("Flights")} AS Flights, Origin, Dest, AirlineID AS AirlineId,
       {_whole("DepTime")} AS DepTime, {_decimal("DepDelayMinutes")} AS DepDelayMinutes, {_whole("ArrTime")} AS ArrTime,
       {_decimal("ArrDelayMinutes")} AS ArrDelayMinutes, {_whole("DayOfWeek")} AS DayOfWeek, FlightNum, UniqueCarrier, {_decimal("ArrDelay")} AS ArrDelay
FROM repaired WHERE FlightDate IS NOT NULL AND regexp_full_match(Origin, '[A-Z]{{3}}') AND regexp_full_match(Dest, '[A-Z]{{3}}')
"""


def curate_flights(flights: DataFrame, root: str) -> DataFrame:
    """Write ``flights`` as a typed table to ``root/flights`` and what cannot be used to ``root/set_aside``; returns the former.

    Rows that are equal in every column count once, so a file loaded twice changes nothing. An
    unreadable FlightDate is taken from Year, Month and DayofMonth; airport codes lose spaces and small
    letters. Rows that then lack a date or a code of three letters are set aside unchanged with a ``reason``.

    The curated table lies in folders by year and month. Rows are dealt to tasks by month and a hash of
    the row, in order: equal rows meet there, so this is the only shuffle, a busy month is
    written by many tasks, and each task writes to few folders.
    """
    parts = {name: F.lpad(F.col(name), width, "0") for name, width in (("Year", 4), ("Month", 2), ("DayofMonth", 2))}
    date = F.coalesce(parse_date("FlightDate"), parse_date(F.concat_ws("-", *parts.values())))
    code = {name: F.translate(F.trim(name), _LOWER, _UPPER) for name in ("Origin", "Dest")}
    bad = {name: ~F.coalesce(c.rlike(r"^[A-Z]{3}\z"), F.lit(False)) for name, c in code.items()}
    reason = F.when(date.isNull(), "no_date").when(bad["Origin"], "bad_origin").when(bad["Dest"], "bad_destination")
    columns = flights.columns

    aside = flights.distinct().withColumn("reason", reason).where("reason is not null")
    aside.write.parquet(f"{root}/set_aside")
    keys = [F.year(date).alias("flight_year"), F.month(date).alias("flight_month"), F.xxhash64(*columns).alias("row_hash")]
    usable = (flights.where(reason.isNull()).select("*", *keys).repartitionByRange("flight_year", "flight_month", "row_hash").distinct())
    repaired = usable.withColumns({"FlightDate": date.cast("string"), **code})
    typed = typed_flights(project_flight_columns(repaired, [*FLIGHT_COLUMNS, "flight_year", "flight_month"]))
    typed.write.partitionBy("flight_year", "flight_month").parquet(f"{root}/flights")
    return flights.sparkSession.read.schema(typed.schema).parquet(f"{root}/flights").select(*FLIGHT_COLUMNS)


def curate_flight_history(spark: SparkSession, folder: str) -> DataFrame:
    """All raw flights as one typed table without repeated or unusable records."""
    return curate_flights(raw_flights(spark, folder), scratch_path(spark, "curated"))


def refresh_route_rankings(spark: SparkSession, folders: Mapping[str, str], root: str, k: int = 10) -> DataFrame:
    """Bring the route rankings under ``root`` up to date with the Parquet ``folders`` of flights (name -> path); returns them.

    Per directed route: ``carriers``, up to ``k`` by on-time arrivals, and ``on_time_count``. Only folders whose
    files are new or changed are read. Their counts are added, and the counts that a changed or vanished
    folder had contributed are taken off again, so the table always equals a ranking of the folders
    that are there now. The same folders again change nothing.

    ``root`` keeps, per version, the counts of the folders read for it, the totals, the ranking, and last the
    list of folders with the version that holds each one's counts. A run cut short before that list leaves the
    last version in force.
    """
    marks = {name: file_marks(spark, path) for name, path in folders.items()}
    last = latest_snapshot(spark, f"{root}/folders")
    known = {r.folder: r for r in spark.read.parquet(last[0]).collect()} if last else {}
    changed = [name for name, mark in marks.items() if name not in known or known[name].mark != mark]
    dropped = [r for name, r in known.items() if name in changed or name not in marks]
    if last and not changed and not dropped:
        return spark.read.parquet(f"{root}/ranking/batch={last[1]}")

    version = last[1] + 1 if last else 0
    keys = ["Origin", "Dest", "Carrier"]
    counts_schema = "Origin string, Dest string, Carrier string, n long"
    signed = [spark.read.parquet(f"{root}/totals/batch={last[1]}")] if last else []
    if changed:
        rows = reduce(DataFrame.union, [on_time_arrivals(spark.read.parquet(folders[name])).select(F.lit(name).alias("folder"), *keys) for name in changed])
        counts = rows.dropna(subset=keys).groupBy("folder", *keys).agg(F.count("*").alias("n"))
        counts.write.mode("overwrite").partitionBy("folder").parquet(f"{root}/counts/batch={version}")
        new = spark.read.schema(f"{counts_schema}, folder string").parquet(f"{root}/counts/batch={version}")
        signed.append(new.select(*keys, "n"))
    for v in {r.version for r in dropped}:
        old = spark.read.schema(f"{counts_schema}, folder string").parquet(f"{root}/counts/batch={v}")
        signed.append(old.where(F.col("folder").isin([r.folder for r in dropped if r.version == v])).select(*keys, (-F.col("n")).alias("n")))
    totals = reduce(DataFrame.union, signed).groupBy(*keys).agg(F.sum("n").alias("n")).where("n != 0")
    totals.write.mode("overwrite").parquet(f"{root}/totals/batch={version}")
    totals = spark.read.schema(counts_schema).parquet(f"{root}/totals/batch={version}")

    routes = totals.select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), "Carrier", "n")
    ranking = (top_members_per_group(routes, ["origin", "dest"], "Carrier", "carriers", k, weight="n")
               .join(routes.groupBy("origin", "dest").agg(F.sum("n").alias(COUNT)), ["origin", "dest"]))
    ranking.write.mode("overwrite").parquet(f"{root}/ranking/batch={version}")
    listed = [(name, mark, version if name in changed else known[name].version) for name, mark in marks.items()]
    (spark.createDataFrame(listed, "folder string, mark string, version long").coalesce(1)
     .write.mode("overwrite").parquet(f"{root}/folders/batch={version}"))
    return spark.read.schema(ranking.schema).parquet(f"{root}/ranking/batch={version}")
