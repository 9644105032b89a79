"""Cleaning, typing, validating, publishing and decoding flight records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyrank.functions import messages as M
from skyrank.operators.flights import parse_failures, project_flight_columns, typed_flights as _typed
from skyrank.plans.rankings import CLEANED_COLUMNS_SQL
from skyrank.session import scratch_path
from skyrank.sources.csv import read_csv, read_one_year, write_csv
from skyrank.sources.files import child_dirs
from skyrank.sources.messages import write_messages
from skyrank.sources.tables import flight_messages, raw_flights

_WHOLE = "'[+-]?[0-9]+'"
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_DATE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _whole_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_WHOLE}) THEN TRY_CAST({c} AS INTEGER) END"


def _number_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUMBER}) THEN TRY_CAST({c} AS DOUBLE) END"


def _date_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DATE}) THEN TRY_CAST({c} AS DATE) END"


TYPED_FLIGHTS_SQL = f"""
SELECT {_whole_sql('Year')} AS Year, {_date_sql('FlightDate')} AS FlightDate, Carrier,
       {_number_sql('Flights')} AS Flights, Origin, Dest, AirlineID AS AirlineId,
       {_whole_sql('DepTime')} AS DepTime, {_number_sql('DepDelayMinutes')} AS DepDelayMinutes,
       {_whole_sql('ArrTime')} AS ArrTime, {_number_sql('ArrDelayMinutes')} AS ArrDelayMinutes,
       {_whole_sql('DayOfWeek')} AS DayOfWeek, FlightNum, UniqueCarrier, {_number_sql('ArrDelay')} AS ArrDelay
FROM ontime_raw
"""


def typed_flights_job(spark: SparkSession, cleaned_path: str, out: str) -> None:
    """Parse the cleaned CSV folder once and write typed Parquet partitioned by year.

    Later jobs then read typed columns (no text parsing) and a year's search reads only
    that year's folder; rows whose year does not parse land in the default partition.
    Fails if ``out`` exists.
    """
    typed = _typed(project_flight_columns(read_csv(spark, cleaned_path)))
    typed.write.partitionBy("Year").mode("errorifexists").parquet(out)


def typed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row as the 15 cleaned columns, parsed to their types; bad text becomes null."""
    return _typed(project_flight_columns(raw_flights(spark, folder)))


FLIGHT_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS row_count FROM ontime_raw "
    f"WHERE {c} IS NOT NULL AND {parse(c)} IS NULL GROUP BY 1, 2"
    for c, parse in [*[(c, lambda c: f"nullif(regexp_full_match({c}, '[+-]?[0-9]+'), false)")
                       for c in ("Year", "DepTime", "ArrTime", "DayOfWeek")], ("Flights", _number_sql), ("DepDelayMinutes", _number_sql),
                     ("ArrDelayMinutes", _number_sql), ("ArrDelay", _number_sql), ("FlightDate", _date_sql)]
)


def flight_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per (column, raw text), how many rows hold non-null text that fails the column's parse rule."""
    return parse_failures(project_flight_columns(raw_flights(spark, folder)))


CLEAN_FLIGHTS_SQL = f"SELECT {CLEANED_COLUMNS_SQL} FROM ontime_raw"


def cleaned_years(spark: SparkSession, raw_root: str) -> DataFrame:
    """The 15 cleaned columns of the raw files in every year folder under ``raw_root``.

    Exports change over the years, so each folder is read by its own header: columns are
    found by name, whatever their order, case and number.
    """
    years = sorted(child_dirs(spark, raw_root))
    if not years:
        raise ValueError(f"no year folders under {raw_root}")
    return reduce(DataFrame.unionAll, [project_flight_columns(read_one_year(spark, raw_root, y)) for y in years])


def clean_flights_job(spark: SparkSession, raw_root: str, dst: str) -> None:
    """Read every year of raw flight CSVs under ``raw_root`` and write the 15 cleaned columns to ``dst``.

    Every row is kept and every value is copied unchanged, also where the years' headers
    differ. The write fails, writing nothing, when ``dst`` already exists.
    """
    write_csv(cleaned_years(spark, raw_root), dst)


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned columns of every raw record as a new header CSV folder and read it back."""
    out = scratch_path(spark, "cleaned")
    write_csv(project_flight_columns(raw_flights(spark, folder)), out)
    return read_csv(spark, out)


_MESSAGE_MEMBERS = [
    ("Year", "Year"), ("FlightDate", "FlightDate"), ("Carrier", "Carrier"), ("Flights", "Flights"),
    ("Origin", "Origin"), ("Dest", "Dest"), ("AirlineId", "AirlineID"), ("DepTime", "DepTime"),
    ("DepDelayMinutes", "DepDelayMinutes"), ("ArrTime", "ArrTime"), ("ArrDelayMinutes", "ArrDelayMinutes"),
    ("DayOfWeek", "DayOfWeek"), ("FlightNum", "FlightNum"), ("UniqueCarrier", "UniqueCarrier"),
    ("ArrDelay", "ArrDelay"),
]

# concat_ws skips the null members, so null fields are omitted from the object.
PUBLISH_FLIGHTS_SQL = f"""
SELECT Year AS key, '{{' || concat_ws(',',
  {", ".join(f"""CASE WHEN {src} IS NOT NULL THEN '"{name}":' || to_json({src}) END""" for name, src in _MESSAGE_MEMBERS)}
) || '}}' AS value
FROM ontime_raw
"""


def publish_flights(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON message per flight, keyed by its year text."""
    return M.encode_flight_messages(project_flight_columns(raw_flights(spark, folder)))


def publish_flights_job(spark: SparkSession, cleaned_path: str, topic: str, brokers: str | None = None,
                        fmt: str = "kafka", options: dict | None = None, partitions: int | None = None) -> None:
    """Read the cleaned CSV folder and publish every flight to ``topic`` on ``brokers``.

    ``fmt`` and ``options`` select another sink with the same key/value rows (for
    example ``parquet`` with a ``path``) where no broker is reachable. ``partitions``
    spreads the messages over that many topic partitions instead of one per year.
    """
    write_messages(M.encode_flight_messages(project_flight_columns(read_csv(spark, cleaned_path))),
                   topic, brokers, fmt, options, partitions)


def decode_messages_job(messages: DataFrame, out: str) -> None:
    """Decode a batch of messages into ``out/status=decoded`` and set bad ones apart in ``out/status=quarantined``.

    One scan and one parse serve both folders. ``messages`` comes from
    :func:`skyrank.sources.messages.read_messages` (the whole topic from the earliest
    offset) or any table in the same schema. Fails if ``out`` exists.
    """
    M.sort_messages(messages).write.partitionBy("status").mode("errorifexists").parquet(out)


def decode_flight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed message decoded into the 14 stream fields, with its topic, partition and offset."""
    return M.decode_flight_messages(flight_messages(spark, folder))


def message_decode_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a missing value or one that is not a well-formed JSON object."""
    return M.message_decode_failures(flight_messages(spark, folder))


_JSON_OK = "(t IS NOT NULL AND json_valid(t) AND CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT')"

DECODE_FLIGHT_MESSAGES_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", decode(value) AS t FROM flight_messages)
SELECT topic, "partition", "offset",
  {", ".join(f"CASE WHEN {_JSON_OK} THEN json_extract_string(t, '$.{f}') END AS {f}" for f in [
      "FlightDate", "Carrier", "Flights", "Origin", "Dest", "AirlineId", "DepTime", "DepDelayMinutes",
      "ArrTime", "ArrDelayMinutes", "DayOfWeek", "FlightNum", "UniqueCarrier", "ArrDelay"])}
FROM m
"""

MESSAGE_DECODE_FAILURES_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", value, decode(value) AS t FROM flight_messages)
SELECT topic, "partition", "offset", t AS value_text,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'malformed_json' END AS reason
FROM m WHERE NOT {_JSON_OK}
"""
