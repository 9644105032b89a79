import datetime
import math

import duckdb

from skyrank.schema import FLIGHT_COLUMNS

RAW_TABLES = ("ontime_raw", "flight_messages", "airport_rankings_saved", "route_rankings_saved", "trips_saved")


def value(x):
    if isinstance(x, (list, tuple)):
        return tuple(value(v) for v in x)
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, float) and x == 0:
        return 0.0
    if isinstance(x, float) and math.isnan(x):
        return "nan"
    return x


def rows(result) -> list:
    """Order-insensitive, comparable form of Spark rows or DuckDB tuples."""
    return sorted((tuple(value(v) for v in r) for r in result), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def flights_frame(spark, rows_, columns=FLIGHT_COLUMNS):
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(rows_, schema)


def physical_plan(df) -> str:
    """The physical plan text that ``DataFrame.explain`` prints."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    text = out.getvalue()
    return text[text.index("== Physical Plan =="):]
