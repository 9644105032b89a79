"""Flight record projections, typing, filters and validation."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.functions.parse import (
    DECIMAL_PATTERN,
    WHOLE_PATTERN,
    is_zero_text,
    parse_date,
    parse_decimal,
    parse_whole,
)
from skyrank.schema import (
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    FLIGHT_COLUMNS,
    INTEGER_COLUMNS,
)


def resolve_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Columns of ``df`` matched to ``names`` ignoring case, aliased to the given spelling.

    Raw exports spell ``AirlineID`` where the cleaned files say ``AirlineId``; the
    lookup is explicit so it does not depend on ``spark.sql.caseSensitive``.
    """
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    out = []
    for name in names:
        source = by_lower.get(name.lower())
        if source is None:
            raise ValueError(f"column {name!r} not found among {df.columns}")
        out.append(F.col(f"`{source}`").alias(name))
    return out


def project_flight_columns(df: DataFrame, columns: Iterable[str] = FLIGHT_COLUMNS) -> DataFrame:
    """Keep the cleaned flight columns in order, values unchanged; other columns are dropped."""
    return df.select(*resolve_columns(df, columns))


def record_key(df: DataFrame) -> Column:
    """Two 64-bit hashes over all values, which tell apart rows of ``df`` that differ in any column.

    A job that counts repeated rows once moves this key with the few columns it needs, instead of whole rows.
    """
    texts = [F.col(f"`{c}`").cast("string") for c in df.columns]
    # A hash passes over nulls, so each value comes with whether it is null.
    values = [v for text in texts for v in (text, text.isNull())]
    return F.struct(F.xxhash64(*values).alias("first"), F.xxhash64(F.lit(1), *values).alias("second"))


def typed_flights(df: DataFrame) -> DataFrame:
    """Parse cleaned flight text once into typed columns; bad text becomes null, no row is dropped."""
    cols = []
    for c in df.columns:
        if c in INTEGER_COLUMNS:
            cols.append(parse_whole(c).alias(c))
        elif c in DOUBLE_COLUMNS:
            cols.append(parse_decimal(c).alias(c))
        elif c in DATE_COLUMNS:
            cols.append(parse_date(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def on_time(flights: DataFrame, column: str) -> Column:
    """True where the delay ``column`` is zero: a numeric column compared with 0, text parsed by rule."""
    if dict(flights.dtypes).get(column) in ("double", "float", "int", "bigint", "smallint", "tinyint"):
        return F.col(column) == 0
    return is_zero_text(column)


def whole_number(flights: DataFrame, column: str) -> Column:
    """An integer column as it is, or its text parsed as a whole number."""
    return F.col(column) if dict(flights.dtypes).get(column) == "int" else parse_whole(column)


def on_time_arrivals(flights: DataFrame) -> DataFrame:
    """Rows whose ArrDelayMinutes is a number equal to zero ('0.00' and '0'; not null or 'NA')."""
    return flights.where(on_time(flights, "ArrDelayMinutes"))


def on_time_departures(flights: DataFrame) -> DataFrame:
    """Rows whose DepDelayMinutes is a number equal to zero."""
    return flights.where(on_time(flights, "DepDelayMinutes"))


def parse_failures(flights: DataFrame) -> DataFrame:
    """Per (column_name, raw_value), the rows whose non-null text breaks its column's rule.

    Only the text counts: a whole number too large for the typed column breaks no rule.

    The checked columns are unpivoted into (name, text, parsed) triples; only failures
    survive the filter, so the aggregation sees a small fraction of the rows and its
    partial (map-side) stage absorbs repeated bad values such as 'NA'.
    """
    fails = (
        {c: ~F.col(c).rlike(WHOLE_PATTERN) for c in INTEGER_COLUMNS}
        | {c: ~F.col(c).rlike(DECIMAL_PATTERN) for c in DOUBLE_COLUMNS}
        | {c: F.col(c).isNotNull() & parse_date(c).isNull() for c in DATE_COLUMNS}
    )
    checked = list(fails)
    any_fail = None
    for cond in fails.values():
        any_fail = cond if any_fail is None else any_fail | cond
    triples = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), fails[c].alias("failed"))
        for c in checked
    ])
    # Rows that parse cleanly (nearly all) are dropped by a plain predicate before any
    # array is built; only failing rows are unpivoted.
    return (
        flights.select(*resolve_columns(flights, checked))
        .where(any_fail)
        .select(F.explode(F.filter(triples, lambda t: t["failed"])).alias("f"))
        .groupBy(F.col("f.column_name").alias("column_name"), F.col("f.raw_value").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
