"""Flight legs: the typed, labelled edges that two-leg trips are built from."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.functions.parse import flight_label, parse_date, parse_decimal, parse_whole

LEG_COLUMNS = ("origin", "dest", "dep_time", "flight_date", "flight_label", "arr_delay")


def _value(flights: DataFrame, name: str, parse, typed: str) -> Column:
    """The column itself when it already has the ``typed`` type, else its text parsed."""
    return F.col(name) if dict(flights.dtypes).get(name) == typed else parse(name)


def flight_legs(flights: DataFrame, with_year: bool = False) -> DataFrame:
    """One leg per flight row: route texts as stored, parsed time, date and delay, and the flight label.

    Works on cleaned text columns and on already typed flights alike.
    """
    cols: list[Column] = []
    if with_year:
        cols.append(_value(flights, "Year", parse_whole, "int").alias("year"))
    cols += [
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"),
        _value(flights, "DepTime", parse_whole, "int").alias("dep_time"),
        _value(flights, "FlightDate", parse_date, "date").alias("flight_date"),
        flight_label().alias("flight_label"),
        _value(flights, "ArrDelay", parse_decimal, "double").alias("arr_delay"),
    ]
    return flights.select(*cols)


def distinct_legs(flights: DataFrame) -> DataFrame:
    """Distinct legs over all rows; nulls compare equal, any other difference keeps rows apart."""
    return flight_legs(flights).distinct()


def year_rows(flights: DataFrame, year: str | int) -> DataFrame:
    """Rows of one year: Year text equal to ``year`` or, on typed flights, the integer year.

    A plain equality, so Parquet skips row groups by their statistics, and a table
    partitioned by Year reads only that year's folder.
    """
    if dict(flights.dtypes).get("Year") == "int":
        return flights.where(F.col("Year") == F.lit(int(year)))
    return flights.where(F.col("Year") == F.lit(str(year)))


def usable_legs(legs: DataFrame, require_dep_time: bool = True) -> DataFrame:
    """Legs with a route, a date and a delay (and a departure time unless told otherwise)."""
    cond = (
        F.col("origin").isNotNull() & F.col("dest").isNotNull()
        & F.col("flight_date").isNotNull() & F.col("arr_delay").isNotNull()
    )
    if require_dep_time:
        cond = cond & F.col("dep_time").isNotNull()
    return legs.where(cond)


def morning_legs(legs: DataFrame, cutoff: int = 1200) -> DataFrame:
    """Distinct usable legs departing at or before ``cutoff`` (first legs of a trip)."""
    return usable_legs(legs, require_dep_time=False).where(F.col("dep_time") <= cutoff).distinct()


def afternoon_legs(legs: DataFrame, cutoff: int = 1200) -> DataFrame:
    """Distinct usable legs departing at or after ``cutoff`` (second legs of a trip)."""
    return usable_legs(legs, require_dep_time=False).where(F.col("dep_time") >= cutoff).distinct()


def best_with_ties(legs: DataFrame, keys: Sequence[str], cost: str = "arr_delay") -> DataFrame:
    """Rows whose ``cost`` equals the minimum of their ``keys`` group; all ties kept.

    ``rank() = 1`` lets Spark put a partial WindowGroupLimit before the shuffle, so each
    map task forwards only its own minimum rows of a group: a hot route on a busy day
    does not ship all its flights to one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(F.asc(cost))
    return legs.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def least_delayed_legs(legs: DataFrame) -> DataFrame:
    """Per (origin, dest, flight_date), every distinct leg with the smallest arrival delay.

    Each leg is first reduced to its own smallest delay by a hash aggregate, which also
    merges repeated rows, so only distinct legs are sorted for the ranking.
    """
    usable = usable_legs(legs, require_dep_time=False)
    own = usable.groupBy(*[c for c in LEG_COLUMNS if c != "arr_delay"]).agg(F.min("arr_delay").alias("arr_delay"))
    return best_with_ties(own, ["origin", "dest", "flight_date"]).select(*LEG_COLUMNS)
