"""Two-leg trips X -> Y -> Z whose second leg leaves Y a fixed number of days after the first.

A trip pairs a first leg (departing at or before the cutoff) with a second leg
(departing at or after it) where the second origin is the first destination and
the second date is the first date plus ``gap_days``. Its cost is the sum of both
arrival delays, and per (x, y, z, first-leg date) every pair of minimum cost is kept.

Once x, y, z and the date are fixed the two legs are independent, so a pair has the
minimum sum exactly when each leg has the minimum delay of its own (route, date).
The legs are therefore reduced to their per-(route, date) minima *before* the join,
and the join only produces answer rows: its size is the output size, not the
quadratic number of connections through a hub. The date gap is an equi-join key
(``date_add(first.date, gap) = second.date``) next to the airport, so the join is a
plain hash/sort-merge equi-join and never a theta join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrank.functions.parse import day_month_label
from skyrank.operators.legs import best_with_ties, usable_legs

TRIP_COLUMNS = ("x", "y", "z", "dt", "arr_delay", "x_y_flight", "y_z_flight")


def trip_legs(legs: DataFrame) -> DataFrame:
    """Legs that can be part of a trip: every field parsed, route present."""
    return usable_legs(legs, require_dep_time=True)


def _with_sides(legs: DataFrame, cutoff: int) -> DataFrame:
    """Each leg tagged ``side`` 1 (first leg, departs at or before ``cutoff``) and/or 2 (second
    leg, departs at or after it); a leg at exactly ``cutoff`` is both."""
    sides = F.filter(
        F.array(F.when(F.col("dep_time") <= cutoff, F.lit(1)), F.when(F.col("dep_time") >= cutoff, F.lit(2))),
        lambda s: s.isNotNull(),
    )
    return legs.select("*", F.explode(sides).alias("side"))


def best_legs_per_side(legs: DataFrame, cutoff: int = 1200, by: Sequence[str] = ()) -> DataFrame:
    """Per side and (by..., route, date), the distinct legs of minimum delay, ties kept.

    Both sides come from one scan and one shuffle: the side is part of the window key.
    Departure time is not part of the answer, so each flight label is first reduced to its
    smallest delay by a hash aggregate, and only those rows are sorted for the ranking.
    """
    keys = [*by, "side", "origin", "dest", "flight_date"]
    own = _with_sides(trip_legs(legs), cutoff).groupBy(*keys, "flight_label").agg(F.min("arr_delay").alias("arr_delay"))
    return best_with_ties(own, keys)


def one_side(best: DataFrame, side: int) -> DataFrame:
    """The legs of one side of :func:`best_legs_per_side`.

    The test is written as one CASE over the side and a non-key column (always true for
    trip legs, whose delay is known), which Catalyst cannot push below the window. Both
    sides therefore keep an identical subtree, and Spark reuses its shuffle instead of
    scanning and shuffling the flights a second time.
    """
    return best.where(F.when(F.col("side") == side, F.col("arr_delay").isNotNull()).otherwise(F.lit(False)))


def best_two_leg_trips(legs: DataFrame, gap_days: int = 2, cutoff: int = 1200,
                       by: Sequence[str] = ()) -> DataFrame:
    """Least-delayed trips per (by..., x, y, z, first-leg date), all ties kept, rows distinct.

    ``legs`` comes from :func:`skyrank.operators.legs.flight_legs`; ``by`` names extra
    columns both legs must share (for example ``year``), added to every key.
    """
    by = list(by)
    best = best_legs_per_side(legs, cutoff, by)
    first, second = _first_legs(best, by), one_side(best, 2)
    distinct = _connected(first.where("one_date"), second, gap_days, by)
    compared = _connected(first.where("not one_date"), second, gap_days, by).distinct()
    # Comparing rows makes a delay of -0.0 plain 0.0, and so does adding 0.0.
    return distinct.withColumn("arr_delay", F.col("arr_delay") + F.lit(0.0)).unionByName(compared)


def _first_legs(best: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First legs with their day ``dt`` as dd/MM, and ``one_date``: whether their route has one date for it.

    dd/MM drops the year, so trips of two dates can have the same x, y, z and dt. Most routes have
    one date per dd/MM: their trips are apart already, and only the others need to be compared.
    """
    first = one_side(best, 1).withColumn("dt", day_month_label("flight_date"))
    same_day = Window.partitionBy(*by, "origin", "dest", "dt")
    return first.withColumn("one_date", F.min("flight_date").over(same_day) == F.max("flight_date").over(same_day))


def _connected(first: DataFrame, second: DataFrame, gap_days: int, by: Sequence[str] = ()) -> DataFrame:
    """Each first leg with every second leg that leaves its destination ``gap_days`` later."""
    first, second = first.alias("a"), second.alias("b")
    cond = [F.col("a.dest") == F.col("b.origin"),
            F.date_add(F.col("a.flight_date"), gap_days) == F.col("b.flight_date")]
    cond += [F.col(f"a.{k}") == F.col(f"b.{k}") for k in by]
    return first.join(second, on=cond, how="inner").select(
        *[F.col(f"a.{k}").alias(k) for k in by],
        F.col("a.origin").alias("x"),
        F.col("a.dest").alias("y"),
        F.col("b.dest").alias("z"),
        F.col("a.dt").alias("dt"),
        (F.col("a.arr_delay") + F.col("b.arr_delay")).alias("arr_delay"),
        F.col("a.flight_label").alias("x_y_flight"),
        F.col("b.flight_label").alias("y_z_flight"),
    )


def _sided(legs: DataFrame, cutoff: int, gap_days: int) -> DataFrame:
    """Each distinct trip leg tagged with its side(s) and the hub/date it connects at.

    First legs connect at their destination, on their date plus the gap; second legs at
    their origin, on their date.
    """
    return _with_sides(trip_legs(legs).distinct(), cutoff).select(
        "side",
        F.when(F.col("side") == 1, F.col("dest")).otherwise(F.col("origin")).alias("hub"),
        F.when(F.col("side") == 1, F.date_add("flight_date", gap_days)).otherwise(F.col("flight_date"))
        .alias("connect_date"),
    )


def connection_pairs_per_hub(legs: DataFrame, cutoff: int = 1200) -> DataFrame:
    """Per hub, distinct first legs arriving, second legs leaving, and their product (dates ignored)."""
    counts = _sided(legs, cutoff, 0).groupBy("hub").agg(
        F.count_if(F.col("side") == 1).alias("first_legs"),
        F.count_if(F.col("side") == 2).alias("second_legs"),
    )
    return (counts.where((F.col("first_legs") > 0) & (F.col("second_legs") > 0))
            .withColumn("pairs", F.col("first_legs") * F.col("second_legs")))


def two_day_connection_pairs(legs: DataFrame, gap_days: int = 2, cutoff: int = 1200) -> DataFrame:
    """Per (hub, first-leg date), the number of pairs whose second leg leaves ``gap_days`` later.

    Counted as (first legs into the hub that day) x (second legs out of it gap days on),
    one aggregation over the legs; no pair is materialized.
    """
    counts = _sided(legs, cutoff, gap_days).groupBy("hub", "connect_date").agg(
        F.count_if(F.col("side") == 1).alias("first_legs"),
        F.count_if(F.col("side") == 2).alias("second_legs"),
    )
    return counts.where((F.col("first_legs") > 0) & (F.col("second_legs") > 0)).select(
        "hub",
        F.date_sub("connect_date", gap_days).alias("flight_date"),
        (F.col("first_legs") * F.col("second_legs")).alias("pairs"),
    )


def best_trip_per_key(legs: DataFrame, gap_days: int = 2, cutoff: int = 1200) -> DataFrame:
    """One trip per (x, y, z, dt): minimum delay, then the smallest (x_y_flight, y_z_flight).

    The tied pairs of a (x, y, z, date) are all combinations of the first side's tied
    legs with the second side's, so the smallest label pair is the smallest first-leg
    label with the smallest second-leg label. Each side is therefore reduced by a plain
    aggregate, ``min(struct(delay, label))`` per (route, date), which Spark combines
    map-side, and the join is one-to-one per key: ties never multiply.
    """
    best = (_with_sides(trip_legs(legs), cutoff)
            .groupBy("side", "origin", "dest", "flight_date")
            .agg(F.min(F.struct("arr_delay", "flight_label")).alias("best"))
            .select("side", "origin", "dest", "flight_date", "best.arr_delay", "best.flight_label"))
    first, second = _first_legs(best), one_side(best, 2)
    return _connected(first.where("one_date"), second, gap_days).unionByName(
        one_trip_per_key(_connected(first.where("not one_date"), second, gap_days)))


def one_trip_per_key(trips: DataFrame, keys: Sequence[str] = ("x", "y", "z", "dt")) -> DataFrame:
    """One row per trip-table key: the tied row with the smallest (x_y_flight, y_z_flight)."""
    keys = list(keys)
    best = F.min(F.struct("x_y_flight", "y_z_flight", "arr_delay")).alias("best")
    return trips.groupBy(*keys).agg(best).select(
        *keys, "best.arr_delay", "best.x_y_flight", "best.y_z_flight")


# Spark SQL over the two leg views registered by :func:`register_leg_views`: each view holds
# the per-(route, date) minimum-delay legs of its side, so the join yields the answers directly.
BEST_TRIPS_OVER_VIEWS_SQL = """
SELECT DISTINCT a.origin AS x, a.dest AS y, b.dest AS z, date_format(a.flight_date, 'dd/MM') AS dt,
       a.arr_delay + b.arr_delay AS arr_delay, a.flight_label AS x_y_flight, b.flight_label AS y_z_flight
FROM first_legs a
JOIN second_legs b ON b.origin = a.dest AND b.flight_date = date_add(a.flight_date, {gap_days})
"""


def register_leg_views(legs: DataFrame, cutoff: int = 1200) -> None:
    """Register ``first_legs`` and ``second_legs`` temp views of reduced trip legs for SQL users."""
    best = best_legs_per_side(legs, cutoff)
    one_side(best, 1).createOrReplaceTempView("first_legs")
    one_side(best, 2).createOrReplaceTempView("second_legs")


def best_two_leg_trips_sql(legs: DataFrame, gap_days: int = 2, cutoff: int = 1200) -> DataFrame:
    """:func:`best_two_leg_trips` written as Spark SQL over the leg views; same plan, same rows."""
    register_leg_views(legs, cutoff)
    return legs.sparkSession.sql(BEST_TRIPS_OVER_VIEWS_SQL.format(gap_days=int(gap_days)))
