"""Planned times of flights, and what follows from their order: trips, delay chains and last known delays.

Times are minutes since 1970-01-01, clock time read as UTC.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.functions.parse import parse_clock, parse_date, parse_decimal
from skyrank.operators.flights import record_key


def planned_departure() -> Column:
    """FlightDate at CRSDepTime; '2400' is midnight at the day's end. Null if either is unreadable."""
    return F.unix_date(parse_date("FlightDate")).cast("long") * 1440 + parse_clock("CRSDepTime")


def planned_arrival() -> Column:
    """The first moment after the planned departure when the clock shows CRSArrTime."""
    return planned_departure() + 1 + F.pmod(parse_clock("CRSArrTime") - parse_clock("CRSDepTime") - 1, F.lit(1440))


def at_minute(minutes: str) -> Column:
    return F.timestamp_seconds(F.col(minutes) * 60)


def earliest_arrivals(flights: DataFrame, change: int = 60) -> DataFrame:
    """Per ``flight_date``, ``origin`` and ``dest``: the earliest ``arrival`` by any number of legs, and its fewest ``legs``.

    All legs of a trip have the same FlightDate, and each leaves ``change`` minutes or more after the last
    one arrived. Repeated rows change nothing; rows without readable times or airports are no legs.

    The legs of a day are searched together, days apart from each other: see ``_arrivals_of_a_day``.
    """
    legs = (flights.select(parse_date("FlightDate").alias("flight_date"), F.col("Origin").alias("via"), F.col("Dest").alias("dest"),
                           planned_departure().alias("departs"), planned_arrival().alias("arrives"))
            .where("via is not null and dest is not null and departs is not null and arrives is not null and via != dest")
            .groupBy("flight_date", "via", "dest", "departs").agg(F.min("arrives").alias("arrives")))
    found = legs.groupBy("flight_date").applyInArrow(lambda day: _arrivals_of_a_day(day, change),
                                                     "flight_date date, origin string, dest string, arrives long, legs int")
    return found.select("flight_date", "origin", "dest", at_minute("arrives").alias("arrival"), "legs")


def _arrivals_of_a_day(day: pa.Table, change: int, block: int = 128) -> pa.Table:
    """Earliest arrivals over the legs of one day, following its clock once for each ``block`` of origins.

    ``known`` holds, per airport and origin, the fewest legs after which a traveller can leave the airport by
    now. A leg adds one to it when it departs, and hands that on to its destination once it has arrived
    and the time for a change is over. So each leg is looked at once, whatever the number of trips.
    """
    day = day.sort_by([("departs", "ascending"), ("dest", "ascending")])
    names = pa.chunked_array([*day["via"].chunks, *day["dest"].chunks]).unique()
    via, dest = (pc.index_in(day[c], names).to_numpy() for c in ("via", "dest"))
    departs, arrives = day["departs"].to_numpy(), day["arrives"].to_numpy()
    by_change = np.argsort(arrives + change, kind="stable")
    minutes, starts = np.unique(departs, return_index=True)
    over = np.searchsorted((arrives + change)[by_change], minutes, side="right")
    never, latest = 1 << 14, np.iinfo(np.int64).max

    def lower(table: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
        """Put the least of ``values`` and ``table`` into its rows ``at``, which are in order."""
        firsts = np.flatnonzero(np.diff(at, prepend=-1))
        table[at[firsts]] = np.minimum(table[at[firsts]], np.minimum.reduceat(values, firsts, axis=0))

    found = []
    for low in range(0, len(names), block):
        origins = np.arange(low, min(low + block, len(names)))
        known = np.full((len(names), len(origins)), never, np.int16)
        known[origins, origins - low] = 0
        best = np.full(known.shape, latest)
        legs = np.empty((len(via), len(origins)), np.int16)
        done = 0
        for start, end, now in zip(starts, [*starts[1:], len(via)], over):
            if now > done:
                changed = by_change[done:now]
                changed = changed[np.argsort(dest[changed], kind="stable")]
                lower(known, dest[changed], legs[changed])
                done = now
            legs[start:end] = known[via[start:end]] + 1
            # Arrival and legs in one number, so that the least has the fewest legs of the earliest arrival.
            lower(best, dest[start:end], np.where(legs[start:end] < never, arrives[start:end, None] * never + legs[start:end], latest))
        best[origins, origins - low] = latest
        to, origin = np.nonzero(best < latest)
        arrival, n = np.divmod(best[to, origin], never)
        found.append(pa.table({"flight_date": pa.repeat(day["flight_date"][0], len(to)), "origin": names.take(pa.array(origin + low)),
                               "dest": names.take(pa.array(to)), "arrives": arrival, "legs": n.astype(np.int32)}))
    return pa.concat_tables(found)


def delay_chains(flights: DataFrame, rest: int = 720) -> DataFrame:
    """Per aircraft and chain of flights without more than ``rest`` minutes between planned departures, how much delay was handed on.

    ``late_minutes`` adds up the departure delays. ``inherited_minutes`` adds up what an earlier flight can
    explain: of each flight the smaller of its departure delay and the greatest arrival delay at
    the chain's departure before it. Repeated rows count once; flights without an aircraft, a
    readable departure or a delay are left out.

    Flights are first counted per aircraft, minute and delay, which bounds what is sorted for one
    aircraft by the time span, whatever the number of rows. They move once for this, dealt by aircraft and
    minute, with a key of the whole row that tells repeated rows.
    """
    rows = flights.select(record_key(flights).alias("record"), F.col("TailNum").alias("tail_num"), planned_departure().alias("at"),
                          parse_decimal("DepDelayMinutes").alias("late"), F.coalesce(parse_decimal("ArrDelayMinutes"), F.lit(0.0)).alias("arrived"))
    counted = (rows.where("tail_num is not null and at is not null and late is not null").repartition("tail_num", "at").distinct()
               .groupBy("tail_num", "at", "late").agg(F.count("*").alias("n"), F.max("arrived").alias("arrived")))
    moments = counted.groupBy("tail_num", "at").agg(F.collect_list(F.struct("late", "n")).alias("flights"), F.max("arrived").alias("arrived"))
    order = Window.partitionBy("tail_num").orderBy("at")
    linked = F.col("at") - F.lag("at").over(order) <= rest
    chained = (moments.withColumn("before", F.when(linked, F.lag("arrived").over(order)))
               .withColumn("chain", F.sum(F.when(linked, 0).otherwise(1)).over(order)))

    def added(value) -> Column:
        return F.aggregate("flights", F.lit(0.0), lambda total, f: total + value(f))

    inherited = F.when(F.col("before").isNull(), 0.0).otherwise(added(lambda f: f["n"] * F.least(f["late"], F.col("before"))))
    return (chained.groupBy("tail_num", "chain")
            .agg(F.min("at").alias("at"), F.sum(F.aggregate("flights", F.lit(0).cast("long"), lambda total, f: total + f["n"])).alias("flights"),
                 F.sum(added(lambda f: f["n"] * f["late"])).alias("late_minutes"), F.sum(inherited).alias("inherited_minutes"))
            .select("tail_num", at_minute("at").alias("chain_start"), "flights", "late_minutes", "inherited_minutes"))


def with_last_known_delay(flights: DataFrame) -> DataFrame:
    """Add ``last_departure`` and ``last_delay``: the latest real departure from the same airport before the planned one.

    Of several departures at one moment the greatest delay counts. Both are null without such a
    departure, without an airport or without a readable planned departure. No row is dropped or repeated.

    Departures and questions are reduced to distinct moments per airport before they are put in
    order, so a hub costs its time span and not its flights. The flights themselves move once, to be
    joined on airport and minute.
    """
    planned = planned_departure() * 60_000_000
    delay = parse_decimal("DepDelay")
    known = (flights.select(F.col("Origin").alias("airport"), (planned + F.round(delay * 60_000_000).cast("long")).alias("at"), delay.alias("delay"))
             .where("airport is not null and at is not null").groupBy("airport", "at").agg(F.max("delay").alias("delay")))
    asked = flights.select(F.col("Origin").alias("airport"), planned.alias("at")).where("airport is not null and at is not null").distinct()
    # At equal moments the question comes first: only what happened before counts.
    both = (known.select("airport", "at", F.lit(1).alias("left"), F.struct("at", "delay").alias("last"))
            .unionByName(asked.withColumn("left", F.lit(0)), allowMissingColumns=True))
    order = Window.partitionBy("airport").orderBy("at", "left")
    answers = (both.withColumn("last", F.last("last", ignorenulls=True).over(order)).where("left = 0 and last is not null")
               .select(F.col("airport").alias("of_airport"), F.col("at").alias("of_at"), "last"))
    # The planned minute is a column of its own, so that sorting for the join doesn't parse it again at each comparison.
    return (flights.withColumn("asked_at", planned).join(answers, (F.col("Origin") == F.col("of_airport")) & (F.col("asked_at") == F.col("of_at")), "left")
            .select(*flights.columns, F.timestamp_micros("last.at").alias("last_departure"), F.col("last.delay").alias("last_delay")))
