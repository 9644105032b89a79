"""On-time performance rankings over cleaned flight rows.

"On-time performance" is always a number of flights with zero delay minutes,
never a rate, and duplicate rows count each time. The same definitions serve the
batch jobs and the per-micro-batch ranking of the streaming jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.operators.counts import count_by_keys, distinct_keys, key_lookup
from skyrank.operators.flights import on_time, on_time_arrivals, on_time_departures, whole_number
from skyrank.operators.ranking import COUNT, sort_by_count, top_k, top_members_per_group
from skyrank.session import shared_root


def airline_counts(flights: DataFrame) -> DataFrame:
    """On-time arrivals per AirlineId text; null ids form their own group."""
    return count_by_keys(
        on_time_arrivals(flights).select(F.col("AirlineId").alias("airline_id")), ["airline_id"]
    )


def airline_leaderboard(flights: DataFrame) -> DataFrame:
    """Every airline id by on-time arrivals, count descending then id ascending, null last."""
    return sort_by_count(airline_counts(flights), "airline_id")


def top_airlines(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airline ids with the most on-time arrivals."""
    return top_k(airline_counts(flights), "airline_id", k)


def weekday_ranking(flights: DataFrame) -> DataFrame:
    """Weekday codes (as given, 1 = Monday) by on-time arrivals; unparseable codes group as null."""
    counts = count_by_keys(
        on_time_arrivals(flights).select(whole_number(flights, "DayOfWeek").alias("day_of_week")), ["day_of_week"]
    )
    return sort_by_count(counts, "day_of_week")


def top_carriers_by_airport(flights: DataFrame, k: int = 10) -> DataFrame:
    """Per Origin, up to ``k`` Carrier codes ranked by on-time departures."""
    return top_members_per_group(
        on_time_departures(flights).select(F.col("Origin").alias("airport"), "Carrier"),
        ["airport"], "Carrier", "top10carriers", k,
    )


def top_destinations_by_airport(flights: DataFrame, k: int = 10) -> DataFrame:
    """Per Origin, up to ``k`` Dest airports ranked by on-time departures."""
    return top_members_per_group(
        on_time_departures(flights).select(F.col("Origin").alias("airport"), "Dest"),
        ["airport"], "Dest", "top10ontimedest", k,
    )


def top_carriers_by_route(flights: DataFrame, k: int = 10) -> DataFrame:
    """Per directed (Origin, Dest), up to ``k`` Carrier codes ranked by on-time arrivals."""
    return top_members_per_group(
        on_time_arrivals(flights).select(
            F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), "Carrier"),
        ["origin", "dest"], "Carrier", "carriers", k,
    )


def departures_by_origin_carrier(flights: DataFrame) -> DataFrame:
    """On-time departures per (Origin, Carrier) text pair, nulls included as values."""
    return count_by_keys(
        on_time_departures(flights).select(F.col("Origin").alias("origin"), F.col("Carrier").alias("carrier")),
        ["origin", "carrier"],
    )


def departures_by_origin_dest(flights: DataFrame) -> DataFrame:
    """On-time departures per directed (Origin, Dest) pair, nulls included as values."""
    return count_by_keys(
        on_time_departures(flights).select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")),
        ["origin", "dest"],
    )


def arrivals_by_route_carrier(flights: DataFrame) -> DataFrame:
    """On-time arrivals per (Origin, Dest, Carrier), nulls included as values."""
    return count_by_keys(
        on_time_arrivals(flights).select(
            F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), F.col("Carrier").alias("carrier")),
        ["origin", "dest", "carrier"],
    )


def airports_with_on_time_departures(flights: DataFrame) -> DataFrame:
    """Distinct non-null Origin texts with at least one on-time departure."""
    return distinct_keys(on_time_departures(flights).select(F.col("Origin").alias("airport")), ["airport"])


def routes_with_on_time_arrivals(flights: DataFrame) -> DataFrame:
    """Distinct directed routes of non-null texts with at least one on-time arrival."""
    return distinct_keys(
        on_time_arrivals(flights).select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")),
        ["origin", "dest"],
    )


def _carrier_lookup(flights: DataFrame, keys: list[str], on_time) -> DataFrame:
    # One aggregate feeds both the busiest-key choice and the carrier counts. It holds one
    # row per (key, carrier), a number bounded by the airports and carriers that exist, and
    # is checkpointed to the shared folder so the flights are scanned and shuffled once.
    shared_root(flights.sparkSession)
    per = flights.groupBy(*keys, "Carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(on_time).alias(COUNT),
    ).checkpoint(eager=True)
    totals = per.groupBy(*keys).agg(F.sum("rows").alias("rows"))
    chosen = busiest_key_from_totals(totals, keys)
    return sort_by_count(
        key_lookup(per, chosen, keys)
        .where(F.col("Carrier").isNotNull() & (F.col(COUNT) > 0))
        .select(F.col("Carrier").alias("carrier"), F.col(COUNT)),
        "carrier",
    )


def busiest_key_from_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """The non-null key with the largest ``rows`` total; ties to the smallest key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return totals.where(cond).orderBy(F.desc("rows"), *[F.asc(k) for k in keys]).limit(1)


def hub_carrier_lookup(flights: DataFrame) -> DataFrame:
    """On-time departures by carrier from the busiest origin airport, every carrier listed."""
    return _carrier_lookup(flights, ["Origin"], on_time(flights, "DepDelayMinutes"))


def busiest_route_carrier_lookup(flights: DataFrame) -> DataFrame:
    """On-time arrivals by carrier on the busiest directed route, every carrier listed."""
    return _carrier_lookup(flights, ["Origin", "Dest"], on_time(flights, "ArrDelayMinutes"))


__all__ = [
    "airline_counts", "airline_leaderboard", "top_airlines", "weekday_ranking",
    "top_carriers_by_airport", "top_destinations_by_airport", "top_carriers_by_route",
    "departures_by_origin_carrier", "departures_by_origin_dest", "arrivals_by_route_carrier",
    "airports_with_on_time_departures", "routes_with_on_time_arrivals",
    "hub_carrier_lookup", "busiest_route_carrier_lookup", "busiest_key_from_totals",
    "on_time_summary", "rankings_from_summary",
]


# Summary keys: everything the five rankings group by.
SUMMARY_KEYS = ("AirlineId", "DayOfWeek", "Origin", "Dest", "Carrier")


def on_time_summary(flights: DataFrame) -> DataFrame:
    """On-time arrival and departure counts per (AirlineId, DayOfWeek, Origin, Dest, Carrier) text.

    The five rankings are all sums over this summary. Its size is bounded by the
    number of airline/weekday/route/carrier combinations, not by the number of
    flights, so one scan and one partially aggregated shuffle of the flights feed
    all five, and the summary itself is cheap to keep.
    """
    return flights.groupBy(*SUMMARY_KEYS).agg(
        F.count_if(on_time(flights, "ArrDelayMinutes")).alias("arrivals"),
        F.count_if(on_time(flights, "DepDelayMinutes")).alias("departures"),
    ).where((F.col("arrivals") > 0) | (F.col("departures") > 0))


def rankings_from_summary(summary: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The five batch rankings computed from :func:`on_time_summary`."""
    def summed(keys, weight):
        return (summary.groupBy(*keys).agg(F.sum(weight).alias(COUNT)).where(F.col(COUNT) > 0))

    airlines = summed([F.col("AirlineId").alias("airline_id")], "arrivals")
    weekdays = summed([whole_number(summary, "DayOfWeek").alias("day_of_week")], "arrivals")
    return {
        "top_airlines": top_k(airlines, "airline_id", k),
        "weekday_ranking": sort_by_count(weekdays, "day_of_week"),
        "top_carriers_by_airport": top_members_per_group(
            summary.select(F.col("Origin").alias("airport"), "Carrier", "departures"),
            ["airport"], "Carrier", "top10carriers", k, weight="departures"),
        "top_destinations_by_airport": top_members_per_group(
            summary.select(F.col("Origin").alias("airport"), "Dest", "departures"),
            ["airport"], "Dest", "top10ontimedest", k, weight="departures"),
        "top_carriers_by_route": top_members_per_group(
            summary.select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), "Carrier", "arrivals"),
            ["origin", "dest"], "Carrier", "carriers", k, weight="arrivals"),
    }
