"""Rankings on random small tables against a plain-Python brute force."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyrank.operators import punctuality as P
from skyrank.schema import FLIGHT_COLUMNS

# Made-up codes and delay texts, including the awkward spellings the raw data holds.
AIRPORTS = ["ABC", " ABC", "abc", "XYZ", None]
CARRIERS = ["AA", "BB", "CC", "aa", None]
DELAYS = ["0", "0.00", "-0.0", "NA", None, "5.00", "0.01", ""]
DAYS = ["1", "3", "07", "x", None]

row = st.tuples(st.sampled_from(AIRPORTS), st.sampled_from(AIRPORTS), st.sampled_from(CARRIERS),
                st.sampled_from(DELAYS), st.sampled_from(DELAYS), st.sampled_from(DAYS),
                st.sampled_from(["19001", "19002", None]))


def is_zero(text):
    if text is None:
        return False
    try:
        return text.strip() == text and "e" not in text.lower() and "n" not in text.lower() and float(text) == 0
    except ValueError:
        return False


def frame(spark, data):
    full = []
    for origin, dest, carrier, dep, arr, day, airline in data:
        values = dict.fromkeys(FLIGHT_COLUMNS)
        values.update(Origin=origin, Dest=dest, Carrier=carrier, DepDelayMinutes=dep, ArrDelayMinutes=arr,
                      DayOfWeek=day, AirlineId=airline)
        full.append(tuple(values[c] for c in FLIGHT_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in FLIGHT_COLUMNS)).repartition(3)


def top_lists(counter, k=10):
    groups = {}
    for (key, member), n in counter.items():
        groups.setdefault(key, []).append((-n, member))
    return {key: [m for _, m in sorted(v)[:k]] for key, v in groups.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=60))
def test_rankings_match_brute_force(spark, data):
    df = frame(spark, data)
    arrivals = [r for r in data if is_zero(r[4])]
    departures = [r for r in data if is_zero(r[3])]

    by_route = Counter(((r[0], r[1]), r[2]) for r in arrivals if None not in (r[0], r[1], r[2]))
    got = {(x.origin, x.dest): x.carriers for x in P.top_carriers_by_route(df).collect()}
    assert got == top_lists(by_route)

    by_airport = Counter((r[0], r[2]) for r in departures if None not in (r[0], r[2]))
    got = {x.airport: x.top10carriers for x in P.top_carriers_by_airport(df).collect()}
    assert got == top_lists(by_airport)

    airlines = Counter(r[6] for r in arrivals)
    expected = sorted(airlines.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
    assert [tuple(x) for x in P.top_airlines(df).collect()] == expected

    days = Counter(int(r[5]) if r[5] is not None and r[5].isdigit() else None for r in arrivals)
    expected = sorted(days.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))
    assert [tuple(x) for x in P.weekday_ranking(df).collect()] == expected
