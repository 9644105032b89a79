"""Two-leg trips on random small leg sets against a plain-Python brute force."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyrank.operators import legs as L
from skyrank.operators import trips as T

# Made-up legs: three airports, times around noon, dates in two years so dd/MM repeats,
# plus missing and malformed fields.
AIRPORTS = ["A", "B", "C", None]
TIMES = ["0800", "1200", "1201", "1159", "2400", "n/a", None]
DATES = ["2008-03-01", "2008-03-03", "2007-03-01", "2007-03-03", "2008-02-30", None]
DELAYS = ["-5.00", "0", "3.00", "-5", "NA", None]
LABELS = ["1", "2", "3"]

leg = st.tuples(st.sampled_from(AIRPORTS), st.sampled_from(AIRPORTS), st.sampled_from(TIMES),
                st.sampled_from(DATES), st.sampled_from(LABELS), st.sampled_from(DELAYS),
                st.sampled_from(["2008", "2007"]))


def parse(origin, dest, time, date, label, delay):
    try:
        t = int(time)
        d = datetime.date.fromisoformat(date)
        x = float(delay)
    except (TypeError, ValueError):
        return None
    if origin is None or dest is None:
        return None
    return origin, dest, t, d, "ZZ" + label, x


def brute_force(data, gap=2, cutoff=1200, by_year=False):
    legs = set()
    for *fields, year in data:
        p = parse(*fields)
        if p:
            legs.add(((year,) if by_year else ()) + p)
    pairs = []
    for a in legs:
        for b in legs:
            ka, la = a[:-6], a[-6:]
            kb, lb = b[:-6], b[-6:]
            if ka == kb and la[2] <= cutoff and lb[2] >= cutoff and lb[0] == la[1] \
                    and lb[3] == la[3] + datetime.timedelta(days=gap):
                pairs.append((ka, la[0], la[1], lb[1], la[3], la[5] + lb[5], la[4], lb[4]))
    best = {}
    for p in pairs:
        key = p[:5]
        best[key] = min(best.get(key, p[5]), p[5])
    out = {(*p[0], p[1], p[2], p[3], p[4].strftime("%d/%m"), p[5], p[6], p[7])
           for p in pairs if p[5] == best[p[:5]]}
    return sorted(out)


def frame(spark, data):
    rows_ = [(o, d, t, dt, "ZZ", f, x, y) for o, d, t, dt, f, x, y in data]
    return spark.createDataFrame(rows_, "Origin string, Dest string, DepTime string, FlightDate string, "
                                        "UniqueCarrier string, FlightNum string, ArrDelay string, Year string")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(leg, min_size=0, max_size=60))
def test_best_trips_match_brute_force(spark, data):
    df = frame(spark, data).repartition(3)
    got = sorted(tuple(r) for r in T.best_two_leg_trips(L.flight_legs(df)).collect())
    assert got == brute_force(data)
    got = sorted(tuple(r) for r in T.best_two_leg_trips(L.flight_legs(df, with_year=True).where("year IS NOT NULL"),
                                                          by=["year"]).collect())
    assert got == [(int(r[0]), *r[1:]) for r in brute_force(data, by_year=True)]
