"""Trips of any length, delay chains, last known delays and airport importance on flights made up for the tests."""

import datetime
import random

import numpy as np
import pyarrow as pa
import pytest

from skyrank.operators import network, timetable
from skyrank.operators.flights import record_key
from skyrank.plans import reports, timetable as jobs
from tests.helpers import duck, physical_plan, rows

LEG = ("FlightDate", "Origin", "Dest", "CRSDepTime", "CRSArrTime")


def table(spark, columns, data):
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns))


def clock(text, day=1):
    return datetime.datetime(2008, 1, day) + datetime.timedelta(minutes=int(text[:-2]) * 60 + int(text[-2:]))


def all_trips(legs, change=60):
    """Earliest arrival and fewest legs by trying every trip that visits no airport twice."""
    timed = []
    for date, origin, dest, dep, arr in legs:
        departs, arrives = clock(dep), clock(arr)
        while arrives <= departs:
            arrives += datetime.timedelta(days=1)
        timed.append((origin, dest, departs, arrives))
    best = {}

    def go(start, at, now, n, seen):
        for origin, dest, departs, arrives in timed:
            if origin == at and dest not in seen and (now is None or departs >= now + datetime.timedelta(minutes=change)):
                best[start, dest] = min(best.get((start, dest), (arrives, n)), (arrives, n))
                go(start, dest, arrives, n + 1, seen | {dest})
    for start in {leg[0] for leg in timed}:
        go(start, start, None, 1, {start})
    return [(datetime.date(2008, 1, 1), o, d, arrival, n) for (o, d), (arrival, n) in best.items()]


@pytest.mark.parametrize("seed", range(3))
def test_earliest_arrivals_match_all_trips(spark, seed):
    r = random.Random(seed)
    legs = []
    for _ in range(34):
        a, b = r.sample("ABCDEF", 2)
        legs.append(("2008-01-01", a, b, f"{r.randrange(24)}{r.choice(['00', '30'])}", f"{r.randrange(24):02}{r.choice(['00', '30'])}"))
    legs = [leg if len(leg[3]) > 2 else (*leg[:3], "005", leg[4]) for leg in legs]
    data = [*legs, legs[0], ("2008-01-02", "A", "Z", "2400", "0010"), ("2008-01-02", "A", None, "1000", "1100"), ("2008-02-30", "A", "B", "1", "2")]
    want = all_trips(legs) + [(datetime.date(2008, 1, 2), "A", "Z", datetime.datetime(2008, 1, 3, 0, 10), 1)]
    assert rows(timetable.earliest_arrivals(table(spark, LEG, data)).collect()) == rows(want)


def test_a_day_is_searched_once_for_each_block_of_origins():
    r = random.Random(7)
    legs = [(a, b, dep, dep + r.randrange(1, 300)) for a, b, dep in ((*r.sample("ABCDEFGHI", 2), r.randrange(0, 1440, 5)) for _ in range(200))]
    day = pa.table({"flight_date": [datetime.date(2008, 1, 1)] * len(legs), **dict(zip(("via", "dest", "departs", "arrives"), map(list, zip(*legs))))})
    found = [rows(map(tuple, (x.values() for x in timetable._arrivals_of_a_day(day, 60, block).to_pylist()))) for block in (1, 4, 128)]
    assert found[0] == found[1] == found[2] and len(found[0]) > 60


def test_earliest_arrivals_of_no_flights(spark):
    assert timetable.earliest_arrivals(table(spark, LEG, [])).collect() == []


def test_delay_chains_by_hand(spark):
    columns = ("TailNum", "FlightDate", "CRSDepTime", "DepDelayMinutes", "ArrDelayMinutes")
    data = [
        ("N1", "2008-01-01", "800", "10.00", "30.00"),
        ("N1", "2008-01-01", "1000", "20.00", "5.00"),  # 20 of the 30 minutes
        ("N1", "2008-01-01", "1000", "40.00", None),  # 30 of 40
        ("N1", "2008-01-01", "2200", "7.00", "NA"),  # twelve hours later: same chain, 5 of 7
        ("N1", "2008-01-02", "1001", "9.00", "0.00"),  # a minute over twelve hours: a new chain
        ("N2", "2008-01-01", "2400", "0", "0.00"),
        (None, "2008-01-01", "800", "10.00", "30.00"), ("N3", "n/a", "800", "1.00", "1.00"), ("N3", "2008-01-01", "800", None, None),
    ]
    want = [("N1", clock("800"), 4, 77.0, 55.0), ("N1", clock("1001", 2), 1, 9.0, 0.0), ("N2", clock("000", 2), 1, 0.0, 0.0)]
    assert rows(timetable.delay_chains(table(spark, columns, [*data, data[0]])).collect()) == rows(want)


def test_delay_chains_do_not_move_whole_rows(spark):
    columns = ("TailNum", "FlightDate", "CRSDepTime", "DepDelayMinutes", "ArrDelayMinutes", "Note")
    found = timetable.delay_chains(table(spark, columns, [("N1", "2008-01-01", "800", "10", "0", note) for note in ("x", "y", "y", None)]))
    assert rows(found.collect()) == [("N1", clock("800"), 3, 30.0, 0.0)]
    assert not [line for line in physical_plan(found).splitlines() if "Note#" in line and ("Exchange" in line or "Aggregate" in line)]


def test_record_key_tells_rows_apart_by_hashes_of_their_values(spark):
    data = [("a", None, "b"), (None, "a", "b"), ("ab", None, None), ("a", "b", None), ("a", "", "b"), ("", "a", "b"),
            (None, None, None), ("", "", ""), ("null", None, None), ("true", None, None)]
    flights = table(spark, ("TailNum", "Origin", "Dest"), data * 2)
    keys = flights.select(record_key(flights).alias("key"), "*").distinct()
    assert keys.count() == keys.select("key").distinct().count() == len(data)
    assert "xxhash64(" in physical_plan(keys) and "sha2(" not in physical_plan(keys)


def test_last_known_delay_by_hand(spark):
    columns = ("Origin", "FlightDate", "CRSDepTime", "DepDelay")
    data = [("A", "2008-01-01", "900", "5.00"), ("A", "2008-01-01", "0910", "-5.00"), ("A", "2008-01-01", "905", None), ("A", "2008-01-01", "906", None),
            ("A", "2008-01-03", "1", "x"), ("B", "2008-01-03", "1", None), (None, "2008-01-03", "1", "1"), ("A", "n/a", "1", "1")]
    got = timetable.with_last_known_delay(table(spark, columns, [*data, data[3]])).collect()
    # Both early flights left at 9:05; the greater delay counts, and only for flights planned later than that.
    late = (clock("905"), 5.0)
    want = [(*data[0], None, None), (*data[1], *late), (*data[2], None, None), (*data[3], *late), (*data[3], *late), (*data[4], *late),
            *[(*d, None, None) for d in data[5:]]]
    assert rows(got) == rows(want)


def test_last_known_delay_sorts_by_parsed_times(spark):
    columns = ("Origin", "FlightDate", "CRSDepTime", "DepDelay")
    found = timetable.with_last_known_delay(table(spark, columns, [("A", "2008-01-01", "900", "5.00")]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        plan = physical_plan(found.select("*"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sorts = [line for line in plan.splitlines() if "Sort" in line]
    assert any("SortMergeJoin" in line for line in sorts) and not [line for line in sorts if "CRSDepTime" in line]


def test_importance_matches_a_dense_solution(spark):
    r = random.Random(4)
    flights = [(r.choice("ABCDEFG"), r.choice("AABCDEFGHI")) for _ in range(60)] + [(None, "A"), ("A", None)]
    names = sorted({x for f in flights if None not in f for x in f})
    m = np.zeros((len(names), len(names)))
    for a, b in flights:
        if a and b:
            m[names.index(b), names.index(a)] += 1
    arrivals = m.sum(axis=1)
    m = np.where(m.sum(axis=0) > 0, m / np.maximum(1, m.sum(axis=0)), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * m, np.full(len(names), 0.15 / len(names)))
    got = {r.airport: r for r in network.importance(table(spark, ("Origin", "Dest"), flights)).collect()}
    assert sorted(got) == names and [got[n].flights for n in names] == arrivals.tolist()
    assert np.allclose([got[n].importance for n in names], want, rtol=1e-4)
    assert network.importance(table(spark, ("Origin", "Dest"), [])).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.delay_chains_by_aircraft, jobs.DELAY_CHAINS_SQL), (jobs.flights_with_last_known_delay, jobs.LAST_KNOWN_DELAY_SQL),
    (reports.punctuality_at_every_level, reports.PUNCTUALITY_LEVELS_SQL)], ids=["chains", "last-delay", "levels"])
def test_jobs_match_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    near = lambda found: rows([tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in found])
    assert near(job(spark, path).collect()) == near(duck(path).sql(sql).fetchall())
