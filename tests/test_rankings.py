import pytest

from skyrank.operators import punctuality as P
from skyrank.operators.flights import project_flight_columns
from skyrank.plans import rankings as R
from tests.golden import golden_raw
from tests.helpers import duck, physical_plan, rows


@pytest.fixture(scope="module")
def golden(spark):
    return project_flight_columns(golden_raw(spark))


def test_top_airlines_golden(golden):
    assert [tuple(r) for r in P.top_airlines(golden).collect()] == [("1", 4), ("2", 2), ("3", 2)]


def test_weekday_ranking_golden(golden):
    assert [tuple(r) for r in P.weekday_ranking(golden).collect()] == [(3, 4), (5, 3), (4, 1)]


def test_keyed_rankings_golden(golden):
    by_airport = {r.airport: r.top10carriers for r in P.top_carriers_by_airport(golden).collect()}
    assert by_airport == {"BOS": ["AA", "DL", "UA"], "ORD": ["AA", "DL", "UA"]}
    dests = {r.airport: r.top10ontimedest for r in P.top_destinations_by_airport(golden).collect()}
    assert dests == {"BOS": ["ORD"], "ORD": ["SFO", "BOS"]}
    routes = {(r.origin, r.dest): r.carriers for r in P.top_carriers_by_route(golden).collect()}
    assert routes == {("BOS", "ORD"): ["AA", "DL", "UA"], ("ORD", "BOS"): ["AA"], ("ORD", "SFO"): ["AA", "DL"]}


def test_top_k_cut_is_not_extended_by_ties(spark):
    # Made-up flights: twelve carriers tied at one on-time departure each from one airport.
    data = [("X", f"C{i:02d}", "0.00") for i in range(12)]
    df = spark.createDataFrame(data, "Origin string, Carrier string, DepDelayMinutes string")
    (row,) = P.top_carriers_by_airport(df).collect()
    assert row.top10carriers == [f"C{i:02d}" for i in range(10)]


def test_summary_rankings_equal_direct_rankings(golden):
    summary = P.on_time_summary(golden)
    for name, df in P.rankings_from_summary(summary).items():
        assert rows(df.collect()) == rows(getattr(P, name)(golden).collect()), name


def test_global_rankings_are_ordered(spark, data_dir):
    got = [tuple(r) for r in R.on_time_arrivals_by_airline(spark, f"{data_dir}/sf0.01").collect()]
    assert got == sorted(got, key=lambda r: (-r[1], r[0] is None, r[0] or ""))


RESULT_SQL = [
    ("top_airlines", R.TOP_AIRLINES_SQL), ("weekday_ranking", R.WEEKDAY_RANKING_SQL),
    ("on_time_arrivals_by_airline", R.AIRLINE_LEADERBOARD_SQL),
    ("top_carriers_by_airport", R.TOP_CARRIERS_BY_AIRPORT_SQL),
    ("top_destinations_by_airport", R.TOP_DESTINATIONS_BY_AIRPORT_SQL),
    ("top_carriers_by_route", R.TOP_CARRIERS_BY_ROUTE_SQL),
    ("on_time_arrivals", R.ON_TIME_ARRIVAL_ROWS_SQL), ("on_time_departures", R.ON_TIME_DEPARTURE_ROWS_SQL),
    ("on_time_departures_by_origin_carrier", R.DEPARTURES_BY_ORIGIN_CARRIER_SQL),
    ("on_time_departures_by_origin_dest", R.DEPARTURES_BY_ORIGIN_DEST_SQL),
    ("on_time_arrivals_by_route_carrier", R.ARRIVALS_BY_ROUTE_CARRIER_SQL),
    ("airports_with_on_time_departures", R.AIRPORTS_WITH_ON_TIME_DEPARTURES_SQL),
    ("routes_with_on_time_arrivals", R.ROUTES_WITH_ON_TIME_ARRIVALS_SQL),
    ("hub_carrier_lookup", R.HUB_CARRIER_LOOKUP_SQL),
    ("busiest_route_carrier_lookup", R.BUSIEST_ROUTE_CARRIER_LOOKUP_SQL),
    ("upsert_airport_rankings", R.UPSERT_AIRPORT_RANKINGS_SQL),
    ("upsert_route_rankings", R.UPSERT_ROUTE_RANKINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", RESULT_SQL, ids=[n for n, _ in RESULT_SQL])
def test_matches_result_sql(spark, data_dir, folder, name, sql):
    path = f"{data_dir}/{folder}"
    assert rows(getattr(R, name)(spark, path).collect()) == rows(duck(path).sql(sql).fetchall())


def test_upsert_twice_changes_nothing(spark, data_dir, workdir):
    from skyrank.sources.keyed import write_upsert
    path = f"{data_dir}/sf0.001"
    new = R.top_carriers_by_airport(spark, path)
    saved = spark.read.parquet(f"{path}/airport_rankings_saved.parquet")
    once = write_upsert(spark, new, ["airport"], workdir, initial=saved)
    twice = write_upsert(spark, new, ["airport"], workdir)
    assert once != twice
    assert rows(spark.read.parquet(once).collect()) == rows(spark.read.parquet(twice).collect())


def test_rankings_on_typed_flights_equal_rankings_on_text(spark, data_dir):
    from skyrank.operators.flights import typed_flights
    text = project_flight_columns(spark.read.parquet(f"{data_dir}/odd/ontime_raw.parquet"))
    typed = typed_flights(text)
    for name in ["top_airlines", "weekday_ranking", "top_carriers_by_airport", "top_destinations_by_airport",
                 "top_carriers_by_route", "hub_carrier_lookup", "busiest_route_carrier_lookup"]:
        fn = getattr(P, name)
        assert rows(fn(typed).collect()) == rows(fn(text).collect()), name
    # Typed delays are compared as numbers; no text pattern is evaluated after the parse.
    plan = physical_plan(P.top_carriers_by_route(typed.where("Origin IS NOT NULL")))
    assert "(ArrDelayMinutes" in plan and "= 0.0)" in plan
