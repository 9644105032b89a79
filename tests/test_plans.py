"""Physical plan properties that matter at scale."""

import pytest

from skyrank.plans import etl, rankings, trips
from tests.helpers import physical_plan


def plan(df) -> str:
    return physical_plan(df)


ALL = [rankings.top_airlines, rankings.top_carriers_by_route, rankings.hub_carrier_lookup,
       trips.best_two_leg_trips, trips.best_two_leg_trips_every_year, trips.two_day_connection_pairs,
       trips.least_delayed_legs, etl.flight_parse_failures, etl.decode_flight_messages]


@pytest.mark.parametrize("fn", ALL, ids=[f.__name__ for f in ALL])
def test_no_python_udf_and_no_cartesian_product(spark, data_dir, fn):
    p = plan(fn(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = rankings.top_airlines(spark, f"{data_dir}/sf0.001")
    p = physical_plan(df)
    assert "ReadSchema: struct<AirlineID:string,ArrDelayMinutes:string>" in p


def test_per_group_top_k_is_limited_before_the_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(rankings.top_carriers_by_route(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("WindowGroupLimit") >= 2


def test_trip_join_is_an_equi_join_on_airport_and_date(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(trips.best_two_leg_trips(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin [dest#" in p and "date_add(" in p


def test_trip_sides_share_one_scan(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(trips.best_two_leg_trips(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("FileScan parquet") == 1 and "ReusedExchange" in p


def test_sizing_grows_with_input():
    from skyrank.session import sizing_conf
    small, big = sizing_conf(10 * 1024 ** 3), sizing_conf(100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 819_200
    assert int(sizing_conf(1024 ** 4)["spark.sql.shuffle.partitions"]) == 8192
