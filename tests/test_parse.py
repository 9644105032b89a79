import datetime

from skyrank.functions.parse import flight_label, is_zero_text, parse_clock, parse_date, parse_decimal, parse_whole
from skyrank.operators.flights import parse_failures
from skyrank.schema import FLIGHT_COLUMNS
from tests.helpers import flights_frame, physical_plan


def test_whole_numbers(spark):
    cases = {"0805": 805, "2400": 2400, "+5": 5, "-3": -3, " 5": None, "5.0": None, "NA": None,
             "1e3": None, "": None, None: None, "99999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_whole("s").alias("v")).collect()}
    assert got == cases


def test_decimal_numbers(spark):
    cases = {"0": 0.0, "-5.00": -5.0, "12.": 12.0, ".5": 0.5, "+1.25": 1.25, "NA": None, "NaN": None,
             "Infinity": None, "1e3": None, " 1": None, "1 ": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_decimal("s").alias("v")).collect()}
    assert got == cases


def test_clock_times(spark):
    cases = {"0805": 485, "805": 485, "5": 5, "59": 59, "60": None, "0000": 0, "2359": 1439, "2400": 1440, "2401": None, "1260": None,
             "99": None, "-805": None, "00805": None, "8:05": None, "805\n": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_clock("s").alias("v")).collect()}
    assert got == cases


def test_dates(spark):
    cases = {"2008-02-29": datetime.date(2008, 2, 29), "2008-02-30": None, "2007/13/01": None, "n/a": None,
             "2008-2-3": None, " 2008-01-01": None, "12008-01-01": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_date("s").alias("v")).collect()}
    assert got == cases


def test_zero_text_matches_parsed_zero(spark):
    texts = ["0", "0.00", "-0.0", "+0", ".0", "0.", "00.000", "0.01", "1", "NA", "", " 0", "0e0", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select("s", is_zero_text("s").alias("z"), (parse_decimal("s") == 0).alias("p")).collect()
    for r in out:
        assert bool(r.z) == bool(r.p), r.s


def test_flight_label_null_if_either_null(spark):
    df = spark.createDataFrame([("AA", "10"), (None, "10"), ("AA", None)], "c string, n string")
    assert [r.l for r in df.select(flight_label("c", "n").alias("l")).collect()] == ["AA10", None, None]


def test_zero_filter_pushes_not_null_to_scan(spark, data_dir):
    plan = physical_plan(spark.read.parquet(f"{data_dir}/sf0.001/ontime_raw.parquet").where(
        is_zero_text("ArrDelayMinutes")).select("AirlineID"))
    assert "IsNotNull(ArrDelayMinutes)" in plan


def test_final_line_break_is_not_part_of_a_number(spark):
    row = spark.createDataFrame([("805\n", "0.00\n")], "a string, b string").select(parse_whole("a"), parse_decimal("b"), is_zero_text("b")).first()
    assert list(row) == [None, None, False]


def test_large_whole_number_breaks_no_rule(spark):
    flights = flights_frame(spark, [tuple("99999999999" if c == "DepTime" else None for c in FLIGHT_COLUMNS),
                                    tuple("805\n" if c == "DepTime" else None for c in FLIGHT_COLUMNS)])
    assert [tuple(r) for r in parse_failures(flights).collect()] == [("DepTime", "805\n", 1)]
