"""Missed connections and late-arrival chances on flights made up for the tests."""

import pytest

from skyrank.plans import delays
from tests.helpers import duck, physical_plan, rows

COLUMNS = ("Origin", "Dest", "FlightDate", "CRSDepTime", "CRSArrTime", "DepDelay", "ArrDelay", "FlightNum")


def flights(spark, data, columns=COLUMNS):
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns))


def test_connections_by_hand(spark):
    day, late = "2008-02-28", ("A", "H", "2008-02-28", "800", "0900", "0.00", "70.00", "1")
    data = [
        late, late,  # loaded twice, counts once; really arrives at 10:10
        ("H", "B", day, "1000", "1100", "0.00", "0.00", "2"),  # 60 minutes; gone at 10:00
        ("H", "A", day, "1200", "1300", "-5.00", None, "3"),  # 180 minutes; still reached
        ("H", "B", day, "959", "1100", "0.00", "0.00", "4"),  # too short
        ("H", "B", day, "1201", "1300", "0.00", "0.00", "5"),  # too long
        ("H", "B", day, "1100", "1200", None, None, "6"),  # cancelled
        ("H", "B", day, "1060", "1200", "0.00", "0.00", "7"),  # no such time
        ("A", "N", day, "2330", "30", "0.00", "0.00", "8"),  # arrives on the leap day at 00:30
        ("N", "B", "2008-02-29", "0130", "0230", "-61.00", "0.00", "9"),  # really left at 00:29
        ("A", "M", day, "2200", "2300", "0.00", "0.00", "10"),
        ("M", "B", day, "2400", "0100", "0.00", "0.00", "11"),  # midnight at the day's end
        (None, None, None, None, None, None, None, None),
    ]
    got = delays.missed_connections(flights(spark, data)).collect()
    assert rows(got) == rows([("H", 2, 1, 0.5), ("N", 1, 1, 1.0), ("M", 1, 0, 0.0)])
    assert delays.missed_connections(flights(spark, [])).count() == 0


def test_connections_do_not_move_whole_rows(spark):
    data = [("A", "H", "2008-02-28", "800", "0900", "0.00", "0.00", note) for note in ("x", "y", "y", None)]
    data.append(("H", "B", "2008-02-28", "1000", "1100", "0.00", "0.00", None))
    found = delays.missed_connections(flights(spark, data, (*COLUMNS[:-1], "Note")))
    assert rows(found.collect()) == [("H", 3, 0, 0.0)]
    assert not [line for line in physical_plan(found).splitlines() if "Note#" in line and ("Exchange" in line or "Aggregate" in line)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_connections_match_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert rows(delays.missed_connections_by_airport(spark, path).collect()) == rows(duck(path).sql(delays.MISSED_CONNECTIONS_SQL).fetchall())


def test_chances_by_hand(spark):
    columns = ("UniqueCarrier", "DepDelay", "ArrDelayMinutes")
    known = [("K1", "0.00", "0.00")] * 2 + [("K2", "0.00", "4.00")] * 2 + [("K1", "20", "9.00")] * 4 + [("K1", "0.00", None), ("K1", None, "1.00")]
    asked = [("K1", "0.00", "1"), ("K2", "0.00", "2"), ("K9", "0.00", "3"), ("K2", "20.00", "4"), (None, "7.00", "5"), ("K1", None, "6")]
    asked = flights(spark, asked, columns)
    got = {r.ArrDelayMinutes: r.late_chance for r in delays.late_chances(asked, flights(spark, known, columns), weight=2).collect()}
    # At delay 0 half of four flights were late: none of K1's two, both of K2's. Overall six of eight were.
    assert got == {"1": 0.25, "2": 0.75, "3": 0.5, "4": 1.0, "5": 0.75, "6": 0.75}
    assert {r.late_chance for r in delays.late_chances(asked, flights(spark, [], columns)).collect()} == {0.5}


def test_chances_beat_the_overall_share(spark, data_dir):
    found = delays.predict_late_arrivals(spark, f"{data_dir}/sf0.01").where("was_late is not null").toPandas()
    late = found.was_late.astype(float)
    share = duck(f"{data_dir}/sf0.01").sql(
        "SELECT avg((TRY_CAST(ArrDelayMinutes AS DOUBLE) > 0)::INT) FROM ontime_raw WHERE Year = '2007'").fetchall()[0][0]
    assert ((found.late_chance - late) ** 2).mean() < 0.5 * ((share - late) ** 2).mean()
