import datetime

from skyrank.sources.keyed import current_parts, latest_snapshot, read_keyed, upsert, upsert_newest, write_changed, write_upsert
from tests.helpers import physical_plan, rows


def test_upsert_replaces_present_keys_and_keeps_others(spark):
    saved = spark.createDataFrame([("A", ["x"]), ("B", []), ("C", None)], "airport string, l array<string>")
    new = spark.createDataFrame([("A", ["y", "z"]), ("D", ["w"])], "airport string, l array<string>")
    out = upsert(saved, new, ["airport"])
    assert rows(out.collect()) == rows([("A", ["y", "z"]), ("B", []), ("C", None), ("D", ["w"])])
    assert rows(upsert(out, new, ["airport"]).collect()) == rows(out.collect())


def test_upsert_groups_null_keys_repeated_rows_and_tables_of_keys(spark):
    saved = spark.createDataFrame([("A", None, 1), (None, None, 2), ("B", "b", 3), ("B", "b", 3)], "k string, l string, v int")
    new = spark.createDataFrame([(9, None, None), (None, None, "A")], "v int, l string, k string")
    assert rows(upsert(saved, new, ["k", "l"]).collect()) == rows([("A", None, None), (None, None, 9), ("B", "b", 3)])
    keys = upsert(saved.select("k", "l"), new.select("k", "l"), ["k", "l"])
    assert rows(keys.collect()) == rows([("A", None), (None, None), ("B", "b")])


def test_upsert_moves_rows_before_it_sorts_them(spark):
    saved = spark.range(9).selectExpr("cast(id as string) as k", "cast(id as string) as v")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(upsert(saved, saved, ["k"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]


def test_older_window_never_overwrites_newer(spark):
    t1, t2 = datetime.datetime(2024, 2, 1, 0, 1), datetime.datetime(2024, 2, 1, 0, 2)
    saved = spark.createDataFrame([("A", ["new"], t2)], "airport string, l array<string>, window_start timestamp")
    old = spark.createDataFrame([("A", ["old"], t1), ("B", ["b"], t1)], saved.schema)
    out = upsert_newest(saved, old, ["airport"], "window_start")
    assert rows(out.collect()) == rows([("A", ["new"], t2), ("B", ["b"], t1)])


def test_replayed_version_rewrites_same_snapshot(spark, workdir):
    a = spark.createDataFrame([("A", 1)], "k string, v int")
    b = spark.createDataFrame([("B", 2)], "k string, v int")
    write_upsert(spark, a, ["k"], workdir, version=0)
    write_upsert(spark, b, ["k"], workdir, version=1)
    write_upsert(spark, b, ["k"], workdir, version=1)
    assert latest_snapshot(spark, workdir)[1] == 1
    assert rows(read_keyed(spark, workdir).collect()) == [("A", 1), ("B", 2)]


def test_untouched_parts_keep_their_files(spark, workdir):
    import pytest
    row = lambda k, v: (k, [v] if v else None)
    table = lambda found: spark.createDataFrame([row(*f) for f in found.items()], "k string, v array<int>")
    want = {f"K{i}": i for i in range(40)} | {None: 7}
    write_upsert(spark, table({"old": 1, "K3": 99}), ["k"], workdir)  # whole snapshots are taken over
    write_changed(spark, table(want), ["k"], workdir, parts=8)
    want["old"] = 1
    before = current_parts(spark, workdir)
    assert len(before) == 8 and rows(read_keyed(spark, workdir).collect()) == rows(row(*f) for f in want.items())

    change = {"K5": 500, "K6": 6}
    written = write_changed(spark, table(change), ["k"], workdir, parts=8)
    after = current_parts(spark, workdir)
    assert len(written) == 1 and {p for p in after if after[p] != before[p]} == set(written)
    assert rows(read_keyed(spark, workdir).collect()) == rows(row(*f) for f in (want | change).items())
    assert write_changed(spark, table(change), ["k"], workdir, parts=8) == []
    assert write_changed(spark, table(change).limit(0), ["k"], workdir, parts=8) == []
    with pytest.raises(ValueError):
        write_changed(spark, table(change), ["k"], workdir, parts=9)
    with pytest.raises(ValueError):
        write_upsert(spark, table(change), ["k"], workdir)


def test_retention_prunes_only_this_runs_old_snapshots(spark, workdir):
    import os

    from skyrank.streaming.rankings import keyed_writer
    earlier = spark.createDataFrame([("Z", 0)], "k string, v int")
    write_upsert(spark, earlier, ["k"], workdir, version=0)  # written by an earlier run
    write = keyed_writer(spark, workdir, ["k"], lambda b: b, keep=2)
    for i in range(1, 6):
        write(spark.createDataFrame([(f"K{i}", i)], "k string, v int"), i)
    assert sorted(os.listdir(workdir)) == ["batch=0", "batch=4", "batch=5"]
    assert rows(read_keyed(spark, workdir).collect()) == [("K1", 1), ("K2", 2), ("K3", 3), ("K4", 4), ("K5", 5),
                                                         ("Z", 0)]


def test_retention_needs_two_snapshots(spark):
    import pytest

    from skyrank.sources.keyed import SnapshotRetention
    with pytest.raises(ValueError):
        SnapshotRetention(spark, keep=1)


def test_brokers_come_from_argument_or_setting(spark):
    import pytest

    from skyrank.sources.messages import configured_brokers
    assert configured_brokers(spark, "b:9092") == "b:9092"
    if spark.sparkContext.getConf().get("spark.kafka.broker", None) is None:
        with pytest.raises(ValueError):
            configured_brokers(spark)
