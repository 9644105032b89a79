import pytest

from skyrank.__main__ import parser, run
from skyrank.sources.csv import read_csv, write_csv
from skyrank.sources.keyed import read_keyed
from tests.golden import golden_raw


def test_every_job_parses():
    p = parser()
    assert p.parse_args(["clean", "--raw", "r", "--out", "o"]).job == "clean"
    assert p.parse_args(["typed", "--cleaned", "c", "--out", "o"]).job == "typed"
    assert p.parse_args(["decode", "--topic", "t", "--out", "o"]).job == "decode"
    assert p.parse_args(["publish", "--cleaned", "c", "--topic", "t", "--partitions", "8"]).partitions == 8
    assert p.parse_args(["stream", "--topic", "t", "--work", "w", "--watermark", "2 hours"]).watermark == "2 hours"
    with pytest.raises(SystemExit):
        p.parse_args(["trips"])


def test_clean_rankings_and_trips_from_the_command_line(spark, workdir):
    write_csv(golden_raw(spark), f"{workdir}/raw/2024")
    assert run(["clean", "--raw", f"{workdir}/raw", "--out", f"{workdir}/clean"], spark) == 0
    assert read_csv(spark, f"{workdir}/clean").count() == 12
    assert run(["rankings", "--cleaned", f"{workdir}/clean", "--out", f"{workdir}/keyed"], spark) == 0
    routes = {(r.origin, r.dest): r.carriers for r in read_keyed(spark, f"{workdir}/keyed/source_destination_airline2").collect()}
    assert routes[("ORD", "SFO")] == ["AA", "DL"]
    assert run(["trips", "--raw", f"{workdir}/raw", "--year", "2024", "--out", f"{workdir}/trips"], spark) == 0
    assert read_keyed(spark, f"{workdir}/trips").count() == 2


def test_stream_from_landed_files(spark, workdir):
    from tests.test_streaming import _messages
    from skyrank.schema import MESSAGE_SCHEMA
    spark.createDataFrame(_messages(), MESSAGE_SCHEMA).repartition(3).write.parquet(f"{workdir}/landed")
    assert run(["stream", "--landed", f"{workdir}/landed", "--files-per-trigger", "1", "--work", f"{workdir}/w",
                "--until-consumed", "--timeout", "300", "--state-partitions", "4"], spark) == 0
    assert read_keyed(spark, f"{workdir}/w/source_destination_airline2_tasks2").count() > 0
