import pytest

from skyrank.plans import reports
from tests.helpers import duck, rows


def rounded(found):
    return rows(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(reports.on_time_share_by_carrier, reports.ON_TIME_SHARE_BY_CARRIER_SQL),
                                     (reports.monthly_carrier_report, reports.MONTHLY_CARRIER_REPORT_SQL)])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert rounded(job(spark, path).collect()) == rounded(duck(path).sql(sql).fetchall())


def test_monthly_report_by_hand(spark, workdir):
    """Two months of a made-up carrier, a gap of one month, and one more."""
    flights = [("K1", "2007", "12", "0.00", "-4.00", "0.00"), ("K1", "2007", "12", "9.00", "9.00", "0.00"), ("K1", "2007", "12", None, None, "1.00"),
               ("K1", "2008", "1", "0", "1.00", "0.00"), ("K1", "2008", "3", "NA", "NA", "0.00"), ("K1", None, "3", "0", "0", "0")]
    columns = "Carrier string, Year string, Month string, ArrDelayMinutes string, ArrDelay string, Cancelled string"
    spark.createDataFrame(flights, columns).write.parquet(f"{workdir}/ontime_raw.parquet")
    got = sorted(tuple(r) for r in reports.monthly_carrier_report(spark, workdir).collect())
    assert got == [("K1", 2007, 12, 3, 1, 0.5, 2.5, None), ("K1", 2008, 1, 1, 0, 1.0, 1.0, 0.5), ("K1", 2008, 3, 1, 0, None, None, None)]
