"""Parquet tables kept side by side in one folder, one ``<name>.parquet`` each."""

from pyspark.sql import DataFrame, SparkSession

from skyrank.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight records (all columns nullable strings, as exported)."""
    return read_table(spark, folder, "ontime_raw")


def flight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Flight messages as landed from the topic (Kafka source schema)."""
    return read_table(spark, folder, "flight_messages")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: computed once, and not lost with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
