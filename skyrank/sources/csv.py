"""Header CSV folders of flight records.

Every column is read as a nullable string (no inference), exactly as the export
holds it. Write and read options are paired so that a written folder reads back
unchanged: quotes are escaped by doubling (RFC 4180), leading and trailing spaces
are kept, null is an empty field and an empty string is ``""``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options shared by writer and reader so values round-trip exactly.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    **CSV_OPTIONS,
    "inferSchema": "false",
    "mode": "FAILFAST",
    # An unquoted empty field is null; a quoted "" is the empty string. Spark's default
    # null marker "" would turn both into null, so the marker is a character that the
    # writer never emits on its own.
    "nullValue": "\u0000",
    # Every file's header is checked against the column names, so a file whose columns
    # are in a different order fails the read instead of being silently shifted.
    "enforceSchema": "false",
}


def read_csv(spark: SparkSession, path: str, multiline: bool = False,
             corrupt_column: str | None = None) -> DataFrame:
    """Read a header CSV path or glob on any Hadoop file system (HDFS, S3, local).

    By default a malformed line fails the read, so no value is ever shifted or dropped
    silently. With ``corrupt_column`` the read keeps going instead: a line that does not
    fit the header gets null fields and its raw text in that extra column, so it can be
    set apart (quarantined) while every good line is read as usual.

    ``multiline`` allows quoted line breaks inside values; it makes each file a single
    split, so keep it off for large raw exports that have none.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    if corrupt_column is None:
        return reader.csv(path)
    # The header alone gives the column names (no inference); the corrupt-record column is
    # added to that schema and is left out of the header check.
    names = reader.csv(path).schema.fields
    schema = T.StructType([*names, T.StructField(corrupt_column, T.StringType())])
    return (reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
            .schema(schema).csv(path))


def read_all_years(spark: SparkSession, root: str, multiline: bool = False,
                   corrupt_column: str | None = None) -> DataFrame:
    """Raw flight files of every year through the two-level ``root/<year>/*.csv`` pattern."""
    return read_csv(spark, f"{root.rstrip('/')}/*/*.csv", multiline, corrupt_column)


def read_one_year(spark: SparkSession, root: str, year: str | int, multiline: bool = False,
                  corrupt_column: str | None = None) -> DataFrame:
    """Raw flight files of one year, selected by its folder ``root/<year>/*.csv``."""
    return read_csv(spark, f"{root.rstrip('/')}/{year}/*.csv", multiline, corrupt_column)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a header CSV folder; by default fail without writing when ``path`` exists."""
    df.write.options(**CSV_OPTIONS).option("quoteAll", "false").mode(mode).csv(path)
