"""Hadoop FileSystem calls used by the keyed-table snapshots.

PySpark has no public file-system API, so listing, existence checks and deletes go
through the JVM gateway to ``org.apache.hadoop.fs.FileSystem``, which serves every
URI the session can read (HDFS, S3A, ABFS, GCS, local).
"""

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete ``path`` and everything below it. Callers pass only folders they wrote themselves."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def file_marks(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the data files directly under ``path``; any change of them changes this text."""
    fs, p = _fs_path(spark, path)
    files = [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p) if s.isFile()]
    return ";".join(f"{name} {size} {at}" for name, size, at in sorted(files) if not name.startswith(("_", ".")))
