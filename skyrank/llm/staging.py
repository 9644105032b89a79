"""Intermediate tables in the shared folder: computed once, safe when executors are lost."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from skyrank.session import scratch_path, shared_root
from skyrank.sources.files import delete_tree


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back, so that its work is done once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small table with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def kept_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`staged`, but the table is deleted at the end of the ``with`` block."""
    path = scratch_path(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        delete_tree(df.sparkSession, path)
