"""Keyed result tables with upsert semantics.

A write replaces the row of every key it carries and leaves other keys alone, so
writing the same rows twice leaves the same table. Two backends share that rule:

* a key-value store connector (for example Cassandra, whose writes are upserts by
  primary key): rows are appended through the connector format;
* plain files: each write produces a new Parquet snapshot folder computed from the
  previous snapshot, so the table being read is never overwritten. A large table is dealt
  into parts by its keys, and a write then adds only the parts in which a row changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyrank.session import shared_root
from skyrank.sources.files import child_dirs, delete_tree, exists

#: Folder names of a table in parts: ``changes=<version>/part=<number>-of-<parts>``.
CHANGES, PART = "changes=", "part"


def upsert(saved: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after writing ``new`` into ``saved``: saved rows of absent keys, plus all new rows.

    Both must hold at most one row per key. ``new`` is computed once: the rows of both are
    grouped by key and the newer one stays. Saved rows keep every value, empty or null lists
    included.
    """
    both = saved.withColumn("_new", F.lit(0)).union(new.select(*saved.columns).withColumn("_new", F.lit(1)))
    values = F.struct(*[c for c in saved.columns if c not in keys])
    # Hardly any key has two rows, so grouping them before they move would only sort them once more.
    return (both.repartition(*keys).groupBy(*keys).agg(F.max_by(values, "_new").alias("_row"))
            .select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in saved.columns]))


def upsert_newest(saved: DataFrame, new: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Upsert where a row only replaces a saved row with an equal or smaller ``order_col``.

    Used for lists fed by time windows: an older window never overwrites a newer one,
    whatever order the writes arrive in.
    """
    keys = list(keys)
    both = saved.withColumn("_new", F.lit(1)).unionByName(new.select(*saved.columns).withColumn("_new", F.lit(2)))
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(order_col), F.desc("_new"))
    return both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_new")


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one snapshot of a keyed table as Parquet."""
    df.write.mode(mode).parquet(path)


def write_to_store(df: DataFrame, table: str, keyspace: str, fmt: str = "org.apache.spark.sql.cassandra",
                   options: dict | None = None) -> None:
    """Append rows through a key-value store connector whose writes upsert by primary key."""
    (df.write.format(fmt).options(table=table, keyspace=keyspace, **(options or {}))
     .mode("append").save())


def latest_snapshot(spark: SparkSession, root: str, below: int | None = None,
                    prefix: str = "batch=") -> tuple[str, int] | None:
    """(path, version) of the newest complete snapshot ``<root>/<prefix><n>``, or None.

    Only folders with a _SUCCESS marker count, so a write cut short by a failure is
    never read. ``below`` restricts the search to versions smaller than it.
    """
    versions = []
    for name in child_dirs(spark, root):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            n = int(name[len(prefix):])
            if below is None or n < below:
                versions.append(n)
    for n in sorted(versions, reverse=True):
        path = f"{root.rstrip('/')}/{prefix}{n}"
        if exists(spark, f"{path}/_SUCCESS"):
            return path, n
    return None


def write_upsert(spark: SparkSession, new: DataFrame, keys: Sequence[str], root: str,
                 version: int | None = None, initial: DataFrame | None = None,
                 newest_by: str | None = None) -> str:
    """Upsert ``new`` into the file-backed keyed table under ``root``; return the new snapshot path.

    The table is the newest snapshot below ``version`` (or ``initial`` when there is
    none). The result goes to ``<root>/batch=<version>``; without ``version`` the next
    number is used. Writing the same version again from the same input writes the same
    rows, which makes a replayed streaming micro-batch harmless.
    """
    if latest_snapshot(spark, root, prefix=CHANGES):
        raise ValueError(f"{root} is a table in parts; use write_changed")
    prev = latest_snapshot(spark, root, below=version)
    saved = spark.read.parquet(prev[0]) if prev else initial
    if saved is None:
        merged = new
    elif newest_by is None:
        merged = upsert(saved, new, keys)
    else:
        merged = upsert_newest(saved, new, keys, newest_by)
    if version is None:
        version = prev[1] + 1 if prev else 0
    out = f"{root.rstrip('/')}/batch={version}"
    merged.write.mode("overwrite").parquet(out)
    return out


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest complete folder of each part of a table written by :func:`write_changed`."""
    newest: dict[str, str] = {}
    last = latest_snapshot(spark, root, prefix=CHANGES)
    while last:
        path, version = last
        for name in child_dirs(spark, path):
            if name.startswith(f"{PART}="):
                newest.setdefault(name[len(PART) + 1:], f"{path}/{name}")
        last = latest_snapshot(spark, root, below=version, prefix=CHANGES)
    return newest


def write_changed(spark: SparkSession, new: DataFrame, keys: Sequence[str], root: str, parts: int = 64) -> list[str]:
    """Upsert ``new`` into the table in parts under ``root``; return the names of the parts written.

    Rows are dealt into ``parts`` by the hash of their keys. Only parts that get a new or
    different row are written again, as ``<root>/changes=<version>/part=...``; the files of all
    others stay, and rows that are saved already write nothing. A write that was cut short is
    ignored. Choose ``parts`` so that one fits a task; the number stays fixed. A table of whole
    snapshots (:func:`write_upsert`) under ``root`` is taken over by the first write.
    """
    current = current_parts(spark, root)
    if any(not name.endswith(f"-of-{parts}") for name in current):
        raise ValueError(f"{root} has another number of parts than {parts}")
    part = F.concat(F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string"), F.lit(f"-of-{parts}"))
    shared_root(spark)
    new = new.withColumn(PART, part).checkpoint()
    columns = [c for c in new.columns if c != PART]
    saved = None if current else read_keyed(spark, root)
    touched = [r[0] for r in new.select(PART).distinct().collect()]
    if saved is None and current:
        paths = [current[name] for name in touched if name in current]
        saved = spark.read.parquet(*paths) if paths else None
        if saved is not None:
            touched = [r[0] for r in new.select(columns).subtract(saved.select(columns)).select(part).distinct().collect()]
            saved = saved.where(part.isin(touched))
        new = new.where(F.col(PART).isin(touched))
    if not touched:
        return []
    rows = new.drop(PART)
    merged = rows if saved is None else upsert(saved.select(columns), rows, keys)
    last = latest_snapshot(spark, root, prefix=CHANGES)
    out = f"{root.rstrip('/')}/{CHANGES}{last[1] + 1 if last else 0}"
    merged.withColumn(PART, part).repartition(PART).write.partitionBy(PART).mode("overwrite").parquet(out)
    return [name[len(PART) + 1:] for name in child_dirs(spark, out) if name.startswith(f"{PART}=")]


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows of the file-backed keyed table under ``root``, or None if nothing was written."""
    parts = current_parts(spark, root)
    if parts:
        return spark.read.parquet(*parts.values())
    latest = latest_snapshot(spark, root)
    return spark.read.parquet(latest[0]) if latest else None


class SnapshotRetention:
    """Keeps the newest ``keep`` snapshot folders written by this process and deletes older ones.

    Only folders recorded here, that is written by this process during this run, are
    ever deleted; snapshots from earlier runs or other writers are left alone. Keep at
    least two: an upsert reads the previous snapshot while writing the next.
    """

    def __init__(self, spark: SparkSession, keep: int = 3):
        if keep < 2:
            raise ValueError("keep at least two snapshots")
        self.spark, self.keep, self.written = spark, keep, []

    def record(self, path: str) -> None:
        if path in self.written:
            return
        self.written.append(path)
        while len(self.written) > self.keep:
            delete_tree(self.spark, self.written.pop(0))
