"""Spark session defaults and the shared scratch folder."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written against. AQE re-plans shuffles at run time: it
# coalesces small partitions and splits skewed join partitions (one hub airport
# holds a large share of all flights).
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app: str = "skyrank", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and where streaming
    state lives, so every executor must see it). Only a local-mode session without
    the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="skyrank-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job step."""
    return f"{shared_root(spark)}/skyrank/{name}-{uuid.uuid4().hex}"


def sizing_conf(input_bytes: int, target_partition_bytes: int = 128 * 1024 ** 2) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes`` (compressed Parquet on disk).

    AQE can merge small shuffle partitions but never splits a large one (except for
    skewed joins), so the initial partition count is sized for the largest shuffle these
    jobs run, a de-duplication over every leg, at about one target-size partition per
    ``target_partition_bytes`` of input; AQE then coalesces the many small shuffles of
    pre-aggregated counts down to the advisory size.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
