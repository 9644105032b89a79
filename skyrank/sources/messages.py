"""Flight message topic: publishing and consuming.

The topic is reached through Spark's Kafka source and sink. The same jobs also
run over messages landed as files in the Kafka source schema (key, value, topic,
partition, offset, timestamp, timestampType), which is how they are exercised
without a broker.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.schema import MESSAGE_SCHEMA


def configured_brokers(spark: SparkSession, brokers: str | None = None) -> str:
    """``brokers`` if given, else the session's ``spark.kafka.broker`` setting."""
    found = brokers or spark.sparkContext.getConf().get("spark.kafka.broker", None)
    if not found:
        raise ValueError("pass brokers or set spark.kafka.broker")
    return found


def spread_partitions(messages: DataFrame, partitions: int) -> DataFrame:
    """Add a ``partition`` column spreading messages evenly over ``partitions`` topic partitions.

    Kafka's default partitioner hashes the key; with the year as key a whole year lands
    in one partition. An explicit ``partition`` (from a hash of the value) spreads the
    load while the key stays the year; ordering per key is then not kept.
    """
    return messages.withColumn("partition", F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int"))


def write_messages(messages: DataFrame, topic: str, brokers: str | None = None, fmt: str = "kafka",
                   options: dict | None = None, partitions: int | None = None) -> None:
    """Batch-write ``key``/``value`` rows as messages to ``topic`` on ``brokers`` (or the configured ones).

    Another ``fmt`` (for example ``parquet`` with a ``path`` option) lands the same rows as
    files; brokers are then not needed. The producer spreads messages over all topic partitions
    without regard to the key, because one year would otherwise fill one partition; set
    ``kafka.partitioner.ignore.keys`` to false in ``options`` to keep a key's order. ``partitions`` spreads the messages over that many
    topic partitions (see :func:`spread_partitions`).
    """
    rows = spread_partitions(messages, partitions) if partitions else messages
    cols = ["key", "value", "partition"] if partitions else ["key", "value"]
    writer = rows.select(*cols).write.format(fmt).option("topic", topic)
    if fmt == "kafka":
        writer = (writer.option("kafka.bootstrap.servers", configured_brokers(messages.sparkSession, brokers))
                  .option("kafka.partitioner.ignore.keys", "true"))
    writer.options(**(options or {})).save()


def read_messages(spark: SparkSession, topic: str, brokers: str | None = None,
                  options: dict | None = None) -> DataFrame:
    """The whole topic as a batch DataFrame, from the earliest to the latest offset."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", configured_brokers(spark, brokers))
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .option("endingOffsets", "latest").options(**(options or {})).load())


def stream_messages(spark: SparkSession, topic: str, brokers: str | None = None,
                    options: dict | None = None) -> DataFrame:
    """The topic as a stream, starting from the earliest offset.

    Pass ``maxOffsetsPerTrigger`` in ``options`` to bound the size of a micro-batch, and
    ``minPartitions`` to split a micro-batch into more tasks than the topic has
    partitions (decoding is the per-message cost, and a topic keyed by year keeps a
    whole year in one partition).
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", configured_brokers(spark, brokers))
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .options(**(options or {})).load())


def stream_landed_messages(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Messages landed as files under ``folder`` as a stream; each new file is read once."""
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(folder)
