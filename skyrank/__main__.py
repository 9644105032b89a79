"""Command line for the batch and streaming jobs, for use with spark-submit.

    python -m skyrank clean --raw s3a://bucket/raw --out hdfs:///cleaned
    python -m skyrank typed --cleaned hdfs:///cleaned --out hdfs:///typed
    python -m skyrank rankings --cleaned hdfs:///cleaned --keyspace aviation_online
    python -m skyrank trips --raw s3a://bucket/raw --year 2008 --out hdfs:///trips
    python -m skyrank publish --cleaned hdfs:///cleaned --topic flight-messages
    python -m skyrank decode --topic flight-messages --out hdfs:///decoded
    python -m skyrank stream --topic flight-messages --work hdfs:///stream-work --timeout 900
    python -m skyrank stream --landed hdfs:///landed --work hdfs:///stream-work-2 --until-consumed
"""

import argparse
import sys

from skyrank.session import build_session


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="skyrank", description="Flight on-time analytics jobs on Spark.")
    jobs = p.add_subparsers(dest="job", required=True)

    clean = jobs.add_parser("clean", help="raw <root>/<year>/*.csv -> cleaned header CSV folder")
    clean.add_argument("--raw", required=True)
    clean.add_argument("--out", required=True)

    typed = jobs.add_parser("typed", help="cleaned CSV folder -> typed Parquet partitioned by year")
    typed.add_argument("--cleaned", required=True)
    typed.add_argument("--out", required=True)

    rankings = jobs.add_parser("rankings", help="five batch rankings: print two, upsert three")
    rankings.add_argument("--cleaned", required=True)
    rankings.add_argument("--out", help="folder of file-backed keyed tables")
    rankings.add_argument("--keyspace", help="store keyspace (appends through the store connector)")
    rankings.add_argument("--store-format", default=None)
    rankings.add_argument("--k", type=int, default=10)

    trips = jobs.add_parser("trips", help="best two-leg trips of one year, stored by (x, y, z, dt)")
    trips.add_argument("--raw", required=True)
    trips.add_argument("--year", default="2008")
    trips.add_argument("--out", help="folder of the file-backed trip table")
    trips.add_argument("--keyspace")
    trips.add_argument("--store-format", default=None)

    publish = jobs.add_parser("publish", help="cleaned flights -> one JSON message per flight")
    publish.add_argument("--cleaned", required=True)
    publish.add_argument("--topic", required=True)
    publish.add_argument("--brokers", help="default: the spark.kafka.broker setting")
    publish.add_argument("--partitions", type=int, help="spread over this many topic partitions")

    decode = jobs.add_parser("decode", help="whole topic -> decoded rows and quarantined messages")
    decode.add_argument("--topic", required=True)
    decode.add_argument("--brokers")
    decode.add_argument("--out", required=True)

    stream = jobs.add_parser("stream", help="keep the five rankings current for a bounded run")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="read this Kafka topic from the earliest offset")
    source.add_argument("--landed", help="read messages landed as Parquet files in this folder")
    stream.add_argument("--files-per-trigger", type=int, default=None)
    stream.add_argument("--until-consumed", action="store_true",
                        help="consume what is there and stop, instead of running until --timeout")
    stream.add_argument("--brokers")
    stream.add_argument("--work", required=True, help="checkpoints and keyed tables")
    stream.add_argument("--timeout", type=float, default=900)
    stream.add_argument("--trigger", default="10 seconds")
    stream.add_argument("--watermark", default=None)
    stream.add_argument("--state-partitions", type=int, default=None)
    stream.add_argument("--max-offsets-per-trigger", default=None)
    return p


def run(argv: list[str] | None = None, spark=None) -> int:
    args = parser().parse_args(argv)
    spark = spark or build_session(f"skyrank-{args.job}")
    if args.job == "clean":
        from skyrank.plans.etl import clean_flights_job
        clean_flights_job(spark, args.raw, args.out)
    elif args.job == "typed":
        from skyrank.plans.etl import typed_flights_job
        typed_flights_job(spark, args.cleaned, args.out)
    elif args.job == "rankings":
        from skyrank.plans.rankings import batch_rankings_job
        batch_rankings_job(spark, args.cleaned, args.out, k=args.k, keyspace=args.keyspace,
                           store_format=args.store_format)
    elif args.job == "trips":
        from skyrank.plans.trips import best_two_leg_trips_job
        best_two_leg_trips_job(spark, args.raw, args.year, keyed_root=args.out, keyspace=args.keyspace,
                               store_format=args.store_format)
    elif args.job == "publish":
        from skyrank.plans.etl import publish_flights_job
        publish_flights_job(spark, args.cleaned, args.topic, args.brokers, partitions=args.partitions)
    elif args.job == "decode":
        from skyrank.plans.etl import decode_messages_job
        from skyrank.sources.messages import read_messages
        decode_messages_job(read_messages(spark, args.topic, args.brokers), args.out)
    elif args.job == "stream":
        from skyrank.sources.messages import stream_landed_messages, stream_messages
        from skyrank.streaming.jobs import streaming_rankings_job
        if args.landed:
            def messages():
                return stream_landed_messages(spark, args.landed, args.files_per_trigger)
        else:
            options = {"maxOffsetsPerTrigger": args.max_offsets_per_trigger} if args.max_offsets_per_trigger else None

            def messages():
                return stream_messages(spark, args.topic, args.brokers, options)
        streaming_rankings_job(spark, messages, args.work, timeout_seconds=args.timeout,
                               processing_time=args.trigger, watermark=args.watermark,
                               available_now=args.until_consumed, state_partitions=args.state_partitions)
    return 0


if __name__ == "__main__":
    sys.exit(run())
