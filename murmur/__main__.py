"""Command-line entry for the two streaming jobs, for ``spark-submit`` or ``python -m murmur``.

    score  read topic records (Kafka, or a Parquet export of a topic), score
           them and append the labelled rows to a CSV folder
    count  follow a folder of scored CSV files and keep running label counts
           per time window in a keyed table

Both run until stopped (or, with ``--once``, until they have caught up) and
restart from their checkpoint folders.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from murmur.operators.learning import load_polarity_model, model_scorer
from murmur.session import configure
from murmur.sources import feed as FD
from murmur.sources.scored_csv import stream_scored_csv
from murmur.sources.words import WordTables
from murmur.streaming import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="murmur", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("score", help="score topic records into CSV files")
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--brokers", help="Kafka bootstrap servers; use with --topic")
    src.add_argument("--feed-table", help="folder or file of topic records in Parquet, read as a stream")
    s.add_argument("--topic", help="Kafka topic to subscribe to from its earliest offsets")
    s.add_argument("--min-partitions", help="Kafka minPartitions, to split topic partitions across tasks")
    s.add_argument("--words", required=True, help="folder holding stop_words, nouns, noun_exceptions, lexicon, modifiers")
    s.add_argument("--model", help="folder of a trained polarity classifier, to score with in place of the lexicon")
    s.add_argument("--spread", type=int, help="deal each micro-batch out to so many tasks; for exports of one or few files")
    s.add_argument("--out", required=True, help="CSV output folder (any Hadoop URI)")
    s.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    s.add_argument("--trigger", default=jobs.DEFAULT_TRIGGER, help="processing-time trigger interval")
    s.add_argument("--processing-time", action="store_true", help="stamp batch processing time instead of record time")
    s.add_argument("--once", action="store_true", help="process what is available, then stop")

    c = sub.add_parser("count", help="running label counts over a scored CSV folder")
    c.add_argument("--scored", required=True, help="folder of scored CSV files to follow")
    c.add_argument("--table", required=True, help="keyed table of the latest counts per label and window")
    c.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    c.add_argument("--window", default="5 minutes", help="tumbling window length")
    c.add_argument("--watermark", default=None, help="drop state older than this delay behind the latest Time")
    c.add_argument("--max-files-per-trigger", type=int, default=None, help="cap on new files per micro-batch")
    c.add_argument("--trigger", default=None, help="processing-time trigger interval")
    c.add_argument("--once", action="store_true", help="process what is available, then stop")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"murmur-{args.job}").getOrCreate())
    if args.job == "score":
        if args.brokers:
            if not args.topic:
                raise SystemExit("--topic is required with --brokers")
            extra = {"minPartitions": args.min_partitions} if args.min_partitions else {}
            records = FD.read_kafka_stream(spark, args.brokers, args.topic, **extra)
        else:
            records = FD.stream_feed_table(spark, args.feed_table)
        if args.spread:
            records = FD.spread(records, args.spread)
        model = load_polarity_model(args.model) if args.model else None
        query = jobs.start_scoring_stream(
            records,
            WordTables.load(spark, args.words),
            args.out,
            args.checkpoint,
            trigger=args.trigger,
            available_now=args.once,
            event_time=None if args.processing_time else "timestamp",
            scorer=model_scorer(model) if model else None,
        )
    else:
        query = jobs.start_running_counts(
            stream_scored_csv(spark, args.scored, args.max_files_per_trigger),
            args.checkpoint,
            jobs.upsert_window_counts(spark, args.table),
            window=args.window,
            watermark=args.watermark,
            trigger=args.trigger,
            available_now=args.once,
        )
    query.awaitTermination()


if __name__ == "__main__":
    main()
