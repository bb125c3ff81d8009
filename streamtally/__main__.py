"""Command line: run a batch job over a feed folder, or start a live stream.

    python -m streamtally batch type_counts_backfill /data/feed /data/out/type_counts
    python -m streamtally stream rank-stats --kafka broker:9092 --topics video-rank \\
        --feed /data/feed --store /shared/rank-stats --checkpoint /shared/rank-stats-ckpt --interval 10

Settings are plain arguments; the Spark session comes from ``spark-submit``
or the local defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from streamtally.operators import offsets
from streamtally.plans import ledger, quality, rank_files, ranking, streams, words
from streamtally.sources.tables import WORD_LINE_SCHEMA, read_table
from streamtally.sources.topics import (
    read_kafka,
    read_line_stream,
    read_record_files,
    read_table_stream,
    starting_offsets_json,
)
from streamtally.streaming import ranking as ranking_streams
from streamtally.streaming import words as word_streams

BATCH_JOBS = {
    "ranking_entries_valid": ranking.entries_valid,
    "ranking_entries_rejected": streams.ranking_entries_quarantined,
    "type_counts_backfill": ranking.type_counts,
    "bucket_counts_backfill": ranking.bucket_counts,
    "type_bucket_counts": ranking.type_bucket_counts,
    "type_totals_merged": ranking.type_totals_merged,
    "bucket_totals_merged": ranking.bucket_totals_merged,
    "interval_type_deltas": ranking.interval_type_deltas,
    "interval_bucket_deltas": ranking.interval_bucket_deltas,
    "type_running_totals": ranking.type_running_totals,
    "bucket_running_totals": ranking.bucket_running_totals,
    "interval_record_counts": ranking.interval_record_counts,
    "interval_offset_ranges": ranking.interval_offset_ranges,
    "ledger_from_batch_ranges": ranking.ledger_from_batch_ranges,
    "partition_record_summary": ranking.partition_record_summary,
    "offset_ledger_current": ledger.ledger_current,
    "resume_positions": ledger.positions,
    "ledger_first_row": ledger.ledger_first_row,
    "ledger_backward_moves": ledger.backward_moves,
    "consumer_lag": ledger.consumer_lag,
    "word_tokens": words.word_tokens,
    "word_counts_backfill": words.word_counts,
    "interval_word_counts": words.interval_word_counts,
    "interval_word_preview": words.interval_word_preview,
    "word_running_totals": words.word_running_totals,
    "approx_distinct_words": words.approx_distinct_words,
    "approx_heavy_words": words.approx_heavy_words,
    "document_clause_counts": words.document_clause_counts,
    "rank_file_numbered": rank_files.rank_file_numbered,
    "rank_file_chunks": rank_files.rank_file_chunks,
    "publish_requests_rejected": rank_files.publish_requests_rejected,
    "rank_file_type_counts": rank_files.rank_file_type_counts,
    "rank_file_bucket_counts": rank_files.rank_file_bucket_counts,
    "rejection_reasons": quality.rejection_reasons,
    "duplicate_deliveries": quality.duplicate_deliveries,
    "producer_retries": quality.producer_retries,
    "late_records": quality.late_records,
    "type_share_by_day": ranking.type_share_by_day,
    "ranking_records_decoded": streams.ranking_records_decoded,
    "ranking_records_resumed": streams.ranking_records_resumed,
    "valid_entries_land": streams.valid_entries_land,
    "type_counts_live": streams.type_counts_live,
    "bucket_counts_live": streams.bucket_counts_live,
    "rank_stats_stream": streams.rank_stats_stream,
    "offset_audit_stream": streams.offset_audit_stream,
    "word_count_stream": streams.word_count_stream,
    "word_totals_stream": streams.word_totals_stream,
    "chunked_backfill_replay": streams.chunked_backfill_replay,
    "rank_file_publish": streams.rank_file_publish,
    "totals_export_documents": streams.totals_export_documents,
    "word_totals_export_documents": streams.word_totals_export_documents,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m streamtally")
    sub = parser.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("batch", help="run one job over a feed folder and write its result as Parquet")
    batch.add_argument("job", choices=sorted(BATCH_JOBS))
    batch.add_argument("feed")
    batch.add_argument("out")

    stream = sub.add_parser("stream", help="start a live streaming job")
    stream.add_argument("job", choices=["rank-stats", "offset-audit", "word-count", "word-totals"])
    stream.add_argument("--feed", required=True, help="feed folder with the ledger and stored totals")
    stream.add_argument("--store", required=True, help="shared folder for the job's stored tables")
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream checkpoint")
    stream.add_argument("--kafka", help="bootstrap servers; without it landed files are read")
    stream.add_argument("--topics", default="", help="comma-separated topics for --kafka")
    stream.add_argument("--landed", help="folder of landed record files or text lines")
    stream.add_argument("--interval", type=float, default=10.0, help="seconds per batch")
    stream.add_argument("--max-per-batch", type=int, help="records (Kafka) or files (folders) per batch")
    stream.add_argument("--state-partitions", type=int, help="partitions of the stream's state")
    return parser


def _records(spark: SparkSession, args, consumer: str):
    """The record stream and whether copies must be removed from it.

    From Kafka, a new (or lost) checkpoint starts on every known partition
    at the offset the job's store saved last, else the ledger's position,
    else the earliest offset; no copies arrive.  From a
    folder of landed files, the job filters by position itself and removes
    copies.
    """
    if not args.kafka:
        return read_record_files(spark, args.landed, max_files_per_trigger=args.max_per_batch), True
    topics = [t for t in args.topics.split(",") if t]
    ledger_rows = offsets.consumer_positions(ledger.ledger_current(spark, args.feed), consumer)
    saved = ranking_streams.stored_positions(spark, args.store, ledger_rows)
    known = (
        read_table(spark, args.feed, "topic_partitions")
        .select("topic", "partition_id")
        .distinct()
        .where(F.col("topic").isin(topics))
        .join(saved, on=["topic", "partition_id"], how="left")
        .collect()
    )
    start = starting_offsets_json([(r.topic, r.partition_id, r.next_offset) for r in known])
    return read_kafka(spark, args.kafka, topics, start if known else "earliest", args.max_per_batch), False


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"streamtally-{args.job}").getOrCreate()
    if args.command == "batch":
        BATCH_JOBS[args.job](spark, args.feed).write.mode("errorifexists").parquet(args.out)
        return 0

    common = dict(
        store_root=args.store,
        checkpoint=args.checkpoint,
        trigger_seconds=args.interval,
        state_partitions=args.state_partitions,
    )
    if args.job in ("rank-stats", "offset-audit"):
        consumer = args.job
        records, dedupe = _records(spark, args, consumer)
        positions = offsets.consumer_positions(ledger.ledger_current(spark, args.feed), consumer)
        if args.job == "rank-stats":
            query = ranking_streams.rank_stats_stream(
                spark, records, stored_types=read_table(spark, args.feed, "type_totals"),
                stored_buckets=read_table(spark, args.feed, "bucket_totals"), saved_positions=positions,
                dedupe=dedupe, **common,
            )
        else:
            query = ranking_streams.offset_audit_stream(
                spark, records, saved_positions=positions, dedupe=dedupe, **common
            )
    else:
        if args.landed and args.landed.endswith(".parquet"):
            lines = read_table_stream(spark, args.landed, WORD_LINE_SCHEMA, args.max_per_batch)
        else:
            lines = read_line_stream(spark, args.landed)
        job = word_streams.word_count_stream if args.job == "word-count" else word_streams.word_totals_stream
        query = job(spark, lines, **common)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
