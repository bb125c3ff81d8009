"""Streaming, export and publishing jobs run over a feed folder's tables.

Each function reads the feed's stored tables as streams (one micro-batch
per landed file, as many as the rate limits give), runs the streaming job
to the end of the available input in a new folder under the shared
checkpoint folder, and returns what the job stored.  The same streaming
functions run live on Kafka with a processing-time trigger.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import offsets
from streamtally.operators.records import ENTRY_COLUMNS
from streamtally.plans import ledger, rank_files, ranking, words
from streamtally.session import run_dir
from streamtally.sources.documents import FolderDocumentStore, totals_documents
from streamtally.sources.files import number_written_lines, write_text_files
from streamtally.sources.publish import land_topics, publish_to_folder, topic_records
from streamtally.sources.tables import read_table, table_path
from streamtally.sources.topics import read_line_stream, read_record_files
from streamtally.streaming import fs
from streamtally.streaming import ranking as ranking_streams
from streamtally.streaming import ranking_list, relay, replay, topic_totals, type_documents
from streamtally.streaming import words as word_streams
from streamtally.streaming.store import CommitStore, once

log = logging.getLogger(__name__)

BACKFILL_CHUNK_SIZE = 100
# Input that one micro-batch takes at most.
BATCH_BYTES = 64 << 30


def state_partitions(spark: SparkSession) -> int:
    """Partitions for a stream's state: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _records_stream(spark: SparkSession, base: str) -> DataFrame:
    return read_record_files(spark, table_path(base, "ranking_records"), max_bytes_per_trigger=BATCH_BYTES)


def _saved_positions(spark: SparkSession, base: str, consumer: str) -> DataFrame:
    return offsets.consumer_positions(ledger.ledger_current(spark, base), consumer)


def ranking_records_decoded(spark: SparkSession, base: str) -> DataFrame:
    """Every record from the earliest offset, key and value decoded, landed by a stream."""
    run = run_dir(spark, "decoded-records")
    ranking_streams.land_decoded_stream(
        spark, _records_stream(spark, base), f"{run}/records", f"{run}/checkpoint"
    )
    return ranking_streams.landed_records(spark, f"{run}/records", "key", "value", "ts", "ts_type")


def ranking_records_resumed(spark: SparkSession, base: str, consumer: str = "rank-stats") -> DataFrame:
    """Records from the consumer's stored positions on, read by a new stream."""
    run = run_dir(spark, "resumed-records")
    ranking_streams.land_decoded_stream(
        spark,
        _records_stream(spark, base),
        f"{run}/records",
        f"{run}/checkpoint",
        positions=_saved_positions(spark, base, consumer),
    )
    return ranking_streams.landed_records(spark, f"{run}/records", "key", "value")


def valid_entries_land(spark: SparkSession, base: str) -> DataFrame:
    """Land records as parsed entries plus a quarantine; return the entries table."""
    run = run_dir(spark, "land-entries")
    ranking_streams.land_entries_stream(
        spark, _records_stream(spark, base), f"{run}/store", f"{run}/checkpoint",
        state_partitions=state_partitions(spark),
    )
    return ranking_streams.landed_table(CommitStore(spark, f"{run}/store"), "entries", list(ENTRY_COLUMNS))


def ranking_entries_quarantined(spark: SparkSession, base: str) -> DataFrame:
    """Write the records without a valid entry to a quarantine table and return it."""
    run = run_dir(spark, "quarantine")
    ranking.entries_rejected(spark, base).write.mode("errorifexists").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def _live(spark: SparkSession, base: str, key: str) -> DataFrame:
    run = run_dir(spark, f"live-{key}")
    ranking_streams.live_counts_stream(
        spark, _records_stream(spark, base), key, f"{run}/store", f"{run}/checkpoint",
        state_partitions=state_partitions(spark),
    )
    return ranking_streams.live_counts_current(CommitStore(spark, f"{run}/store"), key)


def type_counts_live(spark: SparkSession, base: str) -> DataFrame:
    """Live per-type counts kept in the stream's state, as of the end of the input."""
    return _live(spark, base, "video_type")


def bucket_counts_live(spark: SparkSession, base: str) -> DataFrame:
    """Live per-bucket counts kept in the stream's state, as of the end of the input."""
    return _live(spark, base, "dur_type")


def rank_stats_stream(spark: SparkSession, base: str) -> DataFrame:
    """The flagship job: stored type totals, bucket totals and offsets after the stream."""
    run = run_dir(spark, "rank-stats")
    ranking_streams.rank_stats_stream(
        spark,
        _records_stream(spark, base),
        f"{run}/store",
        f"{run}/checkpoint",
        stored_types=read_table(spark, base, "type_totals"),
        stored_buckets=read_table(spark, base, "bucket_totals"),
        saved_positions=_saved_positions(spark, base, "rank-stats"),
        state_partitions=state_partitions(spark),
    )
    return ranking_streams.rank_stats_tables(CommitStore(spark, f"{run}/store"))


def offset_audit_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-partition start, next offset and records read by the offset audit stream."""
    run = run_dir(spark, "offset-audit")
    saved = _saved_positions(spark, base, "offset-audit")
    ranking_streams.offset_audit_stream(
        spark,
        _records_stream(spark, base),
        f"{run}/store",
        f"{run}/checkpoint",
        saved_positions=saved,
        state_partitions=state_partitions(spark),
    )
    store = CommitStore(spark, f"{run}/store")
    return ranking_streams.audited_offsets(store, saved)


def _line_stream(spark: SparkSession, base: str, run: str) -> DataFrame:
    """The word lines as a stream of text: files of lines in the order of their arrival."""
    order = ["arrived_at", "line_id"]
    lines = read_table(spark, base, "word_lines").repartitionByRange(*order).sortWithinPartitions(*order)
    lines.select("value").write.text(f"{run}/lines")
    fs.date_by_name(spark, f"{run}/lines")
    return read_line_stream(spark, f"{run}/lines", maxBytesPerTrigger=str(BATCH_BYTES))


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch word counts of the line stream, nothing carried between batches."""
    run = run_dir(spark, "word-count")
    word_streams.word_count_stream(
        spark, _line_stream(spark, base, run), f"{run}/store", f"{run}/checkpoint",
        state_partitions=state_partitions(spark),
    )
    return word_streams.stored_batch_counts(CommitStore(spark, f"{run}/store"))


def word_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stored all-time word counts after the line stream."""
    run = run_dir(spark, "word-totals")
    word_streams.word_totals_stream(
        spark, _line_stream(spark, base, run), f"{run}/store", f"{run}/checkpoint",
        state_partitions=state_partitions(spark),
    )
    return word_streams.current_word_totals(CommitStore(spark, f"{run}/store"))


def chunked_backfill_replay(spark: SparkSession, base: str, chunk_size: int = BACKFILL_CHUNK_SIZE) -> DataFrame:
    """Backfill type and duration totals from the ranking files through a chunked stream."""
    run = run_dir(spark, "chunked-backfill")
    numbered = rank_files.numbered_lines(rank_files.file_lines(spark, base))
    replay.stage_chunks(numbered, f"{run}/stage", chunk_size)
    replay.drain_chunks(
        spark, f"{run}/stage", f"{run}/store", f"{run}/checkpoint", bytes_per_trigger=BATCH_BYTES,
        state_partitions=state_partitions(spark),
    )
    return replay.count_tables(CommitStore(spark, f"{run}/store"))


def rank_file_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish every line of each valid request's file; return the records sent."""
    run = run_dir(spark, "publish")
    status = rank_files.request_status(read_table(spark, base, "publish_requests"), rank_files.file_lines(spark, base))
    rejected = status.where(F.col("reason").isNotNull()).count()
    if rejected:
        log.warning("%s publish requests rejected; see publish_requests_rejected", rejected)
    publish_to_folder(rank_files.outgoing_records(spark, base), f"{run}/topics")
    return spark.read.parquet(f"{run}/topics").select("request_id", "topic", "key", "value", "chunk_id")


def ranking_list_current(spark: SparkSession, base: str) -> DataFrame:
    """The newest line for every line number of the ranking topics, kept by a stream."""
    run = run_dir(spark, "ranking-list")
    ranking_list.ranking_list_stream(spark, _records_stream(spark, base), f"{run}/store", f"{run}/checkpoint")
    return ranking_list.current_list(CommitStore(spark, f"{run}/store"))


def ranking_topic_relay(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the ranking topics as it was passed on, clean or as a dead letter."""
    run = run_dir(spark, "relay")
    relay.relay_stream(
        spark, _records_stream(spark, base), f"{run}/store", f"{run}/checkpoint",
        state_partitions=state_partitions(spark),
    )
    columns = ["topic", "partition_id", "record_offset", "destination", "key", "value"]
    return ranking_streams.landed_table(CommitStore(spark, f"{run}/store"), "sent", columns)


def type_documents_live(spark: SparkSession, base: str) -> DataFrame:
    """Documents with the counts and newest record time of each video type, as the stream left them."""
    run = run_dir(spark, "type-documents")
    target = FolderDocumentStore(spark, f"{run}/documents", type_documents.DOCUMENT_SCHEMA, ["video_type"])
    type_documents.type_documents_stream(
        spark, _records_stream(spark, base), target.export, f"{run}/store", f"{run}/checkpoint",
        state_partitions=state_partitions(spark),
    )
    return target.documents()


def publish_and_count(spark: SparkSession, lines: DataFrame, requests: DataFrame, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """From ranking files to totals per topic: write text files, publish the requested ones, count the topics.

    ``folder`` keeps the text files, the topics and the totals.  Every step happens once: a run that stopped
    anywhere is continued by calling this again with the same folder.
    """
    valid = requests.where("burst_size >= 1")
    text = once(spark, folder, "text", lambda path: write_text_files(lines, path))
    # Kept while the topics are written, which reads the lines several times: to count, to place and to send them.
    numbered = number_written_lines(spark, text, valid).persist(StorageLevel.DISK_ONLY)
    try:
        topics = once(spark, folder, "topics", lambda path: land_topics(topic_records(valid, numbered), path))
    finally:
        numbered.unpersist()
    stream = read_record_files(spark, topics, files_per_trigger, BATCH_BYTES if files_per_trigger is None else None)
    topic_totals.topic_totals_stream(spark, stream, f"{folder}/store", f"{folder}/checkpoint")
    return topic_totals.topic_totals(CommitStore(spark, f"{folder}/store"))


def ranking_files_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """Records, types and durations counted per topic after publishing every requested ranking file."""
    lines, requests = rank_files.file_lines(spark, base), read_table(spark, base, "publish_requests")
    return publish_and_count(spark, lines, requests, run_dir(spark, "files-to-totals"))


def totals_export_documents(spark: SparkSession, base: str) -> DataFrame:
    """Export merged type and duration totals as absolute document counts."""
    run = run_dir(spark, "totals-export")
    docs = totals_documents(ranking.type_totals_merged(spark, base), "type_counts", "video_type").unionByName(
        totals_documents(ranking.bucket_totals_merged(spark, base), "duration_counts", "dur_type")
    )
    target = FolderDocumentStore(spark, f"{run}/documents")
    target.export(docs)
    return target.documents().select("collection", "doc_key", "cnt")


def word_totals_export_documents(spark: SparkSession, base: str) -> DataFrame:
    """Export all-time word counts as absolute document counts, one per word."""
    run = run_dir(spark, "word-export")
    target = FolderDocumentStore(spark, f"{run}/documents")
    target.export(totals_documents(words.word_counts(spark, base), "word_counts", "word"))
    return target.documents().select("doc_key", "cnt")
