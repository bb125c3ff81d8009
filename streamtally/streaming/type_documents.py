"""One document for each video type in a document store, kept up to date from a record stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators.records import RECORD_ID, with_entry_fields
from streamtally.streaming.runner import run
from streamtally.streaming.seen import first_deliveries
from streamtally.streaming.store import CommitStore, exactly_once, refuse_foreign_store

DOCUMENT_SCHEMA = "video_type string, cnt bigint, buckets array<struct<dur_type: int, cnt: bigint>>, newest_ts timestamp"


def type_documents_stream(
    spark: SparkSession,
    records: DataFrame,
    upsert: Callable[[DataFrame], None],
    store_root: str,
    checkpoint: str,
    dedupe: bool = True,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Pass the documents that a batch changed to ``upsert``: count, counts per bucket and newest record time.

    The counts are committed exactly once to the store, after the documents were written.  A batch that
    failed in between writes the same documents again, as they hold totals, not increments.
    """
    store = CommitStore(spark, store_root)
    refuse_foreign_store(spark, store, checkpoint)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list) -> dict:
        stored = store.table("counts")
        delta = batch.where("is_valid").groupBy("video_type", "dur_type").agg(F.count("*").alias("cnt"), F.max("ts").alias("newest_ts"), F.lit(True).alias("changed"))
        rows = delta if stored is None else delta.unionByName(stored.withColumn("changed", F.lit(False)))
        totals = rows.groupBy("video_type", "dur_type").agg(F.sum("cnt").alias("cnt"), F.max("newest_ts").alias("newest_ts"), F.max("changed").alias("changed"))
        totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(totals)
        buckets = F.array_sort(F.collect_list(F.struct("dur_type", "cnt")))
        documents = totals.groupBy("video_type").agg(F.sum("cnt").alias("cnt"), buckets.alias("buckets"), F.max("newest_ts").alias("newest_ts"), F.max("changed").alias("changed"))
        upsert(documents.where("changed").drop("changed"))
        return {"counts": totals.drop("changed")}

    parsed = with_entry_fields(records.select(*RECORD_ID, "ts", decode_utf8("value").alias("value")))
    parsed = parsed.select(*RECORD_ID, "ts", "video_type", "dur_type", "is_valid")
    writer = (first_deliveries(parsed) if dedupe else parsed).writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)
