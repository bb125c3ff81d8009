"""Passing ranking topics on in one plain form, and what has no valid entry to a dead-letter topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators.records import RECORD_ID, with_entry_fields
from streamtally.streaming.runner import run
from streamtally.streaming.seen import first_deliveries
from streamtally.streaming.store import CommitStore, exactly_once, refuse_foreign_store


def relayed(records: DataFrame) -> DataFrame:
    """Records as they are sent: ``destination`` is ``clean`` or ``dead-letter``; keys stay as they are.

    Clean values are the type, a comma and the seconds; dead letters keep their bytes.
    """
    parsed = with_entry_fields(records.select(*RECORD_ID, "key", F.col("value").alias("_raw"), decode_utf8("value").alias("value")))
    clean = F.concat(F.col("video_type"), F.lit(","), F.col("dur_s").cast("string")).cast("binary")
    return parsed.select(
        *RECORD_ID,
        F.when(F.col("is_valid"), F.lit("clean")).otherwise(F.lit("dead-letter")).alias("destination"),
        "key",
        F.when(F.col("is_valid"), clean).otherwise(F.col("_raw")).alias("value"),
    )


def relay_stream(
    spark: SparkSession,
    records: DataFrame,
    store_root: str,
    checkpoint: str,
    send: Callable[[DataFrame], None] | None = None,
    dedupe: bool = True,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Relay a record stream; what was sent is kept in the store's ``sent`` table, each record once.

    ``send`` gets (topic, key, value) rows before they are committed, for example
    :func:`streamtally.sources.topics.write_kafka` with its servers.  A stop between sending and committing
    sends a batch again, so a broker's readers can see a record twice, but none is lost.
    """
    store = CommitStore(spark, store_root)
    refuse_foreign_store(spark, store, checkpoint)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list) -> dict:
        sent = relayed(batch).persist()
        cached.append(sent)
        if send:
            send(sent.select(F.col("destination").alias("topic"), "key", "value"))
        return {"sent": sent}

    read = records.select(*RECORD_ID, "key", "value")
    writer = (first_deliveries(read) if dedupe else read).writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)
