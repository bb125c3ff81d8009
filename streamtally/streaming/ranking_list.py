"""The current ranking list of every topic partition, kept up to date from a record stream.

Lists are published line by line, keyed by line number, so the newest record of a key is the line that
counts.  Newest means the highest offset: records can arrive late, in any order and several times.
A deleted line is therefore remembered with the offset of its deletion, as an older record may still come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators.offsets import PARTITION_KEY
from streamtally.streaming.parts import add_part, read_parts
from streamtally.streaming.runner import run
from streamtally.streaming.store import CommitStore, exactly_once

LINE_KEY = [*PARTITION_KEY, "key"]
LINE_SCHEMA = "topic string, partition_id int, key string, record_offset bigint, value string"


def latest_lines(lines: DataFrame) -> DataFrame:
    """The row with the highest offset of each line, also when its value is null."""
    newest = lines.groupBy(*LINE_KEY).agg(F.max(F.struct("record_offset", "value")).alias("_line"))
    return newest.select(*LINE_KEY, "_line.record_offset", "_line.value")


def ranking_list_stream(
    spark: SparkSession,
    records: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Store the newest line of every key after each batch.

    Records without a key replace nothing.  Reading a record again changes nothing, so the store can be
    continued from its checkpoint as well as from a new one.
    """
    store = CommitStore(spark, store_root)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list) -> dict:
        lines = batch.where("key is not null").select(*PARTITION_KEY, decode_utf8("key").alias("key"), "record_offset", decode_utf8("value").alias("value"))
        return add_part(store, store.last_commit(), "lines", latest_lines(lines), latest_lines)

    writer = records.writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)


def current_list(store: CommitStore) -> DataFrame:
    """The lines that are not deleted, with the offsets of their records."""
    lines = read_parts(store, store.last_commit(), "lines")
    if lines is None:
        return store.spark.createDataFrame([], LINE_SCHEMA)
    return latest_lines(lines).where("value is not null")
