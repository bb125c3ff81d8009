"""Record, type and duration counts of every topic, with the offsets read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators.keyed import upsert_increment
from streamtally.operators.offsets import PARTITION_KEY
from streamtally.operators.records import with_entry_fields
from streamtally.streaming.ranking import advance_offsets
from streamtally.streaming.runner import run
from streamtally.streaming.store import CommitStore, exactly_once, refuse_foreign_store

COUNTS = {"records": "", "type_counts": "video_type string, ", "duration_counts": "dur_type int, "}


def topic_totals_stream(
    spark: SparkSession,
    records: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Keep totals per topic, starting from nothing; each batch commits them with its offsets, exactly once.

    ``records`` must hold each record once, as a topic does.
    """
    store = CommitStore(spark, store_root)
    refuse_foreign_store(spark, store, checkpoint)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list) -> dict:
        last = store.last_commit()
        table = lambda name, schema: store.table(name, last) if last else spark.createDataFrame([], schema)
        parsed = with_entry_fields(batch.select(*PARTITION_KEY, "record_offset", decode_utf8("value").alias("value")))
        entry = [F.when(F.col("is_valid"), F.col(c)).alias(c) for c in ("video_type", "dur_type")]
        counted = parsed.groupBy(*PARTITION_KEY, "is_valid", *entry).agg(F.count("*").alias("cnt"), (F.max("record_offset") + 1).alias("next_offset"))
        counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(counted)
        tables = {}
        for name, key in COUNTS.items():
            keys = ["topic", *key.split()[:1]]
            delta = counted.where("is_valid") if key else counted
            tables[name] = upsert_increment(table(name, f"topic string, {key}cnt bigint"), delta, keys)
        highest = counted.groupBy(*PARTITION_KEY).agg(F.max("next_offset").alias("next_offset"))
        offsets = table("offsets", "topic string, partition_id int, next_offset bigint")
        return {**tables, "offsets": advance_offsets(offsets, highest)}

    writer = records.writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)


def topic_totals(store: CommitStore) -> DataFrame:
    """The stored counts as (topic, table_name, row_key, n)."""
    out = store.spark.createDataFrame([], "topic string, table_name string, row_key string, n bigint")
    last = store.last_commit()
    for name, key in COUNTS.items() if last else ():
        row_key = F.col(key.split()[0]).cast("string") if key else F.lit("all")
        out = out.unionByName(store.table(name, last).select("topic", F.lit(name).alias("table_name"), row_key.alias("row_key"), F.col("cnt").alias("n")))
    return out
