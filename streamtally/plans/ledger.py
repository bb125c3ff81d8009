"""Batch jobs over the offset ledger: current positions, resuming and lag.

The ledger's write history (``offset_commits``) says, per consumer and topic
partition, where that consumer must resume.  Writes apply in order of
``committed_at`` then ``commit_id``; the last write wins even when it moves
a position backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import keyed, offsets
from streamtally.operators.prefix import exclusive_prefix
from streamtally.operators.records import RECORD_ID, decode_records, distinct_records
from streamtally.sources.tables import read_table

CONSUMERS = ["rank-stats", "offset-audit"]


def ledger_current(spark: SparkSession, base: str) -> DataFrame:
    """Current position and time of the last write per consumer and partition."""
    return offsets.ledger_current(read_table(spark, base, "offset_commits"))


def positions(spark: SparkSession, base: str, consumers: list[str] = CONSUMERS) -> DataFrame:
    """Resume position of each consumer on every known partition, 0 when unknown."""
    return offsets.resume_positions(
        ledger_current(spark, base), read_table(spark, base, "topic_partitions"), consumers
    )


def ledger_first_row(
    spark: SparkSession, base: str, consumer: str = "rank-stats", topic: str = "video-rank"
) -> DataFrame:
    """The current ledger row with the lowest partition for a consumer and topic, or none."""
    cur = ledger_current(spark, base)
    return keyed.lookup_first(
        cur, keyed.equals_all(consumer=consumer, topic=topic), ["partition_id"]
    ).select("consumer", "topic", "partition_id", "next_offset")


def backward_moves(spark: SparkSession, base: str) -> DataFrame:
    """Ledger writes that moved a position backwards, so records are read again."""
    return offsets.backward_moves(read_table(spark, base, "offset_commits"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each consumer's position trails the end of each known partition."""
    recs = distinct_records(read_table(spark, base, "ranking_records").select(*RECORD_ID))
    return offsets.consumer_lag(recs, positions(spark, base))


def lag_at_commits(commits: DataFrame, records: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Each ledger write with the end that its partition had at that time, and the lag behind it.

    The end is the lowest offset among the records that came later.  It is found per block of time, so no
    task holds a partition's whole history; copies of records change nothing.
    """
    key = offsets.PARTITION_KEY
    # Times run backwards here, so that later records come first.
    records = records.select(*key, (-F.unix_micros("ts")).alias("_back"), "record_offset")
    asked = commits.select("*", (-F.unix_micros("committed_at")).alias("_back"))
    times = records.unionByName(asked.select(*key, "_back"), allowMissingColumns=True).groupBy(*key, "_back").agg((-F.min("record_offset")).alias("_low"))
    later = exclusive_prefix(times, key, "_back", "_low", "_later", how="max", span=block_seconds * 1_000_000)
    ends = records.groupBy(*key).agg((F.max("record_offset") + 1).alias("_end"))
    known = asked.join(later.select(*key, "_back", "_later"), [*key, "_back"]).join(ends, key, "left")
    end = F.coalesce(-F.col("_later"), F.col("_end"), F.lit(0)).cast("bigint")
    return known.select("commit_id", *offsets.LEDGER_KEY, "committed_at", "next_offset", end.alias("end_offset"), (end - F.col("next_offset")).alias("offset_lag"))


def consumer_lag_history(spark: SparkSession, base: str) -> DataFrame:
    """How far each consumer stood behind the end of a partition at every write of the ledger."""
    return lag_at_commits(read_table(spark, base, "offset_commits"), read_table(spark, base, "ranking_records"))


def records_resumed(spark: SparkSession, base: str, consumer: str = "rank-stats") -> DataFrame:
    """Distinct records at or after the consumer's stored position, key and value decoded."""
    cur = offsets.consumer_positions(ledger_current(spark, base), consumer)
    recs = read_table(spark, base, "ranking_records").select(*RECORD_ID, "key", "value")
    kept = offsets.resume_from(recs, cur)
    return decode_records(distinct_records(kept)).select(*RECORD_ID, "key", "value")
