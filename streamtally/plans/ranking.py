"""Batch jobs over the ranking topics' record history.

Each function takes a SparkSession and the feed folder and returns a
DataFrame.  A record is one distinct (topic, partition_id, record_offset):
redelivered copies are identical and count once.  Batches of the live job
are 10-second processing ticks; over a stored history they are stood in for
by ``ts`` rounded down to 10 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.text import fold_spelling, interval_start
from streamtally.operators import counts, keyed, offsets
from streamtally.operators.records import (
    RECORD_ID,
    decode_records,
    distinct_records,
    entry_keys,
    ranking_entries,
    record_keys,
    rejected_entries,
    valid_entries,
)
from streamtally.sources.tables import read_table

RANKING_TICK_SECONDS = 10


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ranking_records")


def entries_valid(spark: SparkSession, base: str) -> DataFrame:
    """Valid entries: type, seconds and bucket per record, from the whole history."""
    return ranking_entries(_records(spark, base))


def rejected_records(records: DataFrame) -> DataFrame:
    """Distinct records that give no valid entry, with key and value decoded."""
    decoded = decode_records(distinct_records(records.select(*RECORD_ID, "key", "value")))
    return rejected_entries(decoded).select(*RECORD_ID, "key", "value")


def entries_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Records that do not yield a valid entry: null, short, or with a bad duration."""
    return rejected_records(_records(spark, base))


def type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid entries per video type over the whole history."""
    return counts.count_by(entry_keys(_records(spark, base), "video_type"), "video_type")


def bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid entries per duration bucket over the whole history."""
    return counts.count_by(entry_keys(_records(spark, base), "dur_type"), "dur_type")


def type_bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid entries per (video type, duration bucket)."""
    entries = entry_keys(_records(spark, base), "video_type", "dur_type")
    return counts.count_by(entries, "video_type", "dur_type")


def type_duration_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile of the durations of each video type, exact."""
    entries = entry_keys(_records(spark, base), "video_type", "dur_s")
    return counts.percentiles(entries, ["video_type"], "dur_s", {"median_s": 50, "p90_s": 90}, "n_entries")


def type_totals_merged(spark: SparkSession, base: str) -> DataFrame:
    """Stored type totals plus the whole history's type counts (missing side = 0)."""
    stored = keyed.collapse_stored(read_table(spark, base, "type_totals"), ["video_type"], "cnt")
    return keyed.upsert_increment(stored, type_counts(spark, base), ["video_type"], "cnt")


def type_spellings_merged(spark: SparkSession, base: str) -> DataFrame:
    """Merged totals of all spellings of a type, and its usual spelling."""
    spellings = type_totals_merged(spark, base).withColumn("folded_type", fold_spelling("video_type"))
    usual = F.min(F.struct((-F.col("cnt")).alias("_rank"), "video_type"))
    merged = spellings.groupBy("folded_type").agg(F.sum("cnt").alias("cnt"), F.count("*").alias("n_spellings"), usual.alias("_usual"))
    return merged.select("folded_type", "cnt", "n_spellings", F.col("_usual.video_type").alias("main_spelling"))


def bucket_totals_merged(spark: SparkSession, base: str) -> DataFrame:
    """Stored bucket totals plus the whole history's bucket counts (missing side = 0)."""
    stored = keyed.collapse_stored(
        read_table(spark, base, "bucket_totals").withColumn("dur_type", F.col("dur_type").cast("int")),
        ["dur_type"],
        "cnt",
    )
    return keyed.upsert_increment(stored, bucket_counts(spark, base), ["dur_type"], "cnt")


def _interval_entries(spark: SparkSession, base: str, key: str) -> DataFrame:
    entries = entry_keys(_records(spark, base), key, "ts", carry=("ts",))
    return entries.select(interval_start("ts", RANKING_TICK_SECONDS).alias("interval_start"), key)


def interval_type_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Valid entries per video type within each 10-second batch."""
    return counts.count_by(_interval_entries(spark, base, "video_type"), "interval_start", "video_type")


def interval_bucket_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Valid entries per duration bucket within each 10-second batch."""
    return counts.count_by(_interval_entries(spark, base, "dur_type"), "interval_start", "dur_type")


def type_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """All-time count of each type as of the end of every batch it occurs in."""
    deltas = interval_type_deltas(spark, base)
    return counts.running_totals(deltas, ["video_type"], "interval_start").select(
        "interval_start", "video_type", "total"
    )


def bucket_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """All-time count of each bucket as of the end of every batch it occurs in."""
    deltas = interval_bucket_deltas(spark, base)
    return counts.running_totals(deltas, ["dur_type"], "interval_start").select(
        "interval_start", "dur_type", "total"
    )


def _interval_records(spark: SparkSession, base: str) -> DataFrame:
    recs = record_keys(_records(spark, base), "ts")
    return recs.withColumn("interval_start", interval_start("ts", RANKING_TICK_SECONDS))


def interval_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw record count of each non-empty 10-second batch, invalid lines included."""
    return counts.count_by(_interval_records(spark, base), "interval_start", name="n_records")


def interval_offset_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Offset range and record count of each batch per topic partition, end exclusive."""
    return offsets.offset_ranges(_interval_records(spark, base), ["interval_start"])


def ledger_from_batch_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Each known partition's position after applying every batch's ranges in order."""
    ranges = offsets.offset_ranges(_interval_records(spark, base), ["interval_start"])
    return offsets.ledger_from_ranges(ranges, "interval_start", read_table(spark, base, "topic_partitions"))


def partition_record_summary(spark: SparkSession, base: str) -> DataFrame:
    """Offset span, record count and time span of every known topic partition."""
    recs = record_keys(_records(spark, base), "ts")
    return offsets.partition_summary(recs, read_table(spark, base, "topic_partitions"))


def line_counts(lines: DataFrame, key: str, line_col: str = "value") -> DataFrame:
    """Valid entries per ``key`` (``video_type`` or ``dur_type``) among text lines.

    For ranking lines that arrive as text rather than topic records, such
    as a feed exported from another system; every row counts.
    """
    return counts.count_by(valid_entries(lines.select(line_col), line_col=line_col), key)


def type_share_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Each video type's valid entries per UTC day and its share of that day's entries.

    Days come from whole UTC days since the epoch, so the session time zone
    does not matter.  The share divides by a window over one day's types
    (a handful of rows), never over the records.
    """
    entries = entry_keys(_records(spark, base), "video_type", "ts", carry=("ts",))
    days = entries.select(
        F.date_from_unix_date(F.expr("unix_micros(ts) div 86400000000").cast("int")).alias("day"), "video_type"
    )
    per_day = counts.count_by(days, "day", "video_type")
    day_total = F.sum("cnt").over(Window.partitionBy("day"))
    return per_day.withColumn("share", (F.col("cnt") / day_total).cast("double"))
