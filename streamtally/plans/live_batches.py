"""What the live job read in each of its batches, and what that did to its stored totals.

``batch_reads`` lists the offset range that every finished batch read from each topic partition.
Batches can be lost, read the range of another once more, or read nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.offsets import PARTITION_KEY
from streamtally.operators.ranges import merged_ranges, points_in_ranges, times_covered
from streamtally.operators.records import entry_keys, record_keys
from streamtally.sources.tables import read_table


def totals_repair(entries: DataFrame, reads: DataFrame) -> DataFrame:
    """What totals miss or count twice when the ranges of ``reads`` were added to them.

    ``entries`` are distinct valid entries with ``video_type`` and ``dur_type``.  An entry is due once its
    partition was read beyond it, even by an empty range.  Adding ``correction`` to the totals mends them.
    """
    ends = reads.groupBy(*PARTITION_KEY).agg(F.max("until_offset").alias("_end"))
    due = entries.join(ends, PARTITION_KEY).where(F.col("record_offset") < F.col("_end")).drop("_end")
    wrong = times_covered(due, reads, PARTITION_KEY).where("times <> 1")
    missed, repeated = F.count_if(F.col("times") == 0), F.sum(F.greatest(F.col("times") - 1, F.lit(0)))
    # Few rows from here on: one for each type and bucket.
    both = wrong.groupBy("video_type", "dur_type").agg(missed.alias("missed"), repeated.alias("repeated"))
    row = lambda table, key: F.struct(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"))
    tables = both.select(F.explode(F.array(row("type_counts", "video_type"), row("duration_counts", "dur_type"))).alias("_row"), "missed", "repeated")
    sums = tables.groupBy("_row.table_name", "_row.row_key").agg(F.sum("missed").alias("missed"), F.sum("repeated").alias("repeated"))
    return sums.withColumn("correction", F.col("missed") - F.col("repeated"))


def stream_totals_repair(spark: SparkSession, base: str) -> DataFrame:
    """Corrections of the live job's stored totals per type and bucket, after lost and repeated batches."""
    entries = entry_keys(read_table(spark, base, "ranking_records"), "video_type", "dur_type")
    return totals_repair(entries, read_table(spark, base, "batch_reads"))


def batch_lag(records: DataFrame, reads: DataFrame) -> DataFrame:
    """How far each batch's processing time lies behind the newest of the distinct ``records`` it read.

    A record counts once in a batch, however many of its ranges hold it.
    """
    ranges = merged_ranges(reads, ["batch_at", *PARTITION_KEY])
    read = points_in_ranges(records, ranges, PARTITION_KEY)
    newest = read.groupBy("batch_at").agg(F.count("*").alias("n_records"), F.max("ts").alias("newest_ts"))
    micros = F.unix_micros("batch_at") - F.unix_micros("newest_ts")
    second = F.lit(1_000_000).cast("bigint")
    return newest.withColumn("lag_s", ((micros - F.pmod(micros, second)) / second).cast("bigint"))


def stream_lag_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Records, newest record time and lag in whole seconds of every batch that read anything."""
    return batch_lag(record_keys(read_table(spark, base, "ranking_records"), "ts"), read_table(spark, base, "batch_reads"))


def closed_hours(entries: DataFrame, reads: DataFrame, closing_seconds: int = 3600) -> DataFrame:
    """Entries per type and hour of their record time: those there when the hour closed, and later ones.

    An entry arrives with the first batch that reads it; ``entries`` that no batch read count nowhere.  An
    hour closes ``closing_seconds`` after its end.
    """
    ranges = merged_ranges(reads, ["batch_at", *PARTITION_KEY])
    hour = F.lit(3_600_000_000).cast("bigint")
    read = points_in_ranges(entries, ranges, PARTITION_KEY)
    arrived = read.groupBy(*PARTITION_KEY, "record_offset", "video_type", "ts").agg(F.min("batch_at").alias("_at"))
    start = F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), hour)
    late = F.unix_micros("_at") > F.col("_start") + hour + F.lit(closing_seconds * 1_000_000).cast("bigint")
    counted = arrived.withColumn("_start", start).groupBy("_start", "video_type")
    sums = counted.agg(F.count_if(~late).alias("closed_cnt"), F.count_if(late).alias("late_cnt"))
    return sums.select(F.timestamp_micros("_start").alias("hour_start"), "video_type", "closed_cnt", "late_cnt", (F.col("closed_cnt") + F.col("late_cnt")).alias("final_cnt"))


def hourly_types_closed(spark: SparkSession, base: str) -> DataFrame:
    """Entries of each type per hour, as published when the hour closed and as corrected later."""
    entries = entry_keys(read_table(spark, base, "ranking_records"), "video_type", "ts", carry=("ts",))
    return closed_hours(entries, read_table(spark, base, "batch_reads"))
