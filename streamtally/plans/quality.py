"""Data-quality reports over the ranking topics.

They explain the gaps between raw rows, records and valid entries: why a
record was rejected, how many rows are redelivered copies, and which
records a producer sent twice in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, is_ascii_digits, strip_trailing_commas, trim_field
from streamtally.operators import counts
from streamtally.operators.offsets import PARTITION_KEY
from streamtally.operators.prefix import exclusive_prefix, previous_value
from streamtally.operators.records import RECORD_ID, distinct_records, record_keys
from streamtally.sources.tables import read_table


def rejection_reason(value: str = "value") -> F.Column:
    """Why a decoded line gives no valid entry, or null when it is valid.

    In order: ``null_value``; ``too_few_fields`` (under two fields once
    trailing commas are removed); ``blank_duration`` (the trimmed last field
    is empty); ``bad_duration`` (not all ASCII digits).
    """
    v = F.col(value)
    stripped = strip_trailing_commas(v)
    last = trim_field(F.substring_index(stripped, ",", -1))
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.instr(stripped, ",") == 0, F.lit("too_few_fields"))
        .when(last == "", F.lit("blank_duration"))
        .when(~is_ascii_digits(last), F.lit("bad_duration"))
    )


def rejection_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records per reason; the counts sum to the quarantined records."""
    recs = read_table(spark, base, "ranking_records").select(*RECORD_ID, decode_utf8("value").alias("value"))
    reasons = distinct_records(recs.select(*RECORD_ID, rejection_reason().alias("reason")))
    return counts.count_by(reasons.where(F.col("reason").isNotNull()), "reason", name="n_records")


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct records and redelivered copies per topic partition.

    One row per partition holding at least one row.  The first aggregate is
    keyed by the full record identity, so a hot partition spreads over
    tasks; the second folds one row per record with partial aggregation.
    """
    ids = read_table(spark, base, "ranking_records").select(*RECORD_ID)
    per_record = counts.count_by(ids, *RECORD_ID, name="_rows")
    return per_record.groupBy("topic", "partition_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("_rows") - 1).cast("bigint").alias("n_copies"),
    )


def producer_retries(spark: SparkSession, base: str) -> DataFrame:
    """Records repeating the key and value of the record at the offset just before.

    A producer retry lands the same message again at the next offset.  The
    record at ``offset - 1`` is found with an equi-join on the shifted
    offset rather than a window per partition, so a partition holding a
    large share of the records is not gathered into one task.  Values are
    compared by their SHA-256 digests, so whole lines are never shuffled.  Tombstones
    (null values) are not retries; null keys match null keys.
    """
    rows = read_table(spark, base, "ranking_records").where(F.col("value").isNotNull())
    recs = distinct_records(rows.select(*RECORD_ID, "key", F.sha2("value", 256).alias("value")))
    prev = recs.select(
        "topic",
        "partition_id",
        (F.col("record_offset") + 1).alias("record_offset"),
        F.col("key").alias("_prev_key"),
        F.col("value").alias("_prev_value"),
    )
    joined = recs.join(prev, on=list(RECORD_ID), how="inner")
    return joined.where(
        F.col("key").eqNullSafe(F.col("_prev_key")) & (F.col("value") == F.col("_prev_value"))
    ).select(*RECORD_ID, decode_utf8("key").alias("key"))


def late_records(spark: SparkSession, base: str, lag_seconds: int = 3600) -> DataFrame:
    """Records whose producer time lags the newest time seen at lower offsets of their partition.

    ``lateness_seconds`` is how far ``ts`` is behind the latest ``ts`` among
    the partition's records with lower offsets; records more than
    ``lag_seconds`` behind are listed.  This sizes watermarks for event-time
    jobs.  The running maximum is taken in spans of offsets (one window per
    span, one row per span per partition), so a partition holding a large
    share of the records is never gathered into one task.
    """
    recs = distinct_records(read_table(spark, base, "ranking_records").select(*RECORD_ID, "ts"))
    with_us = recs.withColumn("_us", F.unix_micros("ts"))
    prior = exclusive_prefix(
        with_us, ["topic", "partition_id"], "record_offset", "_us", "_prior_max", how="max", span=65536
    )
    lateness = (F.col("_prior_max") - F.col("_us")) / F.lit(1_000_000)
    return prior.where(F.col("_prior_max") - F.col("_us") > F.lit(int(lag_seconds) * 1_000_000)).select(
        *RECORD_ID, "ts", lateness.cast("double").alias("lateness_seconds")
    )


def lists_of(numbered: DataFrame, block: int = 1 << 15) -> DataFrame:
    """The lists published one after another to each partition, and how many of their lines are missing.

    ``numbered`` are distinct records with ``line_no``.  A list begins wherever the line number falls.  Offsets
    are cut into blocks, so no task holds a whole partition or a whole list.
    """
    in_block = F.expr(f"record_offset div {int(block)}")
    after = previous_value(numbered, PARTITION_KEY, ["record_offset"], "line_no", "_before", in_block)
    begins = F.when(F.col("_before").isNull() | (F.col("line_no") < F.col("_before")), F.col("record_offset"))
    placed = exclusive_prefix(after.withColumn("_begins", begins), PARTITION_KEY, "record_offset", "_begins", "_begun", how="max", span=block)
    key = [*PARTITION_KEY, "first_offset"]
    lines = placed.withColumn("first_offset", F.coalesce("_begins", "_begun")).groupBy(*key, "line_no")
    lines = lines.agg(F.count("*").alias("_n"), F.max("record_offset").alias("_last"))
    lists = lines.groupBy(*key).agg(F.max("_last").alias("last_offset"), F.sum("_n").alias("n_records"), F.max("line_no").alias("last_line"), F.count("*").alias("_lines"))
    return lists.select(*key, "last_offset", "n_records", "last_line", (F.col("last_line") + 1 - F.col("_lines")).alias("missing_lines"))


def published_lists(spark: SparkSession, base: str) -> DataFrame:
    """Every ranking list that was published to a topic partition, with its missing lines."""
    records = read_table(spark, base, "ranking_records")
    key = decode_utf8("key")
    number = F.when(key.rlike(r"\A[0-9]{1,18}\z"), key.try_cast("bigint"))
    return lists_of(record_keys(records, number.alias("line_no")).where("line_no is not null"))
