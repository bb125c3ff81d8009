"""Offset ledger operators: current positions, resuming, ranges and lag.

The ledger says, per consumer and topic partition, the next offset to read.
Its history is a table of writes; the current ledger is the last write per
key in write order, even when that moves a position backwards.  They are
joined plainly: the planner broadcasts them by their size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.prefix import previous_value

LEDGER_KEY = ["consumer", "topic", "partition_id"]
PARTITION_KEY = ["topic", "partition_id"]


def ledger_current(
    commits: DataFrame,
    keys: list[str] = LEDGER_KEY,
    order_cols: tuple[str, ...] = ("committed_at", "commit_id"),
) -> DataFrame:
    """Last write per key in write order: ``next_offset`` and ``committed_at``.

    ``max_by`` over a struct of the order columns is a plain aggregate with a
    partial step, so a key with many writes is folded before the shuffle.
    Applying the same writes twice gives the same ledger.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    last = commits.groupBy(*keys).agg(
        F.max_by(F.struct("next_offset", "committed_at"), order).alias("_w")
    )
    return last.select(*keys, F.col("_w.next_offset").alias("next_offset"),
                       F.col("_w.committed_at").alias("committed_at"))


def backward_moves(
    commits: DataFrame,
    keys: list[str] = LEDGER_KEY,
    order_cols: tuple[str, ...] = ("committed_at", "commit_id"),
    block_seconds: int = 86_400,
) -> DataFrame:
    """Writes whose position is lower than the previous write of the same key.

    A key's write history grows with time and may be a large share of all
    writes, so the previous write is found per day block (see
    :func:`streamtally.operators.prefix.previous_value`) rather than over
    one window per key.
    """
    day = F.expr(f"unix_micros(`{order_cols[0]}`) div {int(block_seconds) * 1_000_000}")
    with_prev = previous_value(commits, keys, list(order_cols), "next_offset", "prev_offset", day)
    return with_prev.where(
        F.col("prev_offset").isNotNull() & (F.col("next_offset") < F.col("prev_offset"))
    ).select("commit_id", *keys, "prev_offset", "next_offset", "committed_at")


def known_partitions(partitions: DataFrame) -> DataFrame:
    """Distinct (topic, partition_id) pairs of a partition list."""
    return partitions.select(*PARTITION_KEY).distinct()


def resume_positions(
    ledger: DataFrame, partitions: DataFrame, consumers: list[str]
) -> DataFrame:
    """Position per consumer and known partition: the ledger's, or 0 with ``from_ledger`` false.

    The consumer list is expanded per partition with ``explode`` (a
    generator, not a join), then the ledger is matched on the full key, so
    a row for another consumer, topic or partition never applies.
    """
    if not consumers:
        raise ValueError("at least one consumer is needed")
    wanted = known_partitions(partitions).select(
        F.explode(F.array(*[F.lit(c) for c in consumers])).alias("consumer"), *PARTITION_KEY
    )
    cur = ledger.select(*LEDGER_KEY, F.col("next_offset").alias("_pos"))
    joined = wanted.join(cur, on=LEDGER_KEY, how="left")
    return joined.select(
        *LEDGER_KEY,
        F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint").alias("next_offset"),
        F.col("_pos").isNotNull().alias("from_ledger"),
    )


def consumer_positions(ledger: DataFrame, consumer: str) -> DataFrame:
    """One consumer's ledger rows as (topic, partition_id, next_offset)."""
    return ledger.where(F.col("consumer") == F.lit(consumer)).select(*PARTITION_KEY, "next_offset")


def resume_from(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position; partitions without one start at 0.

    ``positions`` has one row per topic partition.  Where it is a stored table the
    planner knows its size and filters the records where they lie, without a shuffle.
    """
    pos = positions.select(*PARTITION_KEY, F.col("next_offset").alias("_start"))
    return (
        records.join(pos, on=PARTITION_KEY, how="left")
        .where(F.col("record_offset") >= F.coalesce(F.col("_start"), F.lit(0)))
        .drop("_start")
    )


def offset_ranges(records: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Per batch and topic partition: lowest offset, highest plus one, and record count."""
    return records.groupBy(*batch_cols, *PARTITION_KEY).agg(
        F.min("record_offset").alias("from_offset"),
        (F.max("record_offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("n_records"),
    )


def ledger_from_ranges(ranges: DataFrame, order_col: str, partitions: DataFrame) -> DataFrame:
    """Apply each batch's ``until_offset`` in batch order to an empty ledger.

    The last batch holding a partition wins, even with a lower value.
    Known partitions that no batch held get 0 and ``has_records`` false.
    """
    last = ranges.groupBy(*PARTITION_KEY).agg(
        F.max_by("until_offset", order_col).alias("_next")
    )
    return known_partitions(partitions).join(last, on=PARTITION_KEY, how="left").select(
        *PARTITION_KEY,
        F.coalesce(F.col("_next"), F.lit(0)).cast("bigint").alias("next_offset"),
        F.col("_next").isNotNull().alias("has_records"),
    )


def partition_summary(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Offset span, record count and time span of every known topic partition."""
    stats = records.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("end_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return known_partitions(partitions).join(stats, on=PARTITION_KEY, how="left").select(
        *PARTITION_KEY,
        F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        "first_offset",
        "end_offset",
        "first_ts",
        "last_ts",
    )


def consumer_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """How far each stored position trails the end of its partition.

    ``records`` are distinct records (identity columns only).  End offsets
    come from one aggregate per partition; pending counts from one
    aggregate over records joined to the (small) position table, so a hot
    partition is folded by the partial aggregate before any shuffle.
    """
    ends = records.groupBy(*PARTITION_KEY).agg((F.max("record_offset") + 1).alias("end_offset"))
    pos = positions.select(*LEDGER_KEY, F.col("next_offset").alias("position"))
    pending = (
        records.join(pos, on=PARTITION_KEY, how="inner")
        .where(F.col("record_offset") >= F.col("position"))
        .groupBy(*LEDGER_KEY)
        .agg(F.count(F.lit(1)).alias("pending_records"))
    )
    return (
        pos.join(ends, on=PARTITION_KEY, how="left")
        .join(pending, on=LEDGER_KEY, how="left")
        .select(
            *LEDGER_KEY,
            "position",
            F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint").alias("end_offset"),
            (F.coalesce(F.col("end_offset"), F.lit(0)) - F.col("position")).cast("bigint").alias("offset_lag"),
            F.coalesce(F.col("pending_records"), F.lit(0)).cast("bigint").alias("pending_records"),
        )
    )
