"""Counting operators: keyed counts, per-interval deltas, running totals, previews.

Counting is the only aggregate over data.  Every count here is a plain
``groupBy().count()``, which Spark plans as a partial aggregate before the
shuffle and a final one after it, so a hot key costs one row per map task
on the wire, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.prefix import exclusive_prefix_sum, join_null_safe


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Rows per distinct key combination; empty groups have no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def percentiles(df: DataFrame, keys: list[str], value_col: str, percents: dict[str, int], count_col: str = "n") -> DataFrame:
    """Exact order statistics per key: the smallest value that so many percent of the rows do not exceed.

    ``percents`` names the output columns; ``count_col`` is the number of rows.  ``value_col`` is a whole
    number without nulls.  Rows are counted per value first, and running sums of the counts are taken in
    spans of values, so no task holds the rows, or all values, of a key.
    """
    per_value = count_by(df.select(*keys, value_col), *keys, value_col, name="_n")
    placed = exclusive_prefix_sum(per_value, keys, value_col, "_n", "_before")
    totals = per_value.groupBy(*keys).agg(F.sum("_n").alias(count_col))
    reached = (F.col("_before") + F.col("_n")) * 100
    statistics = [F.min(F.when(reached >= F.col(count_col) * percent, F.col(value_col))).alias(name) for name, percent in percents.items()]
    return join_null_safe(placed, totals, keys).groupBy(*keys, count_col).agg(*statistics)


def running_totals(
    deltas: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str = "cnt",
    total_col: str = "total",
    block_seconds: int | None = 86_400,
) -> DataFrame:
    """All-time total of ``value_col`` per key as of each ``order_col`` value.

    ``deltas`` holds one row per (key, order value).  A running sum over a
    window partitioned by the key alone would put the whole history of a
    hot key into one task.  Instead the order axis is cut into blocks
    (``block_seconds`` of a timestamp ``order_col``): block sums are
    prefix-summed per key (one row per key and block, so bounded by the time
    span), and the running sum inside each (key, block) adds that offset.
    No window grows with the key's share of the data.  Pass
    ``block_seconds=None`` for a non-timestamp order column to use a single
    window per key.
    """
    if block_seconds is None:
        w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
        return deltas.withColumn(total_col, F.sum(value_col).over(w).cast("bigint"))

    blocked = deltas.withColumn(
        "_block", F.expr(f"unix_micros(`{order_col}`) div {int(block_seconds) * 1_000_000}")
    )
    block_sums = blocked.groupBy(*keys, "_block").agg(F.sum(value_col).alias("_block_sum"))
    # One row per key and block: bounded by the time span, not the data.
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sums.select(
        *keys, "_block", F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_offset")
    )
    within = (
        Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(blocked, offsets, [*keys, "_block"])
        .withColumn(total_col, (F.col("_offset") + F.sum(value_col).over(within)).cast("bigint"))
        .drop("_block", "_offset")
    )


def first_rows_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[str], n: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, numbered from 1.

    Spark plans ``row_number() <= n`` with a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per group.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
