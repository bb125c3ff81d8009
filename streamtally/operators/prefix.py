"""Prefix sums and previous values without a window over a whole key.

A window partitioned by a key alone puts every row of that key into one
task.  When one key can hold a large share of the rows (a hot file, a busy
partition's ledger), the rows are cut into blocks along the order column,
and each window covers one block; a small table with one row per block
carries what crosses block edges.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_FANOUT = 1024


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join on equal columns where null equals null.

    Both sides then have the same plan below the join, without a null filter on one of
    them, so Spark reads and shuffles their common input once.
    """
    renamed = right.select(*(F.col(c).alias(f"_right_{c}" if c in on else c) for c in right.columns))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in on))
    return left.join(renamed, same).drop(*(f"_right_{c}" for c in on))


def exclusive_prefix(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    how: str = "sum",
    span: int = DEFAULT_FANOUT,
) -> DataFrame:
    """Add ``out_col``: the sum (or max) of ``value_col`` over earlier rows of the same key.

    ``df`` has an integral order column, unique within a key.  Rows are
    grouped into spans of ``span`` order values: one window per (key, span)
    gives the aggregate within the span, and one window per key over the
    span aggregates (one row per span) gives what came before the span.
    No window holds more than ``span`` rows or one row per span.  For
    ``how="sum"`` the first row gets 0; for ``how="max"`` it gets null.
    """
    if span < 1:
        raise ValueError("span must be at least 1")
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    grouped = df.withColumn("_span", F.expr(f"`{order_col}` div {int(span)}"))
    before = Window.partitionBy(*keys, "_span").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = grouped.withColumn("_in_span", agg(value_col).over(before))
    totals = grouped.groupBy(*keys, "_span").agg(agg(value_col).alias("_span_agg"))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "_span", agg("_span_agg").over(earlier).alias("_span_before"))
    if how == "sum":
        combined = F.coalesce(F.col("_span_before"), F.lit(0)) + F.coalesce(F.col("_in_span"), F.lit(0))
    else:
        combined = F.greatest(F.col("_span_before"), F.col("_in_span"))
    return (
        join_null_safe(inner, starts, [*keys, "_span"])
        .withColumn(out_col, combined)
        .drop("_span", "_in_span", "_span_before")
    )


def exclusive_prefix_sum(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    span: int = DEFAULT_FANOUT,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over earlier rows of the same key (0 for the first)."""
    return exclusive_prefix(df, keys, order_col, value_col, out_col, "sum", span).withColumn(
        out_col, F.col(out_col).cast("bigint")
    )


def previous_value(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    value_col: str,
    out_col: str,
    block: Column,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row just before in ``order_cols`` order, per key.

    ``block`` must not decrease along ``order_cols`` (for example the day
    of the first order column).  Within a block a plain ``lag`` is used; the
    first row of a block takes the last value of the key's previous
    non-empty block, from a table with one row per (key, block).  The first
    row of a key gets null.
    """
    blocked = df.withColumn("_block", block)
    within = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
    lagged = blocked.withColumn("_prev_in", F.lag(value_col).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1
    )
    order = F.struct(*[F.col(c) for c in order_cols])
    last = blocked.groupBy(*keys, "_block").agg(F.max_by(F.col(value_col), order).alias("_last"))
    by_block = Window.partitionBy(*keys).orderBy("_block")
    carried = last.select(*keys, "_block", F.lag("_last").over(by_block).alias("_prev_block"))
    return (
        join_null_safe(lagged, carried, [*keys, "_block"])
        .withColumn(out_col, F.when(F.col("_first"), F.col("_prev_block")).otherwise(F.col("_prev_in")))
        .drop("_block", "_prev_in", "_first", "_prev_block")
    )
