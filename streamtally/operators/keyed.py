"""Keyed tables: upsert by increment, upsert by set, and first-row lookup.

Stored totals and ledgers are plain DataFrames keyed by some columns.  These
operators compute the new table from the old one and a batch of changes;
writing the result is the job of :mod:`streamtally.streaming.store`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_stored(state: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key: a null value counts as 0 and repeated keys are summed."""
    return state.groupBy(*keys).agg(
        F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0)).cast("bigint").alias(value)
    )


def upsert_increment(state: DataFrame, delta: DataFrame, keys: list[str], value: str = "cnt") -> DataFrame:
    """Add ``delta`` to ``state`` per key; a key missing on either side counts as 0.

    Rows of ``state`` without a delta keep their value.  Implemented as a
    union and one aggregate, so there is no join and the partial aggregate
    collapses hot keys before the shuffle.
    """
    cols = [*keys, value]
    both = state.select(*cols).unionByName(delta.select(*cols))
    return collapse_stored(both, keys, value)


def upsert_set(
    state: DataFrame,
    updates: DataFrame,
    keys: list[str],
    fields: list[str],
    order_cols: list[str] | None = None,
) -> DataFrame:
    """Overwrite ``fields`` of matching rows, insert new keys, leave the rest alone.

    The update side wins wherever it has a row, even when that moves a value
    backwards or sets it to null (a presence flag, not ``coalesce``, marks
    the match).  When ``updates`` holds several rows per key, ``order_cols``
    say which is last; it is an error to leave them out in that case, as the
    outcome would depend on row order.
    """
    if order_cols:
        order = F.struct(*[F.col(c) for c in order_cols])
        latest = updates.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(f) for f in fields]), order).alias("_u")
        )
        updates = latest.select(*keys, *[F.col(f"_u.{f}").alias(f) for f in fields])
    upd = updates.select(*keys, *fields, F.lit(True).alias("_present"))
    cur = state.select(*keys, *fields)
    joined = cur.alias("s").join(
        upd.alias("u"),
        on=[F.col(f"s.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys],
        how="full_outer",
    )
    present = F.coalesce(F.col("u._present"), F.lit(False))
    out = [F.coalesce(F.col(f"u.{k}"), F.col(f"s.{k}")).alias(k) for k in keys]
    out += [F.when(present, F.col(f"u.{f}")).otherwise(F.col(f"s.{f}")).alias(f) for f in fields]
    return joined.select(*out)


def lookup_first(df: DataFrame, condition: Column, order_cols: list[str]) -> DataFrame:
    """The first row matching ``condition`` in ``order_cols`` order, or no row.

    ``orderBy().limit(1)`` plans as a per-partition top-1 and a final merge,
    so nothing is sorted globally.
    """
    return df.where(condition).orderBy(*order_cols).limit(1)


def equals_all(**values: object) -> Column:
    """An ``AND`` of exact equality tests, the condition form the ledger lookups use."""
    if not values:
        return F.lit(True)
    cond = None
    for name, v in values.items():
        c = F.col(name) == F.lit(v)
        cond = c if cond is None else cond & c
    return cond
