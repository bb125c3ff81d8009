"""Ranges of offsets and the records they hold.

A range covers the positions from its start up to, but not including, its end.  Ranges can overlap,
repeat and be empty.  None of these operators joins a record with every range of its key, and no
window holds a whole key: offsets are cut into blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SWEEP_BLOCK = 1 << 15
# Ranges are joined in classes, each of lengths that differ in this many bits.  Points are sent once for each class, so
# classes are wide.  Blocks are as wide as the middle lengths: a range lies in 33 at most, and 8 of the shortest fill one.
WIDTH_BITS = 8
BLOCK_BITS = 3


def merged_ranges(ranges: DataFrame, keys: list[str], start: str = "from_offset", end: str = "until_offset") -> DataFrame:
    """Ranges of each key joined where they overlap or touch; empty ones are left out.

    A key's ranges are read in order by one task, so include what keeps them few, such as the batch.
    """
    ordered = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.where(F.col(start) < F.col(end)).withColumn("_apart", F.coalesce(F.col(start) > reach, F.lit(True)).cast("int"))
    piece = F.sum("_apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return apart.withColumn("_piece", piece).groupBy(*keys, "_piece").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_piece")


def times_covered(
    points: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    position: str = "record_offset",
    start: str = "from_offset",
    end: str = "until_offset",
    out_col: str = "times",
    block: int = SWEEP_BLOCK,
) -> DataFrame:
    """Add to each point how many ranges of its key hold it, 0 if none does.

    A sweep: every range adds one at its start and takes it away at its end, so the sum of all changes
    up to a point is the answer.  It is taken block by block; each block begins with the sum that the
    blocks before it leave, which is one row for each block within a range.
    """
    in_block = F.expr(f"_at div {int(block)}")
    real = ranges.where(F.col(start) < F.col(end))
    change = F.inline(F.array(*(F.struct(F.col(c).cast("bigint").alias("_at"), F.lit(by).cast("bigint").alias("_change")) for c, by in ((start, 1), (end, -1)))))
    changes = real.select(*keys, change).groupBy(*keys, "_at").agg(F.sum("_change").alias("_change")).where("_change <> 0")

    by_block = Window.partitionBy(*keys).orderBy("_block")
    sums = changes.groupBy(*keys, in_block.alias("_block")).agg(F.sum("_change").alias("_sum"))
    left = sums.select(*keys, "_block", F.lead("_block").over(by_block).alias("_next"), F.sum("_sum").over(by_block).alias("_change")).where("_change <> 0")
    carried = left.select(*keys, F.explode(F.sequence(F.col("_block") + 1, "_next")).alias("_block"), "_change")
    carried = carried.select(*keys, (F.col("_block") * int(block)).alias("_at"), "_change")

    own = F.struct(*(F.col(c) for c in points.columns))
    swept = points.select(*keys, F.col(position).cast("bigint").alias("_at"), F.lit(0).cast("bigint").alias("_change"), own.alias("_point"))
    swept = swept.unionByName(changes, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_block").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = swept.withColumn("_block", in_block).withColumn("_times", F.sum("_change").over(so_far))
    return counted.where("_point is not null").select("_point.*", F.col("_times").alias(out_col))


def points_in_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    position: str = "record_offset",
    start: str = "from_offset",
    end: str = "until_offset",
) -> DataFrame:
    """Every pair of a range and a point of the same key in it, with the columns of both.

    Ranges are sorted by length into classes, each with blocks about as wide as its ranges, so short and
    very long ranges both lie in few blocks, and a block holds few ranges that do not cover its points.
    Only the list of classes, at most 8, reaches the driver.
    """
    length = F.length(F.bin(F.col(end) - F.col(start))) - 1
    classed = ranges.where(F.col(start) < F.col(end)).withColumn("_class", F.floor(length / WIDTH_BITS).cast("int"))
    classes = sorted(r[0] for r in classed.select("_class").distinct().collect())
    block = lambda c: F.expr(f"shiftright({c}, _class * {WIDTH_BITS} + {BLOCK_BITS})")
    blocks = classed.withColumn("_block", F.explode(F.sequence(block(f"`{start}`"), block(f"`{end}` - 1"))))
    dealt = points.withColumn("_class", F.explode(F.array(*map(F.lit, classes)).cast("array<int>"))).withColumn("_block", block(f"`{position}`"))
    pairs = dealt.join(blocks, [*keys, "_class", "_block"])
    return pairs.where((F.col(position) >= F.col(start)) & (F.col(position) < F.col(end))).drop("_class", "_block")
