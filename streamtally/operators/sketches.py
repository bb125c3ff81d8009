"""Small-memory summaries of the word stream: distinct count and heavy hitters.

Both summaries are mergeable, so they are built per partition (or per
micro-batch) and combined, and neither keeps every word in one place.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: 2^14 buckets give a relative standard
# error of about 0.8%.
DEFAULT_HLL_LG_K = 14


def hll_sketch(df: DataFrame, col: str, lg_k: int = DEFAULT_HLL_LG_K) -> DataFrame:
    """One row holding a HyperLogLog sketch of the distinct values of ``col``."""
    return df.agg(F.hll_sketch_agg(F.col(col), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, col: str = "sketch") -> DataFrame:
    """One row holding the union of any number of sketch rows."""
    return sketches.agg(F.hll_union_agg(F.col(col), True).alias(col))


def estimate_from_sketches(sketches: DataFrame, col: str = "sketch") -> DataFrame:
    """Union any number of sketch rows and estimate the distinct count (DOUBLE)."""
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg(F.col(col), True)).cast("double").alias("distinct_words")
    )


def approx_distinct(df: DataFrame, col: str, lg_k: int = DEFAULT_HLL_LG_K) -> DataFrame:
    """Estimated number of distinct values of ``col`` as one DOUBLE row.

    The sketch is built per partition and merged, so memory stays at 2^lg_k
    buckets per task whatever the number of distinct values.
    """
    return estimate_from_sketches(hll_sketch(df, col, lg_k))


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01) -> DataFrame:
    """Values occurring at least ``support * N`` times, with their exact counts.

    Pass one takes candidates from Spark's ``approx_top_k``, which tracks
    ``20 / support`` values and so misjudges a count by less than a fifth of
    ``support * N``.  Fewer than ``2 / support`` values can then seem as frequent as
    one that qualifies, and that many are taken: none is lost.  Pass two counts the
    candidates exactly.  No step holds every distinct value.  Returns
    ``word STRING, est_cnt BIGINT``; nulls count towards N but are no value.
    """
    if not 2e-5 <= support <= 1:
        raise ValueError("support must be between 0.00002 and 1")
    words = df.select(F.col(col).cast("string").alias("word"))
    top = F.expr(f"approx_top_k(word, {ceil(2 / support)}, {ceil(20 / support)}) FILTER (WHERE word IS NOT NULL)")
    n, found = words.agg(F.count("*"), top).first()
    candidates = [item["item"] for item in found or []]
    exact = words.where(F.col("word").isin(candidates)).groupBy("word").agg(F.count("*").cast("bigint").alias("est_cnt"))
    return exact.where(F.col("est_cnt") >= F.lit(support * n))
