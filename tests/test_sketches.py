"""Approximate word summaries stay within their error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from support import data_dir
from streamtally.operators.sketches import approx_distinct, heavy_hitters
from streamtally.plans import words


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_words_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = words.word_counts(spark, base).count()
    est = words.approx_distinct_words(spark, base).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_words_match_exact_counts(spark, scale):
    base = data_dir(scale)
    counts = {r.word: r.cnt for r in words.word_counts(spark, base).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_cnt for r in words.approx_heavy_words(spark, base).collect()}
    must = {w for w, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for w, est in got.items():
        assert counts[w] >= 0.009 * n
        assert abs(est - counts[w]) <= 0.001 * n


def test_heavy_hitters_on_skewed_made_up_stream(spark):
    # One value is a third of the rows, a few are common, the rest are unique.
    hot = spark.range(0, 30000).select(F.lit("hot").alias("w"))
    warm = spark.range(0, 9000).select((F.col("id") % 3).cast("string").alias("w"))
    cold = spark.range(0, 51000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("w"))
    df = hot.unionByName(warm).unionByName(cold).repartition(16)
    got = {r.word: r.est_cnt for r in heavy_hitters(df, "w", support=0.01).collect()}
    assert got == {"hot": 30000, "0": 3000, "1": 3000, "2": 3000}


def test_heavy_hitters_of_nulls_and_of_nothing(spark):
    df = spark.createDataFrame([("a",), (None,), (None,), ("b",), ("a",)], "w string")
    assert {tuple(r) for r in heavy_hitters(df, "w", support=0.4).collect()} == {("a", 2)}
    assert heavy_hitters(df.where("w = 'none'"), "w").collect() == []


def test_distinct_of_unique_values(spark):
    df = spark.range(0, 50000).select(F.col("id").cast("string").alias("w"))
    est = approx_distinct(df, "w").first().distinct_words
    assert abs(est - 50000) <= 0.05 * 50000
