"""Every token of every document is in exactly one sequence, and little room is lost."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.llm.packing import LENGTHS, best_fit, byte_tokens, pack


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 50), max_size=60))
def test_bins_hold_their_contents(lengths):
    costs = {10: 10.0, 20: 21.0, 50: 55.0}
    bins, capacity = best_fit(np.array(lengths, dtype=np.int64), costs)
    used = np.bincount(bins, lengths, len(capacity)) if lengths else []
    assert all(u <= c and c == min(s for s in costs if s >= u) for u, c in zip(used, capacity.tolist()))


def test_whole_documents(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/documents.parquet")
    placed = pack(docs, byte_tokens("text"))
    totals = placed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max(F.col("start") + F.col("length")).alias("end"))
    wrong = docs.select("doc_id", byte_tokens("text").alias("tokens")).join(totals, "doc_id", "left").where("n is null or n <> tokens or end <> tokens")
    assert wrong.count() == 0
    bins = placed.groupBy("sequence_id").agg(F.max("capacity").alias("capacity"), F.min("capacity").alias("low"), F.sum("length").alias("n"), F.max(F.col("position") + F.col("length")).alias("end"))
    assert bins.where("capacity <> low or n <> end or n > capacity").count() == 0
    filled = bins.agg(F.sum("n") / F.sum("capacity")).first()[0]
    assert filled > 0.99 and {r.capacity for r in bins.select("capacity").distinct().collect()} <= set(LENGTHS)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "é"), (2, "")], "doc_id long, text string")
    assert sorted(r.length for r in pack(docs, byte_tokens("text")).collect()) == [1, 1, 1, 3]
    assert pack(docs.limit(0), byte_tokens("text")).count() == 0
