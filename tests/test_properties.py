"""Hypothesis checks of numbering and upserts against plain-Python models."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.operators import keyed
from streamtally.operators.numbering import number_lines
from streamtally.streaming.seen import mark_new

FILES = st.dictionaries(
    st.sampled_from(["a.csv", "b.csv", "c.csv"]),
    st.sets(st.integers(min_value=0, max_value=5000), min_size=1, max_size=40),
    min_size=1,
)


@settings(max_examples=15, deadline=None)
@given(FILES, st.integers(min_value=1, max_value=700))
def test_numbering_matches_enumeration(spark, files, block_bytes):
    rows = [(f, off, f"{f}@{off}") for f, offsets in files.items() for off in offsets]
    df = spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
    got = {(r.file_name, r.byte_offset): r.line_no for r in number_lines(df, block_bytes=block_bytes).collect()}
    expected = {(f, off): i for f, offsets in files.items() for i, off in enumerate(sorted(offsets))}
    assert got == expected


KEYS = st.sampled_from(["a", "b", "c", "d", ""])


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 9))), max_size=8),
    st.lists(st.tuples(KEYS, st.integers(0, 9)), max_size=8),
)
def test_increment_matches_a_dictionary(spark, state, delta):
    expected: dict = {}
    for k, v in state + delta:
        expected[k] = expected.get(k, 0) + (v or 0)
    s = spark.createDataFrame(state, "k string, cnt bigint")
    d = spark.createDataFrame(delta, "k string, cnt bigint")
    got = {r.k: r.cnt for r in keyed.upsert_increment(s, d, ["k"]).collect()}
    assert got == expected


@settings(max_examples=20, deadline=None)
@given(
    st.dictionaries(KEYS, st.integers(0, 9), max_size=5),
    st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 9))), max_size=8),
)
def test_set_matches_a_dictionary_in_write_order(spark, state, writes):
    expected = dict(state)
    for k, v in writes:
        expected[k] = v
    s = spark.createDataFrame(list(state.items()), "k string, v bigint")
    u = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(writes)], "k string, v bigint, seq int")
    got = {r.k: r.v for r in keyed.upsert_set(s, u, ["k"], ["v"], order_cols=["seq"]).collect()}
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p0", "p1"]), st.integers(0, 400_000), st.integers(0, 50)), min_size=1, max_size=30))
def test_previous_value_matches_a_plain_lag(spark, writes):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from streamtally.operators.prefix import previous_value

    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(writes)], "k string, t bigint, i int, v bigint")
    got = previous_value(df, ["k"], ["t", "i"], "v", "prev", F.expr("t div 86400"))
    plain = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t", "i")))
    assert sorted(tuple(r) for r in got.select("k", "i", "prev").collect()) == sorted(
        tuple(r) for r in plain.select("k", "i", "prev").collect()
    )


@given(st.lists(st.lists(st.integers(0, (1 << 15) - 1) | st.integers(0, 9), max_size=30), max_size=6))
def test_bitmaps_tell_first_deliveries_from_copies(batches):
    bits, met = np.zeros(1 << 12, np.uint8), set()
    for batch in batches:
        new = mark_new(bits, np.array(batch, dtype=np.int64) + (7 << 15))
        for offset, first in zip(batch, new):
            assert first == (offset not in met)
            met.add(offset)
    assert np.unpackbits(bits).sum() == len(met)
