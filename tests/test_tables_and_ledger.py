"""Keyed upserts, ledger positions, numbering and chunking on small hand-built tables."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from support import data_dir
from streamtally.operators import keyed, offsets
from streamtally.operators.counts import running_totals
from streamtally.operators.numbering import assign_chunks, number_lines
from streamtally.sources.publish import publish_in_bursts, publish_to_folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_increment_adds_and_inserts(spark):
    state = spark.createDataFrame([("a", 2), ("b", 1)], "k string, cnt bigint")
    delta = spark.createDataFrame([("b", 3), ("c", 1)], "k string, cnt bigint")
    assert rows(keyed.upsert_increment(state, delta, ["k"]), "k", "cnt") == [("a", 2), ("b", 4), ("c", 1)]


def test_collapse_treats_null_as_zero_and_sums_repeats(spark):
    stored = spark.createDataFrame([("a", None), ("b", 1), ("b", 2), ("b ", 5)], "k string, cnt bigint")
    assert rows(keyed.collapse_stored(stored, ["k"], "cnt"), "k", "cnt") == [("a", 0), ("b", 3), ("b ", 5)]


def test_set_overwrites_even_backwards_and_keeps_unmatched(spark):
    ledger = spark.createDataFrame([("p0", 10), ("p1", 7)], "k string, next_offset bigint")
    update = spark.createDataFrame([("p0", 4), ("p2", 1)], "k string, next_offset bigint")
    got = keyed.upsert_set(ledger, update, ["k"], ["next_offset"])
    assert rows(got, "k", "next_offset") == [("p0", 4), ("p1", 7), ("p2", 1)]


def test_set_can_store_null_and_orders_repeated_updates(spark):
    ledger = spark.createDataFrame([("p0", 10)], "k string, v bigint")
    update = spark.createDataFrame([("p0", 3, 2), ("p0", None, 5), ("p1", 8, 1)], "k string, v bigint, seq int")
    got = keyed.upsert_set(ledger, update, ["k"], ["v"], order_cols=["seq"])
    assert rows(got, "k", "v") == [("p0", None), ("p1", 8)]


def test_lookup_first_orders_by_key_or_gives_nothing(spark):
    df = spark.createDataFrame([("c", "t", 3), ("c", "t", 1), ("c", "u", 0)], "consumer string, topic string, p int")
    first = keyed.lookup_first(df, keyed.equals_all(consumer="c", topic="t"), ["p"]).collect()
    assert [r.p for r in first] == [1]
    assert keyed.lookup_first(df, keyed.equals_all(consumer="x"), ["p"]).count() == 0


def _commits(spark, data):
    base = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(i, c, t, p, o, base + dt.timedelta(seconds=s)) for i, (c, t, p, o, s) in enumerate(data)],
        "commit_id bigint, consumer string, topic string, partition_id int, next_offset bigint, committed_at timestamp",
    )


def test_ledger_last_write_wins_and_backward_moves(spark):
    commits = _commits(
        spark,
        [
            ("rank-stats", "x", 0, 5, 1),
            ("rank-stats", "x", 0, 9, 2),
            ("rank-stats", "x", 0, 3, 3),  # moves back
            ("rank-stats", "x", 0, 3, 4),  # equal: not a move
            ("offset-audit", "x", 0, 1, 1),
        ],
    )
    cur = offsets.ledger_current(commits)
    assert rows(cur, "consumer", "topic", "partition_id", "next_offset") == [
        ("offset-audit", "x", 0, 1),
        ("rank-stats", "x", 0, 3),
    ]
    moves = offsets.backward_moves(commits)
    assert rows(moves, "commit_id", "prev_offset", "next_offset") == [(2, 9, 3)]
    again = offsets.ledger_current(commits.unionByName(commits))
    assert rows(again, "consumer", "next_offset") == rows(cur, "consumer", "next_offset")


def test_positions_cold_start_resume_and_separate_topics(spark):
    commits = _commits(spark, [("rank-stats", "x", 0, 5, 1), ("rank-stats", "p", 0, 2, 1)])
    parts = spark.createDataFrame([("x", 0), ("y", 0), ("p", 0), ("p", 1), ("p", 1)], "topic string, partition_id int")
    pos = offsets.resume_positions(offsets.ledger_current(commits), parts, ["rank-stats", "offset-audit"])
    got = rows(pos, "consumer", "topic", "partition_id", "next_offset", "from_ledger")
    assert ("rank-stats", "y", 0, 0, False) in got
    assert ("rank-stats", "x", 0, 5, True) in got
    assert ("offset-audit", "x", 0, 0, False) in got
    assert len(got) == 8

    records = spark.createDataFrame(
        [("p", part, off) for part in (0, 1) for off in range(4)], "topic string, partition_id int, record_offset bigint"
    )
    resumed = offsets.resume_from(records, offsets.consumer_positions(offsets.ledger_current(commits), "rank-stats"))
    assert rows(resumed, "partition_id", "record_offset") == [(0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)]


def test_number_lines_across_many_blocks_equals_row_number(spark):
    lines = spark.range(0, 3000).select(
        (F.col("id") % 3).cast("string").alias("file_name"),
        (F.col("id") * 7 + (F.col("id") % 5)).alias("byte_offset"),
        F.col("id").cast("string").alias("line"),
    )
    numbered = number_lines(lines, block_bytes=64)
    brute = lines.withColumn(
        "expected", F.row_number().over(Window.partitionBy("file_name").orderBy("byte_offset")) - 1
    )
    joined = numbered.join(brute, ["file_name", "byte_offset"])
    assert joined.where(F.col("line_no") != F.col("expected")).count() == 0
    assert joined.where(F.col("key") != F.col("line_no").cast("string")).count() == 0
    assert numbered.count() == 3000


def test_chunks_hold_burst_size_lines_except_the_last(spark):
    df = spark.range(0, 23).select(F.col("id").alias("line_no"), F.lit(5).alias("burst_size"))
    sizes = sorted(r["count"] for r in assign_chunks(df, "burst_size").groupBy("chunk_id").count().collect())
    assert sizes == [3, 5, 5, 5, 5]


def test_running_totals_across_blocks_equals_a_plain_window(spark):
    base = dt.datetime(2026, 3, 1)
    deltas = spark.createDataFrame(
        [("k" if i % 3 else "j", base + dt.timedelta(hours=7 * i), i + 1) for i in range(40)],
        "key string, interval_start timestamp, cnt bigint",
    )
    blocked = running_totals(deltas, ["key"], "interval_start", block_seconds=86_400)
    plain = running_totals(deltas, ["key"], "interval_start", block_seconds=None)
    assert rows(blocked, "key", "interval_start", "total") == rows(plain, "key", "interval_start", "total")


def test_data_folder_is_configured():
    assert os.path.isdir(data_dir("sf0.01"))


def test_bursts_go_out_round_by_round(spark, scratch):
    lines = spark.range(0, 23).select(
        F.lit(1).cast("bigint").alias("request_id"), F.lit("t").alias("topic"), F.col("id").alias("line_no"),
        F.col("id").cast("string").alias("key"), F.concat(F.lit("line "), F.col("id").cast("string")).alias("value"),
        F.lit(5).alias("burst_size"),
    )
    records = assign_chunks(lines, "burst_size").drop("burst_size")
    sent = []

    def send(df):
        sent.append(sorted(r.chunk_id for r in df.select("chunk_id").distinct().collect()))
        publish_to_folder(df, f"{scratch}/topic")

    assert publish_in_bursts(records, send) == 5
    assert sent == [[0], [1], [2], [3], [4]]
    landed = spark.read.parquet(f"{scratch}/topic")
    assert sorted(int(r.key) for r in landed.collect()) == list(range(23))


def test_prefix_sum_across_spans_equals_a_plain_window(spark):
    from streamtally.operators.prefix import exclusive_prefix_sum

    df = spark.range(0, 5000).select(
        (F.col("id") % 2).cast("string").alias("k"), F.col("id").alias("o"), (F.col("id") % 7).alias("v")
    )
    got = exclusive_prefix_sum(df, ["k"], "o", "v", "p", span=16)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("p", F.coalesce(F.sum("v").over(w), F.lit(0)).cast("bigint"))
    assert rows(got, "k", "o", "p") == rows(plain, "k", "o", "p")


def test_backward_moves_across_day_blocks(spark):
    # Writes spread over several days, with moves back across a day boundary (made up for the test).
    data = [("rank-stats", "x", 0, off, s) for off, s in [(5, 0), (9, 86_000), (4, 90_000), (4, 200_000), (2, 400_000), (7, 400_001)]]
    moves = offsets.backward_moves(_commits(spark, data))
    assert rows(moves, "commit_id", "prev_offset", "next_offset") == [(2, 9, 4), (4, 4, 2)]


def test_prefix_max_across_spans_equals_a_plain_window(spark):
    from streamtally.operators.prefix import exclusive_prefix

    df = spark.range(0, 3000).select(
        (F.col("id") % 3).cast("string").alias("k"), F.col("id").alias("o"), ((F.col("id") * 7919) % 1000).alias("v")
    )
    got = exclusive_prefix(df, ["k"], "o", "v", "m", how="max", span=16)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("m", F.max("v").over(w))
    assert rows(got, "k", "o", "m") == rows(plain, "k", "o", "m")


def test_exporting_twice_leaves_the_same_documents(spark, scratch):
    from streamtally.sources.documents import FolderDocumentStore, totals_documents

    totals = spark.createDataFrame([("music", 3), ("", 1)], "video_type string, cnt bigint")
    docs = totals_documents(totals, "type_counts", "video_type")
    target = FolderDocumentStore(spark, f"{scratch}/docs")
    target.export(docs)
    first = rows(target.documents(), "collection", "doc_key", "cnt")
    target.export(docs)
    assert rows(target.documents(), "collection", "doc_key", "cnt") == first == [("type_counts", "", 1), ("type_counts", "music", 3)]
    newer = spark.createDataFrame([("music", 5)], "video_type string, cnt bigint")
    target.export(totals_documents(newer, "type_counts", "video_type"))
    assert rows(target.documents(), "collection", "doc_key", "cnt") == [("type_counts", "", 1), ("type_counts", "music", 5)]
