"""Caught-up consumers, interrupted commits and the order of publishing.  All rows are made up."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from streamtally.operators.counts import running_totals
from streamtally.sources.publish import ordered_for_sending
from streamtally.streaming import fs
from streamtally.operators.records import RECORD_SCHEMA
from streamtally.sources.topics import read_record_files
from streamtally.streaming.ranking import audited_offsets, rank_stats_stream, rank_stats_tables
from streamtally.streaming.store import CommitStore
from streamtally.streaming.words import distinct_words_estimate, distinct_words_stream


def test_audit_without_new_records_returns_the_ledger(spark, scratch):
    saved = spark.createDataFrame([("t", 0, 5), ("t", 1, 0)], "topic string, partition_id int, next_offset bigint")
    rows = audited_offsets(CommitStore(spark, f"{scratch}/store"), saved).orderBy("partition_id").collect()
    assert [tuple(r) for r in rows] == [("t", 0, 5, 5, 0), ("t", 1, 0, 0, 0)]


def test_totals_without_any_input_are_the_stored_ones(spark, scratch):
    types = spark.createDataFrame([("music", 3), ("music", 1)], "video_type string, cnt bigint")
    buckets = spark.createDataFrame([(0, 4)], "dur_type int, cnt bigint")
    saved = spark.createDataFrame([("t", 0, 5)], "topic string, partition_id int, next_offset bigint")
    store = CommitStore(spark, f"{scratch}/store")

    def drain():
        rank_stats_stream(spark, read_record_files(spark, f"{scratch}/topic"), store.root, f"{scratch}/ckpt", types, buckets, saved)
        return {tuple(r) for r in rank_stats_tables(store).collect()}

    (pathlib.Path(scratch) / "topic").mkdir()
    assert drain() == {("type_counts", "music", 4), ("duration_counts", "0", 4), ("offsets", "t/0", 5)}
    at = dt.datetime(2026, 3, 1)
    rows = [("t", 0, o, None, b"1,a,music,10", at, 0) for o in (4, 5)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(f"{scratch}/topic")
    assert drain() == {("type_counts", "music", 5), ("duration_counts", "0", 5), ("offsets", "t/0", 6)}


def test_an_interrupted_marker_is_not_a_commit(spark, scratch, monkeypatch):
    target = f"{scratch}/commits/00000001"
    with monkeypatch.context() as broken:
        broken.setattr(fs, "bytearray", lambda data: 1 / 0, raising=False)
        with pytest.raises(ZeroDivisionError):
            fs.create_text(spark, target, "{}")
    assert CommitStore(spark, scratch).last_commit() is None
    fs.create_text(spark, target, '{"version": 1}')
    assert fs.read_text(spark, target) == '{"version": 1}'
    with pytest.raises(FileExistsError):
        fs.create_text(spark, target, "{}")


def test_the_last_commit_is_found_by_few_look_ups(spark, scratch, monkeypatch):
    for n in (0, 1, 2, 3, 7, 8, 9, 1_000_000):
        asked = []
        monkeypatch.setattr(fs, "exists", lambda _, path: asked.append(path) or int(path.rsplit("/", 1)[1]) < n)
        store = CommitStore(spark, scratch)
        assert store.last_version() == n - 1 and len(asked) <= 45
        asked.clear()
        n += 1
        assert store.last_version() == n - 1 and len(asked) <= 3


def test_old_batches_of_live_tables_are_merged(spark, scratch):
    lines = [f"a,b{i},c{i % 3}" for i in range(10)]
    for line in lines:
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
    stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/lines")
    distinct_words_stream(spark, stream, f"{scratch}/store", f"{scratch}/ckpt")
    store = CommitStore(spark, f"{scratch}/store")
    assert store.last_version() >= 9 and len(store.last_commit()["tables"]) < 8
    assert round(distinct_words_estimate(store).first()[0]) == len({w for line in lines for w in line.split(",")})


def test_a_request_is_sent_by_one_task_in_chunk_order(spark):
    rows = spark.range(4000).select((F.col("id") % 40).alias("request_id"), F.lit("t").alias("topic"), (F.col("id") % 7).alias("chunk_id"), F.col("id").alias("line_no"))
    sent = ordered_for_sending(rows.orderBy(F.rand(1)), 64).withColumn("task", F.spark_partition_id()).collect()
    tasks, last = {}, {}
    for r in sent:
        assert tasks.setdefault(r.request_id, r.task) == r.task
        assert last.get(r.request_id, (-1, -1)) < (r.chunk_id, r.line_no)
        last[r.request_id] = (r.chunk_id, r.line_no)


def test_running_totals_keep_null_keys(spark):
    rows = spark.createDataFrame([(None, 1, 2), (None, 90_000, 3), ("a", 5, 1)], "k string, s long, cnt long").withColumn("at", F.timestamp_seconds("s"))
    totals = running_totals(rows, ["k"], "at").orderBy("s").collect()
    assert [(r.k, r.total) for r in totals] == [(None, 2), ("a", 1), (None, 5)]
