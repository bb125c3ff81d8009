"""Streaming jobs: batch-size independence, restarts, injected failures and lost checkpoints."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from support import data_dir
from streamtally.operators import offsets
from streamtally.operators.records import ENTRY_COLUMNS, RECORD_ID
from streamtally.plans import ledger, ranking, streams, words
from streamtally.sources.tables import WORD_LINE_SCHEMA, read_table
from streamtally.sources.topics import read_record_files, read_table_stream
from streamtally.streaming import fs, replay
from streamtally.streaming import ranking as rs
from streamtally.streaming import words as ws
from streamtally.streaming.store import CommitStore

BASE = "sf0.01"


def as_set(df):
    return {tuple(r) for r in df.collect()}


def split_records(spark, folder, pieces):
    """Copy the feed's records into ``pieces`` files (each a batch with one file per trigger)."""
    recs = read_table(spark, data_dir(BASE), "ranking_records")
    for i in range(pieces):
        part = recs.where(F.pmod(F.hash(*RECORD_ID, F.col("ts")), F.lit(pieces)) == i)
        part.coalesce(1).write.mode("append").parquet(folder)


def run_rank_stats(spark, folder, root, ckpt, max_files=1):
    base = data_dir(BASE)
    rs.rank_stats_stream(
        spark,
        read_record_files(spark, folder, max_files_per_trigger=max_files),
        f"{root}/store",
        ckpt,
        stored_types=read_table(spark, base, "type_totals"),
        stored_buckets=read_table(spark, base, "bucket_totals"),
        saved_positions=offsets.consumer_positions(ledger.ledger_current(spark, base), "rank-stats"),
    )
    return rs.rank_stats_tables(CommitStore(spark, f"{root}/store"))


@pytest.fixture(scope="module")
def one_batch_rank_stats(spark):
    return as_set(streams.rank_stats_stream(spark, data_dir(BASE)))


def test_rank_stats_many_batches_equal_one_batch(spark, scratch, one_batch_rank_stats):
    split_records(spark, f"{scratch}/topic", 5)
    got = run_rank_stats(spark, f"{scratch}/topic", scratch, f"{scratch}/ckpt")
    assert len(CommitStore(spark, f"{scratch}/store").commits()) == 5
    assert as_set(got) == one_batch_rank_stats


def test_rank_stats_restart_with_new_files(spark, scratch, one_batch_rank_stats):
    recs = read_table(spark, data_dir(BASE), "ranking_records")
    first = recs.where(F.col("ts") < F.lit(dt.datetime(2026, 3, 8)))
    second = recs.where(F.col("ts") >= F.lit(dt.datetime(2026, 3, 8)))
    first.coalesce(2).write.parquet(f"{scratch}/topic")
    run_rank_stats(spark, f"{scratch}/topic", scratch, f"{scratch}/ckpt")
    second.coalesce(2).write.mode("append").parquet(f"{scratch}/topic")
    got = run_rank_stats(spark, f"{scratch}/topic", scratch, f"{scratch}/ckpt")
    assert as_set(got) == one_batch_rank_stats


def test_failure_before_marker_is_retried(spark, scratch, one_batch_rank_stats, monkeypatch):
    split_records(spark, f"{scratch}/topic", 3)
    original = fs.create_text
    calls = {"n": 0}

    def flaky(session, path, text):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("storage went away before the marker")
        return original(session, path, text)

    monkeypatch.setattr(fs, "create_text", flaky)
    with pytest.raises(StreamingQueryException):
        run_rank_stats(spark, f"{scratch}/topic", scratch, f"{scratch}/ckpt")
    monkeypatch.setattr(fs, "create_text", original)
    got = run_rank_stats(spark, f"{scratch}/topic", scratch, f"{scratch}/ckpt")
    assert as_set(got) == one_batch_rank_stats


def test_failure_after_marker_is_not_counted_twice(spark, scratch, one_batch_rank_stats, monkeypatch):
    split_records(spark, f"{scratch}/topic", 3)
    original = CommitStore.commit
    calls = {"n": 0}

    def commit_then_fail(self, tables, source, batch_id, **info):
        marker = original(self, tables, source, batch_id, **info)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("driver lost after the marker")
        return marker

    monkeypatch.setattr(CommitStore, "commit", commit_then_fail)
    with pytest.raises(StreamingQueryException):
        run_rank_stats(spark, f"{scratch}/topic", scratch, f"{scratch}/ckpt")
    monkeypatch.setattr(CommitStore, "commit", original)
    got = run_rank_stats(spark, f"{scratch}/topic", scratch, f"{scratch}/ckpt")
    assert as_set(got) == one_batch_rank_stats


def _ordered_topic(spark, lo, hi):
    # An in-order topic with two partitions, made up for the test.
    base = dt.datetime(2026, 3, 1)
    rows = []
    for p in (0, 1):
        for off in range(lo, hi):
            value = f"{off},title,{'music' if off % 2 else 'game'},{off * 97}".encode()
            rows.append(("t", p, off, str(off).encode(), value, base + dt.timedelta(seconds=off), 0))
    return spark.createDataFrame(
        rows, "topic string, partition_id int, record_offset bigint, key binary, value binary, ts timestamp, ts_type int"
    )


def test_lost_checkpoint_resumes_from_saved_offsets(spark, scratch):
    empty_types = spark.createDataFrame([], "video_type string, cnt bigint")
    empty_buckets = spark.createDataFrame([], "dur_type int, cnt bigint")
    no_positions = spark.createDataFrame([], "topic string, partition_id int, next_offset bigint")

    def run(ckpt):
        rs.rank_stats_stream(
            spark, read_record_files(spark, f"{scratch}/topic"), f"{scratch}/store", ckpt,
            empty_types, empty_buckets, no_positions,
        )
        return as_set(rs.rank_stats_tables(CommitStore(spark, f"{scratch}/store")))

    _ordered_topic(spark, 0, 10).write.parquet(f"{scratch}/topic")
    run(f"{scratch}/ckpt-1")
    _ordered_topic(spark, 10, 25).write.mode("append").parquet(f"{scratch}/topic")
    got = run(f"{scratch}/ckpt-2")
    expected_types = {("type_counts", "music", 24), ("type_counts", "game", 26)}
    assert expected_types <= got
    assert ("offsets", "t/0", 25) in got and ("offsets", "t/1", 25) in got
    assert sum(n for t, _, n in got if t == "duration_counts") == 50


def test_offset_audit_reports_sum_to_records_read(spark, scratch):
    split_records(spark, f"{scratch}/topic", 4)
    base = data_dir(BASE)
    rs.offset_audit_stream(
        spark,
        read_record_files(spark, f"{scratch}/topic", max_files_per_trigger=1),
        f"{scratch}/store",
        f"{scratch}/ckpt",
        saved_positions=offsets.consumer_positions(ledger.ledger_current(spark, base), "offset-audit"),
    )
    store = CommitStore(spark, f"{scratch}/store")
    reported = store.history("report").agg(F.sum("n_records")).first()[0]
    final = store.table("offsets")
    assert reported == final.agg(F.sum("n_records")).first()[0]
    assert as_set(final.select("topic", "partition_id", "start_offset", "next_offset", "n_records")) == as_set(
        streams.offset_audit_stream(spark, base)
    )


def test_live_counts_survive_restart(spark, scratch):
    split_records(spark, f"{scratch}/topic", 4)
    files = sorted(n for n in os.listdir(f"{scratch}/topic") if n.endswith(".parquet"))
    assert len(files) == 4

    def run():
        rs.live_counts_stream(
            spark, read_record_files(spark, f"{scratch}/topic", max_files_per_trigger=2),
            "video_type", f"{scratch}/store", f"{scratch}/ckpt",
        )

    os.makedirs(f"{scratch}/later")
    for name in files[2:]:
        os.rename(f"{scratch}/topic/{name}", f"{scratch}/later/{name}")
    run()
    for name in files[2:]:
        os.rename(f"{scratch}/later/{name}", f"{scratch}/topic/{name}")
    run()
    got = rs.live_counts_current(CommitStore(spark, f"{scratch}/store"), "video_type")
    assert as_set(got) == as_set(ranking.type_counts(spark, data_dir(BASE)))


def test_landing_splits_every_record_once(spark, scratch):
    split_records(spark, f"{scratch}/topic", 3)
    rs.land_entries_stream(
        spark, read_record_files(spark, f"{scratch}/topic", max_files_per_trigger=1), f"{scratch}/store", f"{scratch}/ckpt"
    )
    store = CommitStore(spark, f"{scratch}/store")
    entries = rs.landed_table(store, "entries", list(ENTRY_COLUMNS))
    quarantine = rs.landed_table(store, "quarantine", [*RECORD_ID, "key", "value"])
    ids_e = as_set(entries.select(*RECORD_ID))
    ids_q = as_set(quarantine.select(*RECORD_ID))
    assert not ids_e & ids_q
    all_ids = as_set(read_table(spark, data_dir(BASE), "ranking_records").select(*RECORD_ID).distinct())
    assert ids_e | ids_q == all_ids
    assert as_set(entries) == as_set(ranking.entries_valid(spark, data_dir(BASE)))


def test_word_totals_restart_and_refuse_new_checkpoint(spark, scratch):
    lines = read_table(spark, data_dir(BASE), "word_lines")
    lines.where(F.col("line_id") % 2 == 0).coalesce(2).write.parquet(f"{scratch}/lines")

    def run(ckpt):
        ws.word_totals_stream(
            spark, read_table_stream(spark, f"{scratch}/lines", WORD_LINE_SCHEMA, max_files_per_trigger=1),
            f"{scratch}/store", ckpt, compact_every=2,
        )

    run(f"{scratch}/ckpt")
    lines.where(F.col("line_id") % 2 == 1).coalesce(2).write.mode("append").parquet(f"{scratch}/lines")
    run(f"{scratch}/ckpt")
    got = ws.current_word_totals(CommitStore(spark, f"{scratch}/store"))
    assert as_set(got) == as_set(words.word_counts(spark, data_dir(BASE)))
    with pytest.raises(RuntimeError):
        run(f"{scratch}/other-ckpt")


def test_word_count_stream_batches_partition_lines(spark, scratch):
    lines = read_table(spark, data_dir(BASE), "word_lines")
    lines.repartition(3).write.parquet(f"{scratch}/lines")
    ws.word_count_stream(
        spark, read_table_stream(spark, f"{scratch}/lines", WORD_LINE_SCHEMA, max_files_per_trigger=1),
        f"{scratch}/store", f"{scratch}/ckpt",
    )
    store = CommitStore(spark, f"{scratch}/store")
    per_batch = ws.stored_batch_counts(store)
    assert per_batch.select("batch_id").distinct().count() == 3
    assert per_batch.groupBy("batch_id", "word").count().where("count > 1").count() == 0
    summed = per_batch.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert as_set(summed) == as_set(words.word_counts(spark, data_dir(BASE)))
    preview = store.history("preview")
    assert preview.groupBy("batch_id").count().where("count > 10").count() == 0


def test_copies_in_later_batches_and_after_a_restart_count_once(spark, scratch):
    none = [spark.createDataFrame([], s) for s in ("video_type string, cnt bigint", "dur_type int, cnt bigint", "topic string, partition_id int, next_offset bigint")]
    # Each file repeats half of the one before; offsets cross the edge of a bitmap.
    for start in (32_750, 32_760, 32_770, 32_780, 32_790):
        _ordered_topic(spark, start, start + 20).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = read_record_files(spark, f"{scratch}/topic", max_files_per_trigger=1)
        rs.rank_stats_stream(spark, stream, f"{scratch}/store", f"{scratch}/ckpt", *none)
        stream = read_record_files(spark, f"{scratch}/topic", max_files_per_trigger=1)
        rs.land_entries_stream(spark, stream, f"{scratch}/landed", f"{scratch}/landed-ckpt")
        stream = read_record_files(spark, f"{scratch}/topic", max_files_per_trigger=1)
        rs.live_counts_stream(spark, stream, "dur_type", f"{scratch}/live", f"{scratch}/live-ckpt")
    got = as_set(rs.rank_stats_tables(CommitStore(spark, f"{scratch}/store")))
    assert {("type_counts", "music", 60), ("type_counts", "game", 60), ("offsets", "t/0", 32_810)} <= got
    live = rs.live_counts_current(CommitStore(spark, f"{scratch}/live"), "dur_type")
    assert as_set(live) == {(5, 120)}
    entries = rs.landed_table(CommitStore(spark, f"{scratch}/landed"), "entries", ["partition_id", "record_offset"])
    assert sorted(as_set(entries)) == [(p, o) for p in (0, 1) for o in range(32_750, 32_810)] and entries.count() == 120


def test_staged_chunks_are_read_in_order(spark, scratch):
    lines = spark.range(1, 4001).select(F.concat(F.lit("f"), F.col("id") % 3).alias("file_name"), F.col("id").alias("line_no"), F.lit("a,b,1").alias("line"))
    replay.stage_chunks(lines, f"{scratch}/stage", chunk_size=10, files=16)
    read = []
    stream = read_table_stream(spark, f"{scratch}/stage", replay.STAGED_LINE_SCHEMA, max_files_per_trigger=1)
    take = lambda batch, _: read.append([tuple(r) for r in batch.select("file_name", "line_no").collect()])
    stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination()
    assert len(read) > 8
    assert [x for batch in read for x in batch] == sorted(tuple(r) for r in lines.select("file_name", "line_no").collect())


def test_chunked_backfill_does_not_depend_on_chunk_size(spark):
    base = data_dir("sf0.001")
    small = as_set(streams.chunked_backfill_replay(spark, base, chunk_size=7))
    large = as_set(streams.chunked_backfill_replay(spark, base, chunk_size=100))
    assert small == large


def test_streamed_distinct_estimate_within_bound(spark, scratch):
    lines = read_table(spark, data_dir(BASE), "word_lines")
    lines.repartition(3).write.parquet(f"{scratch}/lines")
    ws.distinct_words_stream(
        spark, read_table_stream(spark, f"{scratch}/lines", WORD_LINE_SCHEMA, max_files_per_trigger=1),
        f"{scratch}/store", f"{scratch}/ckpt",
    )
    est = ws.distinct_words_estimate(CommitStore(spark, f"{scratch}/store")).first().distinct_words
    exact = words.word_counts(spark, data_dir(BASE)).count()
    assert abs(est - exact) <= 0.05 * exact


def test_stored_positions_prefer_the_store(spark, scratch):
    ledger_rows = spark.createDataFrame([("t", 0, 3)], "topic string, partition_id int, next_offset bigint")
    assert as_set(rs.stored_positions(spark, f"{scratch}/store", ledger_rows)) == {("t", 0, 3)}
    _ordered_topic(spark, 0, 10).write.parquet(f"{scratch}/topic")
    rs.rank_stats_stream(
        spark, read_record_files(spark, f"{scratch}/topic"), f"{scratch}/store", f"{scratch}/ckpt",
        spark.createDataFrame([], "video_type string, cnt bigint"),
        spark.createDataFrame([], "dur_type int, cnt bigint"),
        ledger_rows,
    )
    assert as_set(rs.stored_positions(spark, f"{scratch}/store", ledger_rows)) == {("t", 0, 10), ("t", 1, 10)}


def test_malformed_batch_moves_offsets_and_repeated_text_counts_twice(spark, scratch):
    # Made-up records: a first file with one line repeated at two offsets, then
    # a file of malformed lines only.
    base = dt.datetime(2026, 3, 1)
    schema = "topic string, partition_id int, record_offset bigint, key binary, value binary, ts timestamp, ts_type int"
    good = [("t", 0, 0, b"0", b"1,a,music,30", base, 0), ("t", 0, 1, b"0", b"1,a,music,30", base, 0)]
    bad = [("t", 0, 2, b"1", b"rank,title,type,duration", base, 0), ("t", 0, 3, None, None, base, 0),
           ("t", 1, 0, b"2", b"5,a,game,12:30", base, 0)]
    spark.createDataFrame(good, schema).coalesce(1).write.parquet(f"{scratch}/topic")
    store_root = f"{scratch}/store"

    def run():
        rs.rank_stats_stream(
            spark, read_record_files(spark, f"{scratch}/topic", max_files_per_trigger=1), store_root, f"{scratch}/ckpt",
            spark.createDataFrame([], "video_type string, cnt bigint"),
            spark.createDataFrame([], "dur_type int, cnt bigint"),
            spark.createDataFrame([], "topic string, partition_id int, next_offset bigint"),
        )
        return as_set(rs.rank_stats_tables(CommitStore(spark, store_root)))

    first = run()
    assert first == {("type_counts", "music", 2), ("duration_counts", "0", 2), ("offsets", "t/0", 2)}
    spark.createDataFrame(bad, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    second = run()
    assert second == {("type_counts", "music", 2), ("duration_counts", "0", 2), ("offsets", "t/0", 4), ("offsets", "t/1", 1)}


def test_landing_refuses_a_new_checkpoint_against_its_store(spark, scratch):
    _ordered_topic(spark, 0, 4).write.parquet(f"{scratch}/topic")
    rs.land_entries_stream(spark, read_record_files(spark, f"{scratch}/topic"), f"{scratch}/store", f"{scratch}/ckpt")
    with pytest.raises(RuntimeError):
        rs.land_entries_stream(
            spark, read_record_files(spark, f"{scratch}/topic"), f"{scratch}/store", f"{scratch}/other-ckpt"
        )
