"""From ranking files to totals per topic: exact text files, offsets in order, and a stop at any step."""

import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from brute_force_parse import parse_entry
from streamtally.plans.streams import publish_and_count
from streamtally.sources.files import LISTING_TASKS, number_written_lines, write_text_files
from streamtally.sources.publish import topic_records
from streamtally.streaming import fs
from streamtally.streaming.store import CommitStore

# Two small ranking files, made up for the test; a CR within a table's line ends a line of the text.
FILES = {
    "a.csv": ["rank,title,type,duration", "1,x,music,10", "", "2,y,game,700\r", "3,z,music,1\r4,é,game,9999", "end"],
    "b c=%.csv": [f"{i},t,{'music' if i % 3 else 'news'},{i * 40}" for i in range(90)],
    "unwanted.csv": ["1,x,other,10"],
}
REQUESTS = [(1, "a.csv", "t", 5), (2, "b c=%.csv", "t", 1), (3, "a.csv", "u", 2), (4, "a.csv", "t", 9), (5, "b c=%.csv", "u", 0), (6, "none.csv", "v", 3)]


def text_lines(name):
    text = "".join(line + "\n" for line in FILES[name])
    return text.replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1]


@pytest.fixture(autouse=True)
def several_files(spark):
    """Small tables would else be written as one file each."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def lines(spark):
    rows = [(name, i * 20, line) for name, all_ in FILES.items() for i, line in enumerate(all_)]
    return spark.createDataFrame(rows[::-1], "file_name string, byte_offset bigint, line string").repartition(5)


@pytest.fixture
def requests(spark):
    rows = [(*r, dt.datetime(2026, 3, 1)) for r in REQUESTS]
    return spark.createDataFrame(rows, "request_id bigint, file_name string, topic string, burst_size int, requested_at timestamp")


def expected():
    out = Counter()
    for _, name, topic, burst in REQUESTS:
        for line in text_lines(name) if burst > 0 and name in FILES else []:
            out[topic, "records", "all"] += 1
            if entry := parse_entry(line):
                out[topic, "type_counts", entry[0]] += 1
                out[topic, "duration_counts", str(entry[2])] += 1
    return {(*key, n) for key, n in out.items()}


def test_text_is_exact_and_numbered_in_order(spark, scratch, lines):
    write_text_files(lines, f"{scratch}/text")
    assert len(glob.glob(f"{scratch}/text/*b*c*/part*")) > 1
    for name in ("a.csv", "unwanted.csv"):
        parts = sorted(glob.glob(f"{scratch}/text/*{name}/part*"))
        assert b"".join(open(p, "rb").read() for p in parts) == "".join(line + "\n" for line in FILES[name]).encode()
    got = sorted(tuple(r) for r in number_written_lines(spark, f"{scratch}/text").collect())
    assert got == sorted((name, i, str(i), line) for name in FILES for i, line in enumerate(text_lines(name)))


def test_offsets_follow_requests_and_lines(spark, scratch, lines, requests):
    write_text_files(lines, f"{scratch}/text")
    records = topic_records(requests.where("burst_size > 0"), number_written_lines(spark, f"{scratch}/text"), partitions=2).collect()
    for topic, partition in {(r.topic, r.partition_id) for r in records}:
        own = sorted((r for r in records if (r.topic, r.partition_id) == (topic, partition)), key=lambda r: r.record_offset)
        assert [r.record_offset for r in own] == list(range(len(own)))
        rest = [r.value.decode() for r in own]
        for _, name, _, burst in REQUESTS:
            whole = text_lines(name) if name in FILES else None
            if whole and rest[: len(whole)] == whole:
                assert [r.key for r in own[len(own) - len(rest) :][: len(whole)]] == [str(i).encode() for i in range(len(whole))]
                rest = rest[len(whole) :]
        assert not rest


@pytest.mark.parametrize("stop_at", [None, 1, 2, 3, 4])
def test_totals_after_a_stop_at_any_step(spark, scratch, lines, requests, monkeypatch, stop_at):
    original, calls = fs.create_text, []

    def flaky(session, path, text):
        calls.append(path)
        if len(calls) == stop_at:
            raise RuntimeError("stopped before the step was marked as done")
        return original(session, path, text)

    monkeypatch.setattr(fs, "create_text", flaky)
    if stop_at:
        with pytest.raises((RuntimeError, StreamingQueryException)):
            publish_and_count(spark, lines, requests, scratch, files_per_trigger=1)
    got = publish_and_count(spark, lines, requests, scratch, files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == expected()
    again = publish_and_count(spark, lines, requests, scratch)
    assert {tuple(r) for r in again.collect()} == expected()
    offsets = CommitStore(spark, f"{scratch}/store").table("offsets").groupBy("topic").sum("next_offset").collect()
    assert {tuple(r) for r in offsets} == {(topic, n) for topic, table, _, n in expected() if table == "records"}


def test_small_files_are_written_by_several_tasks(spark, scratch, lines):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    write_text_files(lines, f"{scratch}/text")
    assert len({path.split("part-")[1][:5] for path in glob.glob(f"{scratch}/text/*/part-*")}) > 1
    listing = spark.conf.get(LISTING_TASKS)
    assert number_written_lines(spark, f"{scratch}/text").count() == sum(len(text_lines(name)) for name in FILES)
    assert spark.conf.get(LISTING_TASKS) == listing
