"""The current ranking list against a plain dictionary, for any order of records, with restarts."""

import datetime as dt
from random import Random

import pytest

from streamtally.operators.records import RECORD_SCHEMA
from streamtally.sources.topics import read_record_files
from streamtally.streaming import parts
from streamtally.streaming.ranking_list import current_list, ranking_list_stream
from streamtally.streaming.store import CommitStore


def made_up_records(n=200):
    """Lists published again and again to two partitions, with deleted lines and records without a key."""
    random, out = Random(1), []
    for offset in range(n):
        key = random.choice([None, *(str(k).encode() for k in range(12)), b"\xff"])
        value = random.choice([None, f"{offset},title,music,{offset}".encode(), b"", b"\xe4line"])
        out.append(("t", random.randrange(2), offset, key, value, dt.datetime(2026, 3, 1 + random.randrange(9)), 0))
    return out


def expected(records):
    table = {}
    text = lambda b: None if b is None else b.decode(errors="replace")
    for topic, partition, offset, key, value, *_ in sorted(records, key=lambda r: r[2]):
        if key is not None:
            table[topic, partition, text(key)] = (offset, text(value))
    return {(*key, *line) for key, line in table.items() if line[1] is not None}


@pytest.mark.parametrize("fanout", [3, 8])
def test_late_records_copies_and_restarts(spark, scratch, monkeypatch, fanout):
    monkeypatch.setattr(parts, "FANOUT", fanout)
    records = made_up_records()
    arriving = records + records[:20]
    Random(2).shuffle(arriving)
    store = CommitStore(spark, f"{scratch}/store")
    for i in range(0, len(arriving), 25):
        spark.createDataFrame(arriving[i : i + 25], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        if i % 75 == 50 or i + 25 >= len(arriving):  # else several files wait for the next start
            ranking_list_stream(spark, read_record_files(spark, f"{scratch}/topic", 1), store.root, f"{scratch}/ckpt")
            assert {tuple(r) for r in current_list(store).collect()} == expected(arriving[: i + 25])
    assert len(store.commits()) == 9 and len(store.last_commit()["tables"]) < fanout * 2
    # A lost checkpoint: everything is read again.
    ranking_list_stream(spark, read_record_files(spark, f"{scratch}/topic", 5), store.root, f"{scratch}/other")
    assert {tuple(r) for r in current_list(store).collect()} == expected(records)


def test_nothing_read_yet(spark, scratch):
    assert current_list(CommitStore(spark, f"{scratch}/store")).collect() == []
