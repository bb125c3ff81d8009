"""Documents written by a stream and from tasks, with failures and repeated writes.  All rows are made up."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql.readwriter import DataFrameWriter

from brute_force_parse import decode, parse_entry
from streamtally.operators.records import RECORD_SCHEMA
from streamtally.sources.documents import FolderDocumentStore, export_to_mongodb, upsert_documents
from streamtally.sources.topics import read_record_files
from streamtally.streaming.relay import relay_stream
from streamtally.streaming.store import CommitStore
from streamtally.streaming.type_documents import DOCUMENT_SCHEMA, type_documents_stream

VALUES = [b"1,a,music,10", b"2,b,music,700", b"x,game,9999", b"bad", None, b"3,\xff,\xe9,0005", b"4,c,,90", b"game,12:30"]


@pytest.fixture
def records(spark, scratch):
    """Three files of records; each repeats one record of the file before, and later ones are older."""
    rows = [("t", i % 2, i, None if i % 5 else str(i).encode(), VALUES[i % 8], dt.datetime(2026, 3, 9 - i // 10, i % 24), 0) for i in range(30)]
    for i in (0, 10, 20):
        spark.createDataFrame(rows[max(i - 1, 0) : i + 10], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    return rows


def expected_documents(records):
    counts, newest = defaultdict(dict), {}
    for *_, value, ts, _ in records:
        if entry := parse_entry(decode(value)):
            counts[entry[0]][entry[2]] = counts[entry[0]].get(entry[2], 0) + 1
            newest[entry[0]] = max(ts, newest.get(entry[0], ts))
    return {(t, sum(b.values()), tuple(sorted(b.items())), newest[t]) for t, b in counts.items()}


@pytest.mark.parametrize("fail_at", [None, 1, 2, 3])
def test_type_documents_survive_failed_and_repeated_writes(spark, scratch, records, fail_at):
    target, calls = FolderDocumentStore(spark, f"{scratch}/documents", DOCUMENT_SCHEMA, ["video_type"]), []
    target.export(spark.createDataFrame([("other", 7, [], None)], DOCUMENT_SCHEMA))

    def upsert(documents):
        calls.append(documents)
        target.export(documents)
        if len(calls) == fail_at:
            raise RuntimeError("stopped after the documents were written")

    def drain():
        type_documents_stream(spark, read_record_files(spark, f"{scratch}/topic", 1), upsert, f"{scratch}/store", f"{scratch}/ckpt")

    if fail_at:
        with pytest.raises(StreamingQueryException):
            drain()
    drain()
    got = {(r.video_type, r.cnt, tuple(map(tuple, r.buckets)), r.newest_ts) for r in target.documents().collect()}
    assert got == expected_documents(records) | {("other", 7, (), None)}


def test_tasks_upsert_in_bulk_and_can_be_repeated(spark, scratch):
    class FileClient:
        """A stand-in for a document store: one JSON file for each document."""

        def __init__(self, folder, broken=False):
            self.folder, self.broken = folder, broken

        def upsert(self, documents):
            for key, fields in documents.items():
                path = os.path.join(self.folder, f"{key}.json")
                stored = json.load(open(path)) if os.path.exists(path) else {}
                with open(path, "w") as file:
                    json.dump(stored | fields, file)
            if self.broken:
                raise ConnectionError("lost after writing")

        def close(self):
            open(os.path.join(self.folder, "closed"), "a").write(".")

    stored = lambda: {n[:-5]: json.load(open(os.path.join(scratch, n))) for n in os.listdir(scratch) if n.endswith(".json")}
    FileClient(scratch).upsert({"k3": {"cnt": 1, "note": "kept"}})
    docs = spark.range(50).selectExpr("concat('k', id) AS name", "id AS cnt", "array(struct(id AS a)) AS list").repartition(3)
    with pytest.raises(Py4JJavaError):
        upsert_documents(docs, "name", lambda: FileClient(scratch, broken=True), bulk=7)
    for _ in range(2):
        upsert_documents(docs, "name", lambda: FileClient(scratch), bulk=7)
        fields = {f"k{i}": {"cnt": i, "list": [{"a": i}]} for i in range(50)}
        assert stored() == fields | {"k3": fields["k3"] | {"note": "kept"}}
    assert len(open(os.path.join(scratch, "closed")).read()) >= 6
    upsert_documents(docs.where("false"), "name", lambda: 1 / 0)


def test_mongodb_writer_replaces_by_key(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: writes.append({"format": name}) or self)
    monkeypatch.setattr(DataFrameWriter, "option", lambda self, key, value: writes[-1].update({key: value}) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: writes[-1].update(rows=[tuple(r) for r in self._df.collect()]))
    export_to_mongodb(spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "collection string, doc_key string, cnt bigint"), "uri", "db")
    common = {"format": "mongodb", "connection.uri": "uri", "database": "db", "operationType": "replace", "upsertDocument": "true"}
    assert sorted(writes, key=lambda w: w["collection"]) == [common | {"collection": "a", "rows": [("x", 1)]}, common | {"collection": "b", "rows": [("y", 2)]}]


def test_relay_sends_every_record_once_and_loses_none(spark, scratch, records):
    sent, calls = [], []

    def send(rows):
        sent.extend(tuple(r) for r in rows.collect())
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped after sending")

    def drain():
        relay_stream(spark, read_record_files(spark, f"{scratch}/topic", 1), f"{scratch}/store", f"{scratch}/ckpt", send)

    with pytest.raises(StreamingQueryException):
        drain()
    drain()
    expected = {}
    for topic, partition, offset, key, value, *_ in records:
        entry = parse_entry(decode(value))
        expected[topic, partition, offset] = ("clean", key, f"{entry[0]},{entry[1]}".encode()) if entry else ("dead-letter", key, value)
    binary = lambda row: tuple(bytes(v) if isinstance(v, bytearray) else v for v in row)
    stored = [binary(r) for r in CommitStore(spark, f"{scratch}/store").history("sent").collect()]
    assert {r[:3]: r[3:] for r in stored} == expected and len(stored) == len(expected)
    assert {binary(r) for r in sent} == set(expected.values())
