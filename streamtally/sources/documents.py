"""Exporting totals to a document store as absolute values.

An export *sets* the fields of each document; it never sends an increment,
so a retried or repeated export leaves the same documents.

Three targets:

* :class:`FolderDocumentStore` keeps collections as versioned Parquet
  under a folder; an export is an upsert-by-set committed with a marker.
* :func:`export_to_mongodb` writes with the MongoDB Spark connector in
  ``replace`` mode keyed by ``_id``, one bulk write per task (needs the
  connector on the classpath).
* :func:`upsert_documents` writes from the tasks through any client with a
  bulk upsert.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import closing
from itertools import batched, chain
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.keyed import upsert_set
from streamtally.streaming.store import CommitStore

DOC_KEY = ["collection", "doc_key"]


def totals_documents(df: DataFrame, collection: str, key_col: str, value_col: str = "cnt") -> DataFrame:
    """Totals as documents: (collection, doc_key as text, cnt)."""
    return df.select(
        F.lit(collection).alias("collection"),
        F.col(key_col).cast("string").alias("doc_key"),
        F.col(value_col).cast("bigint").alias("cnt"),
    )


class FolderDocumentStore:
    """Document collections kept as versioned Parquet under ``root``.

    Documents have the columns of ``schema`` and are known by those in ``keys``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str = "collection string, doc_key string, cnt bigint", keys: list[str] = DOC_KEY):
        self.store = CommitStore(spark, root)
        self.spark, self.schema, self.keys = spark, schema, keys

    def documents(self) -> DataFrame:
        current = self.store.table("documents")
        return self.spark.createDataFrame([], self.schema) if current is None else current

    def export(self, docs: DataFrame) -> dict:
        """Set the fields of every exported document; other documents stay as they are."""
        stored = self.documents()
        fields = [c for c in stored.columns if c not in self.keys]
        merged = upsert_set(stored, docs.select(*stored.columns), self.keys, fields)
        last = self.store.last_commit()
        return self.store.commit({"documents": merged}, "export", 0 if last is None else last["version"] + 1)


class DocumentClient(Protocol):
    """A connection to one collection of a document store."""

    def upsert(self, documents: dict[str, dict]) -> None:
        """Set the given fields of each document, by key, adding those that are missing."""

    def close(self) -> None:
        """End the connection."""


def upsert_documents(docs: DataFrame, key: str, connect: Callable[[], DocumentClient], bulk: int = 1000) -> None:
    """Set the fields of every document from the tasks, ``bulk`` documents at a time.

    Each task that has rows opens one connection with ``connect``.  Tasks that fail are repeated by Spark and
    set the same fields again, which changes nothing.  ``key`` must be unique in ``docs``: several tasks
    would else write one document in any order.
    """

    def write(rows: Iterable[Row]) -> None:
        parts = batched((row.asDict(recursive=True) for row in rows), bulk)
        first = next(parts, None)
        if first is not None:
            with closing(connect()) as client:
                for part in chain([first], parts):
                    client.upsert({document.pop(key): document for document in part})

    docs.foreachPartition(write)


def export_to_mongodb(docs: DataFrame, connection_uri: str, database: str) -> None:
    """Replace documents ``{_id: doc_key, cnt}`` in each row's collection.

    One write per collection named in ``docs``; the connector batches the
    replacements per task.  The collection names are few, so listing them
    on the driver is cheap.
    """
    names = [r[0] for r in docs.select("collection").distinct().collect()]
    for name in names:
        (
            docs.where(F.col("collection") == F.lit(name))
            .select(F.col("doc_key").alias("_id"), "cnt")
            .write.format("mongodb")
            .mode("append")
            .option("connection.uri", connection_uri)
            .option("database", database)
            .option("collection", name)
            .option("operationType", "replace")
            .option("upsertDocument", "true")
            .save()
        )
