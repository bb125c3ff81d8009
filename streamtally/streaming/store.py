"""Exactly-once commits of several tables from a ``foreachBatch`` sink.

A stream that updates several stored tables per micro-batch must make all
of them visible together, exactly once, even when Spark replays a batch
after a failure.  This helper keeps one writer's tables under a root folder:

* ``data/<version>-<attempt>/<table>/`` holds the Parquet files of one
  commit attempt.  Attempts never overwrite one another, so a failed
  attempt leaves only an orphan folder that no reader looks at.
* ``commits/<version>`` is the marker, created last and never overwritten.
  It maps each table to its folder (an unchanged table keeps pointing at
  an earlier version's folder) and records the stream id and batch id
  that produced it.  Readers see only versions with a marker.

A batch is skipped when the last marker already records it for the same
stream id.  Versions are numbered without gaps and markers are never removed, so the last one is found
by a few look-ups instead of a listing, however many batches a stream has run.
Spark replays at most the last batch of a query, so checking
the last marker is enough.  A new checkpoint gives a new stream id, so its
batches (numbered from 0 again) are never mistaken for old ones.

This is a single-writer helper: one streaming query per store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from streamtally.streaming import fs

VERSION_DIGITS = 20


class CommitStore:
    """Versioned tables under ``root``, committed together by a marker file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen = -1  # a version that is known to be committed

    # -- reading -------------------------------------------------------
    def _marker(self, version: int) -> str:
        return f"{self.root}/commits/{version:0{VERSION_DIGITS}d}"

    def last_version(self) -> int:
        """Number of the last committed version, -1 without any."""
        low, step = self._seen, 1
        while fs.exists(self.spark, self._marker(low + step)):
            low, step = low + step, 2 * step
        high = low + step
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if fs.exists(self.spark, self._marker(middle)) else (low, middle)
        self._seen = low
        return low

    def commits(self) -> list[dict]:
        """All committed versions, oldest first."""
        return [self.commit_at(version) for version in range(self.last_version() + 1)]

    def commit_at(self, version: int) -> dict:
        """The marker of one committed version."""
        return json.loads(fs.read_text(self.spark, self._marker(version)))

    def last_commit(self) -> dict | None:
        version = self.last_version()
        return None if version < 0 else self.commit_at(version)

    def path(self, name: str, commit: dict | None = None) -> str | None:
        """Folder holding table ``name`` as of ``commit`` (default: the last one)."""
        commit = commit or self.last_commit()
        if commit is None:
            return None
        return commit["tables"].get(name)

    def table(self, name: str, commit: dict | None = None) -> DataFrame | None:
        """Table ``name`` as of ``commit`` (default: the last one); None if absent."""
        path = self.path(name, commit)
        return None if path is None else self.spark.read.parquet(path)

    def history(self, name: str) -> DataFrame | None:
        """Union of table ``name`` over every committed version that wrote it.

        For per-batch tables (deltas, reports) that each version writes anew.  This reads every marker; tables
        whose batches can be merged are kept in parts instead (``streaming.parts``).
        """
        paths = [c["tables"][name] for c in self.commits() if name in c["tables"]]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def applied(self, source: str, batch_id: int) -> bool:
        last = self.last_commit()
        return last is not None and last.get("source") == source and last.get("batch", -1) >= batch_id

    # -- writing -------------------------------------------------------
    def commit(self, tables: dict[str, DataFrame | str], source: str, batch_id: int, **info) -> dict:
        """Write ``tables`` as the next version and publish it with a marker.

        A table given as a string is the folder of an earlier version's
        table, carried over unchanged without rewriting it.  The other
        tables are written concurrently, each as its own Spark job.
        """
        last = self.last_commit()
        version = 0 if last is None else last["version"] + 1
        data = f"{self.root}/data/{version:0{VERSION_DIGITS}d}-{uuid.uuid4().hex[:12]}"
        paths = {name: (t if isinstance(t, str) else f"{data}/{name}") for name, t in tables.items()}
        to_write = [(name, t) for name, t in tables.items() if not isinstance(t, str)]

        def write(item: tuple[str, DataFrame]) -> None:
            name, df = item
            df.write.mode("errorifexists").parquet(paths[name])

        if len(to_write) > 1:
            with ThreadPoolExecutor(max_workers=len(to_write)) as pool:
                list(pool.map(write, to_write))
        else:
            for item in to_write:
                write(item)
        marker = {
            "version": version,
            "source": source,
            "batch": int(batch_id),
            "tables": paths,
            **info,
        }
        fs.create_text(self.spark, self._marker(version), json.dumps(marker))
        return marker


def once(spark: SparkSession, folder: str, step: str, write: Callable[[str], None]) -> str:
    """The folder that ``write`` filled for ``step``, writing it only if no earlier run under ``folder`` did.

    A run that stopped on the way leaves a folder that nobody reads, and the next one starts the step anew.
    """
    marker = f"{folder}/{step}.done"
    if not fs.exists(spark, marker):
        path = f"{folder}/{step}-{uuid.uuid4().hex[:12]}"
        write(path)
        fs.create_text(spark, marker, path)
    return fs.read_text(spark, marker)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark stored for the query using ``checkpoint``.

    It survives restarts from the same checkpoint and is new for a new
    checkpoint folder.
    """
    return json.loads(fs.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


def refuse_foreign_store(spark: SparkSession, store: CommitStore, checkpoint: str) -> None:
    """Fail when ``store`` was written by a stream other than the one in ``checkpoint``.

    Jobs whose input carries no offsets to resume from (text lines, staged
    chunks) or whose results live in Spark's own state cannot pick up a
    store with a new checkpoint: they would read their input again and
    count or land it twice.  Such jobs call this before starting.
    """
    last = store.last_commit()
    if last is None:
        return
    if not fs.exists(spark, f"{checkpoint.rstrip('/')}/metadata") or stream_id(spark, checkpoint) != last["source"]:
        raise RuntimeError(
            f"the store at {store.root} was written by another stream; "
            "restart from that stream's checkpoint or use a new store"
        )


Update = Callable[[DataFrame, int, str, list], "dict[str, DataFrame] | None"]


def exactly_once(store: CommitStore, checkpoint: str, update: Update) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that commits ``update``'s tables once per batch.

    ``update(batch_df, batch_id, source, cached)`` returns the tables of the
    next version, or None to commit nothing for this batch.  DataFrames it
    persists to share work between tables go in ``cached``; they are
    released once the commit is done.
    """
    holder: dict[str, str] = {}

    def process(batch_df: DataFrame, batch_id: int) -> None:
        if "source" not in holder:
            holder["source"] = stream_id(batch_df.sparkSession, checkpoint)
        source = holder["source"]
        if store.applied(source, batch_id):
            # The replayed batch is already stored.  Its plan still has to run
            # once, so stateful steps upstream (de-duplication, aggregation)
            # commit their state for this batch; the rows go nowhere.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        cached: list[DataFrame] = []
        try:
            tables = update(batch_df, batch_id, source, cached)
            if tables is not None:
                # Tables are written together; what they share is computed once, before.
                for df in cached:
                    df.count()
                store.commit(tables, source, batch_id)
        finally:
            for df in cached:
                df.unpersist()

    return process
