"""Streaming word counts over a line stream.

Tokens are those of :func:`streamtally.functions.text.tokens`.  Jobs:

* :func:`word_count_stream` counts each batch on its own (nothing carries
  over), stores the counts per batch and logs the first ten words of each.
* :func:`word_totals_stream` keeps all-time totals.  Words are unbounded,
  so a batch does not rewrite the whole table: it commits its own counts
  as a delta, and every ``compact_every`` batches the deltas are folded
  into a full totals table.  Readers add the deltas committed after the
  last full table.
* :func:`distinct_words_stream` commits one HyperLogLog sketch per batch
  and estimates distinct words from their union.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import tokens
from streamtally.operators import counts, keyed, sketches
from streamtally.streaming.parts import add_part, read_parts
from streamtally.streaming.runner import run
from streamtally.streaming.store import CommitStore, exactly_once, refuse_foreign_store

log = logging.getLogger(__name__)


def batch_word_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(word, cnt) over the tokens of ``lines``."""
    words = lines.select(F.explode(tokens(value_col)).alias("word"))
    return counts.count_by(words, "word")


def word_count_stream(
    spark: SparkSession,
    lines: DataFrame,
    store_root: str,
    checkpoint: str,
    preview_rows: int = 10,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Count words within each batch; store (batch_id, word, cnt) and a preview.

    The preview, the first ``preview_rows`` counts in ascending word order,
    is logged and stored with the batch.  ``orderBy().limit()`` plans as a
    per-partition top-n, so only ``preview_rows`` rows per task reach the
    driver.  Batch ids restart with a new checkpoint, so a store belongs to
    one checkpoint.
    """
    store = CommitStore(spark, store_root)
    refuse_foreign_store(spark, store, checkpoint)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list):
        per_batch = batch_word_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        per_batch = per_batch.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(per_batch)
        preview = per_batch.orderBy("word").limit(preview_rows)
        rows = preview.collect()
        log.info("batch %s first words: %s", batch_id, [(r.word, r.cnt) for r in rows])
        return {"counts": per_batch, "preview": preview}

    writer = lines.select("value").writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)


def stored_batch_counts(store: CommitStore) -> DataFrame:
    """Every committed (batch_id, word, cnt) row."""
    return store.history("counts").select("batch_id", "word", "cnt")


def current_word_totals(store: CommitStore) -> DataFrame | None:
    """All-time totals: the last full table plus every later delta.

    Markers are read backwards from the last one until a full table, so a
    reader touches at most ``compact_every`` markers however long the
    stream has run.
    """
    last = store.last_commit()
    if last is None:
        return None
    chain = []
    version = last["version"]
    while version >= 0:
        marker = last if version == last["version"] else store.commit_at(version)
        chain.append(marker)
        if "totals" in marker["tables"]:
            break
        version -= 1
    parts = [
        store.table("totals" if "totals" in m["tables"] else "delta", m)
        for m in reversed(chain)
        if "totals" in m["tables"] or "delta" in m["tables"]
    ]
    if not parts:
        return None
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    return keyed.collapse_stored(both, ["word"], "cnt")


def word_totals_stream(
    spark: SparkSession,
    lines: DataFrame,
    store_root: str,
    checkpoint: str,
    compact_every: int = 20,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Keep stored all-time word counts, updated exactly once per batch.

    A text stream has no offsets to resume from, so the store belongs to
    one checkpoint: starting with a new checkpoint against a store that
    another stream wrote is refused, as it would count lines again.
    """
    if compact_every < 1:
        raise ValueError("compact_every must be at least 1")
    store = CommitStore(spark, store_root)
    refuse_foreign_store(spark, store, checkpoint)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list):
        delta = batch_word_counts(batch)
        if (store.last_version() + 2) % compact_every == 0:
            current = current_word_totals(store)
            totals = delta if current is None else keyed.upsert_increment(current, delta, ["word"])
            return {"totals": totals}
        return {"delta": delta}

    writer = lines.select("value").writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)


def distinct_words_stream(
    spark: SparkSession,
    lines: DataFrame,
    store_root: str,
    checkpoint: str,
    lg_k: int = 14,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Estimate distinct words of a line stream with a HyperLogLog sketch of each batch.

    Sketches merge exactly, so the estimate over all committed batches is
    the same as one sketch over all lines, and memory stays at ``2^lg_k``
    buckets per task however many distinct words arrive.  Sketches of older batches are stored merged.
    """
    store = CommitStore(spark, store_root)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list):
        words = batch.select(F.explode(tokens("value")).alias("word"))
        return add_part(store, store.last_commit(), "sketch", sketches.hll_sketch(words, "word", lg_k), sketches.merge_sketches)

    writer = lines.select("value").writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)


def distinct_words_estimate(store: CommitStore) -> DataFrame:
    """The distinct-word estimate over every committed batch (one DOUBLE row)."""
    return sketches.estimate_from_sketches(read_parts(store, store.last_commit(), "sketch"))
