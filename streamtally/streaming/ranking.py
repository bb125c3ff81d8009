"""Streaming jobs over ranking topics.

All jobs take a streaming DataFrame in the record schema (from
:mod:`streamtally.sources.topics`) so they run the same on Kafka and on
landed record files.  ``dedupe=True`` removes redelivered copies of a
record by its identity; the stream's state then holds a bit for each record
(:mod:`streamtally.streaming.seen`).  A Kafka source never delivers copies
within one checkpoint, so it can pass ``dedupe=False``.

Jobs that keep stored tables commit through :class:`CommitStore`, so each
micro-batch lands in all of its tables together and exactly once.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators import counts, keyed
from streamtally.operators.offsets import PARTITION_KEY, resume_from
from streamtally.operators.records import (
    ENTRY_COLUMNS,
    RECORD_ID,
    decode_records,
    distinct_records,
    with_entry_fields,
)
from streamtally.streaming.parts import add_part, read_parts
from streamtally.streaming.runner import run
from streamtally.streaming.seen import first_deliveries, live_counts
from streamtally.streaming.store import CommitStore, exactly_once, refuse_foreign_store, stream_id

log = logging.getLogger(__name__)


def _state(store: CommitStore, last: dict | None, seeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored tables as of ``last``, or the seeds before the first commit.

    Seeding lazily means a stream that never committed simply starts again
    from the seeds; nothing has to be written before the first batch.
    """
    if last is None:
        return dict(seeds)
    return {name: store.table(name, last) for name in seeds}


def _start_positions(store: CommitStore, last: dict | None, source: str, offsets: DataFrame):
    """Positions this stream reads from, and the folder they are stored in.

    A continuing stream keeps the positions it started from, so records that
    arrive out of offset order are not skipped after a restart.  A new
    stream (new checkpoint) starts from the saved offsets.  Returns
    ``(folder or None, positions)``.
    """
    if last is not None and last.get("source") == source and "starts" in last["tables"]:
        return last["tables"]["starts"], store.table("starts", last)
    return None, offsets.select(*PARTITION_KEY, "next_offset")


def stored_positions(spark: SparkSession, store_root: str, ledger_positions: DataFrame) -> DataFrame:
    """Where a new stream of a job should start: the offsets its store saved last,
    or the ledger's positions when the store has no commit yet.

    (topic, partition_id, next_offset) rows; used to build Kafka starting
    offsets when a checkpoint is new or was lost.
    """
    saved = CommitStore(spark, store_root).table("offsets")
    if saved is None:
        return ledger_positions.select(*PARTITION_KEY, "next_offset")
    return saved.select(*PARTITION_KEY, "next_offset")


def advance_offsets(stored: DataFrame, read: DataFrame) -> DataFrame:
    """Ledger after a batch: the highest offset read plus one, else unchanged.

    ``stored`` and ``read`` are (topic, partition_id, next_offset).  A
    partition read for the first time is inserted; an idle partition keeps
    its row.  Within one stream every read offset lies at or after the
    start position, so the new value never falls below the stored one.
    """
    s = stored.select(*PARTITION_KEY, F.col("next_offset").alias("_old"))
    r = read.select(*PARTITION_KEY, F.col("next_offset").alias("_new"))
    return s.join(r, on=PARTITION_KEY, how="full_outer").select(
        *PARTITION_KEY,
        F.greatest(F.col("_old"), F.col("_new")).cast("bigint").alias("next_offset"),
    )


def entry_count_tables(
    type_counts: DataFrame, duration_counts: DataFrame, entries: DataFrame
) -> dict[str, DataFrame]:
    """Stored type and duration totals after adding one batch of valid entries."""
    return {
        "type_counts": keyed.upsert_increment(
            type_counts, counts.count_by(entries, "video_type"), ["video_type"]
        ),
        "duration_counts": keyed.upsert_increment(
            duration_counts, counts.count_by(entries, "dur_type"), ["dur_type"]
        ),
    }


# --- flagship: running totals per type and bucket plus offsets -------------


def rank_stats_stream(
    spark: SparkSession,
    records: DataFrame,
    store_root: str,
    checkpoint: str,
    stored_types: DataFrame,
    stored_buckets: DataFrame,
    saved_positions: DataFrame,
    dedupe: bool = True,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Keep type totals, bucket totals and read offsets up to date from a record stream.

    ``stored_types`` (video_type, cnt), ``stored_buckets`` (dur_type, cnt)
    and ``saved_positions`` (topic, partition_id, next_offset) seed an
    empty store; afterwards the store is the state.  Each batch:

    1. decodes, splits, trims and validates every record once (the batch
       is persisted and feeds all three tables);
    2. drops records before its partition's start position (the saved
       position when the stream began, so nothing is skipped on restart);
    3. adds the batch's type and bucket counts to the stored totals and
       moves each read partition to its highest offset plus one;
    4. commits the three tables together, exactly once per batch.

    With a lost checkpoint the new stream starts from the saved offsets.
    Returns the running query (bounded runs have already finished).
    """
    store = CommitStore(spark, store_root)
    seeds = {
        "type_counts": keyed.collapse_stored(stored_types, ["video_type"], "cnt"),
        "duration_counts": keyed.collapse_stored(
            stored_buckets.withColumn("dur_type", F.col("dur_type").cast("int")), ["dur_type"], "cnt"
        ),
        "offsets": saved_positions.select(*PARTITION_KEY, F.col("next_offset").cast("bigint")),
    }

    def update(batch: DataFrame, batch_id: int, source: str, cached: list) -> dict:
        last = store.last_commit()
        state = _state(store, last, seeds)
        starts_path, starts = _start_positions(store, last, source, state["offsets"])
        read = resume_from(batch, starts).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(read)
        tables: dict = entry_count_tables(state["type_counts"], state["duration_counts"], read.where("is_valid"))
        highest = read.groupBy(*PARTITION_KEY).agg((F.max("record_offset") + 1).alias("next_offset"))
        tables["offsets"] = advance_offsets(state["offsets"], highest)
        return {**tables, "starts": starts_path or starts}

    parsed = with_entry_fields(records.select(*RECORD_ID, decode_utf8("value").alias("value")))
    parsed = parsed.select(*RECORD_ID, "video_type", "dur_type", "is_valid")
    writer = (first_deliveries(parsed) if dedupe else parsed).writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    query = run(spark, writer, checkpoint, trigger_seconds, state_partitions)
    if trigger_seconds is None and store.last_commit() is None:
        # No input at all: the stored tables are those that the stream began with.
        store.commit(seeds, stream_id(spark, checkpoint), -1)
    return query


def rank_stats_tables(store: CommitStore) -> DataFrame:
    """The three stored tables as (table_name, row_key, n)."""
    t = store.table("type_counts").select(
        F.lit("type_counts").alias("table_name"), F.col("video_type").alias("row_key"), F.col("cnt").alias("n")
    )
    d = store.table("duration_counts").select(
        F.lit("duration_counts").alias("table_name"),
        F.col("dur_type").cast("string").alias("row_key"),
        F.col("cnt").alias("n"),
    )
    o = store.table("offsets").select(
        F.lit("offsets").alias("table_name"),
        F.concat_ws("/", "topic", F.col("partition_id").cast("string")).alias("row_key"),
        F.col("next_offset").alias("n"),
    )
    return t.unionByName(d).unionByName(o)


# --- offset audit ----------------------------------------------------------


def offset_audit_stream(
    spark: SparkSession,
    records: DataFrame,
    store_root: str,
    checkpoint: str,
    saved_positions: DataFrame,
    dedupe: bool = True,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Resume from saved offsets, report each non-empty batch's record count, save offsets.

    The report row and the new offsets of a batch are committed together,
    so a batch is never reported twice or lost.  Stored per partition:
    ``start_offset`` (position when first resumed), ``next_offset`` and
    ``n_records`` read so far.
    """
    store = CommitStore(spark, store_root)
    seeds = {
        "offsets": saved_positions.select(
            *PARTITION_KEY,
            F.col("next_offset").cast("bigint").alias("start_offset"),
            F.col("next_offset").cast("bigint").alias("next_offset"),
            F.lit(0).cast("bigint").alias("n_records"),
        )
    }

    def update(batch: DataFrame, batch_id: int, source: str, cached: list):
        last = store.last_commit()
        state = _state(store, last, seeds)
        starts_path, starts = _start_positions(store, last, source, state["offsets"])
        per_partition = (
            resume_from(batch, starts).groupBy(*PARTITION_KEY)
            .agg((F.max("record_offset") + 1).alias("_hi"), F.count(F.lit(1)).alias("_n"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        cached.append(per_partition)
        n = per_partition.agg(F.sum("_n")).first()[0] or 0
        if n == 0:
            return None
        log.info("offset audit batch %s: %s records", batch_id, n)
        joined = state["offsets"].join(per_partition, on=PARTITION_KEY, how="full_outer")
        new = joined.select(
            *PARTITION_KEY,
            F.coalesce(F.col("start_offset"), F.lit(0)).cast("bigint").alias("start_offset"),
            F.greatest(F.col("next_offset"), F.col("_hi")).cast("bigint").alias("next_offset"),
            (F.coalesce(F.col("n_records"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0)))
            .cast("bigint")
            .alias("n_records"),
        )
        report = spark.createDataFrame(
            [(source, int(batch_id), int(n))], "source string, batch_id bigint, n_records bigint"
        )
        return {"offsets": new, "report": report, "starts": starts_path or starts}

    ids = records.select(*RECORD_ID)
    writer = (first_deliveries(ids) if dedupe else ids).writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)


def audited_offsets(store: CommitStore, saved_positions: DataFrame) -> DataFrame:
    """Start, next offset and records read of each partition; the saved positions if nothing was read."""
    stored = store.table("offsets")
    if stored is None:
        start = F.col("next_offset").cast("bigint")
        stored = saved_positions.select(*PARTITION_KEY, start.alias("start_offset"), start.alias("next_offset"), F.lit(0).cast("bigint").alias("n_records"))
    return stored.select(*PARTITION_KEY, "start_offset", "next_offset", "n_records")


# --- live counts in Spark's own state ---------------------------------------


def live_counts_stream(
    spark: SparkSession,
    records: DataFrame,
    key: str,
    store_root: str,
    checkpoint: str,
    dedupe: bool = True,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Count valid entries per ``key`` in the stream's state; emit changed counts each batch.

    The counts are kept in the state store, so a restart from the checkpoint
    continues them.  With ``dedupe`` they are kept for each block of offsets,
    next to the block's bitmap of records.  The changed rows of every batch
    are committed exactly once to the store's ``changes`` table, where they replace older ones in time.  As the counts
    live in the checkpoint, a store is not picked up by a new checkpoint.
    """
    store = CommitStore(spark, store_root)
    refuse_foreign_store(spark, store, checkpoint)
    parsed = with_entry_fields(records.select(*RECORD_ID, decode_utf8("value").alias("value")))
    if dedupe:
        live = live_counts(parsed.select(*RECORD_ID, F.when(F.col("is_valid"), F.col(key)).alias(key)), key)
    else:
        live = counts.count_by(parsed.where("is_valid").select(key), key)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list):
        return add_part(store, store.last_commit(), "changes", batch, _latest_counts)

    writer = live.writeStream.outputMode("update").foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)


def _latest_counts(changes: DataFrame) -> DataFrame:
    """The last count of each key, or of each key and block; counts only grow, so that is the largest."""
    return changes.groupBy(*(c for c in changes.columns if c != "cnt")).agg(F.max("cnt").alias("cnt"))


def live_counts_current(store: CommitStore, key: str) -> DataFrame:
    """Latest emitted count per key."""
    changes = read_parts(store, store.last_commit(), "changes")
    if changes is None:
        raise ValueError("nothing counted yet")
    return _latest_counts(changes).groupBy(key).agg(F.sum("cnt").cast("bigint").alias("cnt"))


# --- landing parsed entries and a quarantine --------------------------------


def land_entries_stream(
    spark: SparkSession,
    records: DataFrame,
    store_root: str,
    checkpoint: str,
    dedupe: bool = True,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
):
    """Land every record once: valid entries in ``entries``, the rest in ``quarantine``.

    Each batch is decoded and parsed once; both tables of a batch are
    committed together.  Files carry no offsets to resume from, so a store
    is not picked up by a new checkpoint.
    """
    store = CommitStore(spark, store_root)
    refuse_foreign_store(spark, store, checkpoint)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list):
        parsed = with_entry_fields(decode_records(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(parsed)
        return {
            "entries": parsed.where(F.col("is_valid")).select(*ENTRY_COLUMNS),
            "quarantine": parsed.where(~F.col("is_valid")).select(*RECORD_ID, "key", "value"),
        }

    read = records.select(*RECORD_ID, "key", "value")
    writer = (first_deliveries(read) if dedupe else read).writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)


def landed_table(store: CommitStore, name: str, columns: list[str]) -> DataFrame:
    """All committed rows of a landed table (``entries`` or ``quarantine``)."""
    rows = store.history(name)
    if rows is None:
        raise ValueError(f"nothing landed in {name} yet")
    return rows.select(*columns)


# --- decoded record landing with Spark's file sink ---------------------------


def land_decoded_stream(
    spark: SparkSession,
    records: DataFrame,
    path: str,
    checkpoint: str,
    positions: DataFrame | None = None,
    trigger_seconds: float | None = None,
):
    """Decode key and value of every record and land them as Parquet at ``path``.

    With ``positions`` (topic, partition_id, next_offset) the stream starts
    at those stored positions, inclusive, instead of the earliest offset.
    The Parquet file sink logs committed files in ``path/_spark_metadata``,
    so readers see each row that arrived exactly once.  Copies of a record are
    landed as they arrive, which needs no state; :func:`landed_records` removes them.
    """
    stream = records if positions is None else resume_from(records, positions)
    writer = decode_records(stream).writeStream.format("parquet").option("path", path)
    return run(spark, writer, checkpoint, trigger_seconds)


def landed_records(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The records landed at ``path``, each once, with the given columns."""
    return distinct_records(spark.read.parquet(path).select(*RECORD_ID, *columns))
