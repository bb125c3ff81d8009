"""Staging bounded inputs as files and draining them through a stream.

Backfills reuse the live streaming jobs: input is staged as files in a
folder, and a file-source stream drains the folder with a limit of files or
bytes for each batch, so a backfill runs in the same bounded batches,
with the same exactly-once commits and restarts, as the live feed.  The
file source takes files in the order of their modification times, which are set
to the order they should be read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators.numbering import assign_chunks
from streamtally.operators.offsets import offset_ranges
from streamtally.operators.records import valid_entries
from streamtally.sources.topics import read_table_stream
from streamtally.streaming import fs
from streamtally.streaming.ranking import entry_count_tables
from streamtally.streaming.runner import run
from streamtally.streaming.store import CommitStore, exactly_once, refuse_foreign_store

STAGED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("chunk_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def stage_chunks(numbered: DataFrame, folder: str, chunk_size: int = 100, files: int | None = None) -> None:
    """Stage numbered file lines as ordered chunks of ``chunk_size`` consecutive lines.

    ``numbered`` has file_name, line_no and line.  Range partitioning on
    (file_name, chunk_id) gives each staged file a contiguous, sorted run of
    chunks, and keeps every chunk whole within one file.  ``files`` fixes
    the number of staged files; by default adaptive execution sizes them
    from the data (its advisory partition size).
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    chunked = assign_chunks(numbered.withColumn("_size", F.lit(chunk_size)), "_size").select(
        "file_name", "line_no", "chunk_id", "line"
    )
    ranged = (
        chunked.repartitionByRange(files, "file_name", "chunk_id")
        if files
        else chunked.repartitionByRange("file_name", "chunk_id")
    )
    ranged.sortWithinPartitions("file_name", "line_no").write.mode("errorifexists").parquet(folder)
    fs.date_by_name(numbered.sparkSession, folder)


def drain_chunks(
    spark: SparkSession,
    folder: str,
    store_root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
    bytes_per_trigger: int | None = None,
):
    """Read staged chunks as a stream and add their valid entries to stored totals.

    Totals start empty.  Each batch parses its lines (``line`` column) and
    commits new type and duration totals exactly once, so the result does
    not depend on the chunk size, the per-batch limit or restarts.  Staged
    files carry no offsets, so a store is not picked up by a new checkpoint.
    """
    store = CommitStore(spark, store_root)
    refuse_foreign_store(spark, store, checkpoint)
    empty = {
        "type_counts": spark.createDataFrame([], "video_type string, cnt bigint"),
        "duration_counts": spark.createDataFrame([], "dur_type int, cnt bigint"),
    }

    def update(batch: DataFrame, batch_id: int, source: str, cached: list):
        last = store.last_commit()
        state = empty if last is None else {n: store.table(n, last) for n in empty}
        entries = valid_entries(batch.select("line"), line_col="line")
        return entry_count_tables(state["type_counts"], state["duration_counts"], entries)

    stream = read_table_stream(spark, folder, STAGED_LINE_SCHEMA, files_per_trigger, max_bytes_per_trigger=bytes_per_trigger)
    writer = stream.writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, trigger_seconds, state_partitions)


def count_tables(store: CommitStore) -> DataFrame:
    """Stored type and duration totals as (table_name, row_key, n)."""
    t = store.table("type_counts").select(
        F.lit("type_counts").alias("table_name"), F.col("video_type").alias("row_key"), F.col("cnt").alias("n")
    )
    d = store.table("duration_counts").select(
        F.lit("duration_counts").alias("table_name"),
        F.col("dur_type").cast("string").alias("row_key"),
        F.col("cnt").alias("n"),
    )
    return t.unionByName(d)


def stage_batches(df: DataFrame, batch_col: str, folder: str, files_per_batch: int = 1) -> list:
    """Stage rows as one file set per batch value, written in ascending batch order.

    Writing batches one after another gives later batches later
    modification times, which is the order a file stream reads them in.
    Rows with a null batch value form their own batch, staged first.
    Returns the staged batch values in order.
    """
    values = [r[0] for r in df.select(batch_col).distinct().orderBy(F.asc_nulls_first(batch_col)).collect()]
    for v in values:
        (
            df.where(F.col(batch_col).eqNullSafe(F.lit(v)))
            .repartition(files_per_batch)
            .write.mode("errorifexists")
            .parquet(f"{folder}/{batch_col}-{v}")
        )
    return values


def replay_offset_ranges(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    store_root: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    batch_col: str | None = None,
    state_partitions: int | None = None,
):
    """Stream staged records and commit each batch's offset range per partition.

    Rows committed: batch_id, topic, partition_id, from_offset, until_offset
    (end exclusive) and n_records, valid or not.  ``batch_id`` is the
    stream's batch number, or the staged ``batch_col`` value when given
    (with one staged batch per trigger the two name the same batch).
    """
    store = CommitStore(spark, store_root)

    def update(batch: DataFrame, batch_id: int, source: str, cached: list):
        label = F.lit(batch_id).cast("bigint") if batch_col is None else F.col(batch_col).cast("bigint")
        ranges = offset_ranges(batch.withColumn("batch_id", label), ["batch_id"])
        return {"ranges": ranges}

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option(
        "recursiveFileLookup", "true"
    ).parquet(folder)
    writer = stream.writeStream.foreachBatch(exactly_once(store, checkpoint, update))
    return run(spark, writer, checkpoint, None, state_partitions)

