"""Record streams: topics read from Kafka or from a folder of landed records.

Both readers return a streaming DataFrame with the record schema
``topic, partition_id, record_offset, key, value, ts, ts_type``, so every
job downstream is the same whichever transport feeds it.

* :func:`read_kafka` subscribes to topics on a Kafka cluster (needs the
  ``spark-sql-kafka`` package on the classpath).  Kafka hands out each
  offset once per checkpoint, so no copies arrive.
* :func:`read_record_files` reads records landed as Parquet files (a
  single file or a folder of part files).  Files that a consumer landed
  at-least-once can hold copies of a record, so jobs remove copies by
  record identity.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamtally.operators.records import RECORD_SCHEMA, from_kafka_columns
from streamtally.streaming import fs


def _file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if fs.is_file(spark, path):
        # A file stream watches a folder; a single-file table is read as
        # its folder filtered to that one name.
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_record_files(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed topic records from Parquet at ``path``, with the declared schema."""
    return _file_stream(spark, path, RECORD_SCHEMA, "parquet", max_files_per_trigger, max_bytes_per_trigger)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream any landed table (Parquet by default) with a declared schema."""
    return _file_stream(spark, path, schema, fmt, max_files_per_trigger, max_bytes_per_trigger)


def read_line_stream(spark: SparkSession, path: str, fmt: str = "text", **options: str) -> DataFrame:
    """An unbounded stream of text lines (``value STRING``).

    The default watches a folder for new text files.  ``fmt="socket"`` with
    ``host`` and ``port`` options reads one test socket instead (not fault
    tolerant, for demonstrations only).
    """
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if fmt != "socket" else reader.load()


def starting_offsets_json(partitions: list[tuple[str, int, int | None]]) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, partition, next_offset or None) rows.

    Spark needs every partition of the subscribed topics listed once specific
    offsets are given.  Partitions without a stored position (None) start at
    the earliest available offset (-2), since offset 0 may have been deleted
    by retention.
    """
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in partitions:
        spec.setdefault(topic, {})[str(int(partition))] = -2 if offset is None else int(offset)
    return json.dumps(spec, sort_keys=True)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to ``topics`` and return records in the record schema.

    ``starting_offsets`` applies only to a new checkpoint; a restarted query
    continues from its checkpoint.  Commits to Kafka are left off: positions
    live in the checkpoint and in the jobs' offset ledger.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka_columns(reader.load())


def write_kafka(df: DataFrame, bootstrap_servers: str, acks: str = "all", **options: str) -> None:
    """Publish ``topic, key, value`` rows to Kafka, acknowledged by all in-sync replicas."""
    writer = (
        df.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", acks)
        .option("kafka.enable.idempotence", "true")
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
