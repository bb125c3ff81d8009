"""Record-level operators: decoding, de-duplication and parsing of ranking records.

A ranking record is one message of a topic partition.  Its identity is
``(topic, partition_id, record_offset)``; a consumer that redelivers a
message produces an identical copy, which must count once.

All operators are DataFrame -> DataFrame and work on batch tables and on
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.text import (
    DURATION_EDGES,
    decode_utf8,
    duration_bucket,
    is_ascii_digits,
    last_two_fields,
    saturating_int,
)

RECORD_ID = ("topic", "partition_id", "record_offset")

# Records as a topic consumer delivers them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition_id", T.IntegerType(), False),
        T.StructField("record_offset", T.LongType(), False),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("ts_type", T.IntegerType(), False),
    ]
)

# Spark's Kafka source columns, renamed to the record schema above.
KAFKA_COLUMN_NAMES = {
    "partition": "partition_id",
    "offset": "record_offset",
    "timestamp": "ts",
    "timestampType": "ts_type",
}

ENTRY_COLUMNS = ("topic", "partition_id", "record_offset", "key", "video_type", "dur_s", "dur_type")


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the record schema."""
    for src, dst in KAFKA_COLUMN_NAMES.items():
        if src in df.columns:
            df = df.withColumnRenamed(src, dst)
    return df.select(*[f.name for f in RECORD_SCHEMA.fields])


def distinct_records(df: DataFrame, id_cols: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Keep one row per record identity.

    Copies of a record are identical in every column, and every column the
    jobs derive is a function of the record, so on a batch table a plain
    ``distinct()`` over the projected columns keeps exactly one row per
    identity.  It plans as a hash aggregate on the keys with a partial step
    before the shuffle (``dropDuplicates`` would carry ``first()`` of string
    columns and fall back to sorting).  The shuffle key includes the offset,
    so a partition holding a large share of the records still spreads over
    tasks.  On a stream the state is keyed by the identity alone, so it stays
    small whatever the other columns hold.  Project the columns you need
    *before* calling this, so the shuffle carries only them.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(id_cols))
    return df.distinct()


def decode_records(df: DataFrame) -> DataFrame:
    """Decode binary key and value as UTF-8 text; other columns pass through."""
    cols = []
    for name in df.columns:
        if name in ("key", "value"):
            cols.append(decode_utf8(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def with_entry_fields(
    df: DataFrame,
    line_col: str = "value",
    edges: tuple[int, ...] = DURATION_EDGES,
    overflow: int | None = None,
) -> DataFrame:
    """Add ``video_type``, ``dur_text``, ``dur_s``, ``dur_type`` and ``is_valid``.

    The line is split at commas after removing trailing commas; the last two
    fields, trimmed of U+0000..U+0020, are the duration text and the type.
    A row is valid when the duration text is one or more ASCII digits.
    Invalid rows keep nulls in ``dur_s`` and ``dur_type``.
    """
    video_type, dur_text = last_two_fields(F.col(line_col))
    valid = F.coalesce(is_ascii_digits(dur_text), F.lit(False))
    return (
        df.withColumn("video_type", video_type)
        .withColumn("dur_text", dur_text)
        .withColumn("is_valid", valid)
        .withColumn("dur_s", F.when(F.col("is_valid"), saturating_int(F.col("dur_text"))))
        .withColumn("dur_type", duration_bucket(F.col("dur_s"), edges, overflow))
    )


def valid_entries(df: DataFrame, line_col: str = "value") -> DataFrame:
    """Rows whose line yields a valid entry, with type, seconds and bucket.

    ``df`` holds text lines in ``line_col``.  Use ``decode_records`` first
    on binary records.
    """
    return with_entry_fields(df, line_col).where(F.col("is_valid"))


def rejected_entries(df: DataFrame, line_col: str = "value") -> DataFrame:
    """Rows whose line yields no valid entry: null lines, short lines, bad durations."""
    return with_entry_fields(df, line_col).where(~F.col("is_valid"))


def ranking_entries(records: DataFrame) -> DataFrame:
    """Parsed valid entries of binary ranking records, one per record identity."""
    decoded = decode_records(records.select(*RECORD_ID, "key", "value"))
    parsed = valid_entries(decoded)
    return distinct_records(parsed.select(*ENTRY_COLUMNS))


def entry_keys(records: DataFrame, *keys: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct valid entries projected to the record identity plus ``keys``.

    ``keys`` name entry fields (``video_type``, ``dur_s``, ``dur_type``) or
    raw columns listed in ``carry`` (such as ``ts``).  Parsing happens before
    de-duplication so that the shuffle carries a few small columns per
    record instead of whole lines; copies parse to the same result, so the
    order does not change the answer.
    """
    decoded = records.select(*RECORD_ID, *carry, decode_utf8("value").alias("value"))
    parsed = valid_entries(decoded)
    return distinct_records(parsed.select(*RECORD_ID, *keys))


def record_keys(records: DataFrame, *cols: str | Column) -> DataFrame:
    """Distinct record identities with extra columns (copies count once)."""
    return distinct_records(records.select(*RECORD_ID, *cols))
