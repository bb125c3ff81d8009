"""Reading the stored tables of a feed folder.

A feed folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Schemas are declared here, so
nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamtally.operators.records import RECORD_SCHEMA

WORD_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

RANK_FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("byte_offset", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

OFFSET_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.LongType(), False),
        T.StructField("consumer", T.StringType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition_id", T.IntegerType(), False),
        T.StructField("next_offset", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

SCHEMAS = {
    "ranking_records": RECORD_SCHEMA,
    "word_lines": WORD_LINE_SCHEMA,
    "rank_file_lines": RANK_FILE_LINE_SCHEMA,
    "offset_commits": OFFSET_COMMIT_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the feed folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
