"""Batch jobs over the daily ranking files waiting to be published.

Every line of a ranking file is published as one record keyed by its
0-based line number, in bursts of a requested size.  The same lines can
also be counted per file with the ranking-entry parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import counts
from streamtally.operators.numbering import assign_chunks, number_lines
from streamtally.operators.records import valid_entries
from streamtally.sources.tables import read_table

def file_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the ranking files; (file_name, byte_offset) is unique, so no shuffle is needed."""
    return read_table(spark, base, "rank_file_lines")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``line_no`` (0-based in byte order within the file) and ``key``."""
    return number_lines(lines, "file_name", "byte_offset", "line_no")


def rank_file_numbered(spark: SparkSession, base: str) -> DataFrame:
    """Every file line, headers and blank lines included, with its number as key."""
    return numbered_lines(file_lines(spark, base)).select("file_name", "line_no", "key", "line")


def request_status(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Publish requests with ``reason`` set when they cannot run, null when they can.

    A burst size below 1 is ``bad_burst_size``; otherwise a file with no
    lines is ``missing_file``.  The file check is a left join against the
    distinct file names (one aggregate).
    """
    files = lines.select("file_name").distinct().withColumn("_has_lines", F.lit(True))
    joined = requests.join(files, on="file_name", how="left")
    reason = (
        F.when(F.col("burst_size") < 1, F.lit("bad_burst_size"))
        .when(F.col("_has_lines").isNull(), F.lit("missing_file"))
    )
    return joined.withColumn("reason", reason).drop("_has_lines")


def publish_requests_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Publish requests that cannot run, with the reason."""
    status = request_status(read_table(spark, base, "publish_requests"), file_lines(spark, base))
    return status.where(F.col("reason").isNotNull()).select("request_id", "file_name", "burst_size", "reason")


def request_chunks(requests: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row per valid request and line of its file, with the burst (chunk) it goes in.

    Requests are valid when the burst size is at least 1; the inner join
    drops requests for files without lines.  A file requested twice is cut
    once per request.
    """
    valid = requests.where(F.col("burst_size") >= 1).select("request_id", "file_name", "topic", "burst_size")
    # Requests are few next to lines: broadcasting them keeps a file with a
    # large share of all lines from landing in one shuffle partition.
    return assign_chunks(numbered.join(valid, on="file_name", how="inner"), "burst_size")


def rank_file_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of consecutive lines for every valid publish request."""
    chunks = request_chunks(read_table(spark, base, "publish_requests"), numbered_lines(file_lines(spark, base)))
    return chunks.select("request_id", "line_no", "chunk_id")


def outgoing_records(spark: SparkSession, base: str) -> DataFrame:
    """Records to publish: request, topic, key (line number), value (the line), chunk."""
    chunks = request_chunks(read_table(spark, base, "publish_requests"), numbered_lines(file_lines(spark, base)))
    return chunks.select(
        "request_id", "topic", "key", F.col("line").alias("value"), "chunk_id", "line_no"
    )


def _file_entries(spark: SparkSession, base: str) -> DataFrame:
    return valid_entries(file_lines(spark, base), line_col="line")


def rank_file_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid entries per video type in each ranking file; repeated lines count each time."""
    return counts.count_by(_file_entries(spark, base), "file_name", "video_type")


def rank_file_bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid entries per duration bucket in each ranking file."""
    return counts.count_by(_file_entries(spark, base), "file_name", "dur_type")
