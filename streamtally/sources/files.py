"""Text files: every line, and lines numbered within their file.

``spark.read.text`` splits on LF, CR and CRLF and keeps headers and blank
lines.  It reads bytes as UTF-8; files in another charset (such as GBK) are
read as binary lines and decoded with ``decode(value, charset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators.prefix import exclusive_prefix_sum


# Split start offsets are grouped into spans of this many file bytes for the
# prefix sum: 1024 splits of the default 128 MiB.
SPAN_BYTES = 1024 * 128 * 1024 * 1024

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_text_lines(spark: SparkSession, path: str, charset: str | None = None) -> DataFrame:
    """Every line of the text files at ``path`` (``value STRING``), blank lines included.

    With ``charset`` the raw bytes of each line are decoded from that
    charset instead of UTF-8 (for example ``"GBK"``; Spark needs
    ``spark.sql.legacy.javaCharsets=true`` for charsets beyond the standard
    ones).
    """
    lines = spark.read.text(path)
    if charset is None:
        return lines
    # The text source keeps each line's bytes as read; the cast hands them
    # back unchanged for decoding in the file's own charset.
    return lines.select(F.decode(F.col("value").cast("binary"), charset).alias("value"))


def write_text_files(
    lines: DataFrame, folder: str, file_col: str = "file_name", position_col: str = "byte_offset", line_col: str = "line"
) -> None:
    """Write each file's lines in the order of their positions, each followed by LF, nothing else changed.

    A file becomes a sub-folder of ``folder`` with its text in one or more parts, so a large file is
    written by several tasks.  A line that holds a CR will be two lines for whoever reads it.
    """
    # Time goes into opening files, not into bytes, so a small table is also dealt over all tasks.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = lines.repartitionByRange(tasks, file_col, position_col).sortWithinPartitions(file_col, position_col)
    placed.select(file_col, line_col).write.partitionBy(file_col).text(folder)


def _numbered(lines: DataFrame, starts: DataFrame, split: list[str]) -> DataFrame:
    """Lines numbered within their split by ``_seq``, from the split's ``_start`` on."""
    within = Window.partitionBy(*split).orderBy("_seq")
    return (
        lines.join(starts, on=split, how="inner")
        .withColumn("line_no", (F.col("_start") + F.row_number().over(within) - 1).cast("bigint"))
        .select("file_name", "line_no", F.col("line_no").cast("string").alias("key"), "line")
    )


def _read_folders(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The text of all sub-folders, listed by a few tasks for each core; Spark starts one for each sub-folder."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(schema).text(folder)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def number_written_lines(spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    """Lines of files written by :func:`write_text_files`, as :func:`number_text_lines` gives them.

    ``files`` (``file_name``) names the files wanted, by default all.
    """
    lines = _read_folders(spark, folder, "value string, file_name string").select(
        "file_name",
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("bigint").alias("_part"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    if files is not None:
        lines = lines.join(files.select("file_name").distinct(), "file_name", "left_semi")
    split = ["file_name", "_part", "_block"]
    before = Window.partitionBy("file_name").orderBy("_part", "_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy(*split).agg(F.count("*").alias("_n"))  # one row for each split of a file
    return _numbered(lines, sizes.select(*split, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")), split)


def number_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of each text file with their 0-based number: ``file_name, line_no, key, line``.

    A file is read in splits (blocks); every line belongs to the split it
    starts in, and within a split the rows keep file order.  Lines are
    numbered inside their split by ``monotonically_increasing_id`` order,
    and each split starts at the number of lines in the splits before it
    (a prefix sum over one row per split, taken in spans of splits).  No
    step holds a whole file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    sizes = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    starts = exclusive_prefix_sum(sizes, ["file_name"], "_block", "_n", "_start", span=SPAN_BYTES).drop("_n")
    return _numbered(lines, starts, ["file_name", "_block"])
