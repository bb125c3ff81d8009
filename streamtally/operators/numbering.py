"""Numbering lines of files and cutting them into bursts.

The publisher keys every line of a ranking file with its 0-based position
in the file.  A ``row_number`` over a window partitioned by file would put
a whole file into one task, and one file may hold a large share of all
lines.  Instead each file is cut into blocks of byte offsets: lines are
numbered within their block, and each block starts at the number of lines
in the earlier blocks of its file (a prefix sum over one row per block,
itself taken in spans of blocks).  Every window is then bounded by the
block size or the span, not by the file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.prefix import exclusive_prefix_sum

DEFAULT_BLOCK_BYTES = 1 << 22


def number_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    position_col: str = "byte_offset",
    out_col: str = "line_no",
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Add the 0-based position of each line among the lines of its file.

    Lines are ordered by ``position_col``, which must be unique within a
    file.  Also adds ``key``: the number as a decimal string.
    """
    if block_bytes <= 0:
        raise ValueError("block_bytes must be positive")
    blocked = lines.withColumn("_block", F.expr(f"`{position_col}` div {int(block_bytes)}"))
    sizes = blocked.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    starts = exclusive_prefix_sum(sizes, [file_col], "_block", "_n", "_start").drop("_n")
    within = Window.partitionBy(file_col, "_block").orderBy(position_col)
    return (
        blocked.join(starts, on=[file_col, "_block"], how="inner")
        .withColumn(out_col, (F.col("_start") + F.row_number().over(within) - 1).cast("bigint"))
        .withColumn("key", F.col(out_col).cast("string"))
        .drop("_block", "_start")
    )


def assign_chunks(df: DataFrame, size_col: str, line_col: str = "line_no", out_col: str = "chunk_id") -> DataFrame:
    """Bursts of consecutive lines: ``chunk_id = floor(line_no / size)``.

    Rows whose size is below 1 get no chunk; reject them before calling.
    """
    return df.withColumn(
        out_col,
        F.when(F.col(size_col) >= 1, F.expr(f"`{line_col}` div `{size_col}`").cast("bigint")),
    )
