"""Batch jobs over word lines and document texts: tokens, counts and summaries.

Tokens of a line: trailing commas removed, then a split at every comma.  An
empty line gives one empty token and a line of only commas gives none.
Tokens are never trimmed, case-folded or normalised.  Batches of the live
word stream are 8-second ticks; over stored lines they are stood in for by
``arrived_at`` rounded down to 8 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import interval_start, tokens
from streamtally.operators import counts, sketches
from streamtally.sources.tables import read_table

WORD_TICK_SECONDS = 8
PREVIEW_ROWS = 10


def explode_tokens(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(value_col)).alias("pos", "word"))


def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every token of every word line with its line id and position."""
    lines = read_table(spark, base, "word_lines")
    return explode_tokens(lines, keep=("line_id",)).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word"
    )


def _words(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return explode_tokens(read_table(spark, base, "word_lines"), keep=keep).drop("pos")


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return counts.count_by(_words(spark, base), "word")


def interval_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts within each 8-second batch, nothing carried between batches."""
    words = _words(spark, base, keep=("arrived_at",)).select(
        interval_start("arrived_at", WORD_TICK_SECONDS).alias("interval_start"), "word"
    )
    return counts.count_by(words, "interval_start", "word")


def interval_word_preview(spark: SparkSession, base: str) -> DataFrame:
    """The ten smallest words of each batch, in code point order, with their counts."""
    per_batch = interval_word_counts(spark, base)
    # Binary collation compares UTF-8 bytes, which orders like code points.
    return counts.first_rows_per_group(per_batch, ["interval_start"], ["word"], PREVIEW_ROWS).select(
        "interval_start", "word", "cnt", F.col("rank").cast("int").alias("rank")
    )


def word_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """All-time count of each word as of the end of every batch it occurs in."""
    deltas = interval_word_counts(spark, base)
    return counts.running_totals(deltas, ["word"], "interval_start").select(
        "interval_start", "word", "total"
    )


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog, about 1% error)."""
    return sketches.approx_distinct(_words(spark, base), "word")


def approx_heavy_words(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Words making up at least 1% of all tokens, found without counting every word."""
    return sketches.heavy_hitters(_words(spark, base), "word", support=support)


def document_lines(docs: DataFrame) -> DataFrame:
    """Lines of each document text, split at line feeds only; null text gives none."""
    return docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.explode(F.split(F.col("text"), "\n", -1)).alias("value")
    )


def document_clause_counts(spark: SparkSession, base: str) -> DataFrame:
    """Comma-separated clauses over every line of the document texts, counted."""
    lines = document_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return counts.count_by(explode_tokens(lines).drop("pos"), "word")
