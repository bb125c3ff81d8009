"""The daily video chart: each title's place in the day's ranking files and how it got there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.text import is_ascii_digits, saturating_int, split_fields, trim_field
from streamtally.operators.records import valid_entries
from streamtally.plans.rank_files import file_lines


def ranked_titles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid lines with ``list_rank`` and ``title``: the first number before the type, and what follows it.

    Titles keep their commas.  Lines without a rank or with an empty title are left out.
    """
    leading = F.slice("_fields", 1, F.greatest(F.size("_fields") - 2, F.lit(0)))
    at = F.array_position(F.transform("_leading", lambda f: is_ascii_digits(trim_field(f))), True).cast("int")
    parsed = valid_entries(lines, line_col).withColumn("_fields", split_fields(line_col)).withColumn("_leading", leading).withColumn("_at", at).where("_at > 0")
    titled = parsed.select(
        *lines.columns,
        saturating_int(trim_field(F.get("_leading", F.col("_at") - 1))).alias("list_rank"),
        trim_field(F.array_join(F.slice("_leading", F.col("_at") + 1, F.size("_leading")), ",")).alias("title"),
    )
    return titled.where("title <> ''")


def chart(places: DataFrame) -> DataFrame:
    """Charts from ``chart_date``, ``title`` and ``list_rank``: best rank of the day, rank before, peak and days listed.

    A title has one row for each day, so its whole history is small.
    """
    daily = places.groupBy("chart_date", "title").agg(F.min("list_rank").alias("chart_rank"))
    days = places.select("chart_date").distinct()
    before = days.select("chart_date", F.lag("chart_date").over(Window.orderBy("chart_date")).alias("_day_before"))
    history = Window.partitionBy("title").orderBy("chart_date")
    listed = daily.join(before, "chart_date")
    return listed.select(
        "chart_date",
        "title",
        "chart_rank",
        F.when(F.lag("chart_date").over(history) == F.col("_day_before"), F.lag("chart_rank").over(history)).alias("prev_rank"),
        F.min("chart_rank").over(history).alias("peak_rank"),
        F.row_number().over(history).cast("bigint").alias("days_listed"),
    )


def daily_chart(spark: SparkSession, base: str) -> DataFrame:
    """The chart of every day that has a ranking file with its date in the name."""
    day = F.try_to_date(F.regexp_extract("file_name", r"\Arank-(\d{4}-\d{2}-\d{2})-", 1), "yyyy-MM-dd")
    return chart(ranked_titles(file_lines(spark, base)).withColumn("chart_date", day).where("chart_date is not null"))
