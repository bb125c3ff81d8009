"""Laws that tie the jobs together, checked on the regular and the odd tables."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from support import data_dir
from streamtally.operators.records import RECORD_SCHEMA, from_kafka_columns
from streamtally.plans import ranking, words
from streamtally.sources.tables import read_table
from streamtally.sources.topics import starting_offsets_json

SCALES = ["sf0.01", "odd"]


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_type_and_bucket_counts_sum_to_valid_entries(spark, scale):
    base = data_dir(scale)
    n_valid = ranking.entries_valid(spark, base).count()
    types = ranking.type_counts(spark, base).agg(F.sum("cnt")).first()[0]
    buckets = as_dict(ranking.bucket_counts(spark, base), "dur_type", "cnt")
    assert types == sum(buckets.values()) == n_valid
    assert set(buckets) <= {0, 1, 2, 3, 5}
    cross = ranking.type_bucket_counts(spark, base)
    assert as_dict(cross.groupBy("dur_type").agg(F.sum("cnt").alias("c")), "dur_type", "c") == buckets


@pytest.mark.parametrize("scale", SCALES)
def test_interval_deltas_and_running_totals_end_at_the_backfill(spark, scale):
    base = data_dir(scale)
    backfill = as_dict(ranking.type_counts(spark, base), "video_type", "cnt")
    deltas = ranking.interval_type_deltas(spark, base)
    assert as_dict(deltas.groupBy("video_type").agg(F.sum("cnt").alias("c")), "video_type", "c") == backfill
    totals = ranking.type_running_totals(spark, base)
    w = Window.partitionBy("video_type").orderBy("interval_start")
    last = totals.withColumn("rn", F.row_number().over(w.orderBy(F.desc("interval_start")))).where("rn = 1")
    assert as_dict(last, "video_type", "total") == backfill
    drops = totals.withColumn("prev", F.lag("total").over(w)).where(F.col("total") < F.col("prev"))
    assert drops.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_record_counts_and_rejects_cover_every_record(spark, scale):
    base = data_dir(scale)
    n_records = read_table(spark, base, "ranking_records").select("topic", "partition_id", "record_offset").distinct().count()
    per_interval = ranking.interval_record_counts(spark, base).agg(F.sum("n_records")).first()[0]
    assert per_interval == n_records
    assert ranking.entries_valid(spark, base).count() + ranking.entries_rejected(spark, base).count() == n_records


@pytest.mark.parametrize("scale", SCALES)
def test_word_laws(spark, scale):
    base = data_dir(scale)
    n_tokens = words.word_tokens(spark, base).count()
    counts = words.word_counts(spark, base)
    assert counts.agg(F.sum("cnt")).first()[0] == n_tokens
    per_interval = words.interval_word_counts(spark, base).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert per_interval.exceptAll(counts).count() == 0 and counts.exceptAll(per_interval).count() == 0
    preview = words.interval_word_preview(spark, base)
    assert preview.groupBy("interval_start").agg(F.max("rank").alias("m")).where("m > 10").count() == 0


def test_starting_offsets_list_every_partition():
    spec = starting_offsets_json([("a", 0, 5), ("a", 1, None), ("b", 0, None)])
    assert spec == '{"a": {"0": 5, "1": -2}, "b": {"0": -2}}'


def test_kafka_columns_map_to_the_record_schema(spark):
    # A row shaped like Spark's Kafka source output, made up for the test.
    kafka_like = spark.createDataFrame(
        [(b"1", b"1,t,music,5", "t", 0, 9, dt.datetime(2026, 3, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    out = from_kafka_columns(kafka_like)
    assert out.columns == [f.name for f in RECORD_SCHEMA.fields]
    assert out.first().record_offset == 9


def test_merged_spellings_keep_all_totals(spark):
    base = data_dir("sf0.01")
    merged, totals = ranking.type_spellings_merged(spark, base).collect(), ranking.type_totals_merged(spark, base).collect()
    assert sum(r.cnt for r in merged) == sum(r.cnt for r in totals) and sum(r.n_spellings for r in merged) == len(totals)
    assert len({r.folded_type for r in merged}) == len(merged) < len(totals)
    counts = {r.video_type: r.cnt for r in totals}
    assert all(counts[r.main_spelling] * r.n_spellings >= r.cnt for r in merged)
