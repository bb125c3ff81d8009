"""Charts, lists, lag and spellings on small tables made up for the test, with results written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from streamtally.functions.text import fold_spelling
from streamtally.plans.charts import chart, ranked_titles
from streamtally.plans.ledger import lag_at_commits
from streamtally.plans.live_batches import closed_hours
from streamtally.plans.quality import lists_of

ID = "topic string, partition_id int, record_offset bigint"


def as_set(df):
    return {tuple(r) for r in df.collect()}


def at(hours):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)


def test_titles_keep_commas_and_need_a_rank(spark):
    lines = ["7,a title,music,10", "x, 08 ,a, b ,,music,10", "99999999999,t,music,1", "5,music,10", "none,title,music,10", "3, ,music,1", "1,t,music,bad", "music,10"]
    got = ranked_titles(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert as_set(got.select("list_rank", "title")) == {(7, "a title"), (8, "a, b ,"), (2147483647, "t")}


def test_chart_history(spark):
    days = [dt.date(2026, 3, d) for d in (1, 2, 5)]
    rows = [(days[0], "a", 4), (days[0], "a", 2), (days[0], "b", 1), (days[1], "b", 3), (days[2], "a", 3), (days[2], "b", 2), (days[2], "b", 2)]
    got = as_set(chart(spark.createDataFrame(rows, "chart_date date, title string, list_rank int")))
    assert got == {(days[0], "a", 2, None, 2, 1), (days[0], "b", 1, None, 1, 1), (days[1], "b", 3, 1, 1, 2), (days[2], "a", 3, None, 2, 2), (days[2], "b", 2, 3, 1, 3)}


def test_lists_begin_where_line_numbers_fall(spark):
    lines = {0: 0, 2: 1, 3: 1, 9: 4, 10: 2, 11: 3, 500: 0, 900: 1}
    df = spark.createDataFrame([("t", 0, o, n) for o, n in lines.items()], ID + ", line_no bigint")
    for block in (4, 1 << 15):
        assert as_set(lists_of(df, block)) == {("t", 0, 0, 9, 4, 4, 2), ("t", 0, 10, 11, 2, 3, 2), ("t", 0, 500, 900, 2, 1, 0)}


def test_lag_at_the_time_of_each_commit(spark):
    records = spark.createDataFrame([("t", 0, 0, at(1)), ("t", 0, 1, at(9)), ("t", 0, 2, at(2)), ("t", 0, 2, at(2))], ID + ", ts timestamp")
    commits = [(1, at(0), "t", 5), (2, at(1), "t", 0), (3, at(9), "t", 1), (4, at(30), "t", 3), (5, at(1), "none", 2)]
    df = spark.createDataFrame([(i, "c", t, 0, n, when) for i, when, t, n in commits], "commit_id bigint, consumer string, topic string, partition_id int, next_offset bigint, committed_at timestamp")
    got = {(r.commit_id, r.end_offset, r.offset_lag) for r in lag_at_commits(df, records).collect()}
    assert got == {(1, 0, -5), (2, 1, 1), (3, 3, 2), (4, 3, 0), (5, 0, -2)}


def test_hours_close_and_are_corrected(spark):
    entries = spark.createDataFrame([("t", 0, o, "music", at(h)) for o, h in enumerate([0.0, 0.5, 0.99, 1.0, 5])], ID + ", video_type string, ts timestamp")
    reads = [(at(2), "t", 0, 0, 2), (at(2.01), "t", 0, 1, 4), (at(1), "t", 0, 9, 9)]
    df = spark.createDataFrame(reads, "batch_at timestamp, topic string, partition_id int, from_offset bigint, until_offset bigint")
    assert as_set(closed_hours(entries, df)) == {(at(0), "music", 2, 1, 3), (at(1), "music", 1, 0, 1)}
    assert as_set(closed_hours(entries, df, 7200)) == {(at(0), "music", 3, 0, 3), (at(1), "music", 1, 0, 1)}


def test_spellings_of_one_type(spark):
    same = ["Café", "CAFÉ", " café　", "Ｃafé"]
    rows = [(s,) for s in [*same, "cafe", "", None, "Straße", "STRASSE", "a  b", "\x1cx"]]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").coalesce(1).select(fold_spelling(F.col("s"))).collect()]
    assert got == ["café"] * 4 + ["cafe", "", None, "strasse", "strasse", "a  b", "\x1cx"]
