"""Ranges of offsets against plain loops, and the jobs that repair totals and report lag."""

import datetime as dt
from itertools import product
from random import Random

import pytest

from streamtally.operators.counts import percentiles
from streamtally.operators.ranges import merged_ranges, points_in_ranges, times_covered
from streamtally.plans.live_batches import batch_lag, totals_repair

RANGE = "topic string, partition_id int, from_offset bigint, until_offset bigint"
KEYS = ["topic", "partition_id"]


def made_up_ranges(seed, n=60, span=3000):
    """Short, long, empty and repeated ranges of three partitions."""
    random, out = Random(seed), []
    for _ in range(n):
        start = random.randrange(span)
        length = random.choice([0, 1, 3, 40, 700, 2 * span])
        out += [("t", random.randrange(3), start, start + length)] * random.choice([1, 1, 1, 2])
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_times_covered_and_pairs_match_loops(spark, seed):
    ranges = made_up_ranges(seed)
    points = [("t", p, o) for p, o in product(range(4), range(0, 9000, 7))]
    df = spark.createDataFrame(points, "topic string, partition_id int, record_offset bigint")
    table = spark.createDataFrame(ranges, RANGE)
    holding = {pt: [r for r in ranges if r[1] == pt[1] and r[2] <= pt[2] < r[3]] for pt in points}
    for block in (64, 1 << 15):
        got = times_covered(df, table, KEYS, block=block).collect()
        assert sorted(tuple(r) for r in got) == sorted((*pt, len(rs)) for pt, rs in holding.items())
    pairs = points_in_ranges(df, table, KEYS).select("partition_id", "record_offset", "from_offset", "until_offset").collect()
    assert sorted(tuple(r) for r in pairs) == sorted((pt[1], pt[2], r[2], r[3]) for pt, rs in holding.items() for r in rs)


def test_ranges_of_similar_length_need_one_copy_of_the_points(spark):
    df = spark.createDataFrame([("t", 0, 41), ("t", 0, 500), (None, 0, 41), ("t", 0, 41)], "topic string, partition_id int, record_offset bigint")
    table = spark.createDataFrame([("t", 0, 41, 42), ("t", 0, 2, 200), (None, 0, 0, 99)], RANGE)
    pairs = points_in_ranges(df, table, KEYS)
    assert sorted(r.from_offset for r in pairs.collect()) == [2, 2, 41, 41]
    assert "explode(cast(array(0) as array<int>))" in pairs._jdf.queryExecution().analyzed().toString()


def test_merged_ranges_hold_the_same_offsets(spark):
    ranges = made_up_ranges(3, span=40000)
    merged = [tuple(r) for r in merged_ranges(spark.createDataFrame(ranges, RANGE), KEYS).collect()]
    held = lambda rs: {(r[1], o) for r in rs for o in range(r[2], r[3])}
    assert held(merged) == held(ranges) and sum(r[3] - r[2] for r in merged) == len(held(ranges))
    assert merged_ranges(spark.createDataFrame([("t", 0, 5, 5)], RANGE), KEYS).count() == 0


def test_no_ranges(spark):
    df = spark.createDataFrame([("t", 0, 1)], "topic string, partition_id int, record_offset bigint")
    none = spark.createDataFrame([], RANGE)
    assert [r.times for r in times_covered(df, none, KEYS).collect()] == [0]
    assert points_in_ranges(df, none, KEYS).count() == 0


def test_repair_counts_lost_repeated_and_due_entries(spark):
    entries = [("t", 0, o, "music" if o % 2 else "game", 0 if o < 6 else 5) for o in range(10)]
    df = spark.createDataFrame(entries, "topic string, partition_id int, record_offset bigint, video_type string, dur_type int")
    # 0 to 2 once, 3 and 4 never, 5 twice, 6 three times, 7 never; an empty range makes 7 due, 8 and 9 are not.
    reads = [("t", 0, 0, 3), ("t", 0, 5, 7), ("t", 0, 5, 7), ("t", 0, 6, 7), ("t", 0, 8, 8), ("u", 0, 0, 99)]
    got = {tuple(r) for r in totals_repair(df, spark.createDataFrame(reads, RANGE)).collect()}
    assert got == {
        ("type_counts", "music", 2, 1, 1), ("type_counts", "game", 1, 2, -1),
        ("duration_counts", "0", 2, 1, 1), ("duration_counts", "5", 1, 2, -1),
    }


def test_lag_counts_a_record_once_in_a_batch_and_rounds_down(spark):
    at = lambda s: dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s)
    records = spark.createDataFrame([("t", 0, o, at(o + 0.5)) for o in range(20)], "topic string, partition_id int, record_offset bigint, ts timestamp")
    reads = [(at(10), "t", 0, 0, 4), (at(10), "t", 0, 2, 5), (at(20), "t", 0, 3, 3), (at(30), "t", 1, 0, 9), (at(10.0), "t", 0, 0, 1), (at(0), "t", 0, 0, 1)]
    df = spark.createDataFrame(reads, "batch_at timestamp, " + RANGE)
    assert {tuple(r) for r in batch_lag(records, df).collect()} == {(at(10), 5, at(4.5), 5), (at(0), 1, at(0.5), -1)}


def test_percentiles_match_sorted_lists(spark):
    random = Random(5)
    rows = [(random.choice(["a", "", None, "hot", "hot"]), random.choice([0, 7, 600, 2**31 - 1, random.randrange(5000)])) for _ in range(900)] + [("one", 3)]
    got = percentiles(spark.createDataFrame(rows, "k string, v int"), ["k"], "v", {"half": 50, "most": 90, "all": 100}).collect()
    assert len(got) == 5
    for r in got:
        values = sorted(v for k, v in rows if k == r.k)
        smallest = lambda percent: next(v for i, v in enumerate(values, 1) if i * 100 >= len(values) * percent)
        assert (r.n, r.half, r.most, r["all"]) == (len(values), smallest(50), smallest(90), values[-1])
