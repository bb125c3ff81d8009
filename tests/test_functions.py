"""Parsing rules on edge-case lines, against hand-written expectations and a brute-force parser."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from brute_force_parse import decode, fields, parse_entry
from streamtally.functions.text import duration_bucket, interval_start, parse_seconds, tokens
from streamtally.operators.records import decode_records, with_entry_fields

# Ranking lines with every kind of dirt the parser must handle (made up for the test).
EDGE_LINES = [
    ("rank,title,type,duration", None),
    ("1,a,music,0", ("music", 0)),
    ("2,a,music,600", ("music", 0)),
    ("3,a,game,601", ("game", 1)),
    ("4,a,game,1200", ("game", 1)),
    ("5,a,game,1201", ("game", 2)),
    ("6,a,生活,1800", ("生活", 2)),
    ("7,a,生活,1801", ("生活", 3)),
    ("8,a,生活,2400", ("生活", 3)),
    ("9,a,music,2401", ("music", 5)),
    ('10,"a, b",game,30', ("game", 0)),
    ("11,a, music\t,\t45 ", ("music", 0)),
    ("12,a,game,700,,", ("game", 1)),
    ("13,a,,90", ("", 0)),
    ("music,007", ("music", 0)),
    ("15,a,Music,10", ("Music", 0)),
    ("16,a,game,12:30", None),
    ("17,a,game,-5", None),
    ("18,a,game,+5", None),
    ("19,a,game,1.5", None),
    ("20,a,game,１２", None),
    ("21,a,game,", None),
    ("22,a,99,", ("a", 0)),
    ("23,a,game,5, ", None),
    ("24,a,game,2147483648", ("game", 5)),
    ("25,a,game,12 ", None),
    ("26,a,game,12\u0085", None),
    ("27,a,game　,5", ("game　", 0)),
    ("28,a,game,5\r", ("game", 0)),
    ("29,a,game,0000000000000000000000000000000000000042", ("game", 0)),
    ("42", None),
    ("", None),
    (",,,", None),
    (None, None),
]


def test_edge_lines(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(EDGE_LINES)], "i int, value string")
    got = {
        r.i: (r.video_type, r.dur_type) if r.is_valid else None
        for r in with_entry_fields(df).collect()
    }
    for i, (line, expected) in enumerate(EDGE_LINES):
        assert got[i] == expected, (line, got[i], expected)
    assert sum(1 for _, e in EDGE_LINES if e is not None) == 20


def test_edge_lines_match_brute_force(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(EDGE_LINES)], "i int, value string")
    for r in with_entry_fields(df).collect():
        expected = parse_entry(EDGE_LINES[r.i][0])
        got = (r.video_type, r.dur_s, r.dur_type) if r.is_valid else None
        assert got == expected


LINE_CHARS = st.sampled_from(list(",, ,\t\r\n0123456789aZ:+-. \u0085　生１\x00\x1f"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(LINE_CHARS, max_size=14)), min_size=1, max_size=40))
def test_parse_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    for r in with_entry_fields(df).collect():
        got = (r.video_type, r.dur_s, r.dur_type) if r.is_valid else None
        assert got == parse_entry(lines[r.i]), repr(lines[r.i])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(LINE_CHARS, max_size=12)), min_size=1, max_size=30))
def test_tokens_match_brute_force(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    for r in df.select("i", tokens("value").alias("t")).collect():
        assert r.t == fields(lines[r.i]), repr(lines[r.i])


def test_word_line_tokens(spark):
    cases = [
        ("a,b,a", ["a", "b", "a"]),
        ("a,,b", ["a", "", "b"]),
        (",a", ["", "a"]),
        ("a,b,,", ["a", "b"]),
        ("a, a,A", ["a", " a", "A"]),
        ("a b", ["a b"]),
        ("", [""]),
        (",,,", []),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", tokens("value").alias("t")).collect()}
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]


def test_bucket_edges_and_custom_overflow(spark):
    df = spark.createDataFrame([(v,) for v in [None, -1, 0, 600, 601, 2400, 2401, 2147483647]], "s int")
    got = [r.b for r in df.select(duration_bucket("s").alias("b")).collect()]
    assert got == [None, 5, 0, 0, 1, 3, 5, 5]
    custom = [r.b for r in df.select(duration_bucket("s", (0, 10, 20), overflow=9).alias("b")).collect()]
    assert custom == [None, 9, 0, 9, 9, 9, 9, 9]


def test_interval_start_floors_to_the_epoch_grid(spark):
    ts = [dt.datetime(2026, 3, 1, 0, 0, 9, 999999), dt.datetime(2026, 3, 1, 0, 0, 10), dt.datetime(1969, 12, 31, 23, 59, 55)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = [r.s for r in df.select(interval_start("ts", 10).alias("s")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 0, 0, 0), dt.datetime(2026, 3, 1, 0, 0, 10), dt.datetime(1969, 12, 31, 23, 59, 50)]


def test_decode_replaces_each_invalid_sequence(spark):
    # Byte strings with broken UTF-8, made up for the test.
    raws = [b"ok", b"\xe5\x9f\xff\xfe\x8e", b"\xf0\x9f\x94\xff\xfe\xa5", b"\xc0\xaf", b"\xed\xa0\x80", None]
    df = spark.createDataFrame([(i, bytearray(r) if r is not None else None) for i, r in enumerate(raws)], "i int, value binary")
    got = {r.i: r.value for r in decode_records(df).collect()}
    assert [got[i] for i in range(len(raws))] == [decode(r) for r in raws]


def test_parse_seconds_saturates_and_rejects_non_digits(spark):
    values = ["0", "007", "2147483647", "2147483648", "9" * 40, "+5", "-5", " 5", "1.5", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.s for r in df.select("i", parse_seconds("v").alias("s")).collect()}
    assert [got[i] for i in range(len(values))] == [0, 7, 2147483647, 2147483647, 2147483647, None, None, None, None, None, None]


def test_rejection_reasons_on_edge_lines(spark):
    from streamtally.plans.quality import rejection_reason

    cases = [
        (None, "null_value"),
        ("", "too_few_fields"),
        (",,,", "too_few_fields"),
        ("42", "too_few_fields"),
        ("1,a,game,", "bad_duration"),
        ("1,a,game, \t", "blank_duration"),
        ("1,a,game,12:30", "bad_duration"),
        ("1,a,game,１２", "bad_duration"),
        ("1,a,game,30", None),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, value string")
    got = {r.i: r.reason for r in df.select("i", rejection_reason().alias("reason")).collect()}
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]
