"""Text files: every line kept, and line numbers that match a plain enumeration."""

import os

from pyspark.sql import functions as F

from streamtally.sources.files import number_text_lines, read_text_lines


def write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_lines_keep_headers_blank_lines_and_all_line_endings(spark, scratch):
    # A small ranking file, made up for the test, mixing LF, CRLF and CR endings.
    write(os.path.join(scratch, "a.csv"), b"rank,title,type,duration\n1,x,music,10\r\n\n2,y,game,700\r3,z,,5")
    got = [r.value for r in read_text_lines(spark, scratch).collect()]
    assert got == ["rank,title,type,duration", "1,x,music,10", "", "2,y,game,700", "3,z,,5"]


def test_gbk_lines_decode(spark, scratch):
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    write(os.path.join(scratch, "g.csv"), "1,标题,音乐,30\n".encode("gbk"))
    got = [r.value for r in read_text_lines(spark, scratch, charset="GBK").collect()]
    assert got == ["1,标题,音乐,30"]


def test_numbering_across_many_splits_matches_enumeration(spark, scratch):
    lines_a = [f"{i},title {i},{'music' if i % 3 else 'game'},{i * 7}" for i in range(4000)]
    lines_b = ["header"] + [f"b{i}" for i in range(10)] + [""]
    write(os.path.join(scratch, "a.csv"), ("\n".join(lines_a) + "\n").encode())
    write(os.path.join(scratch, "b.csv"), ("\n".join(lines_b) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
        numbered = number_text_lines(spark, scratch)
        rows = numbered.select(F.element_at(F.split("file_name", "/"), -1).alias("f"), "line_no", "key", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.f, r.line_no): (r.key, r.line) for r in rows}
    expected = {("a.csv", i): (str(i), v) for i, v in enumerate(lines_a)}
    expected.update({("b.csv", i): (str(i), v) for i, v in enumerate(lines_b)})
    assert got == expected
