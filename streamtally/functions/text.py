"""Column expressions that turn raw ranking lines into fields.

Every function here maps Columns to a Column and uses only built-in Spark
SQL expressions, so the whole parse stays inside whole-stage codegen and
runs the same way on a batch table and on a stream.

Ranking lines have the shape ``[leading fields,]type,duration``.  The
schema is positional and counted from the right: the last field is the
duration in seconds and the one before it is the video type.  Quotes mean
nothing, so a comma inside a quoted title only adds a leading field.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set stripped from both ends of a field
# (tabs, line breaks, other control characters and the space).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Bucket edges in seconds.  A duration falls in the first closed interval
# [edge[i-1], edge[i]] that holds it; anything else gets the overflow
# label, which by default is the number of edges (so bucket 4 never occurs).
DURATION_EDGES = (0, 600, 1200, 1800, 2400)

INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def strip_trailing_commas(c: Column | str) -> Column:
    """Remove every trailing comma (and nothing else) from the end of a string."""
    return F.rtrim(_col(c), F.lit(","))


def split_fields(c: Column | str) -> Column:
    """Split a line at every comma after removing trailing commas.

    Leading and inner empty fields stay.  The empty string gives one empty
    field and a string of only commas gives no field.  Null gives null.
    """
    c = _col(c)
    stripped = strip_trailing_commas(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def trim_field(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends; U+3000 and others stay."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def tail_fields(fields: Column | str) -> tuple[Column, Column]:
    """The trimmed second-to-last and last fields of a field array.

    Arrays with fewer than two fields give nulls instead of failing.
    """
    fields = _col(fields)
    enough = F.size(fields) >= 2
    return (
        F.when(enough, trim_field(F.try_element_at(fields, F.lit(-2)))),
        F.when(enough, trim_field(F.try_element_at(fields, F.lit(-1)))),
    )


def last_two_fields(line: Column | str) -> tuple[Column, Column]:
    """The trimmed second-to-last and last comma-separated fields of a line.

    Equivalent to ``tail_fields(split_fields(line))`` but without building
    the field array: after trailing commas are removed, the line has at
    least two fields exactly when it still holds a comma, and
    ``substring_index`` cuts the last two fields out of the bytes directly.
    Lines with fewer than two fields (and null lines) give nulls.
    """
    stripped = strip_trailing_commas(_col(line))
    enough = F.instr(stripped, ",") > 0
    tail = F.substring_index(stripped, ",", -2)
    return (
        F.when(enough, trim_field(F.substring_index(tail, ",", 1))),
        F.when(enough, trim_field(F.substring_index(tail, ",", -1))),
    )


def is_ascii_digits(c: Column | str) -> Column:
    """True when the whole string is one or more ASCII digits.

    ``\\A`` and ``\\z`` anchor at the very ends, so a value ending in a line
    separator does not pass.  Signs, decimals and full-width digits fail.
    """
    return _col(c).rlike(r"\A[0-9]+\z")


def saturating_int(digits: Column | str) -> Column:
    """A string of ASCII digits as a 32-bit integer, 2147483647 when larger.

    Leading zeros are fine.  Only call it on strings known to be all digits.
    """
    return F.coalesce(_col(digits).try_cast("int"), F.lit(INT_MAX))


def parse_seconds(c: Column | str) -> Column:
    """Parse a digit string as a 32-bit integer, saturating at 2147483647.

    Anything that is not one or more ASCII digits gives null.
    """
    c = _col(c)
    return F.when(is_ascii_digits(c), saturating_int(c))


def duration_bucket(
    c: Column | str, edges: tuple[int, ...] = DURATION_EDGES, overflow: int | None = None
) -> Column:
    """Map seconds to a bucket label.

    Bucket ``i - 1`` holds ``edges[i-1] <= s <= edges[i]``; the first match
    wins, so shared edges go to the lower bucket.  Values outside every
    interval get ``overflow`` (default ``len(edges)``).  Null maps to null.
    """
    if len(edges) < 2:
        raise ValueError("duration_bucket needs at least two edges")
    c = _col(c)
    label = len(edges) if overflow is None else overflow
    expr = None
    for i in range(1, len(edges)):
        cond = (c >= edges[i - 1]) & (c <= edges[i])
        expr = F.when(cond, F.lit(i - 1)) if expr is None else expr.when(cond, F.lit(i - 1))
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(label)))


def tokens(c: Column | str) -> Column:
    """Comma-separated tokens of a word line, untrimmed and unfolded."""
    return split_fields(c)


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch (UTC).

    Uses exact integer microseconds, so it does not depend on the session
    time zone and floors correctly before 1970 as well.
    """
    if seconds <= 0:
        raise ValueError("interval length must be positive")
    micros = F.unix_micros(_col(ts))
    step = F.lit(seconds * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros - F.pmod(micros, step))


# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def fold_spelling(c: Column | str) -> Column:
    """One form for all spellings that differ in case, width, composed accents or outer white space.

    Spark has no Unicode normalisation, so this runs in Python: apply it to distinct values.
    """

    @F.pandas_udf("string")
    def fold(values: pd.Series) -> pd.Series:
        nfkc = lambda text: unicodedata.normalize("NFKC", text)
        return values.map(lambda text: nfkc(nfkc(text).casefold()).strip(WHITE_SPACE), na_action="ignore")

    return fold(_col(c))
