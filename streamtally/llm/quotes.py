"""Conversations from messages that quote each other.

Replies repeat what they answer in lines that begin with ``>``, once more for each nested quotation.  The quoted
passages are compared with what other messages say themselves, by hashes that ignore case, white space and line
breaks, so re-wrapped quotes still match.  A message answers the latest earlier message that holds the
passage it quotes at the lowest level; following these links gives conversations in reply order, and
the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import written
from streamtally.operators.prefix import exclusive_prefix

# One or more quote signs, each with white space around it.
QUOTE = r"^[ \t]*(?:>[ \t]*)+"
# "On 3 March, A wrote:" announces a quote.
ANNOUNCED = r"(?i)^(?:on|am|le|el)\b.{0,200}(?:wrote|schrieb|écrit|escribió)[^:]{0,80}:\s*$"
SPAN = 1 << 20  # message ids whose copies of one passage are ordered in one task


def parsed(text: Column | str) -> Column:
    """Lines of a message with their quote level: an array of ``(level, line)``."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, QUOTE, "").alias("line")))


def _at_level(lines: str, level: Column) -> Column:
    """Text of one level; lines of other levels leave an empty line."""
    return F.array_join(F.transform(lines, lambda x: F.when((x["level"] == level) & ~x["line"].rlike(ANNOUNCED), x["line"]).otherwise(F.lit(""))), "\n")


def _passages(text: Column) -> Column:
    """Hashes of the paragraphs of a text, without case and white space."""
    plain = F.transform(F.split(text, r"\n\s*\n"), lambda p: F.lower(F.regexp_replace(p, r"\s+", "")))
    return F.transform(F.filter(plain, lambda p: p != ""), lambda p: F.xxhash64(p))


def conversations(messages: DataFrame) -> DataFrame:
    """Order messages into conversations by what they quote.

    ``messages`` needs ``message_id``, an integer that grows with time, and ``text``; rows
    without an id are ignored and of repeated ids one row stays.  Returns ``conversation_id`` (first message
    of the conversation), ``depth`` (replies between that one and this), ``message_id``, ``parent_id`` (null for the first),
    ``n_quoted`` (quoted lines) and ``text`` without quotes.  Sorted by these columns a conversation reads in reply
    order.  A message whose quotes match nothing begins a conversation; null and empty texts do too.
    """
    known = messages.where("message_id is not null").select(F.col("message_id").cast("long").alias("message_id"), F.coalesce("text", F.lit("")).alias("text"))
    read = known.groupBy("message_id").agg(F.min("text").alias("text")).select("message_id", parsed("text").alias("lines"))
    own = F.btrim(_at_level("lines", F.lit(0)), F.lit(" \t\r\n"))
    quoted = F.filter("lines", lambda x: x["level"] > 0)
    levels = F.array_sort(F.array_distinct(F.transform(quoted, lambda x: x["level"])))
    read = written(read.select("message_id", own.alias("text"), F.size(quoted).alias("n_quoted"), F.transform(levels, lambda n: F.struct(n.alias("level"), _passages(_at_level("lines", n)).alias("passages"))).alias("quotes")), "messages")

    said = read.select("message_id", F.explode(_passages(F.col("text"))).alias("passage"), F.lit(None).cast("int").alias("level"), F.col("message_id").alias("said_by"))
    asked = read.select("message_id", F.explode("quotes").alias("q")).select("message_id", F.explode("q.passages").alias("passage"), F.col("q.level").alias("level"), F.lit(None).cast("long").alias("said_by"))
    passages = said.union(asked).groupBy("passage", "message_id").agg(F.min("level").alias("level"), F.max("said_by").alias("said_by"))
    # The latest earlier message that says the passage itself.
    matched = exclusive_prefix(passages, ["passage"], "message_id", "said_by", "parent_id", how="max", span=SPAN).where("level is not null and parent_id is not null")
    parents = matched.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "parent_id")).alias("best")).select("message_id", F.col("best.parent_id").alias("parent_id"))

    # Each step doubles how far a message sees up its chain of parents, until it sees the first one.
    linked = read.select("message_id").join(parents, "message_id", "left")
    first = F.col("parent_id").isNull()
    at = written(linked.select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"), F.when(first, 0).otherwise(1).alias("depth"), first.alias("done")), "replies")
    while not at.where("not done").isEmpty():
        up = at.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("done").alias("last"))
        moved = at.where("not done").join(up, "top").select("message_id", "parent_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("last").alias("done"))
        at = written(at.where("done").union(moved), "replies")
    return at.join(read, "message_id").select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "n_quoted", "text")
