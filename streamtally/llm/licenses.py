"""License notices in documents, by an exact set-similarity join.

A notice template is the set of its words, and a block of a document matches when it holds at least 80 % of them,
among them all that name the license or its version: "released under the ... license" alone says nothing.
Every line is a block, and so is every line with the words that follow it in its paragraph, as far as a notice that
begins in the line can reach; so wrapped notices match too.  Many templates differ in one word: a match is
dropped when a better one of the same line explains all its words.

Most paragraphs lack the words of every template and are left out before they are cut into blocks.
The join orders words from rare to frequent over all others, so only blocks that share one of a template's
rarest words are compared (prefix filter), and only if the block has enough template words (length filter) and enough
of them can still follow the shared one (positional filter).  No matching block is missed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import written

CONTAINMENT = 80  # percent of a template's words that a block must hold

# Phrases that count wherever their words follow each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notice texts in small letters, and their labels.
TEMPLATES = {
    "all rights reserved": "reserved",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this work is licensed under the gnu general public license version 2": "gpl-2.0",
    "this work is licensed under the gnu lesser general public license": "lgpl",
    "licensed under the mozilla public license version 2 0": "mpl-2.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "released under the zlib license": "zlib",
    "licensed under the bsd 2 clause license": "bsd-2-clause",
    "licensed under the bsd 3 clause license": "bsd-3-clause",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0",
    "this work is dedicated to the public domain": "public-domain",
}

# Words that tell licenses and their versions apart; a block must hold all of these that its template has.
TELLING = frozenset("mit apache gnu general lesser mozilla zlib bsd clause cc by sa nc nd domain 0 2 3 4".split())

REACH = max(len(t.split()) for t in TEMPLATES)

CAPITALS = string.ascii_uppercase
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def needed(n_words: int) -> int:
    """How many of a template's words a block must hold."""
    return -(-n_words * CONTAINMENT // 100)


def words(text: Column | str) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in small letters."""
    spaced = F.translate(text, CAPITALS + SEPARATORS, CAPITALS.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def places(found: str, phrase: str) -> Column:
    """Where in the word array ``found`` the words of ``phrase`` follow each other."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        same = F.get(found, i) == parts[0]
        for k, word in enumerate(parts[1:], 1):
            same = same & (F.get(found, i + k) == word)
        return F.coalesce(same, F.lit(False))

    every = F.array_contains(found, parts[0])
    for word in parts[1:]:
        every = every & F.array_contains(found, word)
    return F.when(every, F.filter(F.sequence(F.lit(0), F.size(found) - 1), here)).otherwise(F.array().cast("array<int>"))


def may_match(text: str) -> Column:
    """Whether column ``text``, in small letters, holds enough of a template's words anywhere, be it within longer ones."""

    def one(template: str) -> str:
        held = {w: f"contains({text}, '{w}')" for w in template.split()}
        telling = [c for w, c in held.items() if w in TELLING]
        least = needed(len(held))
        # One more than can be missing: looking for these, the longest, mostly spares looking for all.
        some = " or ".join(held[w] for w in sorted(held, key=len)[least - 1 :])
        return " and ".join([*telling, f"({some})", f"{' + '.join(f'int({c})' for c in held.values())} >= {least}"])

    return F.expr(" or ".join(f"({one(t)})" for t in TEMPLATES))


def _blocks(text: Column, known: Column) -> Column:
    """For each line of a paragraph its template words, and those of the line with what follows it."""

    def both(lines: Column) -> Column:
        def block(line: Column, i: Column) -> Column:
            follow = F.slice(F.flatten(F.transform(F.slice(lines, i + 2, REACH), lambda x: F.slice(x, 1, REACH))), 1, REACH)
            return F.array(F.array_intersect(line, known), F.array_intersect(F.concat(line, follow), known))

        return F.transform(lines, block)

    # As a variable of a function the words are only looked for once.  Lines without words are left out.
    split = F.filter(F.transform(F.split(text, "\n"), words), lambda x: F.size(x) > 0)
    return F.flatten(F.transform(F.array(split), both))


def template_matches(docs: DataFrame) -> DataFrame:
    """Best matches of lines with templates: ``doc_id``, ``label`` and ``containment``."""
    texts = {tuple(sorted(set(t.split()))): label for t, label in TEMPLATES.items()}
    known = F.array(*(F.lit(w) for w in sorted({w for t in texts for w in t})))
    least = min(needed(len(t)) for t in texts)
    small = F.translate("text", CAPITALS, CAPITALS.lower())
    paragraphs = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split(small, r"\n[ \t\r]*\n")).alias("paragraph", "text"))
    paragraphs = paragraphs.where(may_match("text"))
    lines = paragraphs.select("doc_id", "paragraph", F.posexplode(_blocks(F.col("text"), known)).alias("line", "blocks")).where(F.size(F.get("blocks", F.lit(1))) >= least)
    lines = written(lines.select("doc_id", F.struct("paragraph", "line").alias("line"), F.posexplode("blocks").alias("wide", "words")).where(F.size("words") >= least), "lines")
    # At most as many rows as the templates have words.
    counts = {r[0]: r[1] for r in lines.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted({w for t in texts for w in t}, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    ranks = F.create_map(*(F.lit(x) for item in rank.items() for x in item))
    rows = []
    for text, label in texts.items():
        of = sorted(rank[w] for w in text)
        telling = [rank[w] for w in text if w in TELLING]
        rows += [(of[i], i, of, telling, needed(len(of)), label) for i in range(len(of) - needed(len(of)) + 1)]
    prefixes = docs.sparkSession.createDataFrame(rows, "rank int, place int, template array<int>, telling array<int>, needed int, label string")
    ranked = lines.select("doc_id", "line", "wide", F.array_sort(F.transform("words", lambda w: ranks[w])).alias("ranks"))
    found = ranked.select("doc_id", "line", "wide", "ranks", F.posexplode("ranks").alias("at", "rank")).join(F.broadcast(prefixes), "rank")
    follow = F.least(F.size("ranks") - F.col("at"), F.size("template") - F.col("place"))
    common = F.array_intersect("ranks", "template")
    matches = (
        found.where((F.size("ranks") >= F.col("needed")) & (follow >= F.col("needed")))
        .select("doc_id", "line", "wide", "label", "needed", "telling", common.alias("common"), (F.size(common) / F.size("template")).alias("containment"))
        .where((F.size("common") >= F.col("needed")) & (F.size(F.array_except("telling", "common")) == 0))
    )

    def better(x: Column, y: Column) -> Column:
        """Whether ``y`` holds more of its template, or within one block as much of a longer one, and all that ``x`` holds."""
        longer = (y["wide"] == x["wide"]) & (y["containment"] == x["containment"]) & (F.size(y["common"]) > F.size(x["common"]))
        return ((y["containment"] > x["containment"]) | longer) & (F.size(F.array_except(x["common"], y["common"])) == 0)

    # A line has at most two matches with each template.
    of_line = matches.groupBy("doc_id", "line").agg(F.collect_set(F.struct("wide", "label", "common", "containment")).alias("all"))
    best = F.filter("all", lambda x: ~F.exists("all", lambda y: better(x, y)))
    return of_line.select("doc_id", F.explode(best).alias("x")).select("doc_id", "x.label", "x.containment").distinct()


def license_scan(docs: DataFrame) -> DataFrame:
    """Find license phrases and notices in whole texts (``doc_id``, ``text``; null: empty).

    Returns for every row ``doc_id``, ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and
    ``last_word`` (smallest and largest word index where one begins, else null), ``base_labels``, ``labels`` (also those of matching
    notices; distinct, sorted, joined by commas) and ``score``: 1 with a phrase, else the largest share of a
    notice that a line, or one with those after it, holds, 0 without any.  Repeated rows of one id share
    what any of them holds; rows without an id only have phrases.  An empty table gives an empty result.
    """
    read = docs.select("doc_id", words(F.coalesce("text", F.lit(""))).alias("words"))
    read = read.select("doc_id", F.size("words").cast("long").alias("n_words"), *(places("words", p).alias(label) for p, label in PHRASES.items()))
    starts = F.concat(*(F.col(f"`{c}`") for c in PHRASES.values()))
    labels = F.filter(F.array(*(F.when(F.size(F.col(f"`{c}`")) > 0, F.lit(c)) for c in PHRASES.values())), lambda x: x.isNotNull())
    base = read.select("doc_id", "n_words", starts.alias("starts"), labels.alias("base"))
    notices = template_matches(docs).groupBy("doc_id").agg(F.collect_set("label").alias("notices"), F.max("containment").alias("share"))
    named = F.array_sort(F.array_union("base", F.coalesce("notices", F.array().cast("array<string>"))))
    return base.join(notices, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(named, ",").alias("labels"),
        F.when(F.size("starts") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
