"""License phrases and notices against a plain scan.  Texts are made up."""

import os
import re
from random import Random

from streamtally.llm.licenses import CONTAINMENT, PHRASES, TELLING, TEMPLATES, license_scan, may_match
from streamtally.llm.licenses import words as spark_words

FOLD = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def plain_scan(text):
    found = words(text)
    starts, base, labels, best = [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(found)) if found[i : i + len(p)] == p]
        starts += at
        base |= {label} if at else set()
    for paragraph in re.split(r"\n[ \t\r]*\n", text or ""):
        lines = [w for line in paragraph.split("\n") if (w := words(line))]
        for i, line in enumerate(lines):
            reach = max(len(t.split()) for t in TEMPLATES)
            matches = []
            for wide, block in enumerate((line, line + [w for x in lines[i + 1 :] for w in x][:reach])):
                for template, label in TEMPLATES.items():
                    want = set(template.split())
                    held = want & set(block)
                    if 100 * len(held) >= CONTAINMENT * len(want) and want & TELLING <= held:
                        matches.append((len(held) / len(want), held, wide, label))
            for share, held, wide, label in matches:
                if not any(held <= h and (s > share or (s == share and w == wide and len(h) > len(held))) for s, h, w, _ in matches):
                    labels.add(label)
                    best = max(best, share)
    score = 1.0 if starts else best
    return (len(found), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), score)


def check(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = license_scan(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == plain_scan(texts[r.doc_id])


def test_whole_documents(spark):
    check(spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet"))


def test_similar_and_wrapped_notices(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY 4.0.": "cc-by,cc-by-4.0",
        "Licensed under CC BY 4.0.\nLicensed under CC BY-NC 4.0.": "cc-by,cc-by-4.0,cc-by-nc-4.0",
        "This work is licensed under the GNU General Public License version\n2": "gpl,gpl-2.0",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        "Released under the MIT license or licensed under the Apache License, Version 2.0": "apache-2.0,mit",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.labels for r in license_scan(docs).orderBy("doc_id").collect()] == list(cases.values())


def test_the_license_must_be_named(spark):
    cases = {
        "Released under the Zlib license.": "zlib",
        "This code is released under the Apache license": "",
        "Released under the proprietary license; no copying.": "",
        "Licensed under the BSD 2-Clause license": "bsd-2-clause",
        "Licensed under CC BY 3.0": "cc-by",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public License as published by": "gpl,lgpl",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by": "gpl",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "isc",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "mpl-2.0",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.labels for r in license_scan(docs).orderBy("doc_id").collect()] == list(cases.values())


def test_odd_texts(spark):
    texts = [None, "", "CC BY CC by cc-by", "All rights\nreserved.", "general, public! license", "MIT license, released under THE", "ccby 3", "é " * 30_000 + "licensed under cc by nc 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(docs)
    check(docs.union(docs.limit(3)))
    assert license_scan(docs.limit(0)).count() == 0


def test_words_of_any_characters(spark):
    random = Random(3)
    characters = [*map(chr, range(128)), *"aZ09éÉİſK\u0080\u00a0\u2028中😀"]
    texts = ["".join(random.choices(characters, k=random.randrange(30))) for _ in range(2000)]
    docs = spark.createDataFrame([(t,) for t in [*texts, "", " "]], "text string")
    assert all(r.words == words(r.text) for r in docs.select("text", spark_words("text").alias("words")).collect())


def test_only_paragraphs_with_enough_words_are_compared(spark):
    random = Random(4)
    notices = [" ".join(random.sample(w := t.split(), len(w) - k)) for t in TEMPLATES for k in range(4) for _ in range(9)]
    ordinary = ["a general purpose of this work is to use it without a version", "released under the influence", "the rights of all", ""]
    docs = spark.createDataFrame(list(enumerate([*TEMPLATES, *notices, *ordinary])), "doc_id long, text string")
    check(docs)
    kept = {r.text for r in docs.where(may_match("text")).collect()}
    assert set(TEMPLATES) <= kept and not kept & set(ordinary)
