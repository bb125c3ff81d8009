"""Packing by minimum bin slack: exact round trips, and fills against brute force."""

import os
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm import slack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fullest_is_as_good_as_brute_force():
    random = Random(1)
    for _ in range(200):
        lengths = [random.randint(1, 40) for _ in range(random.randint(0, 9))]
        room = random.randint(0, 90)
        chosen = slack.fullest({n: lengths.count(n) for n in lengths}, room)
        best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= room)
        assert sum(n * k for n, k in chosen.items()) == best
        assert all(lengths.count(n) >= k for n, k in chosen.items())


@pytest.mark.parametrize("tokens", [[], [1], [700] * 9, [1023], [1024, 5000, 1], [i * i % 3001 + 1 for i in range(500)]])
def test_every_token_lies_in_one_full_sequence(tokens):
    pieces = slack.pack_lengths(tokens, 1024)
    held = np.concatenate([np.zeros(0, int)] + [np.arange(start, start + n) + 10**6 * doc for doc, start, n, _, _ in pieces])
    assert sorted(held) == [10**6 * doc + i for doc, n in enumerate(tokens) for i in range(n)]
    filled = {}
    for _, _, n, sequence, offset in sorted(pieces, key=lambda p: p[3:]):
        assert filled.get(sequence, 0) == offset
        filled[sequence] = offset + n
    sizes = sorted(filled.values())
    assert all(n & (n - 1) == 0 for n in sizes) and len([n for n in sizes if n < 1024]) == len({n for n in sizes if n < 1024})


def test_few_documents_are_cut_beyond_what_windows_ask_for():
    random = Random(3)
    tokens = [int(60 * random.paretovariate(1.1)) for _ in range(2000)]
    assert len(slack.pack_lengths(tokens, 1024)) < 1.02 * sum(-(-n // 1024) for n in tokens)


def test_ids_are_those_of_whole_texts():
    random = Random(4)
    texts = ["".join(random.choice(" \n\tab'1,é中🙂　\x85\x1c") for _ in range(300)) for _ in range(300)]
    texts += ["", None, " ", "a  b", "a   b \n", "it's 12 <|endoftext|> x", " " * 1_000_000 + "x", "\n" * 999 + "x", "one\0 two", "x" * 20000, "word " * 5000]
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    for text, ids in zip(texts, slack.token_ids(texts, TOKENIZER)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packed_documents_can_be_put_together_again(spark):
    texts = {1: "some words to pack " * 400, 2: None, 3: "", 4: "short", 5: "x y\n" * 900}
    rows = [(i, t, 7) for i, t in texts.items()] + [(None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    found = slack.pack(docs, TOKENIZER).orderBy("doc_id", "start").collect()
    plain = Tokenizer.from_file(TOKENIZER)
    for doc_id, text, _ in rows:
        own = [r for r in found if r.doc_id == doc_id]
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.doc_tokens == len(ids) and len(r.ids) == 4 * r.length for r in own)
    twice = slack.pack(docs.where("doc_id = 4").union(docs.where("doc_id = 4")).coalesce(1), TOKENIZER)
    assert twice.agg(F.sum("length")).first()[0] == 4 and slack.pack(docs.where("false"), TOKENIZER).count() == 0
