"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from streamtally.llm.near_duplicates import BANDS, FIRST, REGISTERS, _apart, _first_pairs, _sharing_rare_shingles, buckets, jaccard_estimate, near_duplicates, sketch

SCHEMA = "doc_id long, text string, node string, component int"


def shingle_set(text, size):
    fold = {c: c + 32 for c in range(65, 91)}
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
    if not words:
        return frozenset()
    size = min(size, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows if i is not None}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_texts():
    """Invented texts: copies, chains of small edits, and odd rows."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([6, 60, 200]))]
        for _ in range(rng.choice([1, 3, 8])):
            rows.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rows += [None, "", " \t\n", "one", "ONE", "one two", "two one", "É é", "é É", "x " * 5000, "x y z", "x y z"]
    rng.shuffle(rows)
    return list(enumerate(rows, start=3))


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_same_groups_as_brute_force(spark, size, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
    assert found == brute_force(rows, size, percent)


def test_repeated_rows_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d", "", 0), (5, "a b c d", "", 0), (None, "a b c d", "", 0), (2, "A b C d", "", 0)], SCHEMA)
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect())
    assert found == [(0, None, True), (2, 2, True), (5, 2, False), (5, 2, False)]
    assert near_duplicates(docs.limit(0), 3, 85).count() == 0


def test_registers_estimate_the_similarity():
    rng = np.random.default_rng(1)
    for shared in (300, 600, 900):
        pool = rng.integers(0, 2**63, 2000 - shared).astype(np.uint64)
        left, right = pool[:1000], pool[1000 - shared :]
        truth = shared / (2000 - shared)
        guess = jaccard_estimate(sketch(left)[None], sketch(right)[None], np.array([1000.0]), np.array([1000.0]))[0]
        assert abs(guess - truth) < 5 * (truth * (1 - truth) / REGISTERS) ** 0.5
    union = np.maximum(sketch(left), sketch(right))
    assert (union == sketch(np.union1d(left, right))).all()
    assert len(set(buckets(union).tolist())) == BANDS


def test_variants_with_many_common_shingles_meet_once(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(i, i, f"{text} end{i}") for i in range(12)]
    pairs = _sharing_rare_shingles(spark.createDataFrame(rows, "node long, component long, text string"), 3, 85)
    assert sorted(tuple(r) for r in pairs.collect()) == [(a, b) for a in range(12) for b in range(a + 1, 12)]


def test_few_pairs_between_two_components_are_confirmed_first(spark):
    groups = spark.createDataFrame([(i, 100 * (i // 100)) for i in range(130)], "node long, component long")
    pairs = spark.createDataFrame([(a, b) for a in range(0, 100, 2) for b in (a + 1, 100 + a % 30, 500)], "node long, other long")
    apart = _apart(pairs, groups)
    assert {(r.low, r.high): r["count"] for r in apart.groupBy("low", "high").count().collect()} == {(0, 100): 50, (0, 500): 50}
    first = [tuple(r) for r in _first_pairs(apart).collect()]
    assert len(set(first)) == 2 * FIRST and sum(b == 500 for _, b in first) == FIRST
