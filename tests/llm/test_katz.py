"""The language model: agreement with a plain evaluation whose sums are exact, and gain on unseen text."""

import math
import os
import re
from collections import Counter

import numpy as np

from streamtally.llm import katz

FOLD = {c: c + 32 for c in range(65, 91)}


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD)), None]


def made_up_docs(spark, n=300):
    rng = np.random.default_rng(3)
    words = [f"w{int(k)}" for k in rng.zipf(1.4, 60 * n) % 3000]
    texts = [" ".join(words[60 * i : 60 * i + int(rng.integers(0, 60))]) for i in range(n)] + [None, "", " \n", "W1 w2"]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def plain_model(texts):
    """Probability of any word after any other, by plain counts; None ends a text and START stands before it."""
    texts = [tokens(t) for t in texts]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip(["START", *t], t))
    factors = lambda counts: katz.discounts([sum(n == r for n in counts.values()) for r in range(1, katz.DISCOUNTED + 2)])
    less = lambda n, factor: n * factor[min(n, katz.DISCOUNTED + 1)]
    of_words, of_pairs = factors(words), factors(pairs)
    alone = {w: less(n, of_words) / (words.total() + 1) for w, n in words.items()}
    unknown = 1 - sum(alone.values())
    after = {}
    for (h, w), n in pairs.items():
        after.setdefault(h, {})[w] = n

    def probability(h, w):
        seen = after.get(h, {})
        total, kept = sum(seen.values()), sum(less(n, of_pairs) for n in seen.values())
        total += kept >= total
        if w in seen:
            return less(seen[w], of_pairs) / total
        return (1 - kept / total) / (1 - sum(alone[v] for v in seen)) * alone.get(w, unknown)

    return words, after, probability


def test_every_word_has_pairs_of_its_own(spark):
    docs = made_up_docs(spark).union(spark.createDataFrame([(1000 + i, "always together") for i in range(9)], "doc_id long, text string"))
    train = docs.where("doc_id % 3 <> 0")
    words, after, probability = plain_model([r.text for r in train.collect()])
    for h in [*after][::40] + ["START", "always", "never seen"]:
        assert math.isclose(sum(probability(h, w) for w in [*words, "never seen"]), 1)
    texts = {r.doc_id: tokens(r.text) for r in docs.collect()}
    for r in katz.score(docs, katz.fit(train)).collect():
        own = texts[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(probability(h, w)) for h, w in zip(["START", *own], own)), rel_tol=1e-9)


def test_scores_do_not_depend_on_what_all_tasks_know(spark, monkeypatch):
    docs = made_up_docs(spark)
    train = docs.where("doc_id % 3 <> 0")
    whole = {r.doc_id: r for r in katz.score(docs, katz.fit(train)).collect()}
    for name, value in (("FREQUENT", 20), ("COMMON", 10), ("PART_BYTES", 1000)):
        monkeypatch.setattr(katz, name, value)
    model = katz.fit(train)
    assert len(model.frequent) <= 22 and len(model.common) <= 10 and model.parts > 20
    for r in katz.score(docs, model).collect():
        assert r[:3] == whole[r.doc_id][:3]
        assert np.allclose(r[3:], whole[r.doc_id][3:], rtol=1e-9)


def test_pairs_take_little_space(spark):
    docs = made_up_docs(spark, 3000)
    pairs = {p for r in docs.collect() for own in [tokens(r.text)] for p in zip(["START", *own], own)}
    assert katz.fit(docs).pairs.toArrow().nbytes < 12 * len(pairs)


def test_packed_numbers_come_back():
    for values in ([], [5], [-(1 << 63), (1 << 63) - 1, 0, -1], range(1000)):
        for ascending in (False, True):
            assert katz._unpacked(katz._packed(np.array(values, np.int64), ascending)).tolist() == [*values]


def test_base_score_counts_and_odd_rows(spark):
    docs = made_up_docs(spark)
    train = docs.where("doc_id % 3 <> 0")
    counts = Counter(t for r in train.collect() for t in tokens(r.text))
    total = sum(counts.values())
    model = katz.fit(train)
    assert (model.tokens, model.types) == (total, len(counts))
    odd = docs.union(docs.where("doc_id = 5")).union(docs.limit(1).selectExpr("cast(null as long)", "text"))
    found = katz.score(odd, model).collect()
    assert len(found) == odd.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        if r.doc_id is not None:
            own = tokens(texts[r.doc_id])
            base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
            assert (r.n_tokens, r.n_known) == (len(own), sum(t in counts for t in own))
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert katz.score(docs.limit(0), model).count() == 0
    assert katz.score(docs.limit(3), katz.fit(docs.limit(0))).count() == 3


def test_unseen_documents_are_likelier_than_by_word_frequency(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet")
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    model = katz.fit(docs.where(f"not {held_out}"))
    row = katz.score(docs.where(held_out), model).selectExpr("sum(score) s", "sum(base_score) b").first()
    assert row.s > 0.8 * row.b
