"""Manifests and proofs against a plain-Python tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from streamtally.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over ``nodes`` and the (before, after) siblings of each of them."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            first = own - own % 3
            paths[i].append(("".join(nodes[first:own]), "".join(nodes[own + 1 : first + 3])))
            at[i] = own // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows, change):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[source] = (own, *climb([leaf(r) for r in own]))
    root, above = climb([trees[s][1] for s in sources])
    out = []
    for source, up in zip(sources, above):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths):
            folded = leaf(change(row))
            for before, after in path + up:
                folded = h(before, folded, after)
            proof = h(*(before + after for before, after in path + up))
            out.append((row[0], leaf(row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("other")).withColumn("tree", F.lit(1))
    lost = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = merkle.verify(docs, {"text": lost}).collect()
    change = lambda r: (*r[:4], r[4].replace("\n", "")) if r[0] is not None and r[0] % 2 == 0 and r[4] is not None else r
    assert sorted((tuple(r) for r in found), key=repr) == expected(rows, change)
    return found


@pytest.mark.parametrize("n", [1, 3, 4, 28])
def test_one_source_of_each_size(spark, n):
    check(spark, [(i * 7, "a", "en", 3, f"one\ntwo {i}") for i in range(n)])


def test_large_source_among_small_ones_with_nulls_and_repeated_rows(spark):
    rows = [(i, "hot", "en", i, f"text {i}\n") for i in range(800)]
    rows += [(1000 + i, f"s{i % 11}", None, None, None if i % 3 else "é\n" * i) for i in range(60)]
    rows += [(None, None, None, None, None), (5000, None, "de", 0, "")] + [(6000, "again", "en", 1, "same\n")] * 300
    found = check(spark, rows)
    assert 0 < sum(not r.verified for r in found) < len(rows)


def test_empty_table(spark):
    assert merkle.verify(spark.createDataFrame([], SCHEMA)).collect() == []
