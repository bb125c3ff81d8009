"""Neighbours from one-bit codes against all cosines."""

import os

import numpy as np

from streamtally.llm import nearest


def brute_force(rows, asked, k):
    rows = [(i, np.array(v, dtype=float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, dtype=float)).all() and any(v)]
    ids = np.array([i for i, _ in rows])
    unit = np.array([v / np.linalg.norm(v) for _, v in rows])
    out = {}
    for q in asked:
        score = unit @ unit[ids == q][0]
        out[q] = [int(ids[i]) for i in np.lexsort((ids, -score.round(12))) if ids[i] != q][:k]
    return out


def test_recall_on_all_vectors(spark):
    vectors = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    points = nearest.index(vectors)
    found = nearest.nearest(points, points.where("vec_id % 50 = 0"), 5).collect()
    truth = brute_force(rows, {r.query_id for r in found}, 5)
    hits = sum(r.vec_id in truth[r.query_id] for r in found)
    assert hits >= 0.99 * 5 * len(truth) and len(found) == 5 * len(truth)


def test_ties_odd_vectors_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (1, [4.0, 0.0]), (2, [0.0, 1.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    points = nearest.index(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest.nearest(points, points.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 1.0), (2, 3, 1.0), (3, 2, 0.0)]
    assert nearest.nearest(points.limit(0), points, 5).count() == 0
