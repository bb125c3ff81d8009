"""Held-out accuracy of the toxicity score."""

import os

import numpy as np
from pyspark.sql import functions as F

from streamtally.llm import toxicity


def test_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1/"
    docs, labels = (spark.read.parquet(f"{folder}{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held))
    rows = docs.join(labels.where(held), "doc_id").select("toxic", toxicity.toxicity("text", model).alias("score")).toPandas()
    toxic, plain = (rows.score[rows.toxic == y].to_numpy() for y in (1, 0))
    assert (toxic[:, None] > plain[None, :]).mean() > 0.9  # some 300 toxic documents to learn from
    assert np.mean((rows.score >= 0.5) == rows.toxic) > 0.93


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (9, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(toxicity.toxicity("text", toxicity.train(docs, known))).collect()]
        assert all(0 <= s <= 1 for s in scores)
    assert toxicity.windows("x" * 150 + " y") and b"".join(toxicity.windows("a " * 90)).count(b"a") == 90
