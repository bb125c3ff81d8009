"""Corpus jobs: each reads whole tables of a corpus folder and applies one operator.

A corpus folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import article, katz, nearest, packing, slack, toxicity, whitening
from streamtally.llm.licenses import license_scan
from streamtally.llm.near_duplicates import near_duplicates
from streamtally.llm.pseudonyms import pseudonymise
from streamtally.llm.tables import written
from streamtally.llm.templates import benchmark_matches

# Session setting with the secret of the pseudonyms.  Runs with the same secret give equal values equal
# pseudonyms; without the setting every run draws its own.
KEY_SETTING = "spark.streamtally.pseudonymKey"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold number of a document; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a Katz model that has not seen one seventh of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model = katz.fit(docs.where(~held_out))
    scores = katz.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms of this run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymise(table(spark, folder, "documents"), pseudonym_key(spark))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how many runs of its template are those of a benchmark item, and of which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, table(spark, folder, "benchmark"))
    matched = docs.select("doc_id").join(found, "doc_id", "left")
    return matched.select("doc_id", F.col("n_windows").isNotNull().alias("contaminated"), F.coalesce("n_windows", F.lit(0)).alias("n_windows"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    points = written(nearest.index(table(spark, folder, "embeddings")), "codes")
    return nearest.nearest(points, points.where("vec_id % 50 = 0"), k=5)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 to 16,384 byte tokens."""
    return packing.pack(table(spark, folder, "documents"), packing.byte_tokens("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages")
    text = pages.select("page_id", "url", article.extract("html", article.learn(pages)).alias("text"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model that has not seen the labels of one fifth of the documents."""
    return toxicity.train(docs, labels.where(fold("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity.toxicity("text", toxicity_model(docs, table(spark, folder, "labels"))))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_windows(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, each piece with the checksum of its ids.

    ``tokenizer`` is a tokenizer file; by default that of 50,000 byte-level tokens in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = slack.pack(table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 32 leading components of all vectors."""
    return whitening.whiten(table(spark, folder, "embeddings"))
