"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and writes its result to the shared checkpoint
folder, so a stage that fails is repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import jobs, packing, toxicity
from streamtally.llm.near_duplicates import near_duplicates
from streamtally.llm.pseudonyms import pseudonymise
from streamtally.llm.tables import written
from streamtally.llm.templates import benchmark_matches


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(docs, jobs.table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity("text", model) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with other numbers or names."""
    return docs.join(benchmark_matches(docs, jobs.table(spark, folder, "benchmark")), "doc_id", "left_anti")


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by pseudonyms."""
    replaced = pseudonymise(docs, jobs.pseudonym_key(spark)).select(docs.columns)
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences that hold all documents."""
    return packing.pack(docs, packing.byte_tokens("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_copies),
    ("benchmark", without_benchmark),
    ("personal data", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
