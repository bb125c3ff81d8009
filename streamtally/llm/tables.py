"""Intermediate results kept as Parquet tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamtally.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage: later steps survive lost executors without
    recomputing what led to the table, and every reader sees the same rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
