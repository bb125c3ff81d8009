"""Starting streaming queries with a checkpoint, a trigger and a state size."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None):
    if n is None:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(int(n)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query on ``checkpoint``.

    With ``trigger_seconds`` the query runs on processing-time batches of
    that length (the live mode).  Without it the query processes everything
    available now, in as many batches as the source's rate limits give, and
    then stops (the bounded mode used for backfills and tests).

    ``state_partitions`` sets how many partitions the query's streaming
    state (de-duplication, aggregation) is spread over.  Spark fixes that
    number in the checkpoint on the first start, so it is chosen here for
    the stream rather than inherited from the session's batch setting; the
    session's own setting is restored right after the start.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    with _shuffle_partitions(spark, state_partitions):
        return writer.start()


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_seconds: float | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query; in bounded mode also wait until all input is processed."""
    query = start(spark, writer, checkpoint, trigger_seconds, state_partitions)
    if trigger_seconds is None:
        query.awaitTermination()
    return query
