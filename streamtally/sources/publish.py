"""Publishing ranking file lines to a topic, in bursts.

Each record is ``(topic, key, value)``: the key is the line's 0-based
number in its file and the value the line itself.  Records carry the
request and the burst (chunk) they belong to.

Targets are a Kafka cluster (:func:`streamtally.sources.topics.write_kafka`,
acknowledged by all in-sync replicas) or a folder that lands the records
as Parquet, partitioned by topic, which the record-file stream reader can
then consume.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.offsets import PARTITION_KEY
from streamtally.operators.prefix import exclusive_prefix_sum
from streamtally.operators.records import RECORD_SCHEMA
from streamtally.sources.topics import write_kafka

RECORD_ORDER = ["request_id", "chunk_id", "line_no"]


def ordered_for_sending(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """All records of a request in one task, in the order of its chunks and lines.

    A request is what has to be sent in order, so it is the unit of serial work; different
    requests go out side by side.  The sort spills to disk, so a long file needs no more
    memory.  The topic comes first because a write partitioned by topic would otherwise sort anew.
    """
    dealt = records.repartition(partitions, "request_id") if partitions else records.repartition("request_id")
    return dealt.sortWithinPartitions("topic", *RECORD_ORDER)


def publish_to_folder(records: DataFrame, folder: str) -> None:
    """Land records as Parquet under ``folder``, one sub-folder per topic."""
    ordered_for_sending(records).write.mode("append").partitionBy("topic").parquet(folder)


def topic_records(requests: DataFrame, numbered: DataFrame, partitions: int = 4) -> DataFrame:
    """Records as the topics hold them once every request has published all lines of its file.

    ``requests`` has ``request_id``, ``file_name``, ``topic`` and ``requested_at``; those for files without lines
    publish nothing.  A request goes to one partition of its topic, its lines in order and after those of earlier requests.
    Offsets follow from the number of lines before a request, so no task has to see a whole topic.
    """
    sizes = numbered.groupBy("file_name").agg(F.count("*").alias("_n"))
    placed = requests.join(sizes, "file_name").withColumn("partition_id", F.pmod(F.hash("request_id"), F.lit(partitions)))
    placed = exclusive_prefix_sum(placed, PARTITION_KEY, "request_id", "_n", "_first")
    sent = numbered.join(placed.select("file_name", *PARTITION_KEY, "_first", "requested_at"), "file_name")
    return sent.select(
        *PARTITION_KEY,
        (F.col("_first") + F.col("line_no")).alias("record_offset"),
        F.col("key").cast("binary").alias("key"),
        F.col("line").cast("binary").alias("value"),
        F.col("requested_at").alias("ts"),
        F.lit(0).alias("ts_type"),
    ).select(*RECORD_SCHEMA.names)


def land_topics(records: DataFrame, folder: str) -> None:
    """Write records as a consumer of the topics would land them, in the order of their offsets."""
    position = [*PARTITION_KEY, "record_offset"]
    records.repartitionByRange(*position).sortWithinPartitions(*position).write.parquet(folder)


def publish_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send records to Kafka with ``acks=all`` and an idempotent producer."""
    write_kafka(ordered_for_sending(records), bootstrap_servers, acks="all")


def publish_in_bursts(records: DataFrame, send, pause_s: float = 0.0) -> int:
    """Send records burst by burst: every request's chunk 0, then chunk 1, and so on.

    ``send`` writes one DataFrame (for example ``publish_to_folder`` bound to
    a folder).  Each round is one distributed write; ``pause_s`` seconds
    pass between rounds, so the topic receives the file in paced bursts.
    Only the list of chunk numbers reaches the driver.  Returns the number
    of rounds sent.
    """
    rounds = [r[0] for r in records.select("chunk_id").distinct().orderBy("chunk_id").collect()]
    for i, chunk in enumerate(rounds):
        send(records.where(F.col("chunk_id") == F.lit(chunk)))
        if pause_s > 0 and i + 1 < len(rounds):
            time.sleep(pause_s)
    return len(rounds)
