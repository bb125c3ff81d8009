"""Shared test helpers: where the test tables live and which ones exist."""

import os

TABLES = [
    "ranking_records", "word_lines", "rank_file_lines", "offset_commits", "publish_requests",
    "topic_partitions", "batch_reads", "type_totals", "bucket_totals", "events", "documents",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
