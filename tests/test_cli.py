"""The command line runs a named job over a feed folder and writes its result."""

import pytest

from support import data_dir
from streamtally.__main__ import BATCH_JOBS, main


def test_batch_job_writes_parquet(spark, scratch):
    assert main(["batch", "bucket_counts_backfill", data_dir("sf0.001"), f"{scratch}/out"]) == 0
    rows = {r.dur_type: r.cnt for r in spark.read.parquet(f"{scratch}/out").collect()}
    expected = {r.dur_type: r.cnt for r in BATCH_JOBS["bucket_counts_backfill"](spark, data_dir("sf0.001")).collect()}
    assert rows == expected and sum(rows.values()) > 0


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["batch", "no_such_job", "/nowhere", "/nowhere"])
