"""Physical plans: built-in expressions only, pruned scans, bounded per-group work."""

import re

import pytest

from support import data_dir
from streamtally.plans import ledger, quality, rank_files, ranking, words

BATCH_JOBS = [
    ranking.entries_valid, ranking.entries_rejected, ranking.type_counts, ranking.bucket_counts,
    ranking.type_bucket_counts, ranking.type_totals_merged, ranking.interval_type_deltas,
    ranking.type_running_totals, ranking.interval_offset_ranges, ranking.ledger_from_batch_ranges,
    ranking.partition_record_summary, ledger.consumer_lag, ledger.records_resumed, ledger.backward_moves,
    words.word_counts, words.interval_word_preview, words.word_running_totals, words.document_clause_counts,
    words.approx_distinct_words, rank_files.rank_file_numbered, rank_files.rank_file_chunks,
    rank_files.rank_file_type_counts, quality.rejection_reasons, quality.producer_retries,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_and_no_single_partition_exchange(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only partial aggregates (one row per task) may be gathered into one partition.
            assert "partial_" in lines[i + 1], lines[i : i + 2]


def test_counts_read_only_the_columns_they_need(spark):
    plan = plan_text(ranking.type_counts(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<topic:string,partition_id:int,record_offset:bigint,value:binary>"]
    assert "partial_count" in plan


def test_preview_limits_each_group_before_the_shuffle(spark):
    plan = plan_text(words.interval_word_preview(spark, data_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_resume_broadcasts_the_small_position_table(spark):
    plan = plan_text(ledger.records_resumed(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_heavy_hitters_use_arrow_batches_not_row_udfs(spark):
    plan = plan_text(words.approx_heavy_words(spark, data_dir("sf0.01")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython", plan)


def test_record_de_duplication_hashes_instead_of_sorting(spark):
    plan = plan_text(ranking.type_counts(spark, data_dir("sf0.01")))
    assert "SortAggregate" not in plan


def test_numbering_never_windows_a_whole_file(spark):
    plan = plan_text(rank_files.rank_file_numbered(spark, data_dir("sf0.01")))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for keys, order in windows:
        names = [k.split("#")[0].strip() for k in keys.split(",")]
        if names == ["file_name"]:
            # Only the per-span prefix (one row per span of blocks) may be keyed by file alone.
            assert order.strip().startswith("_span"), (keys, order)
