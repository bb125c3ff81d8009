"""Expected results of the jobs, stated as DuckDB SQL over the same tables.

Each ``sql/<job>.sql`` file states in plain SQL what the job of the same
name returns, with the feed tables registered as views under their own
names.  They exist to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(job: str) -> str:
    """The SQL stating what ``job`` returns."""
    return resources.files("streamtally.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_expected_sql() -> list[str]:
    """Names of all jobs that have an SQL statement of their result."""
    folder = resources.files("streamtally.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
