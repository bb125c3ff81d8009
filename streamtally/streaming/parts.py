"""Stored tables that grow with every batch, kept in parts.

A batch writes what it adds as a part of its own and leaves the other parts where they are.  As soon as
there are ``FANOUT`` parts of one size they become one of the next, so a row is rewritten once for each
time the table has grown by that factor, and the number of parts grows with its logarithm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from streamtally.streaming.store import CommitStore

FANOUT = 8


def _folders(last: dict | None, name: str) -> dict[str, str]:
    return {} if last is None else {n: path for n, path in last["tables"].items() if n.startswith(f"{name}.")}


def read_parts(store: CommitStore, last: dict | None, name: str) -> DataFrame | None:
    """The rows of all parts of table ``name`` as of ``last``; None before the first."""
    folders = _folders(last, name)
    return store.spark.read.parquet(*folders.values()) if folders else None


def add_part(
    store: CommitStore, last: dict | None, name: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame | str]:
    """The parts of table ``name`` once ``rows`` are added, to commit with the batch.

    ``merge`` turns the rows of several parts into those of one; doing so must not change what readers make of them.
    """
    kept, size = _folders(last, name), 0
    while len(equal := [n for n in kept if n.startswith(f"{name}.{size}.")]) >= FANOUT - 1:
        rows = merge(store.spark.read.parquet(*(kept.pop(n) for n in equal)).unionByName(rows))
        size += 1
    return {**kept, f"{name}.{size}.{0 if last is None else last['version'] + 1}": rows}
