"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacity: pieces are placed from long to short, each in the open
sequence that it fills best.  When none has room, the sequence length with the least cost for each
token that it can still be filled with is opened.  At the end every sequence is cut down to the
cheapest permitted length that holds its contents.

Documents are dealt by hash into groups of a bounded size that are packed independently, so
the work spreads over any number of tasks; a group of tens of thousands of documents
leaves next to no room unused.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 40_000

# Sequence lengths in tokens and what a sequence of that length costs.  Costs grow slightly
# faster than lengths, as attention does.
LENGTHS = {2048: 2048.0, 4096: 4140.0, 8192: 8450.0, 16384: 17600.0}


def byte_tokens(text: Column | str) -> Column:
    """Tokens of a text in a byte-level vocabulary: its UTF-8 bytes and an end mark; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def best_fit(lengths: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece, and the final capacity of each bin."""
    sizes = sorted(costs)
    bins, room, used, content = np.zeros(len(lengths), np.int64), [], [], []
    left = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free = min((s for s in sizes if s >= size), key=lambda s: (costs[s] / max(1, min(s, left)), s))
            b = len(used)
            used.append(0)
        bins[i] = b
        used[b] += size
        left -= size
        if free > size:
            insort(room, (free - size, b))
    content = np.array(used, dtype=np.int64)
    cheapest = [min((s for s in sizes if s >= c), key=lambda s: (costs[s], s)) for c in content.tolist()]
    return bins, np.array(cheapest, dtype=np.int64)


def _pack(costs: Mapping[int, float]):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("length", "descending"), ("start", "ascending")])
        bins, capacity = best_fit(table["length"].to_numpy(), costs)
        order = np.argsort(bins, kind="stable")
        sorted_bins = bins[order]
        first = np.searchsorted(sorted_bins, sorted_bins)
        ends = np.cumsum(table["length"].to_numpy()[order])
        begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        table = table.take(pa.array(order))
        return pa.table(
            {
                "doc_id": table["doc_id"], "start": table["start"], "length": table["length"],
                "sequence_id": pa.array(table["pack"].to_numpy().astype(np.int64) * (1 << 32) + sorted_bins),
                "capacity": pa.array(capacity[sorted_bins] if len(order) else order),
                "position": pa.array(begins - begins[first] if len(order) else begins),
            }
        )

    return run


def pack(docs: DataFrame, length: Column, costs: Mapping[int, float] = LENGTHS) -> DataFrame:
    """Assign every document to training sequences.

    ``docs`` needs ``doc_id``; ``length`` is its number of tokens (null: 0).  ``costs`` gives the
    permitted sequence lengths and their costs.  Documents longer than the longest sequence are cut
    into pieces, none is dropped.  Returns a row for each piece: ``doc_id``, ``start`` (first token of
    the piece in its document), ``length``, ``sequence_id``, ``capacity`` of that sequence and
    ``position`` of the piece in it.  Repeated rows are packed each; an empty table gives no rows.
    """
    longest = max(costs)
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("tokens"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(longest).cast("long"))
    pieces = sized.select("doc_id", "tokens", F.explode(starts).alias("start")).select("doc_id", "start", F.least(F.col("tokens") - F.col("start"), F.lit(longest)).alias("length"))
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)).cast("int"))
    return dealt.groupBy("pack").applyInArrow(_pack(dict(costs)), "doc_id long, start long, length long, sequence_id long, capacity long, position long")
