"""Which records a stream has met, as one bitmap for each block of offsets.

A consumer can land copies of a record long after the first one, so a stream that counts records
has to remember all of them.  A bit for each offset does that in an eighth of a byte.  The bitmaps are
state of the stream: a batch reads and writes those of its own blocks, however long the stream has
run, and a restart from the checkpoint continues them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamtally.operators.offsets import PARTITION_KEY

BLOCK_BITS = 15


def _bitmap(state: GroupState) -> np.ndarray:
    if state.exists:
        return np.frombuffer(state.get[0], np.uint8).copy()
    return np.zeros((1 << BLOCK_BITS) // 8, np.uint8)


def mark_new(bits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Set the bits of ``offsets`` of one block; true for each offset's first row if its bit was not set."""
    place = offsets & ((1 << BLOCK_BITS) - 1)
    byte, bit = place >> 3, (1 << (place & 7)).astype(np.uint8)
    new = np.zeros(len(place), bool)
    new[np.unique(place, return_index=True)[1]] = True
    new &= (bits[byte] & bit) == 0
    np.bitwise_or.at(bits, byte, bit)
    return new


def _blocks(records: DataFrame):
    return records.withColumn("block", F.shiftright("record_offset", BLOCK_BITS)).groupBy(*PARTITION_KEY, "block")


def first_deliveries(records: DataFrame) -> DataFrame:
    """The rows of a record stream without copies of records that it has already brought."""
    columns = records.columns

    def run(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bits = _bitmap(state)
        for part in rows:
            new = part.loc[mark_new(bits, part["record_offset"].to_numpy()), columns]
            if len(new):
                yield new
        state.update((bits.tobytes(),))

    return _blocks(records).applyInPandasWithState(run, records.schema, "bits binary", "append", GroupStateTimeout.NoTimeout)


def live_counts(records: DataFrame, key: str) -> DataFrame:
    """Counts of ``key`` for each block of offsets, kept in the stream's state with the block's bitmap.

    ``key`` is null where a record does not count.  Every batch gives the counts that it changed, as (topic,
    partition_id, block, ``key``, cnt); they only grow.
    """
    kind = records.schema[key].dataType.simpleString()

    def run(block: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bits, counts = _bitmap(state), dict(zip(*state.get[1:])) if state.exists else {}
        changed = set()
        for part in rows:
            new = part.loc[mark_new(bits, part["record_offset"].to_numpy()), key].dropna()
            for value, n in new.value_counts().items():
                value = value if kind == "string" else int(value)
                counts[value] = counts.get(value, 0) + int(n)
                changed.add(value)
        state.update((bits.tobytes(), list(counts), list(counts.values())))
        if changed:
            yield pd.DataFrame([(*block, value, counts[value]) for value in changed], columns=[*PARTITION_KEY, "block", key, "cnt"])

    schema = f"topic string, partition_id int, block bigint, {key} {kind}, cnt bigint"
    state = f"bits binary, keys array<{kind}>, counts array<bigint>"
    return _blocks(records).applyInPandasWithState(run, schema, state, "update", GroupStateTimeout.NoTimeout)
