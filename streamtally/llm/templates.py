"""Benchmark decontamination by templates.

A benchmark question that was given other numbers, names or units still has its template: the
same words with typed placeholders for what changed.  Documents and benchmark items are both
turned into templates, and runs of template tokens are hashed and joined.  A run matches when
its slots are consistent, that is, when what was equal in the item is equal in the document.  One such run can be
a common turn of phrase, so a document only counts when runs in the order of the item cover most of the item.

* A number is a word of digits, with inner points, commas, colons and slashes.
* A unit is a known unit of measure right after a number.
* A name is a capitalised word.  At the beginning of a sentence it can be any word, so runs with such
  words are compared both ways: as they stand, and with all of them taken as names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.wordhash import U64, byte_class, hash_spans, mix, small_batches, text_bytes, word_hashes, word_spans

WINDOW = 8  # template tokens compared at a time
SHORTEST = 5  # items of fewer tokens say too little to identify them
BAND = 16  # words that can be added or left out between runs
COVERED = 50  # percent of an item's runs that a document must hold in sequence
SLOTS = 1 << 22  # bits of the filter of benchmark windows that every task holds

# Units of measure and currencies that can follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters mg g kg t lb lbs oz "
    "gram grams kilogram kilograms pound pounds tonne tonnes ml cl l litre litres liter liters s sec min h hr second seconds "
    "minute minutes hour hours day days week weeks month months year years percent degrees usd eur gbp dollar dollars euro euros cents"
).split()

_LETTERS = bytes(range(ord("a"), ord("z") + 1))
_NOT_WORD = ~(byte_class(b"0123456789" + _LETTERS + _LETTERS.upper()) | (np.arange(256) >= 128))
_DIGIT, _CAPITAL = byte_class(b"0123456789"), byte_class(_LETTERS.upper())
_SMALL = byte_class(_LETTERS) | (np.arange(256) >= 128)
_STOP, _INNER = byte_class(b".!?:\n"), byte_class(b".,:/")
_NUMBER, _UNIT, _NAME = mix(np.array([1, 2, 3], dtype=U64))

WINDOW_SCHEMA = "id long, window long, size int, place long, slots array<long>"


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template tokens of all texts, the words behind placeholders (0: none), where each text begins, and the words that may be names.

    Those are the capitalised words at the beginning of a sentence, for which the tokens hold the word itself.
    """
    data, at = text_bytes(texts)
    starts, ends = word_spans(data, at, _NOT_WORD)
    text = np.searchsorted(at, starts, side="right")
    number = _DIGIT[data[starts]]
    follows = np.zeros(len(starts), dtype=bool)
    follows[1:] = text[1:] == text[:-1]
    # 3.5 or 12:30 is one number.
    part = np.zeros(len(starts), dtype=bool)
    part[1:] = follows[1:] & number[1:] & number[:-1] & (starts[1:] == ends[:-1] + 1)
    part[part] = _INNER[data[starts[part] - 1]]
    keep = np.flatnonzero(~part)
    last = np.append(keep[1:], len(starts)) - 1 if len(keep) else keep
    starts, ends, number, follows = starts[keep], ends[last], number[keep], follows[keep]
    own = hash_spans(data, starts, ends)
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    inside = follows.copy()
    inside[1:] &= stops[starts[1:]] == stops[ends[:-1]]
    second = data[np.minimum(starts + 1, len(data) - 1)] if len(data) else data
    capital = _CAPITAL[data[starts]] & (ends > starts + 1) & _SMALL[second]
    name = inside & capital
    unit = np.zeros(len(starts), dtype=bool)
    unit[1:] = follows[1:] & number[:-1] & np.isin(own[1:], _UNIT_HASHES)
    tokens = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], own)
    return tokens, np.where(number | unit | name, own, U64(0)), np.searchsorted(starts, at), np.where(capital & ~inside & ~unit, own, U64(0))


_UNIT_HASHES = word_hashes(pa.array(UNITS))[0]


def _windows(size: int, whole: bool, wanted: np.ndarray | None):
    """Runs of ``size`` tokens; with ``whole`` only of texts that have no more than that."""

    def runs(batch: pa.RecordBatch, tokens: np.ndarray, slots: np.ndarray, at: np.ndarray, among: np.ndarray | None) -> pa.RecordBatch:
        """The wanted runs, or only those of them that hold a token of ``among``."""
        n = len(tokens) - size + 1
        acc = tokens[:n].copy()
        for k in range(1, size):
            acc = mix(acc * U64(0x9E3779B97F4A7C15) + tokens[k : k + n])
        text = np.searchsorted(at, np.arange(n), side="right") - 1
        words = np.concatenate([[0], np.cumsum(slots == 0)])
        good = (np.arange(n) + size <= at[text + 1]) & (2 * (words[size:] - words[:-size]) >= size)
        if among is not None:
            held = np.concatenate([[0], np.cumsum(among)])
            good &= held[size:] > held[:-size]
        if whole:
            good &= (at[text + 1] - at[text]) == size
        if wanted is not None:
            good &= wanted[(acc % U64(SLOTS)).astype(np.int64)]
        found = np.flatnonzero(good)
        values = [[v for v in slots[i : i + size].view(np.int64).tolist() if v] for i in found.tolist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(text[found])).cast(pa.int64()), pa.array(acc[found].view(np.int64)), pa.array(np.full(len(found), size), pa.int32()), pa.array(found - at[text[found]]), pa.array(values, pa.list_(pa.int64()))],
            names=["id", "window", "size", "place", "slots"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens, slots, at, first = template(batch.column("text"))
            if len(tokens) >= size:
                yield runs(batch, tokens, slots, at, None)
                yield runs(batch, np.where(first > 0, _NAME, tokens), np.where(first > 0, first, slots), at, first > 0)

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold the template of a benchmark item, or most of it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.  Returns a row for each
    matching document: ``doc_id``, ``n_windows`` (its matching runs of eight template tokens) and
    ``item_ids`` (sorted).  Items of five to seven tokens must match whole; shorter ones, null
    and empty texts match nothing.  Rows without an id are ignored.
    """
    items = benchmark.select(F.col("item_id").alias("id"), "text").where("id is not null")
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    sizes = range(SHORTEST, WINDOW + 1)
    known = [items.mapInArrow(_windows(s, s < WINDOW, None), WINDOW_SCHEMA) for s in sizes]
    found = []
    for size, windows in zip(sizes, known):
        # At most SLOTS values reach the driver; the join below is exact.
        slots = windows.select(F.col("window").bitwiseAND(SLOTS - 1).alias("slot")).distinct().toPandas()["slot"]
        if len(slots):
            wanted = np.zeros(SLOTS, dtype=bool)
            wanted[slots.to_numpy()] = True
            item = windows.select("window", F.col("id").alias("item_id"), F.col("slots").alias("item_slots"), F.col("place").alias("item_place")).distinct()
            item = item.join(item.groupBy("item_id").agg(F.countDistinct("item_place").alias("n_item")), "item_id")
            found.append(texts.mapInArrow(_windows(size, False, wanted), WINDOW_SCHEMA).join(item, "window"))
    if not found:
        return texts.limit(0).select(F.col("id").cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_windows"), F.array().cast("array<long>").alias("item_ids"))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    # The slots of the item determine those of the document.
    consistent = F.size(F.array_distinct(F.arrays_zip("item_slots", "slots"))) == F.size(F.array_distinct("item_slots"))
    # Runs that follow each other as in the item lie at about the same distance from it; every distance is in two bands.
    band = F.floor((F.col("place") - F.col("item_place")) / BAND)
    near = matches.where(consistent).select("id", "item_id", "size", "place", "item_place", "n_item", F.explode(F.array(band, band + 1)).alias("band"))
    held = near.groupBy("id", "item_id", "size", "band").agg(F.countDistinct("item_place").alias("n"), F.first("n_item").alias("n_item"), F.collect_set("place").alias("places"))
    return (
        held.where(F.col("n") * 100 >= F.col("n_item") * COVERED)
        .select("id", "item_id", "size", F.explode("places").alias("place"))
        .groupBy(F.col("id").alias("doc_id"))
        .agg(F.countDistinct("size", "place").alias("n_windows"), F.sort_array(F.collect_set("item_id")).cast("array<long>").alias("item_ids"))
    )
