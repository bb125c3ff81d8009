"""Packing token sequences with minimum bin slack.

Documents are cut at every full window; what is left of each, less than a window, is placed whole
wherever possible:

1. The longest piece left opens a window.  Subset sums over the lengths left, kept as the bits of
   one integer, tell how close to full it can get; going back through the sums gives the
   lengths and how many of each.
2. The window is repeated as long as there are pieces for it.
3. If no choice of pieces fills a window, one more piece is cut to fill it, and its rest stays.
4. The last pieces fill sequences whose lengths are powers of two, as those need no padding.

A task packs its own documents, some million tokens at a time, so nothing is shuffled and memory
does not depend on the size of the table.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.wordhash import small_batches

BLOCK_TOKENS = 1 << 22  # that a task packs together

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# Where byte-level tokenizers split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_SPACE = re.compile(r"\s{1000}")


def fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """The lengths, and how many of each, whose sum comes closest to ``room`` without passing it."""
    within, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left > 0 and not sums >> room & 1:
            lot = min(lot, left)
            steps.append((length, lot, sums))
            sums |= sums << length * lot & within
            left, lot = left - lot, lot * 2
    total, chosen = sums.bit_length() - 1, {}
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + lot
            total -= length * lot
    return chosen


def pack_lengths(tokens: Sequence[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with so many tokens each."""
    pieces, left, sequence = [], {}, 0
    for doc, n in enumerate(tokens):
        whole = n - n % window
        for start in range(0, whole, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
        if n > whole:
            left.setdefault(n - whole, []).append((doc, whole))

    def place(length: int, part: int, offset: int) -> int:
        doc, start = left[length].pop()
        if not left[length]:
            del left[length]
        if part < length:
            left.setdefault(length - part, []).append((doc, start + part))
        pieces.append((doc, start, part, sequence, offset))
        return offset + part

    while left:
        counts = Counter({length: len(found) for length, found in left.items()})
        longest = Counter([max(counts)])
        chosen = longest + Counter(fullest(counts - longest, window - max(counts)))
        room = window - sum(chosen.elements())
        others = counts - chosen
        if room and not others:
            break
        need = chosen + Counter([max(others)] if room else [])
        for _ in range(min(counts[length] // n for length, n in need.items())):
            offset = 0
            for length in sorted(chosen.elements(), reverse=True):
                offset = place(length, length, offset)
            if room:
                place(max(others), room, offset)
            sequence += 1

    total = sum(length * len(found) for length, found in left.items())
    while total:
        size, offset = 1 << total.bit_length() - 1, 0
        while offset < size:
            offset = place(max(left), min(max(left), size - offset), offset)
        total, sequence = total - size, sequence + 1
    return pieces


@lru_cache(maxsize=1)
def _encoders(path: str):
    """The tokenizer of a file, and a faster one with the same vocabulary."""
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Vocabulary files write each byte as a printable character: itself, or the next one from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    return tokenizer, Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def token_ids(texts: Sequence[str | None], path: str) -> list[bytes]:
    """The ids of whole texts as unsigned little-endian 32-bit numbers; null counts as empty.

    ``path`` is a byte-level tokenizer file whose merges are in the order of their ids.  Its own encoder takes
    five times as long as the one used here, which in turn can't take very long runs of white space.
    """
    plain, fast = _encoders(path)
    encode = lambda text: plain.encode(text, add_special_tokens=False).ids if _LONG_SPACE.search(text) else fast.encode_ordinary(text)
    return [array("I", encode(text or "")).tobytes() for text in texts]


def _packed(path: str, end: int, window: int):
    def block(doc_ids: list, ids: list[bytes], first: int) -> pa.RecordBatch:
        tokens = [len(i) // 4 for i in ids]
        docs, starts, lengths, sequences, offsets = zip(*pack_lengths(tokens, window))
        parts = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(docs, starts, lengths)]
        columns = [[doc_ids[d] for d in docs], starts, lengths, parts, [tokens[d] for d in docs], [first + s for s in sequences], offsets]
        types = [pa.binary() if c is parts else pa.int64() for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[field.split()[0] for field in SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop, doc_ids, ids, size = array("I", [end]).tobytes(), [], [], 0
        first = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, size=1 << 20):
            doc_ids += batch.column("doc_id").to_pylist()
            ids += [found + stop for found in token_ids(batch.column("text").to_pylist(), path)]
            size += sum(map(len, ids[-batch.num_rows :]))
            if size >= 4 * BLOCK_TOKENS:
                yield block(doc_ids, ids, first)
                first, doc_ids, ids, size = first + size, [], [], 0
        if ids:
            yield block(doc_ids, ids, first)

    return run


def pack(docs: DataFrame, tokenizer: str, end: int = 0, window: int = 1024) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; others are ignored, whatever their names.  ``tokenizer`` is the path
    of a byte-level tokenizer file that every executor can read; each document is followed by the id
    ``end``.  Returns the pieces: ``doc_id``, ``start`` and ``length`` in the document's tokens, ``ids``
    (unsigned little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    Every sequence is full, but for at most one of each smaller power of two for each block of documents.
    A null or empty text is its end alone.  Repeated rows are packed each, and rows without an id too.  Texts
    of any length are packed whole.  An empty table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_packed(tokenizer, end, window), SCHEMA)
