"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

A batch of texts arrives from Arrow as one byte buffer, so words are found and
hashed with a few array operations over the buffer instead of a Python loop
over words.  ASCII capitals count as small letters.  Two different words share
a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A table of 256 flags that is true for the given bytes."""
    flags = np.zeros(256, dtype=bool)
    flags[list(pattern_bytes)] = True
    return flags


# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = byte_class(b" \t\n\x0b\x0c\r")


def _letter_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _letter_codes()


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, dtype=U64), np.full(n, _BASE_INVERSE, dtype=U64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U64), np.cumprod(down, dtype=U64)


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, as array operations need several times that."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross texts."""
    inside = ~separators[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[at] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, capitals folded."""
    out = np.empty(len(starts), dtype=U64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _WINDOW, side="right")))
        size = int(ends[j - 1] - base)
        up, down = _powers(_WINDOW if size <= _WINDOW else size)
        sums = np.zeros(size + 1, dtype=U64)
        np.cumsum(_CODES[data[base : base + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, per text, where its words begin (one entry more than texts)."""
    data, at = text_bytes(texts)
    starts, ends = word_spans(data, at, separators)
    return hash_spans(data, starts, ends), np.searchsorted(starts, at)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words of one text, sorted.

    A text of fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    acc = words[:n].copy()
    for k in range(1, size):
        acc = mix(acc * U64(_BASE) + words[k : k + n])
    return np.unique(mix(acc + U64(size)))
