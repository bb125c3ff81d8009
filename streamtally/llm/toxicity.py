"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.  Every
text is cut into short windows at word borders, and each window is compressed with
both: a window that the toxic dictionary makes shorter holds wording of toxic
documents.  A logistic curve, calibrated on labelled documents that the dictionaries
have not seen, turns the largest gains of a text into a score between 0 and 1.

The dictionaries hold words and word beginnings, most telling last, because zstandard refers to
the end of a dictionary most cheaply.  Toxic words are those that toxic documents use after
many different words while ordinary documents do not: a word that only occurs in
copies of one passage always follows the same word and says nothing about the class.
Both dictionaries are equally long, with zero bytes in place of the toxic words, so that what they
share is equally cheap to refer to and only toxic words change the length of a window.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
_WORD = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the weights of the logistic curve."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def windows(text: str | None) -> list[bytes]:
    """The whole text in small letters, cut at spaces into pieces of at most ``WINDOW`` bytes."""
    data = b" " + " ".join((text or "").lower().split()).encode() + b" "
    out, start, last = [], 0, len(data) - 1
    while start < last:
        cut = data.rfind(b" ", start + 1, start + WINDOW)
        cut = min(start + WINDOW, last) if cut < 0 else cut
        out.append(data[start : cut + 1])
        start = cut
    return out


@lru_cache(maxsize=4)
def _compressor(content: bytes):
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=14, chain_log=14, search_log=5, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=how).compress


def gains(text: str | None, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """What describes a text: bytes saved by the toxic dictionary in its best windows."""
    plain, other = _compressor(ordinary), _compressor(toxic)
    saved = sorted((len(plain(w)) - len(other(w)) for w in windows(text)), reverse=True) or [0]
    best = saved[:3] + [0] * (3 - len(saved))
    return np.array([1.0, best[0], best[1], best[2], sum(s >= 4 for s in saved) / len(saved), np.log(len(saved))])


def _stems(word: bytes) -> set[bytes]:
    """What a word is known by: itself and its beginnings, as insults come in many forms."""
    return {word, word[:5], word[:7]}


def _contexts(texts: Iterable[str], wanted: Container[bytes] | None = None) -> dict[bytes, int]:
    """For each stem, or each wanted one, how many different words stand before it.

    Stems are numbered, the words before them hashed, and both packed into integers, as sets of words would
    fill the driver's memory.
    """
    numbers: dict[bytes, int] = {}
    pairs = [np.zeros(0, np.int64)]
    for text in texts:
        words = _WORD.findall(text.lower().encode())
        found = {
            numbers.setdefault(stem, len(numbers)) << 32 | crc32(left)
            for left, word in zip([b"", *words], words)
            for stem in _stems(word)
            if wanted is None or stem in wanted
        }
        pairs.append(np.fromiter(found, np.int64, len(found)))
    stems, counts = np.unique(np.unique(np.concatenate(pairs)) >> 32, return_counts=True)
    names = list(numbers)
    return {names[i]: n for i, n in zip(stems.tolist(), counts.tolist())}


def _dictionaries(texts: list[str], labels: np.ndarray) -> tuple[bytes, bytes]:
    split = [[t for t, y in zip(texts, labels) if y == k] for k in (0, 1)]
    toxic = {stem: n for stem, n in _contexts(split[1]).items() if n >= 4}
    plain = _contexts(split[0], toxic)
    size = [sum(len(t) for t in part) + 1 for part in split]
    share = size[1] / sum(size)

    def tells(stem: bytes) -> bool:
        """Whether a stem is far more frequent in toxic text, and too often so for chance."""
        a, b = toxic[stem], plain.get(stem, 0)
        return a / size[1] > 20 * b / size[0] and a * -np.log(share) > 14

    found = sorted(filter(tells, toxic))
    # In this order a stem stands right before the longer ones that begin with it, which say the same.
    longest = [stem for stem, following in zip(found, [*found[1:], b""]) if not following.startswith(stem)]
    telling = b" " + b" ".join(sorted(longest, key=lambda stem: (toxic[stem], stem))) + b" "
    counts = Counter(w for t in split[0] for w in _WORD.findall(t.lower().encode()))
    common = b" ".join(sorted(counts, key=lambda w: (counts[w], w))[-1500:]) or b"ordinary text"
    return common + bytes(len(telling)), common + telling


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - w)
    return w


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = 2000) -> ToxicityModel:
    """Learn from documents ``(doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most ``toxic_rows`` toxic and three times as many ordinary documents are used, chosen by a
    hash of their id; three quarters train the dictionaries, the rest the calibration, which
    is then moved to the share of toxic ones among all labels.  Labels that are null or have no document are ignored.  Without a toxic or
    without an ordinary example every score is the share of toxic ones.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(toxic_rows).union(known.where("toxic = 0").orderBy(order).limit(3 * toxic_rows))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").toPandas()
    texts, y = sample["text"].tolist(), sample["toxic"].to_numpy(dtype=float)
    if not 0 < y.sum() < len(y):
        share = float(np.clip(y.mean() if len(y) else 0, 1e-6, 1 - 1e-6))
        return ToxicityModel(b"ordinary text", b"ordinary text", (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0, 0.0))
    fit = np.arange(len(y)) % 4 != 3
    ordinary, toxic = _dictionaries([t for t, f in zip(texts, fit) if f], y[fit])
    x = np.array([gains(t, ordinary, toxic) for t, f in zip(texts, fit) if not f]).reshape(-1, 6)
    weights = _logistic(x, y[~fit])
    n_toxic, n_all = known.agg(F.sum("toxic"), F.count("*")).first()
    weights[0] += np.log(n_toxic / max(n_all - n_toxic, 1)) - np.log(y.sum() / (len(y) - y.sum()))
    return ToxicityModel(ordinary, toxic, tuple(weights.tolist()))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score of a text between 0 and 1, higher when more likely toxic; null counts as empty."""
    weights = np.array(model.weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        raw = [float(gains(t, model.ordinary, model.toxic) @ weights) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))), dtype=float)

    return score(text)
