"""Katz back-off language model over word pairs.

P(w | h) is the Good-Turing discounted relative frequency of w after h where the pair was seen, and
otherwise the probability of w alone times a back-off weight that makes the sum over all words exactly 1
(Katz, 1987).  Every word has pairs and a back-off weight of its own, however rare it is.  Alone it has its discounted
relative frequency, and the mass that discounting frees goes to the one event of an unknown word.

Counts are kept in tables with one row for each part of the keys.  Tasks count or look up a block of documents at
a time and send each key to the part that owns it, in sorted and compressed columns.  The most frequent words and
pairs, at most ``FREQUENT`` and ``COMMON``, are known to all tasks, which name such words by small numbers and ask for
none of these pairs.  A pair is owned together with its word or its context, unless that is frequent: the pairs of a
frequent one are spread over all parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import written
from streamtally.llm.wordhash import U64, mix, small_batches, word_hashes

FREQUENT = 1 << 16  # words that all tasks know
COMMON = 1 << 20  # pairs that all tasks know
BLOCK_TOKENS = 1_000_000
PART_BYTES = 16 << 20  # of text for each part of the tables, which one task holds whole
DISCOUNTED = 5  # counts up to this are discounted
NO_ID = -(1 << 63)  # stands for a null doc_id inside arrays
END, START = mix(np.array([7, 11], dtype=U64))

COUNT_SCHEMA = "part int, keys binary, counts binary"
PAIR_SCHEMA = "part int, words binary, contexts binary, counts binary"
ASK_SCHEMA = "part long, block long, words binary, word_docs binary, pairs binary, pair_docs binary, docs array<long>, tokens array<long>, known array<long>, base array<double>, score array<double>"
ANSWER_SCHEMA = "block long, at binary, docs array<long>, tokens array<long>, known array<long>, base array<double>, score array<double>"
ARROW = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}


def discounts(n_of: list[int]) -> np.ndarray:
    """Factor for counts 0 to 5 and, last, all larger ones; ``n_of[r - 1]`` keys occur r times.

    Where the counts of counts are too small or uneven for Good-Turing, half a count is taken off.
    """
    out = np.ones(DISCOUNTED + 2)
    tail = (DISCOUNTED + 1) * n_of[DISCOUNTED] / n_of[0] if n_of[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        seen = n_of[r - 1]
        d = ((r + 1) * n_of[r] / (r * seen) - tail) / (1 - tail) if seen and tail < 1 else -1.0
        out[r] = d if 0 < d < 1 else (r - 0.5) / r
    return out


def _discounted(factor: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts * factor[np.minimum(counts, DISCOUNTED + 1)]


def _blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_TOKENS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token keys and each token's document, for about ``size`` tokens at a time."""
    ids, keys, docs, n = [], [], [], 0
    for batch in small_batches(batches, size=2 << 20):
        words, at = word_hashes(batch.column("text"))
        rows = len(at) - 1
        tokens = np.insert(words, at[1:], END)
        keys.append(tokens)
        docs.append(np.repeat(np.arange(rows), np.diff(at) + 1) + sum(map(len, ids)))
        ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False) if "doc_id" in batch.schema.names else np.zeros(rows))
        n += len(tokens)
        if n >= size:
            yield np.concatenate(ids), np.concatenate(keys), np.concatenate(docs)
            ids, keys, docs, n = [], [], [], 0
    if n:
        yield np.concatenate(ids), np.concatenate(keys), np.concatenate(docs)


def _codes(keys: np.ndarray, docs: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of the token before each one in its document, and its own: the place of a frequent word, the key of any other."""
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    word = np.where(frequent[at] == keys, at.astype(U64), keys)
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[np.flatnonzero(np.diff(docs, prepend=-1))] = np.searchsorted(frequent, START)
    return before, word


def _pair(context: np.ndarray, word: np.ndarray, size: int) -> np.ndarray:
    """Key of each pair of codes: a number below ``size`` squared for two frequent words, else a hash."""
    both = (context < size) & (word < size)
    return np.where(both, context * U64(size) + word, mix(context * U64(0x9E3779B97F4A7C15) + word))


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mix(keys.astype(U64)) % U64(parts)).astype(np.int32)


def _packed(values: np.ndarray, ascending: bool = False) -> bytes:
    """64-bit numbers in little space: bytes of equal weight stand together, of steps if most values ascend."""
    values = values.view(np.int64)
    if ascending:
        values = np.diff(values, prepend=0)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return (2 * len(values) + ascending).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n, ascending = divmod(int.from_bytes(data[:8], "little"), 2)
    if not n:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    values = np.ascontiguousarray(planes.T).view(np.int64).ravel()
    return np.cumsum(values) if ascending else values


def _column(table: pa.Table, name: str) -> np.ndarray:
    """The values of a packed column in all rows."""
    return np.concatenate([np.zeros(0, np.int64), *(_unpacked(v.as_py()) for v in table[name])])


def _cut(part: np.ndarray, *columns: np.ndarray) -> dict[int, list[bytes]]:
    """The values of every column for each part that has some, packed; the first column ascends."""
    order = np.argsort(part, kind="stable")
    columns = [v[order] for v in columns]
    owners, starts = np.unique(part[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    return {int(p): [_packed(v[i:j], k == 0) for k, v in enumerate(columns)] for p, i, j in zip(owners, starts, ends)}


def _rows(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part that has values."""
    found = _cut(part, *columns.values())
    packed = [pa.array([v[k] for v in found.values()], pa.binary()) for k in range(len(columns))]
    return pa.RecordBatch.from_arrays([pa.array([*found], pa.int32()), *packed], names=["part", *columns])


def _pair_rows(part: np.ndarray, size: int, words: np.ndarray, contexts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows with the pairs of each part; those of rare contexts come last, as equally long numbers compress well."""
    order = np.argsort(contexts >= size, kind="stable")
    return _rows(part[order], words=words[order], contexts=contexts[order], **{k: v[order] for k, v in columns.items()})


def _batch(schema: str, columns: Iterable[Iterable]) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(v, ARROW[t]) for v, t in zip(columns, types)], names=[*names])


def _summed(major: np.ndarray, minor: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, and the sum of their counts."""
    if not len(major):
        return major, minor, counts
    order = np.lexsort((minor, major))
    major, minor = major[order], minor[order]
    first = np.flatnonzero(np.append(True, (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])))
    return major[first], minor[first], np.add.reduceat(counts[order], first)


def _word_counter(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, _ in _blocks(batches, 2 * BLOCK_TOKENS):
            found, counts = np.unique(keys, return_counts=True)
            yield _rows(_part(found, parts), keys=found, counts=counts)

    return run


def _word_total(table: pa.Table) -> pa.Table:
    keys, at = np.unique(_column(table, "keys").view(U64), return_inverse=True)
    counts = np.bincount(at, _column(table, "counts")).astype(np.int64)
    return pa.Table.from_batches([_rows(np.full(len(keys), table["part"][0].as_py()), keys=keys, counts=counts)])


def _pair_counter(parts: int, frequent: np.ndarray):
    size = len(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, docs in _blocks(batches, 2 * BLOCK_TOKENS):
            context, word = _codes(keys, docs, frequent)
            word, context, counts = _summed(word, context, np.ones(len(word), np.int64))
            owner = np.where(word < size, _pair(context, word, size), word)
            yield _pair_rows(_part(owner, parts), size, word, context, counts=counts)

    return run


def _pair_totals(size: int):
    def run(table: pa.Table) -> pa.Table:
        words, contexts, counts = _summed(_column(table, "words").view(U64), _column(table, "contexts").view(U64), _column(table, "counts"))
        return pa.Table.from_batches([_pair_rows(np.full(len(words), table["part"][0].as_py()), size, words, contexts, counts=counts)])

    return run


@dataclass(frozen=True)
class KatzModel:
    """All pairs, and what every task needs: the most frequent words and pairs, and the ends of a text."""

    pairs: DataFrame  # owned together with their context
    weigh: Callable[[pa.Table], dict[int, tuple[np.ndarray, ...]]]  # look-up tables of a part
    parts: int
    tokens: int
    types: int
    frequent: np.ndarray  # keys of frequent words, sorted
    frequent_counts: np.ndarray
    alone: np.ndarray  # log10 probability of each frequent word by itself
    backoff: np.ndarray  # log10 weight of each frequent word as a context
    common: np.ndarray  # keys of common pairs, sorted
    common_gains: np.ndarray
    word_discounts: np.ndarray
    unknown: float  # probability of an unknown word


def _statistics(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The counts that occur, ascending, and how many keys have each."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("counts"):
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in np.unique(_unpacked(packed.as_py()), return_counts=True)], names=["n", "keys"])

    rows = table.select("counts").mapInArrow(tally, "n long, keys long").groupBy("n").agg(F.sum("keys").alias("keys")).orderBy("n").toPandas()
    return rows["n"].to_numpy(np.int64), rows["keys"].to_numpy(np.int64)


def _first_counts(n: np.ndarray, keys: np.ndarray) -> list[int]:
    """How many keys occur once, twice and so on, as far as discounts need it."""
    return [int(keys[n == r].sum()) for r in range(1, DISCOUNTED + 2)]


def _least(n: np.ndarray, keys: np.ndarray, most: int) -> int:
    """The smallest count above 1 that at most ``most`` keys reach."""
    reach = np.cumsum(keys[::-1])[::-1]
    return max(2, int(n[reach > most].max(initial=0)) + 1)


def _at_least(table: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the words that occur so often, and of the end of a text."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, c in zip(batch.column("keys"), batch.column("counts")):
                keys, counts = _unpacked(k.as_py()), _unpacked(c.as_py())
                some = (counts >= least) | (keys.view(U64) == END)
                yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(counts[some])], names=["key", "n"])

    rows = table.mapInArrow(pick, "key long, n long").toPandas()
    return rows["key"].to_numpy(np.int64).view(U64), rows["n"].to_numpy(np.int64)


def _context_weights(total: np.ndarray, kept: np.ndarray, lower: np.ndarray, unknown: float) -> tuple[np.ndarray, np.ndarray]:
    """What the counts after a context are divided by, and its back-off weight.

    Where no count is small enough to be discounted, one more occurrence is left to words not seen there.
    """
    total = total + (kept >= total)
    return total, (1 - kept / total) / np.maximum(1 - lower, unknown)


def fit(docs: DataFrame) -> KatzModel:
    """Learn from the column ``text`` of all rows; a null text counts as empty, that is, as an end alone."""
    parts = 16 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    texts = docs.select("text")
    words = written(texts.mapInArrow(_word_counter(parts), COUNT_SCHEMA).groupBy("part").applyInArrow(_word_total, COUNT_SCHEMA), "words")
    occurring = _statistics(words)
    tokens, types, n_of = int(occurring[0] @ occurring[1]), int(occurring[1].sum()), _first_counts(*occurring)
    least = _least(*occurring, FREQUENT)
    keys, counts = _at_least(words, least)
    # The end of a text is no context and its start no word, so neither has a count in the tables of rare ones.
    rest = keys != END
    keys, counts = np.append(keys[rest], [START, END]), np.append(counts[rest], [0, counts[~rest].sum()])
    order = np.argsort(keys)
    frequent, frequent_counts = keys[order], counts[order]
    size = len(frequent)
    word_discounts = discounts(n_of)
    small = np.arange(1, DISCOUNTED + 1)
    unknown = (1 + float(small * (1 - word_discounts[small]) @ np.array(n_of[:DISCOUNTED]))) / (tokens + 1)
    alone = lambda n: _discounted(word_discounts, n) / (tokens + 1)

    pairs = written(texts.mapInArrow(_pair_counter(parts, frequent), PAIR_SCHEMA).groupBy("part").applyInArrow(_pair_totals(size), PAIR_SCHEMA), "pairs")
    occurring = _statistics(pairs)
    pair_discounts = discounts(_first_counts(*occurring))
    # Both words of a common pair are frequent.
    least = max(least, _least(*occurring, COMMON))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Context, word and count of the pairs of each part, and how often the word occurs at all."""
        for batch in batches:
            for i in range(batch.num_rows):
                context, word, seen = (_unpacked(batch.column(c)[i].as_py()) for c in ("contexts", "words", "counts"))
                context, word = context.view(U64), word.view(U64)
                # All pairs of a word that is not frequent are here, and every token ends one pair.
                _, at = np.unique(word, return_inverse=True)
                here = np.bincount(at, seen).astype(np.int64)[at] if len(at) else seen
                often = word < size
                here[often] = frequent_counts[word[often].astype(np.int64)]
                yield context, word, seen, here

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, size))
        for context, _, seen, here in read(batches):
            own = context < size
            at = context[own].astype(np.int64)
            for i, w in enumerate((seen, _discounted(pair_discounts, seen), alone(here))):
                sums[i] += np.bincount(at, w[own], size)
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (some, *sums[:, some])], names=["context", "total", "kept", "lower"])

    by_context = pairs.mapInArrow(masses, "context long, total double, kept double, lower double").groupBy("context").agg(F.sum("total").alias("total"), F.sum("kept").alias("kept"), F.sum("lower").alias("lower")).toPandas()
    sums = (np.bincount(by_context["context"].to_numpy(np.int64), by_context[c], size) for c in ("total", "kept", "lower"))
    frequent_totals, frequent_backoff = _context_weights(*sums, unknown)

    def gains(seen: np.ndarray, total: np.ndarray, backoff: np.ndarray, here: np.ndarray) -> np.ndarray:
        return np.log10(_discounted(pair_discounts, seen) / total / backoff / alone(here))

    def by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context, word, seen, here in read(batches):
            owner = np.where(context < size, _pair(context, word, size), context)
            yield _pair_rows(_part(owner, parts), size, word, context, counts=seen, here=np.where(word < size, 0, here))

    def weigh(table: pa.Table) -> dict[int, tuple[np.ndarray, ...]]:
        """By kind of key: counts and back-off weights (log10) of rare words; what a seen pair adds to the score of its words."""
        context, word, seen, here = (_column(table, c) for c in ("contexts", "words", "counts", "here"))
        context, word = context.view(U64), word.view(U64)
        often = word < size
        here[often] = frequent_counts[word[often].astype(np.int64)]
        known, at = np.unique(context, return_inverse=True)
        count = np.bincount(at, seen, len(known))
        total, backoff = _context_weights(count, *(np.bincount(at, w, len(known)) for w in (_discounted(pair_discounts, seen), alone(here))), unknown)
        often = known < size
        place = known[often].astype(np.int64)
        total[often], backoff[often] = frequent_totals[place], frequent_backoff[place]
        pair, gain, rare = _pair(context, word, size), gains(seen, total[at], backoff[at], here), known[~often]
        order = np.argsort(pair)
        return {1: (rare, count[~often].astype(np.int64), np.log10(backoff[~often])), 2: (pair[order], gain[order])}

    def most_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context, word, seen, _ in read(batches):
            yield pa.RecordBatch.from_arrays([pa.array(v[seen >= least].view(np.int64)) for v in (context, word, seen)], names=["context", "word", "seen"])

    common = pairs.mapInArrow(most_common, "context long, word long, seen long").toPandas()
    context, word, seen = (common[c].to_numpy(np.int64) for c in ("context", "word", "seen"))
    keys = _pair(context.view(U64), word.view(U64), size)
    order = np.argsort(keys)
    common_gains = gains(seen, frequent_totals[context], frequent_backoff[context], frequent_counts[word])[order]
    # The start of a text is a context but never a word.
    log_alone = np.log10(alone(np.maximum(frequent_counts, 1)))
    owned = pairs.mapInArrow(by_owner, PAIR_SCHEMA + ", here binary")
    return KatzModel(owned, weigh, parts, tokens, types, frequent, frequent_counts, log_alone, np.log10(frequent_backoff), keys[order], common_gains, word_discounts, unknown)


def _look_up(keys: np.ndarray, table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Value of each key, 0 where the sorted table lacks it."""
    if not len(table):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], 0)


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score each text of ``docs`` (``doc_id``, ``text``; null: empty).

    Returns for every row ``doc_id``, ``n_tokens`` (words and an end), ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability with add-one word frequencies) and ``score`` (log10 probability
    of the model).  An empty table gives an empty result.
    """
    parts, size = model.parts, len(model.frequent)
    plain = {k: v for k, v in vars(model).items() if not isinstance(v, DataFrame)}
    base_total = np.log10(model.tokens + model.types + 1)

    def word_scores(counts: np.ndarray) -> np.ndarray:
        return np.log10(np.where(counts > 0, _discounted(plain["word_discounts"], counts) / (plain["tokens"] + 1), plain["unknown"]))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (ids, keys, docs) in enumerate(_blocks(batches)):
            block = (TaskContext.get().partitionId() << 32) + number
            before, word = _codes(keys, docs, plain["frequent"])
            n = len(ids)
            # What needs no table: frequent words, as such and as contexts, and common pairs.
            own, led = word < size, before < size
            at, led_at = word[own].astype(np.int64), before[led].astype(np.int64)
            known = np.bincount(docs[own], plain["frequent_counts"][at] > 0, n).astype(np.int64)
            base = np.bincount(docs[own], np.log10(plain["frequent_counts"][at] + 1), n)
            local = np.bincount(docs[own], plain["alone"][at], n) + np.bincount(docs[led], plain["backoff"][led_at], n)
            tokens = np.bincount(docs, minlength=n)
            rare = np.flatnonzero(~own)
            rare = rare[np.argsort(keys[rare])]
            words = _cut(_part(keys[rare], parts), keys[rare], docs[rare])
            pair = _pair(before, word, size)
            order = np.argsort(pair)
            pair, owner, docs = pair[order], np.where(led, pair, before)[order], docs[order]
            local += np.bincount(docs, _look_up(pair, plain["common"], plain["common_gains"]), n)
            left = _look_up(pair, plain["common"], np.ones(len(plain["common"]))) == 0
            pairs = _cut(_part(owner[left], parts), pair[left], docs[left])
            asked = sorted({*words, *pairs})
            none = [None] * len(asked)
            columns = [[-1 - block, *asked], [block] * (len(asked) + 1)]
            columns += [[None, *(found[p][k] if p in found else None for p in asked)] for found in (words, pairs) for k in (0, 1)]
            columns += [[v, *none] for v in (ids, tokens, known, base - tokens * base_total, local)]
            yield _batch(ASK_SCHEMA, columns)

    def answer(asked: pa.Table, tables: pa.Table) -> pa.Table:
        found = plain["weigh"](tables) if len(tables) else {}
        none = np.zeros(0, U64)
        rare, counts, backoff = found.get(1, (none, none, none))
        out = []
        for row in range(len(asked)):
            block, own = asked["block"][row].as_py(), asked["docs"][row]
            if own.is_valid:
                out.append((block, None, *(asked[c][row].values.to_numpy(zero_copy_only=False) for c in ("docs", "tokens", "known", "base", "score"))))
                continue
            keys, word_docs, pairs, pair_docs = (_unpacked(v) if (v := asked[c][row].as_py()) else none.view(np.int64) for c in ("words", "word_docs", "pairs", "pair_docs"))
            docs, at = np.unique(np.append(word_docs, pair_docs), return_inverse=True)
            of_words, of_pairs = at[: len(keys)], at[len(keys) :]
            add = lambda to, v: np.bincount(to, v, len(docs))
            n = _look_up(keys.view(U64), rare, counts)
            score = add(of_words, word_scores(n) + _look_up(keys.view(U64), rare, backoff)) + add(of_pairs, _look_up(pairs.view(U64), *found.get(2, (none, none))))
            out.append((block, _packed(docs, True), None, None, add(of_words, n > 0).astype(np.int64), add(of_words, np.log10(n + 1)), score))
        return pa.Table.from_batches([_batch(ANSWER_SCHEMA, zip(*out) if out else [[]] * 7)])

    def gather(table: pa.Table) -> pa.Table:
        whole = next(i for i in range(len(table)) if table["docs"][i].is_valid)
        value = lambda name, i: table[name][i].values.to_numpy(zero_copy_only=False)
        sums = {name: value(name, whole).copy() for name in ("known", "base", "score")}
        for i in range(len(table)):
            if i != whole:
                at = _unpacked(table["at"][i].as_py())
                for name, total in sums.items():
                    total[at] += value(name, i)
        return pa.table({"doc_id": value("docs", whole), "n_tokens": value("tokens", whole), "n_known": sums["known"], "base_score": sums["base"], "score": sums["score"]})

    tables = model.pairs.withColumn("part", F.col("part").cast("long"))
    asked = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(ask, ASK_SCHEMA)
    answers = asked.groupBy("part").cogroup(tables.groupBy("part")).applyInArrow(answer, ANSWER_SCHEMA)
    sums = answers.groupBy("block").applyInArrow(gather, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return sums.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
