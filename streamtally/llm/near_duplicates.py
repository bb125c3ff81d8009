"""Near-duplicate documents by SetSketch registers.

Every document is the set of its distinct word shingles.  A register keeps the
smallest of exponentially distributed hash values of the set, rounded down to a
power of a base close to 1 (Ertl, "SetSketch: Filling the Gap between MinHash and
HyperLogLog", 2021), so registers merge by maximum and two sets agree on a register
with a probability close to their Jaccard similarity.

1. Runs of registers are hashed into buckets; documents that share a bucket are
   candidates.
2. The likelihood of the registers of a pair, given both set sizes, rules out
   pairs far below the threshold.
3. The remaining pairs are confirmed on their full shingle sets.

Documents with equal sets are one node from the start.  In a bucket every node is
compared with one centre, so a group of many thousand copies costs a few
comparisons for each document.  Nodes that share a bucket but are still in different
components then go through an exact join: two sets can only be similar enough if
they share one of their rarest shingles, so variants that went separate ways meet
few partners.  Of the pairs that lie between the same two components a few are confirmed
first, as one link joins them all, and then every pair whose components are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components
from streamtally.llm.tables import written
from streamtally.llm.wordhash import mix, shingles, small_batches, word_hashes

# 24 buckets of 5 registers: a pair of similarity 0.8 shares no bucket with
# probability 7e-5, a pair of similarity 0.85 with probability 8e-7.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
PARITY = 8  # 64-bit words that say how far two sets are apart at least
FIRST = 8  # pairs between the same two components that are confirmed before all others
EARLIER = 8  # rare shingles before one that tell whether a pair has met already
BATCH_BYTES = 2 << 20  # of text that a task hashes at a time
BASE, RATE, LIMIT = 1.001, 20.0, 65534  # b, a and q of the sketch: two bytes a register

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_LOW, _HIGH = (_SEEDS[:REGISTERS].astype(np.uint32) | 1), (_SEEDS[REGISTERS:].astype(np.uint32) | 1)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, buckets array<long>"


def sketch(elements: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes."""
    low, high = elements.astype(np.uint32), (elements >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(elements), 512):
        hashed = low[i : i + 512, None] * _LOW + high[i : i + 512, None] * _HIGH
        np.minimum(least, hashed.min(axis=0), out=least)
    value = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, LIMIT + 1).astype(np.uint16)


def buckets(registers: np.ndarray) -> np.ndarray:
    """One hash for each run of registers."""
    runs = registers.reshape(BANDS, ROWS).astype(np.uint64)
    acc = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        acc = mix(acc * np.uint64(0x9E3779B97F4A7C15) + runs[:, k])
    return acc.view(np.int64)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=BATCH_BYTES):
            words, at = word_hashes(batch.column("text"))
            n, sums, xors, regs, keys = [], [], [], [], []
            for i in range(batch.num_rows):
                found = shingles(words[at[i] : at[i + 1]], size)
                n.append(len(found))
                sums.append(int(np.add.reduce(mix(found)).astype(np.int64)) if len(found) else 0)
                xors.append(int(np.bitwise_xor.reduce(found).astype(np.int64)) if len(found) else 0)
                registers = sketch(found) if len(found) else None
                regs.append(None if registers is None else registers.tobytes())
                keys.append([] if registers is None else buckets(registers))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(sums, pa.int64()), pa.array(xors, pa.int64()), pa.array(regs, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "buckets"],
            )

    return run


def jaccard_estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets of known sizes, given their registers.

    ``left`` and ``right`` hold one row of registers per pair.  With u and v
    the sizes as shares of their sum, a register of the left set is larger with
    probability p(u - v J), of the right one with p(v - u J), where
    p(x) = -log_b(1 - x (b - 1) / b).
    """
    more = (left > right).sum(axis=1)[:, None]
    less = (left < right).sum(axis=1)[:, None]
    same = left.shape[1] - more - less
    u = (n_left / (n_left + n_right))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    p = lambda x: -np.log1p(-np.clip(x, 1e-9, None) * (BASE - 1) / BASE) / np.log(BASE)
    a, b = p(u - (1 - u) * grid), p((1 - u) - u * grid)
    likely = more * np.log(a) + less * np.log(b) + same * np.log(np.clip(1 - a - b, 1e-9, None))
    return grid[np.arange(len(grid)), likely.argmax(axis=1)]


def _plausible(similarity: float):
    # Six standard deviations of the estimate below the threshold.
    least = similarity - 6 * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                regs = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b")]
                sizes = [batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b")]
                keep = pa.array(jaccard_estimate(*regs, *sizes) >= least)
                yield batch.select(["a", "b"]).filter(keep)

    return run


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(small_batches(batches, "text_a", BATCH_BYTES), "text_b", BATCH_BYTES):
            left, at_l = word_hashes(batch.column("text_a"))
            right, at_r = word_hashes(batch.column("text_b"))
            keep = []
            for i in range(batch.num_rows):
                x, y = shingles(left[at_l[i] : at_l[i + 1]], size), shingles(right[at_r[i] : at_r[i + 1]], size)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("registers").alias(f"registers_{x}"), F.col("n_shingles").alias(f"n_{x}"))
    text = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_plausible(percent / 100), "a long, b long")
    return likely.join(text("a"), "a").join(text("b"), "b").mapInArrow(_confirmed(size, percent), "a long, b long")


def _centred(rows: DataFrame) -> DataFrame:
    """Each bucket's members paired with the bucket's centre."""
    centre = rows.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node").alias("order"), "node")).alias("centre"))
    return rows.join(centre, "bucket").where("node <> centre.node").select("node", F.col("centre.node").alias("other"))


def _elements(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=BATCH_BYTES):
            words, at = word_hashes(batch.column("text"))
            sets = [shingles(words[at[i] : at[i + 1]], size) for i in range(batch.num_rows)]
            n = np.array([len(s) for s in sets], dtype=np.int64)
            if n.sum():
                each = lambda values: pa.array(np.repeat(values, n))
                columns = [each(batch.column(c).to_numpy()) for c in ("node", "component")]
                yield pa.RecordBatch.from_arrays([*columns, each(n), pa.array(np.concatenate(sets).view(np.int64))], names=["node", "component", "n", "shingle"])

    return run


def _sharing_rare_shingles(apart: DataFrame, size: int, percent: int) -> DataFrame:
    """Every pair of different components that can be similar enough.

    A set of n shingles needs m = ceil(n * percent / 100) of them in common with a
    partner.  So when shingles are ordered from rare to frequent, both sets have a
    common one among their first n - m + 1.  What follows the first common one in
    either set bounds how many more they can share.

    Variants of one text can all share one shingle and still differ too much.  So a node also has
    ``64 * PARITY`` bits, each telling whether an odd number of its shingles fall on it: two sets
    differ in at least as many shingles as bits.

    The bounds hold at the first common shingle, so a pair need not meet again at later ones.  Each shingle
    therefore comes with the ``EARLIER`` ones before it: if two nodes have any of those in common, they have met.
    """
    elements = written(apart.mapInArrow(_elements(size), "node long, component long, n long, shingle long"), "elements")
    known = elements.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("component").alias("low"), F.max("component").alias("high"))
    node = Window.partitionBy("node")
    # Shingles of a single set come first in the order and cannot be common.
    single = F.col("n") - F.count("*").over(node)
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    prefix = (
        elements.join(known.where("sets > 1"), "shingle")
        .withColumn("place", single + F.row_number().over(node.orderBy("sets", "shingle")))
        .where((F.col("place") <= first) & (F.col("low") < F.col("high")))
        .withColumn("earlier", F.collect_list("shingle").over(node.orderBy("sets", "shingle").rowsBetween(-EARLIER, -1)))
        .select("shingle", "node", "component", "n", "earlier", (F.col("n") - F.col("place") + 1).alias("rest"))
    )
    bits = [f"parity_{i}" for i in range(PARITY)]
    odd = "bit_xor(if(pmod(shiftright(shingle, 6), {}) = {}, shiftleft(1L, cast(shingle & 63 as int)), 0L))"
    parity = elements.groupBy("node").agg(*(F.expr(odd.format(PARITY, i)).alias(c) for i, c in enumerate(bits)))
    prefix = written(prefix.join(parity, "node"), "prefixes")
    other = prefix.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "n", "earlier", "rest", *bits)))
    # Similar sets share at least percent / (100 + percent) of the sum of their sizes.
    enough = F.least("rest", "other_rest") * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in bits), F.lit(0))
    close = differ * (100 + percent) <= (F.col("n") + F.col("other_n")) * (100 - percent)
    first_met = ~F.arrays_overlap("earlier", "other_earlier")
    return prefix.join(other, "shingle").where(enough & close & (F.col("component") < F.col("other_component")) & first_met).select("node", F.col("other_node").alias("other"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of nodes in different components, with these as ``low`` and ``high``."""
    for c in ("node", "other"):
        pairs = pairs.join(groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_in")), c, "left")
    ends = [F.coalesce(f"{c}_in", c) for c in ("node", "other")]
    return pairs.select("node", "other", F.least(*ends).alias("low"), F.greatest(*ends).alias("high")).where("low < high")


def _first_pairs(apart: DataFrame) -> DataFrame:
    """Up to ``FIRST`` pairs between the same two components."""
    order = Window.partitionBy("low", "high").orderBy(F.xxhash64("node", "other"))
    return apart.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= FIRST).select("node", "other")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns a row for every input row: ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (smallest document reachable over links, itself
    included) and ``kept`` (whether that is the document itself).

    Texts that are null or without words are linked with nothing; rows without
    ``doc_id`` have no component and are kept.  Repeated rows share a component.
    An empty table gives an empty result.
    """
    sketches = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_sketches(shingle_words), SKETCH_SCHEMA), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    linked = sketches.where("doc_id is not null and n_shingles > 0")
    sets = written(linked.groupBy(*same).agg(F.min("doc_id").alias("node")), "sets")
    nodes = linked.join(sets.select("node", *same), same).where("doc_id = node").select("node", "n_shingles", "registers", "buckets")
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    rows = written(members.join(shared.select("bucket"), "bucket"), "buckets")
    wanted = rows.select("node").distinct()
    # Texts are read once more for the candidates alone.  At most `slots` values are
    # broadcast; they spare most other texts the shuffle of the exact join.
    slots = 1 << 20
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(slots))
    near = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(F.broadcast(wanted.select(slot("node").alias("slot")).distinct()), slot("node") == F.col("slot"), "left_semi")
    texts = written(near.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "texts")
    nodes = written(nodes.join(wanted, "node", "left_semi").select("node", "n_shingles", "registers").dropDuplicates(["node"]), "nodes")

    def linked_pairs(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        # Pairs are few bytes but much work: deal them over all tasks.
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = written(ordered, "pairs").repartition(tasks, "a", "b")
        return written(_links(ordered, nodes, texts, shingle_words, percent), "links")

    groups = written(connected_components(linked_pairs(_centred(rows))), "groups")
    placed = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = placed.join(split.select("bucket"), "bucket").select("node", "component").distinct()
    meeting = written(_sharing_rare_shingles(texts.join(apart, "node"), shingle_words, percent), "meeting")
    for chosen in (_first_pairs, lambda pairs: pairs):
        more = linked_pairs(chosen(_apart(meeting, groups)))
        tied = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = written(connected_components(tied.union(more)), "groups")

    labels = sets.join(groups, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    out = sketches.select("doc_id", *same).join(labels.select(*same, "component_id"), same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
