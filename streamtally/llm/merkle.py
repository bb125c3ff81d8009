"""A Merkle manifest of documents: one digest for the whole table, and a proof for every row.

A row's leaf is the digest of its columns.  The leaves of a source are hashed together in runs of
three until one digest, the subroot, is left; the subroots are hashed to the root in the same way.
Whoever knows the root can check a single row with the siblings on its way up.

The tree is stored by content: a record leads from the digest of a node to its children, and on to
their children, five generations in all.  Requests for leaves start at the root.  The digits of a
leaf's rank say which child to take at each node, the others are collected as siblings, and the
segments of the way are reversed at the end, as proofs read from the leaf to the root.  Requests
share a way until it parts, so proofs are never sent between tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from streamtally.llm.tables import written
from streamtally.operators.prefix import join_null_safe

ARITY = 3
GENERATIONS = 5  # that one record leads through
WIDTH = ARITY**GENERATIONS

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*columns: str | Column) -> Column:
    """The digest of a row: SHA-256 of its values, each with its length in bytes, nulls as ``-``."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(field(c) for c in columns)), 256)


def ranked(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``rank``, from 0 within their group, and ``size``, the rows of the group.

    Rows are sorted over all tasks by ranges; a table of one row for each group and task tells where
    a task's share of a group begins, so a group of any size is fine.  Equal rows are in any order.
    """
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    dealt = rows.withColumn("_tie", F.monotonically_increasing_id())
    placed = dealt.repartitionByRange(*by, "_tie").sortWithinPartitions(*by).drop("_tie")
    placed = written(placed.withColumn("_at", F.monotonically_increasing_id()), "ranked")
    task = F.shiftright("_at", 33).alias("_task")
    shares = placed.groupBy(group, task).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    every = Window.partitionBy(group)
    before = F.coalesce(F.sum("_n").over(every.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = shares.select(group, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(every).alias("size"))
    return join_null_safe(placed.withColumn("_task", task), shares, [group, "_task"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * ARITY + 1, ARITY), ""), 256))


def _generations(nodes: Column, size: Column) -> Column:
    """``nodes`` and the generations above them, up to a single node if ``size`` nodes allow it."""
    steps = F.filter(F.array(*(F.lit(ARITY**k) for k in range(GENERATIONS))), lambda power: power < size)
    return F.aggregate(steps, F.array(nodes), lambda all_, _: F.array_append(all_, _parents(F.element_at(all_, -1))))


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Records of the trees over ``nodes`` (``tree``, ``rank``, ``size``, ``digest``), from the top down."""
    bands = []
    while True:
        block = F.floor(F.col("rank") / WIDTH).alias("block")
        rows = nodes.groupBy("tree", "size", block).agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("row"))
        records = rows.select("tree", "size", "block", _generations(F.col("row.digest"), F.col("size")).alias("nodes"))
        records = written(records.withColumn("digest", F.element_at(F.element_at("nodes", -1), 1)), "nodes")
        bands.insert(0, records)
        nodes = records.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / WIDTH).alias("size"), "digest")
        if nodes.where("size > 1").isEmpty():
            return bands


def _siblings(nodes: Column, place: Column) -> Column:
    """What stands before and after a node of the first generation, and each node above it, in its run."""
    steps = F.slice(F.array(*(F.lit(ARITY**k) for k in range(GENERATIONS))), 1, F.size(nodes) - 1)

    def run(power: Column, generation: Column) -> Column:
        row, own = F.get(nodes, generation), F.floor(place / power).cast("int")
        digit = own % ARITY
        before, after = F.slice(row, own - digit + 1, digit), F.slice(row, own + 2, ARITY - 1 - digit)
        return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))

    return F.transform(steps, run)


def _descend(bands: list[DataFrame], visits: DataFrame) -> DataFrame:
    """Lead ``visits`` (``digest``, ``way`` and others) from the top of their trees to the lowest records."""
    visits = visits.withColumn("rank", F.lit(0).cast("long"))
    for depth, band in enumerate(bands):
        if depth:
            visits = _children(visits)
        records = band.select("digest", "tree", "nodes").dropDuplicates(["digest"])
        visits = visits.drop("tree").join(records, "digest")
    return visits


def _children(visits: DataFrame) -> DataFrame:
    children = F.transform(
        F.get("nodes", F.lit(0)),
        lambda digest, place: F.struct(digest.alias("digest"), (F.col("rank") * WIDTH + place).alias("rank"), F.array_append("way", _siblings(F.col("nodes"), place)).alias("way")),
    )
    carried = [c for c in visits.columns if c not in ("digest", "rank", "way", "nodes")]
    return visits.select(*carried, F.inline(children))


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, start, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf's run up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def verify(docs: DataFrame, received: Mapping[str, Column] | None = None, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Build the manifest of ``docs`` and check each row as it was received against it.

    ``docs`` needs ``doc_id``, ``source`` and all ``columns`` of the leaf; others are ignored, whatever
    their names.  ``received`` gives the columns that may differ from what the manifest was made of.
    Returns for each row ``doc_id``, ``leaf``, ``subroot`` of its source, ``root``, ``proof_sha256`` (the
    digest of its proof), ``folded_root`` (what the received row and the proof lead to) and ``verified``.

    Nulls count as values of their own, and rows without a source form one.  Repeated rows are leaves
    each, next to one another.  Texts are hashed whole.  An empty table gives no rows.
    """
    now = {c: F.col(c) for c in columns} | dict(received or {})
    leaves = docs.select(F.col("source").alias("tree"), "doc_id", leaf(*columns).alias("digest"), leaf(*(now[c] for c in columns)).alias("received"))
    leaves = written(ranked(written(leaves, "leaves"), "tree", ["doc_id", "digest"]), "leaves")

    sources = _grown(leaves)
    subroots = sources[0].select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    top = _grown(ranked(subroots, "tree", ["source"]))

    start = top[0].select("digest", F.col("digest").alias("root"), F.array().cast("array<array<struct<before:string,after:string>>>").alias("way"))
    visits = _children(_descend(top, start)).withColumn("subroot", F.col("digest"))
    lowest = written(_descend(sources, visits).withColumnRenamed("rank", "block"), "ways")

    block = F.floor(F.col("rank") / WIDTH).alias("block")
    request = F.struct("doc_id", F.col("digest").alias("leaf"), "received", (F.col("rank") % WIDTH).alias("place"))
    requests = leaves.groupBy("tree", block).agg(F.collect_list(request).alias("requests"))
    path = lambda place: F.flatten(F.reverse(F.array_append("way", _siblings(F.col("nodes"), place))))
    answers = F.transform("requests", lambda r: F.struct(r["doc_id"].alias("doc_id"), r["leaf"].alias("leaf"), r["received"].alias("received"), path(r["place"]).alias("path")))
    proven = join_null_safe(requests, lowest.drop("digest"), ["tree", "block"]).select("subroot", "root", F.inline(answers))
    folded = proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), fold(F.col("received"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
