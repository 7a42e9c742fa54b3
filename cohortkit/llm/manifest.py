"""A content-addressed manifest of a dataset, and proofs that single rows belong to it.

The digest of a row is a leaf. Up to eight neighbouring digests make the digest of
their parent, up to one root for each group of rows and one over all groups.
The manifest stores each parent's digest with those of its children, so whoever
trusts the root can check any row with a few digests and no other row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import store

#: Children of a node.
FAN = 8


class Manifest(NamedTuple):
    """``leaves``: each row given, as ``row``, with ``tree`` and ``rank``, its places among all groups and in its own.
    ``nodes``: digest, children. ``trees``: tree, subroot, size. ``root`` is null without rows."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame
    root: str | None


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the values' UTF-8 forms, each led by its length in bytes; ``-`` stands for null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _levels(size: int) -> int:
    """Levels above ``size`` nodes."""
    n = 0
    while size > 1:
        size, n = -(-size // FAN), n + 1
    return n


def ranked(rows: DataFrame, group: Column, order: list[Column], rank: str) -> DataFrame:
    """Number ``rows`` (row, a struct) from 0 within each ``group``, by ``order``, nulls first.

    Rows are dealt out by ranges of their order, so a group of any size is spread over
    many tasks; only the counts of each task and group are brought together.
    """
    place = F.col("place")
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = store(dealt.withColumn("place", F.monotonically_increasing_id()), "ordered-rows")
    parts = dealt.groupBy(group.alias("in_group"), F.shiftright(place, 33).alias("part")).agg(F.min("place").alias("begin"), F.count("*").alias("n"))
    before = F.expr("coalesce(sum(n) over (partition by in_group order by part rows between unbounded preceding and 1 preceding), 0)")
    parts = parts.select("in_group", "part", (before - F.col("begin")).alias("shift"))
    found = dealt.join(parts, group.eqNullSafe(F.col("in_group")) & (F.shiftright(place, 33) == F.col("part")))
    return found.select("row", (place + F.col("shift")).alias(rank))


def _grow(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Join ``nodes`` (tree, at, size, digest) level by level until each tree has one; ``size`` counts those of a tree's level.

    Returns what is left, and each parent's digest with its children. ``most`` is the largest tree's size.
    """
    made, left = [], []
    for _ in range(_levels(most)):
        left.append(nodes.where("size = 1"))
        siblings = F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"]
        parent = [F.col("tree"), F.floor(F.col("at") / FAN).alias("at"), F.ceil(F.col("size") / FAN).alias("size")]
        grown = nodes.where("size > 1").groupBy(*parent).agg(siblings.alias("children"))
        nodes = store(grown.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-level")
        made.append(nodes.select("digest", "children"))
        nodes = nodes.drop("children")
    for other in left:
        nodes = nodes.unionByName(other)
    records = made[0] if made else nodes.select("digest", F.array("digest").alias("children")).limit(0)
    for other in made[1:]:
        records = records.unionByName(other)
    return nodes, records


def build(leaves: DataFrame, group: str, order: list[str]) -> Manifest:
    """The manifest of ``leaves`` (``leaf``, the digest, and any other columns).

    Each ``group`` has its own tree, in the order of the columns ``order``; the trees
    follow one another by group. Nulls come first, strings by their bytes. Rows that
    are equal in ``order`` are ordered by their digest. An empty table has no root.
    """
    own = F.col("row")[group]
    rows = ranked(leaves.select(F.struct("*").alias("row")), own, [F.col("row")[c] for c in (*order, "leaf")], "rank")
    sizes = store(rows.groupBy(own.alias("in_group")).agg(F.count("*").alias("size")).select(F.struct("*").alias("row")), "manifest-groups")
    trees = store(ranked(sizes, F.lit("all"), [F.col("row.in_group")], "tree").select("row.in_group", "tree", "row.size"), "manifest-trees")
    rows = store(rows.join(trees, own.eqNullSafe(F.col("in_group"))).drop("in_group"), "manifest-leaves")
    count, most = trees.agg(F.count("*"), F.max("size")).first()
    subroots, records = _grow(rows.select("tree", F.col("rank").alias("at"), "size", F.col("row.leaf").alias("digest")), most or 0)
    subroots = store(subroots.select("tree", F.col("digest").alias("subroot")), "manifest-subroots")
    top, upper = _grow(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(count).alias("size"), F.col("subroot").alias("digest")), count)
    root = top.first()
    return Manifest(rows.drop("size"), store(records.unionByName(upper).distinct(), "manifest-nodes"), trees.select("tree", "size").join(subroots, "tree"), root and root["digest"])


def _descend(nodes: DataFrame, starts: DataFrame, requests: DataFrame, most: int) -> DataFrame:
    """Follow ``requests`` (tree, at, asked) from ``starts`` (tree, size, digest, path) down to their leaves.

    The digits of ``at`` in base eight say which child to take at each level. Requests
    that share a way travel as one row. ``path`` gains at each node the digests of the
    children before and behind the one taken. Returns tree, digest, path and asked.
    """
    levels = _levels(most)
    height = F.when(F.col("size") > 1, 1).otherwise(0)
    for n in range(1, levels):
        height = F.when(F.col("size") > FAN**n, n + 1).otherwise(height)
    starts = starts.withColumn("height", height).withColumn("at", F.lit(0).cast("long"))
    digit, above = (F.col("at") % FAN).cast("int").alias("digit"), F.floor(F.col("at") / FAN).alias("at")
    wanted = [requests]
    for n in range(levels):
        taken = F.struct(digit, F.col("asked")) if n == 0 else F.struct(digit)
        wanted.append(store(wanted[-1].groupBy("tree", above).agg(F.collect_list(taken).alias("taken")), "manifest-requests"))
    front = None
    for n in range(levels, 0, -1):
        here = starts.where(F.col("height") == n).select("tree", "at", "digest", "path")
        front = here if front is None else front.unionByName(here)
        step = front.join(nodes, "digest").join(wanted[n], ["tree", "at"]).select("tree", "at", "path", "children", F.explode("taken").alias("to"))
        children, to = F.col("children"), F.col("to.digit")
        beside = F.struct(F.slice(children, 1, to).alias("before"), F.slice(children, to + 2, FAN).alias("behind"))
        path = F.concat("path", F.array(beside)).alias("path")
        front = step.select("tree", (F.col("at") * FAN + to).alias("at"), F.get(children, to).alias("digest"), path, *(["to.asked"] if n == 1 else []))
    alone = starts.where("height = 0").join(requests, ["tree", "at"]).select("tree", "at", "digest", "path", "asked")
    return alone if front is None else front.unionByName(alone)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The way from the root to each leaf in ``requests`` (tree, rank, asked), read from the manifest's nodes alone.

    Returns ``asked`` as given, the ``leaf`` found, the ``subroot`` of its tree and
    ``proof``: for each level, from the leaf up, the digests ``before`` and ``behind``
    its own among their parent's children. A leaf should be asked for once.
    """
    trees = manifest.trees
    count, most = trees.agg(F.count("*"), F.max("size")).first()
    none = F.array().cast("array<struct<before:array<string>,behind:array<string>>>")
    start = trees.limit(1).select(F.lit(0).cast("long").alias("tree"), F.lit(count).alias("size"), F.lit(manifest.root).alias("digest"), none.alias("path"))
    tops = _descend(manifest.nodes, start, trees.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.struct("tree", "size").alias("asked")), count)
    tops = store(tops.select("asked.tree", "asked.size", "digest", "path"), "manifest-ways")
    found = _descend(manifest.nodes, tops, requests.select("tree", F.col("rank").alias("at"), "asked"), most or 0)
    found = found.join(tops.select("tree", F.col("digest").alias("subroot")), "tree")
    return found.select("asked", F.col("digest").alias("leaf"), "subroot", F.reverse("path").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the digests of ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(F.array_join(level.before, ""), own, F.array_join(level.behind, "")), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of ``proof``, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(F.array_join(level.before, ""), F.array_join(level.behind, ""))), ""), 256)
