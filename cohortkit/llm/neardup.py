"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Fingerprints of at most ``radius`` differing bits are linked. Each table of the
search compares fingerprints under one bit mask. The masks are built so that any
``radius`` bits are all hidden by at least one of them; a linked pair is
therefore equal in some table, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import store

#: Fingerprints that a bucket may hold before it is split by further masks.
BUCKET = 2048


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    begin = np.concatenate([[0], end[: n - 1] + 1]).tolist()
    ones = np.zeros(64, np.int64)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(begin, end[len(words) - n :].tolist(), strict=True)], "<u8")
    for k in range(0, n, 1 << 16):
        part = hashes[k : k + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` of these bits lie outside one mask.

    Bit i has a non-zero vector over GF(2) with radius+1 entries, and so has each
    mask; a mask holds the bits whose product with it is 1. ``radius`` vectors leave
    a non-zero vector orthogonal to all of them: the mask that hides these bits.
    """
    n = (2 << radius) - 1
    return [sum(1 << b for i, b in enumerate(bits) if ((i % n + 1) & mask).bit_count() % 2) for mask in range(1, n + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _tree(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius`` of one another, and no more than are needed."""
    links, open_ = [], fingerprints
    while len(open_):
        front, open_ = [open_[0]], open_[1:]
        while front and len(open_):
            here = front.pop()
            near = np.bitwise_count(open_ ^ here) <= radius
            if near.any():
                links += [(here, x) for x in open_[near]]
                front += list(open_[near])
                open_ = open_[~near]
    return links


def _links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within each bucket of sorted rows (mask, key, fingerprint)."""
    for rows in _closed(batches):
        change = np.flatnonzero((np.diff(rows["mask"]) != 0) | (np.diff(rows["key"]) != 0)) + 1
        begin, end = np.concatenate([[0], change]), np.append(change, len(rows))
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        pairs = begin[end - begin == 2]
        close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        found = [np.stack([prints[close], prints[close + 1]], 1)]
        for a, b in zip(begin[end - begin > 2], end[end - begin > 2], strict=True):
            if links := _tree(prints[a:b], radius):
                found.append(np.array(links, np.uint64))
        out = np.concatenate(found).view(np.int64)
        yield pd.DataFrame({"a": out.min(1), "b": out.max(1)})


def _closed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches, cut so that none ends within a bucket."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rest):
            last = rest.iloc[-1]
            whole = int(((rest["mask"] != last["mask"]) | (rest["key"] != last["key"])).sum())
            if whole:
                yield rest.iloc[:whole]
                rest = rest.iloc[whole:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` of one another.

    A bucket of more than ``BUCKET`` fingerprints is dealt out again by covering
    masks over the bits that its own mask left free. These buckets agree in about
    fifty bits, so none can hold more than some ten thousand fingerprints.
    """
    first = covering_masks(list(range(64)), radius)
    further = [[m | x for x in covering_masks([b for b in range(64) if not m >> b & 1], radius)] for m in first]
    value = F.col("fingerprint")

    def buckets(rows: DataFrame, masks) -> DataFrame:
        return rows.select("fingerprint", F.posexplode(masks).alias("mask", "key"))

    dealt = buckets(prints, F.array(*[value.bitwiseAND(F.lit(_signed(m))) for m in first]))
    sizes = dealt.groupBy("mask", "key").count().where("count > 1")
    shared = store(dealt.join(sizes, ["mask", "key"]), "buckets")
    again = F.array(*[F.array(*[value.bitwiseAND(F.lit(_signed(m))) for m in masks]) for masks in further])
    large = shared.where(F.col("count") > BUCKET).select("fingerprint", "mask", F.posexplode(F.get(again, F.col("mask"))).alias("sub", "key"))
    large = large.select(((F.col("mask") + 1) * 1000 + F.col("sub")).alias("mask"), "key", "fingerprint")
    rows = shared.where(F.col("count") <= BUCKET).select("mask", "key", "fingerprint").unionByName(large)
    rows = rows.repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
    return rows.mapInPandas(lambda batches: _links(batches, radius), "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): each node with the smallest node it reaches, as ``root``.

    In turn, each node hands its larger and then its smaller neighbours over to the
    smallest one it knows. The edges become stars, in few passes even for long chains.
    """

    def hand_over(edges: DataFrame, larger: bool) -> DataFrame:
        near = edges.union(edges.select("b", "a")).toDF("node", "other") if larger else edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        least = near.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        moved = near.join(least, "node")
        moved = moved.where("other > node").select("other", "low") if larger else moved.select("other", "low").union(least)
        return moved.toDF("a", "b").where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before, now = None, state(edges)
    while before != now:
        edges = store(hand_over(hand_over(edges, True), False), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint and near-duplicate group of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the row, through
    any number of fingerprints with at most ``radius`` differing bits each; a
    document without such links has its own. Texts without words have fingerprint
    zero and are linked by it like all others. Equal rows stay separate rows of one
    group. A null doc_id counts last; a group with no other id has none. ``root``
    is a fingerprint that names the group also where doc_ids repeat. Columns named
    in ``keep`` are passed on.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint((t or "").encode(), shingle) for t in texts], np.uint64).view(np.int64))

    rows = store(docs.select("doc_id", *keep, fingerprints(F.coalesce("text", F.lit(""))).alias("fingerprint")), "fingerprints")
    prints = store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    roots = components(links(prints, radius)).withColumnRenamed("node", "fingerprint")
    known = prints.join(roots, "fingerprint", "left").select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    lowest = known.groupBy("root").agg(F.min("low").alias("component_id"))
    return rows.join(known.join(lowest, "root").select("fingerprint", "component_id", "root"), "fingerprint").select("doc_id", "fingerprint", "component_id", "root", *keep)
