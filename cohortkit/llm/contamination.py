"""Benchmark passages in training documents, found by winnowing.

Of every six neighbouring runs of five words the one with the smallest hash is
kept as a fingerprint. Two texts that share ten words in a row therefore share a
fingerprint. Fingerprints are joined, and each match is extended to the ten-word
windows around it, which must agree in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import store
from cohortkit.llm.words import ALPHANUMERIC, chunks, grams, mix, split

#: Words of a window; of a fingerprinted run; runs from which one fingerprint is kept.
WINDOW, GRAM = 10, 5
CHOICE = WINDOW - GRAM + 1
#: The filter for fingerprints has this many bits at any size of the benchmark.
FILTER_BITS = 1 << 24

_PRINTS = "row long, id long, n_words long, size int, place long, print long, windows array<long>"
_SCHEMA = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("n_words", pa.int64()), ("size", pa.int32()), ("place", pa.int64()), ("print", pa.int64()), ("windows", pa.list_(pa.int64()))])


def _winnow(hashes: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Places of the runs kept: in each full window the last of those with the smallest hash."""
    n = max(0, len(whole))
    best, after = hashes[:n].copy(), np.zeros(n, np.int64)
    for i in range(1, CHOICE):
        other = hashes[i : i + n]
        lower = other <= best
        best[lower], after[lower] = other[lower], i
    return np.unique((np.arange(n) + after)[whole])


def fingerprints(texts: DataFrame, item: bool, sizes: list[int], wanted: bytes | None = None) -> DataFrame:
    """Fingerprints of ``texts`` (id, text), and one row for each text with its number of words.

    ``item``: texts shorter than a window are one run each. Else ``sizes`` names
    the lengths of such short items, and all runs of these lengths count too.
    ``wanted``: a bit set; fingerprints outside it are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)
    other = np.int64(1 if item else 2)  # stands for a window that leaves its text; differs on both sides

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            ids = batch.column(0)
            for begin, part in chunks(x.as_py() for x in batch.column(1)):
                words = split(part, ALPHANUMERIC)
                count = np.diff(words.first)
                found = []
                full, within = grams(words, WINDOW)
                hashes, _ = grams(words, GRAM)
                place = _winnow(hashes, within)
                around = place[:, None] + np.arange(1 - CHOICE, 1)
                text = words.text[place]
                good = (around >= words.first[text][:, None]) & (around + WINDOW <= words.first[text + 1][:, None])
                windows = np.where(good, full.view(np.int64)[np.clip(around, 0, max(0, len(full) - 1))], other) if len(full) else np.zeros((0, CHOICE), np.int64)
                found.append((GRAM, place, hashes[place], windows))
                for size in range(1, WINDOW) if item else sizes:
                    hashes, within = grams(words, size)
                    place = np.flatnonzero(within & (count[words.text[: len(within)]] == size) if item else within)
                    found.append((-size, place, hashes[place], hashes[place][:, None].view(np.int64)))
                rows = np.arange(len(part))
                yield heads(ids.slice(begin, len(part)), row + rows, count)
                for size, place, hashes, windows in found:
                    keys = mix(hashes + np.uint64(size % 64))
                    if bits is not None:
                        slot = (keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                        keep = bits[slot >> 3] >> (slot & 7) & 1 == 1
                        place, keys, windows = place[keep], keys[keep], windows[keep]
                    if len(place):
                        text = words.text[place]
                        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1) * windows.shape[1], pa.int32()), pa.array(windows.ravel()))
                        columns = [pa.array(row + text), ids.take(pa.array(begin + text)), pa.array(count[text]), pa.array(np.full(len(place), size, np.int32)), pa.array(place - words.first[text]), pa.array(keys.view(np.int64)), lists]
                        yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)
                row += len(part)

    def heads(ids: pa.Array, rows: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows), ids, pa.array(count), *(pa.nulls(len(rows), t) for t in _SCHEMA.types[3:])], schema=_SCHEMA)

    return texts.select("id", "text").mapInArrow(run, _PRINTS)


def item_sets(prints: DataFrame) -> DataFrame:
    """Each distinct window around the fingerprints of benchmark items, once, with the ``items`` that hold it.

    ``set`` names their list, which windows of one shared passage have in common.
    However many items share a passage, a document's copy of it matches one row a window.
    """
    each = prints.select("size", "print", F.posexplode("windows").alias("i", "window"), F.col("id").cast("string").alias("item"))
    # An item may choose other fingerprints around the same window, so items are listed by window alone.
    sets = each.groupBy("size", "window").agg(F.array_sort(F.collect_set("item")).alias("items")).withColumn("set", F.xxhash64("items"))
    return each.drop("item").distinct().join(sets, ["size", "window"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): words, words inside benchmark windows, and the items hit.

    Returns doc_id, n_words, n_hit and ``items``, the sorted item_ids as strings. A
    window is ten consecutive words of an item of ``benchmark`` (item_id, text), or
    a whole shorter item. Null texts have no words. Equal document rows stay
    separate; a null item_id counts for words, not in ``items``.
    """
    items = store(fingerprints(benchmark.select(F.col("item_id").cast("long").alias("id"), "text"), True, []), "benchmark-fingerprints").where("print is not null")
    sizes = [-r.size for r in items.where("size < 0").select("size").distinct().collect()]
    slot = F.col("print").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    filled = items.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    wanted = bytearray(FILTER_BITS // 8)
    for r in filled:
        wanted[(r["at"] - 1) * 4096 : r["at"] * 4096] = r.bits
    prints = store(fingerprints(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), False, sizes, bytes(wanted)), "document-fingerprints")
    theirs = store(item_sets(items), "benchmark-windows")
    ours = prints.where("print is not null").select("row", "size", "place", "print", F.posexplode("windows").alias("i", "window"))
    pairs = ours.join(theirs, ["size", "print", "i", "window"])
    begin = F.when(F.col("size") < 0, F.col("place")).otherwise(F.col("place") + F.col("i") - (CHOICE - 1))
    length = F.when(F.col("size") < 0, -F.col("size")).otherwise(WINDOW)
    hits = store(pairs.select("row", "set", begin.alias("begin"), (begin + length).alias("end")).distinct(), "benchmark-hits")
    spans = hits.groupBy("row", "begin").agg(F.max("end").alias("end"))
    seen = F.expr("max(end) over (partition by row order by begin rows between unbounded preceding and 1 preceding)")
    spans = spans.withColumn("seen", F.coalesce(seen, F.lit(0))).select("row", F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "seen")).alias("new"))
    found = spans.groupBy("row").agg(F.sum("new").alias("n_hit"))
    # Items are listed once for all documents that hold the same sets of them.
    held = store(hits.groupBy("row").agg(F.array_sort(F.collect_set("set")).alias("sets")), "benchmark-sets")
    sets = held.select("sets").distinct().select("sets", F.explode("sets").alias("set")).join(theirs.select("set", "items").dropDuplicates(["set"]), "set")
    named = held.join(sets.groupBy("sets").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")), "sets").select("row", "items")
    rows = prints.where("print is null").select("row", "id", "n_words").join(found, "row", "left").join(named, "row", "left")
    return rows.select(F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
