"""Long passages that occur more than once, in any document or twice in one, found by recompression.

Each round names runs of one word and then pairs of neighbouring symbols by digests
of what they hold, so all tasks give equal text equal names without asking one
another. Which neighbours join depends on their names alone. Two equal windows of
words therefore hold the same symbols, but for some near their ends, and a symbol
that occurs once in the whole collection clears all windows it stands for. Windows
of shared symbols are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import store
from cohortkit.llm.words import BY_SPACE, Words, chunks, mix, split

#: Rounds after which symbols hold about four words, and windows of 35 words several of them whole.
ROUNDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))

#: Columns that name a document where doc_ids are null or repeat.
ROW = ["row_id", "row_hash"]
_BLOCKS = pa.schema([("row_id", pa.int64()), ("row_hash", pa.int64()), ("name", pa.int64()), ("content", pa.int64()), ("first", pa.int64()), ("n", pa.int32()), ("times", pa.int32())])
_WINDOWS = pa.schema([("row_id", pa.int64()), ("row_hash", pa.int64()), ("name", pa.int64()), ("content", pa.int64()), ("first", pa.int64()), ("times", pa.int64())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


class Symbols(NamedTuple):
    """The symbols of one round in order: name, number of places named, and the places that decide each of them."""

    name: np.ndarray
    size: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def rounds(names: np.ndarray, n: int = ROUNDS) -> list[Symbols]:
    """Recompress a sequence ``n`` times; the first entry is the sequence itself.

    A symbol is the same wherever the places from ``begin`` to ``end`` hold the same
    names. These grow by the neighbours that a symbol had to be compared with.
    """
    place = np.arange(len(names))
    found = [Symbols(names, np.ones(len(names), np.int64), place, place + 1)]
    new = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    size = np.diff(np.append(new, len(names)))
    now = Symbols(np.where(size > 1, mix(names[new] * _ODD + size.astype(np.uint64)), names[new]), size, np.maximum(new - 1, 0), np.minimum(new + size + 1, len(names)))
    for i in range(n):
        name, size, begin, end = (x.copy() for x in now)
        left = (mix(name + np.uint64(2 * i + 1)) >> np.uint64(40)) & np.uint64(1) == 0
        joins = np.flatnonzero(left[:-1] & ~left[1:])
        inner = np.ones(len(name), bool)
        inner[joins + 1] = False
        after, before = np.minimum(np.flatnonzero(left) + 1, len(name) - 1), np.flatnonzero(~left & inner)
        end[left] = now.end[after]
        begin[before] = now.begin[np.maximum(before - 1, 0)]
        size[joins] += now.size[joins + 1]
        name[joins] = mix(mix(name[joins] * _ODD) + now.name[joins + 1])
        now = Symbols(name[inner], size[inner], begin[inner], end[inner])
        found.append(now)
    return found


def spans_hash(names: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the names from each ``begin`` to ``end``, alike for equal content at any place."""
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(names), _ODD)]))
    total = np.concatenate([[np.uint64(0)], np.cumsum(names * power[:-1])])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(names), _INVERSE)]))
    return mix((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))


def _choose(levels: list[Symbols], start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window from each ``start``, one symbol that its own words decide: its name, and a number of its own.

    The highest round that has one counts, and there the longest symbol, as it is the least common; of equal ones that with the smallest hash.
    """
    name, own, open_ = np.zeros(len(start), np.uint64), np.zeros(len(start), np.int64), np.arange(len(start))
    for round_ in range(len(levels) - 1, -1, -1):
        if not len(open_):
            break
        symbols = levels[round_]
        first = np.searchsorted(symbols.begin, start[open_])
        last = np.searchsorted(symbols.end, start[open_] + window, "right") - 1
        whole = first <= last
        at, best, last = open_[whole], first[whole], last[whole]
        order, place = (mix(symbols.name + _ODD) >> np.uint64(8)) - (np.minimum(symbols.size, 255).astype(np.uint64) << np.uint64(56)), best
        for i in range(1, int((last - best).max(initial=0)) + 1):
            other = np.minimum(place + i, last)
            best = np.where(order[other] < order[best], other, best)
        name[at], own[at] = symbols.name[best], best * len(levels) + round_
        open_ = open_[~whole]
    return name, own


def _blocks(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows that chose the same name, as one block each.

    Returns the text of each block, name, hash of all its words, first word, number of
    windows, and how many symbols of that name they chose.
    """
    n = max(0, len(words.hash) - window + 1)
    start = np.flatnonzero(words.text[:n] == words.text[window - 1 : window - 1 + n])
    if not len(start):
        return (np.zeros(0, np.int64),) * 6
    # A zero before, between and behind the texts: what it decides lies in no window.
    shifted = np.arange(len(words.hash)) + words.text + 1
    names = np.zeros(len(words.hash) + len(words.first), np.uint64)
    names[shifted] = words.hash
    name, own = _choose(rounds(names), shifted[start], window)
    fresh = np.concatenate([[True], (np.diff(shifted[start]) != 1) | (name[1:] != name[:-1])])
    begin = np.flatnonzero(fresh)
    size = np.diff(np.append(begin, len(start)))
    times = np.add.reduceat(fresh | np.concatenate([[True], own[1:] != own[:-1]]), begin, dtype=np.int64)
    content = spans_hash(words.hash, start[begin], start[begin] + size + window - 1)
    text = words.text[start[begin]]
    return text, name[begin], content, start[begin] - words.first[text], size, times


def _keyed(docs: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), "text", F.coalesce(doc_id, F.lit(0)).alias("row_id"), F.xxhash64(doc_id, "text").alias("row_hash"))


def _find_blocks(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(x.as_py() for x in batch.column("text")):
                text, name, content, first, size, times = _blocks(split(texts, BY_SPACE), window)
                rows = [batch.column(c).take(pa.array(at + text)) for c in ROW]
                yield pa.RecordBatch.from_arrays([*rows, *(pa.array(x.view(np.int64)) for x in (name, content, first)), pa.array(size.astype(np.int32)), pa.array(times.astype(np.int32))], schema=_BLOCKS)

    return docs.select(*ROW, "text").mapInArrow(run, "row_id long, row_hash long, name long, content long, first long, n int, times int")


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Each window of the blocks ``open`` of ``docs``: its row, the block's name, hash, first word and the block's ``copies``.

    Takes all columns of ``docs``, so that Spark deals the texts out only once for this and for the removal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("open")
            for at, texts in chunks(x.as_py() for x in batch.column("text")):
                words, here = split(texts, BY_SPACE), lists.slice(at, len(texts))
                name, first, size, copies = (x.to_numpy(zero_copy_only=False) for x in here.flatten().flatten())
                text = np.repeat(np.arange(len(texts)), here.value_lengths().to_numpy(zero_copy_only=False))
                block = np.repeat(np.arange(len(text)), size)
                begin = first[block] + np.arange(len(block)) - np.repeat(np.cumsum(size) - size, size)
                start = begin + words.first[text[block]]
                content = spans_hash(words.hash, start, start + window).view(np.int64)
                rows = [batch.column(c).take(pa.array(at + text[block])) for c in ROW]
                yield pa.RecordBatch.from_arrays([*rows, *(pa.array(x) for x in (name[block], content, begin, copies[block]))], schema=_WINDOWS)

    return docs.mapInArrow(run, "row_id long, row_hash long, name long, content long, first long, times long")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Where in ``docs`` (row_id, row_hash, text) windows begin whose words also begin elsewhere.

    Returns the row and ``found``: first window and number of windows of each stretch.
    Rows without any are left out.
    """
    blocks = store(_find_blocks(docs, window), "repeat-blocks")
    shared = blocks.groupBy("name").agg(F.sum("times").alias("total")).where("total > 1")
    blocks = store(blocks.join(shared, "name", "left_semi"), "repeat-candidates")
    # Blocks that agree in all their words stand for one another; one of each is compared with others of its name.
    one = F.min(F.struct(*ROW, "first", "n")).alias("one")
    alike = store(blocks.groupBy("name", "content").agg(F.count("*").alias("copies"), one), "repeat-contents")
    contents = alike.groupBy("name").agg(F.count("*").alias("contents"))
    open_ = alike.join(contents, "name").where("contents > 1 or copies = 1")
    asked = open_.groupBy("one.row_id", "one.row_hash").agg(F.collect_list(F.struct("name", "one.first", "one.n", "copies")).alias("open"))
    windows = _windows(docs.join(store(asked, "repeat-questions"), ROW), window)
    again = windows.groupBy("name", "content").agg(F.sum("times").alias("total")).where("total > 1")
    single = windows.where("times = 1").join(again, ["name", "content"], "left_semi").select(*ROW, "first", F.lit(1).alias("n"))
    whole = blocks.join(alike.where("copies > 1"), ["name", "content"], "left_semi").select(*ROW, "first", "n")
    return single.unionByName(whole).groupBy(*ROW).agg(F.collect_set(F.struct("first", "n")).alias("found"))


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the words of windows that also begin elsewhere.

    A window is ``window`` words in a row, as separated by ASCII white space. All its
    words go wherever it occurs, the first time included. Returns doc_id, n_words,
    n_removed and ``text``, the words left, joined by single spaces. Null and empty
    texts have no words; texts shorter than a window are kept. A row that repeats
    another loses all its windows. An empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(x.as_py() for x in batch.column("text")):
                rows = []
                for text, found in zip(texts, batch.column("found").slice(at, len(texts)), strict=True):
                    words, kept = text.split(), None
                    if found.is_valid:
                        first, size = (x.to_numpy(zero_copy_only=False) for x in found.values.flatten())
                        turns = np.zeros(len(words) + 1, np.int64)
                        np.add.at(turns, first, 1)
                        np.add.at(turns, first + size + window - 1, -1)
                        kept = np.flatnonzero(np.cumsum(turns[:-1]) == 0).tolist()
                    left = words if kept is None else [words[i] for i in kept]
                    rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), *(pa.array(c, t) for c, t in zip(columns, _KEPT.types[1:], strict=True))], schema=_KEPT)

    docs = _keyed(docs)
    marked = docs.join(repeated_windows(docs, window), ROW, "left").select("doc_id", "text", "found")
    return marked.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
