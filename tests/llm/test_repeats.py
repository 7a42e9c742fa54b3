"""Removal of repeated passages, against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cohortkit.llm import repeats


def plain(texts, window):
    """Words, words removed and text left of each document."""
    words = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    seen = Counter(tuple(ws[i : i + window]) for ws in words for i in range(len(ws) - window + 1))
    for ws in words:
        gone = {i + k for i in range(len(ws) - window + 1) if seen[tuple(ws[i : i + window])] > 1 for k in range(window)}
        yield len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)


def made(seed):
    """Texts made up for the test: shared passages in new surroundings, runs, loops and copies."""
    rng = random.Random(seed)
    some = lambda n, k=40: [f"w{rng.randrange(k)}" for _ in range(n)]
    shared = [some(n) for n in (34, 35, 36, 60, 200)]
    texts = [" ".join(some(rng.randrange(60)) + rng.choice(shared) + some(rng.randrange(60))) for _ in range(60)]
    texts += [" ".join(["spam"] * n) for n in (34, 35, 36, 90)] + ["x " + "spam " * 35 + "y"]
    texts += [" ".join(some(7) * 20), "  ".join(some(3, 3) * 30), " ".join(some(400, 2)), None, "", " \n", "one", "a b c " * 40]
    return texts + [texts[0]] * 3 + [texts[5] + " tail"]


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_equals_a_comparison_of_all_windows(table, seed):
    texts = made(seed)
    docs = table(texts).withColumnsRenamed({"source": "row_id", "lang": "name"})
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.without_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(plain(texts, 35))


def test_rows_that_repeat_and_rows_without_an_id(spark):
    long = " ".join(map(str, range(50)))
    rows = [(1, long), (1, long), (1, "other " * 3), (None, " ".join(map(str, range(100, 150)))), (None, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 0, 0), (0, 50, 0), (1, 3, 0), (1, 50, 50), (1, 50, 50)]
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_symbols_depend_on_the_places_they_name_alone():
    rng = np.random.default_rng(3)
    part = rng.integers(1, 6, 60).astype(np.uint64)
    found = []
    for _ in range(30):
        before = rng.integers(1, 6, rng.integers(1, 30)).astype(np.uint64)
        levels = repeats.rounds(np.concatenate([before, part, rng.integers(1, 6, 20).astype(np.uint64)]))
        a, b = len(before), len(before) + len(part)
        found.append([{(int(n), k, x - a, y - a) for n, k, x, y in zip(*s, strict=True) if a <= x and y <= b} for s in levels])
    assert all(f == found[0] for f in found) and len(found[0][repeats.ROUNDS]) > 2
    levels = repeats.rounds(rng.integers(1, 9, 5000).astype(np.uint64))
    assert all((np.diff(s.begin) >= 0).all() and (np.diff(s.end) >= 0).all() for s in levels)
