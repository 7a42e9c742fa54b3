"""Toxicity scores from word n-grams, by FTRL-proximal logistic regression.

Each coordinate learns at its own rate, and the L1 penalty leaves only weights of
word combinations that tell toxic texts from others, so the model is small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import ALPHANUMERIC, chunks, grams, mix, split

#: Weights, the last of them for all texts.
SIZE = 1 << 20


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs with a word between them: the text of each, and its number."""
    words = split(texts, ALPHANUMERIC)
    pairs, near = grams(words, 2)
    n = max(0, len(words.hash) - 2)
    skips, far = mix(words.hash[:n] * np.uint64(3) + words.hash[2 : 2 + n] * np.uint64(5)), words.text[:n] == words.text[2 : 2 + n]
    text = np.concatenate([words.text, words.text[: len(near)][near], words.text[:n][far]])
    return text, (np.concatenate([words.hash, pairs[near], skips[far]]) % np.uint64(SIZE - 1)).astype(np.int64)


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = 6, alpha: float = 1.0, beta: float = 1.0, l1: float = 2.0, l2: float = 0.1) -> np.ndarray:
    """Weights from the distinct features of each row and its label, 0 or 1.

    Features of fewer than three rows are left out.
    """
    rows_with = np.bincount(np.concatenate([*rows, np.zeros(0, np.int64)]), minlength=SIZE)
    rows = [row[rows_with[row] >= 3] for row in rows]
    z, n, weights = np.zeros(SIZE), np.zeros(SIZE), np.zeros(SIZE)
    for _ in range(passes):
        for row, label in zip(rows, labels, strict=True):
            i = np.append(row, SIZE - 1)
            zi, ni = z[i], n[i]
            w = np.where(np.abs(zi) <= l1, 0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[i] += g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[i] += g * g
    used = np.abs(z) > l1
    weights[used] = -(z[used] - np.sign(z[used]) * l1) / ((beta + np.sqrt(n[used])) / alpha + l2)
    return weights.astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, most: int = 4000) -> np.ndarray:
    """Weights learnt from ``docs`` (doc_id, text) by their ``labels`` (doc_id, label).

    Takes at most ``most`` labels of each kind, 0 and 1, chosen by the hash of the
    doc_id. Null labels are left out. Without both kinds all weights are zero.
    """

    @F.pandas_udf("binary")
    def distinct(texts: pd.Series) -> pd.Series:
        out = []
        for _, run in chunks(texts):
            text, number = features(run)
            for i, part in enumerate(_by_text(text, number, len(run))):
                out.append(np.unique(part).astype("<i4").tobytes())
        return pd.Series(out, dtype=object)

    order = F.xxhash64("doc_id")
    kinds = [labels.where(F.col("label") == label).select(F.col("doc_id").alias("labelled_id"), "label").orderBy(F.xxhash64("doc_id")).limit(most) for label in (0, 1)]
    sample = docs.select("doc_id", "text").join(kinds[0].unionByName(kinds[1]), F.col("doc_id") == F.col("labelled_id"))
    found = sample.select("label", order.alias("order"), distinct(F.coalesce("text", F.lit(""))).alias("features")).toPandas().sort_values(["order", "label"])
    if found.label.nunique() < 2:
        return np.zeros(SIZE, np.float32)
    return calibrated([np.frombuffer(x, "<i4") for x in found.features], found.label.to_numpy(float))


def calibrated(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights whose score passes one half where texts that were not learnt from part best.

    The cut comes from every fourth row, scored by a model of the others. A false
    alarm counts as much as five misses, in shares of their label's rows.
    """
    apart = np.arange(len(rows)) % 4 == 0
    weights = fit(rows, labels)
    if len(set(labels[apart])) < 2 or len(set(labels[~apart])) < 2:
        return weights
    part = fit([r for r, a in zip(rows, apart, strict=True) if not a], labels[~apart])
    total = np.array([part[r].sum() for r, a in zip(rows, apart, strict=True) if a]) + part[-1]
    order = np.argsort(total)
    total, toxic = total[order], labels[apart][order] == 1
    cost = np.append(0, np.cumsum(toxic)) / toxic.sum() + 5 * np.append(np.cumsum(~toxic[::-1])[::-1], 0) / (~toxic).sum()
    best = int(np.argmin(cost))  # so many of the lowest totals lie below the cut
    weights[-1] -= total[max(0, best - 1) : best + 1].mean()
    return weights


def _by_text(text: np.ndarray, number: np.ndarray, texts: int) -> list[np.ndarray]:
    order = np.argsort(text, kind="stable")
    return np.split(number[order], np.searchsorted(text[order], np.arange(1, texts)))


def score(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Chance that each text is toxic."""
    text, number = features(texts)
    some = weights[number] != 0
    keys = np.unique(text[some] * np.int64(SIZE) + number[some])  # each feature counts once in a text
    total = np.bincount(keys // SIZE, weights[keys % SIZE], len(texts)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def toxicity(text: str | Column, weights: np.ndarray) -> Column:
    """Score of a text column between 0 and 1; null and empty texts have that of a text without words."""
    at = np.flatnonzero(weights).astype(np.int32)
    some = weights[at]

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        full = np.zeros(SIZE, np.float32)
        full[at] = some
        return pd.Series(np.concatenate([score(run, full) for _, run in chunks(texts)] or [np.zeros(0)]))

    return scores(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
