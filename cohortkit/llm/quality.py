"""Quality rules whose cutoffs keep a stated share of good documents.

A document fails if one of its measures exceeds a cutoff. Cutoffs come from
labelled documents, for each stratum by itself: of a ladder of candidates the
lowest is taken for which an exact binomial test shows that it rejects at most a
given share of good documents. The error of all tests together is bounded.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import BY_SPACE, chunks, split

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = b"#*$%&|<>"
_WINDOW = 8

#: Measures of a document, each larger for worse ones.
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated lines": "n_dup_lines / greatest(n_words, 1)",
    "repeated words": "n_repeat_words / greatest(n_words, 1)",
    "long words": "word_chars / greatest(n_words, 1) / 100",
}
#: Candidate cutoffs, from the one that rejects least to the one that rejects most.
LADDER = [round(0.5 * 0.8**i, 6) for i in range(20)]


def _repeated(words: np.ndarray) -> int:
    """Words inside runs of eight that occur at least twice; words are given as numbers."""
    if len(words) <= _WINDOW:
        return 0
    ids = np.unique(words, return_inverse=True)[1]
    for step in (1, 2, 4):  # numbers of runs of 2, 4 and 8 words
        n = len(ids) - step
        ids = np.unique(ids[:n] * np.int64(len(ids) + 1) + ids[step:], return_inverse=True)[1]
        if len(np.bincount(ids)) == n:
            return 0  # all differ, and so do all longer runs
    twice = np.bincount(ids)[ids] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[: len(twice)] += twice
    edge[_WINDOW : _WINDOW + len(twice)] -= twice
    return int((np.cumsum(edge) > 0).sum())


def _lines(text: bytes) -> int:
    if b"\n" not in text:
        return 0
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def count(texts: list[bytes]) -> np.ndarray:
    """The columns of ``COUNTS`` for UTF-8 texts."""
    words = split(texts, BY_SPACE)
    out = np.zeros((len(texts), 5), np.int64)
    out[:, 0] = np.diff(words.first)
    for i, text in enumerate(texts):
        spaces = len(text) - len(text.translate(None, b"\x20\x09\x0a\x0b\x0c\x0d"))
        points = len(text) if text.isascii() else len(text.decode())
        out[i, 1:] = points - spaces, len(text) - len(text.translate(None, _SYMBOLS)), _lines(text), _repeated(words.hash[words.first[i] : words.first[i + 1]])
    return out


def count_text(docs: DataFrame, *keep: str) -> DataFrame:
    """``docs`` (text) as the columns ``keep`` and the counts; a null text has no words."""
    names = [x.split()[0] for x in COUNTS.split(", ")]

    @F.pandas_udf(COUNTS)
    def counts(texts: pd.Series) -> pd.DataFrame:
        found = [count(run) for _, run in chunks(texts)]
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 5), np.int64), columns=names)

    return docs.select(*keep, counts(F.coalesce("text", F.lit(""))).alias("counts")).select(*keep, "counts.*")


def tail(rejected: int, good: int, share: float) -> float:
    """Chance of at most ``rejected`` successes in ``good`` tries of probability ``share``."""
    if rejected >= good:
        return 1.0
    terms = (math.lgamma(good + 1) - math.lgamma(i + 1) - math.lgamma(good - i + 1) + i * math.log(share) + (good - i) * math.log1p(-share) for i in range(rejected + 1))
    return min(1.0, math.fsum(map(math.exp, terms)))


def cutoffs(good: DataFrame, rejected: float = 0.01, error: float = 0.05) -> DataFrame:
    """Cutoffs (stratum, measure, cutoff) from counted good documents with a ``stratum``.

    With a chance of at least 1 - ``error``, no rule rejects more than the share
    ``rejected`` / measures of a stratum's good documents, so all its rules
    together reject at most ``rejected``. For each measure the ladder is tested
    from its mildest cutoff on and left at the first failure, which needs no
    correction; over strata and measures the error is split evenly. Strata with
    too few labels have no cutoff.
    """
    share, ladder = rejected / len(MEASURES), F.array(*map(F.lit, LADDER))
    measures = F.array(*[F.struct(F.lit(k).alias("measure"), F.expr(v).alias("value")) for k, v in MEASURES.items()])
    steps = good.select("stratum", F.explode(measures).alias("m")).select("stratum", "m.measure", F.size(F.filter(ladder, lambda c: F.col("m.value") > c)).alias("above"))
    # "above" of a ladder's cutoffs, the lowest ones, reject the document.
    tables = steps.groupBy("stratum", "measure", "above").count()
    strata = good.select("stratum").distinct().count()
    level = error / max(1, strata * len(MEASURES))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        by = np.bincount(rows["above"], weights=rows["count"], minlength=len(LADDER) + 1).astype(int)
        chosen = None
        for i, cutoff in enumerate(LADDER):
            if tail(int(by[len(LADDER) - i :].sum()), int(by.sum()), share) > level:
                break
            chosen = cutoff
        return rows.head(1)[["stratum", "measure"]].assign(cutoff=[chosen])

    return tables.groupBy("stratum", "measure").applyInPandas(choose, "stratum string, measure string, cutoff double").where("cutoff is not null")


def judge(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept`` to counted rows with a ``stratum``: no measure exceeds its cutoff there."""
    by = limits.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("limits"))
    exceeds = [F.coalesce(F.expr(v) > F.col("limits")[k], F.lit(False)) for k, v in MEASURES.items()]
    failed = exceeds[0]
    for x in exceeds[1:]:
        failed = failed | x
    by = by.withColumnRenamed("stratum", "known_stratum")
    return counted.join(by, F.col("stratum").eqNullSafe(F.col("known_stratum")), "left").withColumn("kept", ~failed).drop("limits", "known_stratum")
