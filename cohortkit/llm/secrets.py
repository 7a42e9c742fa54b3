"""Credentials in texts: one automaton pass for all rules, then the exact spans."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.automaton import Automaton
from cohortkit.llm.words import chunks


class Rule(NamedTuple):
    kind: str
    pattern: str
    keep: Callable[[re.Match], bool] = lambda m: True
    ignore_case: bool = False


#: Kinds in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", lambda m: len(m[0]) >= 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", lambda m: len(m[0]) >= 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
SPANS = "array<struct<kind: string, start: long, end: long>>"


@lru_cache(maxsize=4)
def _compiled(rules: tuple) -> tuple[Automaton, list[re.Pattern]]:
    return Automaton([r[1:] for r in rules]), [re.compile(p.encode(), re.I if i else 0) for _, p, i in rules]


def find(texts: list[bytes], rules: tuple[Rule, ...]) -> list[list[tuple[str, int, int]]]:
    """Spans (kind, start, end) in code points for each text, by start, then kind.

    Matches of a kind are the leftmost that do not overlap. One that fails its
    rule's further check is dropped, with the text that it took.
    """
    automaton, exact = _compiled(tuple((r.kind, r.pattern, r.ignore_case) for r in rules))
    joined = b"\xff".join(texts)  # no text holds this byte, and no pattern crosses it
    places, masks = automaton.starts(joined)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    begin = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    for i, rule in enumerate(rules):
        last = 0
        for place in places[masks >> i & 1 == 1].tolist():
            if place < last:
                continue
            match = exact[i].match(joined, place)
            last = match.end()
            if rule.keep(match):
                found[int(np.searchsorted(begin, place, "right")) - 1].append((place, i, last))
    out = []
    for text, spans, at in zip(texts, found, begin.tolist(), strict=False):
        if spans and not text.isascii():
            point = np.cumsum((np.frombuffer(text + b" ", np.uint8) & 0xC0) != 0x80) - 1
            out.append([(rules[i].kind, int(point[a - at]), int(point[b - at])) for a, i, b in sorted(spans)])
        else:
            out.append([(rules[i].kind, a - at, b - at) for a, i, b in sorted(spans)])
    return out


def secret_spans(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Secrets in a text column as an array of (kind, start, end); a null or empty text has none."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for _, run in chunks(texts):
            out += [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in find(run, rules)]
        return pd.Series(out, dtype=object)

    return spans(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its secrets in column ``spans``."""
    return docs.select("doc_id", secret_spans("text", rules).alias("spans"))


#: What follows the first line of a private key: its body up to the last line, if there is one.
_KEY_BODY = re.compile(r"[A-Za-z0-9+/=:,. \r\n\\-]*?-----END [A-Z ]*PRIVATE KEY-----|[A-Za-z0-9+/=\s]*")


def redacted(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text column with each secret replaced by its kind, as in ``<access>``, private keys as a whole; null stays null."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        spans = [x for _, run in chunks(texts) for x in find(run, rules)]
        out = []
        for text, found in zip(texts, spans, strict=True):
            parts, last = [], 0
            for kind, a, b in found:
                if kind == "private_key":
                    b = _KEY_BODY.match(text, b).end()
                if b > last:
                    parts += [text[last : max(a, last)], f"<{kind}>" if a >= last else ""]
                    last = b
            out.append("".join(parts) + text[last:] if parts else text)
        return pd.Series(out, dtype=object)

    return replace(text)
