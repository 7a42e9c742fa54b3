"""Personal data in texts: patterns, and a character tagger that learns from them.

Patterns find addresses and numbers in their usual forms. A bidirectional LSTM with
CRF transitions is trained on spans labelled so, and on the same spans written in
other ways: spelled-out addresses, and numbers grouped by other signs. It reads
overlapping windows; for each character the window in which it lies farthest from an
edge decides, and tags are joined across windows. What it finds must then pass the
check of its kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import store
from cohortkit.llm.tagger import Tagger
from cohortkit.llm.words import mix

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, learnt: boolean>>"
#: Characters of a window, and by how many the next one starts later.
WINDOW, STRIDE = 96, 48
MARGIN = (WINDOW - STRIDE) // 2
#: Whatever passes the check of its kind holds one of these, so reading windows without them would add nothing.
MARKS = re.compile(r"[0-9@]|\bdot\b|[(\[]at[)\]]", re.IGNORECASE)

_SPELLED = re.compile(r"\bdot\b|[(\[]at[)\]]", re.IGNORECASE)
#: In texts with such signs these words look to the tagger like the signs they name.
_WORDS = re.compile(r"\b(?:at|dot)\b", re.IGNORECASE)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")  # a match never begins within a number; this keeps long ones linear
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back to where its local part begins; linear also for very long words."""
    last, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > last and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < at and (domain := _DOMAIN.match(text, at)):
            last = domain.end()
            yield begin, last
        at = text.find("@", max(at + 1, last))


def matched(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) that patterns find, by start, then kind. Of each kind
    the leftmost matches count; one that fails a further check is dropped, not shortened."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    data = text.encode()
    if len(data) - len(data.translate(None, b"0123456789")) >= 4:
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def _classes() -> np.ndarray:
    """A class for every code point below 256: signs have their own, digits and letters share theirs."""
    out = np.zeros(256, np.int64)
    for i in range(256):
        c = chr(i)
        out[i] = 1 if c.isdigit() and i < 128 else 2 if c.islower() else 3 if c.isupper() else 4 if c.isspace() else 0
    signs = ".@+-()_:/,=\"'%"
    for n, c in enumerate(signs):
        out[ord(c)] = 5 + n
    out[ord(" ")] = 5 + len(signs)
    return out


_CLASS = _classes()


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Begins of the windows of a text that may hold personal data, and the text's character
    classes, a margin before them and a window behind."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    marks = np.flatnonzero((points == ord("@")) | ((points >= 48) & (points <= 57))) // STRIDE
    if spelled := [m.start() for m in _SPELLED.finditer(text)]:
        marks = np.concatenate([marks, np.array(spelled) // STRIDE])
    tiles = np.unique(np.concatenate([marks - 1, marks, marks + 1]))
    begins = tiles[(tiles >= 0) & (tiles * STRIDE < len(points))] * STRIDE - MARGIN
    inner = np.where(points < 256, _CLASS[np.minimum(points, 255)], 2)
    for m in _WORDS.finditer(text) if spelled else ():
        inner[m.start() : m.end()] = _CLASS[ord("@" if len(m[0]) == 2 else ".")]
    return begins, np.concatenate([np.full(MARGIN, 4), inner, np.full(WINDOW, 4)]).astype(np.int8)


def _cut(classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return classes[(begins + MARGIN)[:, None] + np.arange(WINDOW)].astype(np.int64)


def rewritten(kind: str, text: str, way: int) -> str:
    """Personal data in another form that people use, and patterns miss; ``way`` chooses which."""
    groups = re.findall("[0-9]+", text)
    if kind == "email":
        at, dot = ((" at ", " dot "), (" (at) ", " dot "), ("[at]", "[dot]"))[way % 3]
        return text.replace("@", at).replace(".", dot)
    if kind == "phone" and len(groups) > 2 and sum(map(len, groups[1:])) >= 9:
        return " -."[way % 3].join(groups[1:])
    if kind == "card":
        return "./"[way % 2].join(re.findall("[0-9]{1,4}", "".join(groups)))
    return text.replace(".", " dot ") if kind == "ip" else text


def with_rewritten(text: str, spans: list[tuple[str, int, int]], way: int) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with all ``spans`` rewritten, and where they are then. Of spans that overlap the first one counts."""
    parts, found, size, last = [], [], 0, 0
    for kind, a, b in spans:
        if a >= last:
            new = rewritten(kind, text[a:b], way + a)
            parts += [text[last:a], new]
            size += a - last + len(new)
            found.append((kind, size - len(new), size))
            last = b
    return "".join(parts) + text[last:], found


def tags(spans: list[tuple[str, int, int]], begins: np.ndarray) -> np.ndarray:
    """Tags of windows: 0, or 2k+1 at the first and 2k+2 at all further characters of kind k."""
    out = np.zeros((len(begins), WINDOW), np.int64)
    for kind, a, b in reversed(spans):
        for row in np.flatnonzero((begins < b) & (begins + WINDOW > a)):
            begin = begins[row]
            out[row, max(0, a - begin) : b - begin] = 2 * KINDS.index(kind) + 2
            if a >= begin:
                out[row, a - begin] -= 1
    return out


def train(docs: DataFrame, most: int = 3000, spanned: int = 8, plain: int = 4) -> Tagger:
    """Fit a tagger on the spans that patterns label in a sample of ``docs`` (doc_id, text).

    The sample has at most ``most`` windows that hold a span and as many that hold
    none, from at most ten times as many different texts with digits or an @ sign,
    chosen by the hash of their doc_id and text. One text gives at most ``spanned``
    windows with a span and ``plain`` without, chosen by hash from its whole length, so
    that no long text outweighs the others. In a third of the texts, spans are rewritten first. Only hashes and windows are moved, never
    whole texts. Without any span the tagger stays untrained.
    """

    @F.pandas_udf("array<struct<spanned: boolean, x: binary, y: binary>>")
    def labelled(texts: pd.Series, orders: pd.Series) -> pd.Series:
        out = []
        for text, order in zip(texts, orders.to_numpy(np.int64).view(np.uint64), strict=True):
            spans = matched(text)
            if order % np.uint64(3) == 0:
                text, spans = with_rewritten(text, spans, int(order >> np.uint64(8)) % 6)
            begins, classes = windows(text)
            y = tags(spans, begins)
            by = np.argsort(mix(mix(begins.astype(np.int64).view(np.uint64)) + order))
            held = y.any(1)[by]
            rows = np.array([*by[held][:spanned], *by[~held][:plain]], np.int64)
            out.append([{"spanned": bool(tag.any()), "x": x.astype(np.int8).tobytes(), "y": tag.astype(np.int8).tobytes()} for x, tag in zip(_cut(classes, begins[rows]), y[rows], strict=True)])
        return pd.Series(out, dtype=object)

    marked = docs.where(F.col("text").rlike("@|[0-9][0-9 .()-]{6}")).select("text", F.xxhash64("doc_id", "text").alias("order"))
    last = marked.select("order").distinct().orderBy("order").limit(10 * most).agg(F.max("order")).first()[0]
    chosen = marked.where(F.col("order") <= F.lit(last).cast("long"))
    rows = store(chosen.select("order", F.explode(labelled("text", "order")).alias("w")).select("order", "w.*"), "labelled-windows")
    parts = [rows.where(F.col("spanned") == held).orderBy("order", "x").limit(most) for held in (True, False)]
    found = parts[0].unionByName(parts[1]).toPandas()
    tagger = Tagger(int(_CLASS.max()) + 1, 2 * len(KINDS) + 1)
    if found.spanned.any():
        x, y = (np.frombuffer(b"".join(found[c]), np.int8).reshape(-1, WINDOW).astype(np.int64) for c in "xy")
        tagger.train(x, y)
        tagger.trained = True
    return tagger


def _tagged(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger finds in each text, after its windows are reconciled."""
    places = [windows(t) for t in texts]
    shift = np.cumsum([0, *(len(classes) for _, classes in places)])
    every = np.concatenate([begins + at for (begins, _), at in zip(places, shift, strict=False)] or [shift[:0]])
    joined = np.concatenate([classes for _, classes in places] or [np.zeros(0, np.int8)])
    # Windows are cut out a few thousand at a time, so memory follows the text's length and not its windows.
    best = np.concatenate([tagger.decode(_cut(joined, every[i : i + 4096]))[:, MARGIN : MARGIN + STRIDE].astype(np.int8) for i in range(0, len(every), 4096)] or [np.zeros((0, STRIDE), np.int8)])
    out, done = [], 0
    for text, (begins, _) in zip(texts, places, strict=True):
        line = best[done : done + len(begins)].ravel()
        at = ((begins + MARGIN)[:, None] + np.arange(STRIDE)).ravel()
        done += len(begins)
        at, line = at[at < len(text)], line[at < len(text)]
        kind = (line + 1) // 2
        turn = np.flatnonzero((np.diff(kind, prepend=0) != 0) | (line % 2 == 1) | (np.diff(at, prepend=-2) != 1))
        ends = np.append(turn[1:], len(line))
        out.append([(KINDS[kind[a] - 1], int(at[a]), int(at[b - 1]) + 1) for a, b in zip(turn, ends, strict=True) if kind[a]])
    return out


def find(texts: list[str], tagger: Tagger | None) -> list[list[tuple[str, int, int, bool]]]:
    """Spans (kind, start, end, learnt) of patterns, and those of the tagger that touch
    none of them and pass the check of their kind."""
    out = [[(*s, False) for s in matched(t)] for t in texts]
    if tagger is None or not getattr(tagger, "trained", False):
        return out
    marked = [i for i, t in enumerate(texts) if MARKS.search(t)]
    for part in _runs(marked, texts):
        for i, more in zip(part, _tagged([texts[j] for j in part], tagger), strict=True):
            known = np.zeros(len(texts[i]) + 1, bool) if more else None
            for _, a, b, _ in out[i] if more else ():
                known[a:b] = True
            grown = dict.fromkeys((kind, *whole(kind, texts[i], a, b)) for kind, a, b in more)
            new = [(*s, True) for s in grown if not known[s[1] : s[2]].any() and likely(s[0], texts[i][s[1] : s[2]])]
            out[i] = sorted(out[i] + new, key=lambda s: (s[1], KINDS.index(s[0])))
    return out


def _runs(marked: list[int], texts: list[str], most: int = 4 << 20) -> Iterator[list[int]]:
    """Texts to tag together: a run ends once it holds ``most`` characters, so its windows fit in memory."""
    run, size = [], 0
    for i in marked:
        run.append(i)
        size += len(texts[i])
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


_AT, _DOT = re.compile(r"\s*(?:\(at\)|\[at\]|\bat\b)\s*", re.IGNORECASE), re.compile(r"\s*(?:\(dot\)|\[dot\]|\bdot\b)\s*", re.IGNORECASE)
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Endings of the domains of spelled-out addresses; others are mostly plain words.
_ENDINGS = frozenset("com org net edu gov info io co eu uk us ca au de ch nl fr be es it pt br mx pl se jp in".split())
#: A phone number in two to five groups, the last ones longer than one digit.
_GROUPED = re.compile(r"\+?\(?[0-9]{1,4}\)?(?:[ .-]{1,2}\(?[0-9]{2,8}\)?){1,4}")


def whole(kind: str, text: str, start: int, end: int) -> tuple[int, int]:
    """A tagged stretch grown to the words or to the number that it is a part of."""
    part = (lambda c: c in "0123456789 ()./+-") if kind in ("card", "phone") else (lambda c: not c.isspace() and c not in ",;:<>\"'")
    while start and part(text[start - 1]):
        start -= 1
    while end < len(text) and part(text[end]):
        end += 1
    while start < end and text[start] in " .)/-":
        start += 1
    while start < end and text[end - 1] in " .(/+-":
        end -= 1
    return start, end


def likely(kind: str, text: str) -> bool:
    """Whether what the tagger found can be data of its kind, spelled out or grouped in any way."""
    digits = _digits(text)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits) and max(map(len, re.findall("[0-9]+", text))) >= 4
    if kind == "phone":
        return 9 <= len(digits) <= 15 and bool(_GROUPED.fullmatch(text)) and len(re.findall("[0-9]+", text)) > 2
    spelled = _DOT.sub(".", _AT.sub("@", text))
    if kind == "email":
        return bool(_ADDRESS.fullmatch(spelled)) and spelled.rsplit(".", 1)[1].lower() in _ENDINGS
    return spelled != text and bool(_IP.fullmatch(spelled)) and all(int(p[-4:]) <= 255 for p in spelled.split("."))


def personal_spans(text: str | Column, tagger: Tagger | None) -> Column:
    """Personal data in a text column as an array of (kind, start, end) in code points; null texts have none."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b, "learnt": new} for k, a, b, new in x] for x in find(list(texts), tagger)], dtype=object)

    return spans(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def redacted(text: str, tagger: Tagger | None) -> Column:
    """The text column with each span replaced by its kind, as in ``<email>``; null stays null."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        known = [t or "" for t in texts]
        out = []
        for old, raw, spans in zip(texts, known, find(known, tagger), strict=True):
            parts, last = [], 0
            for kind, a, b, _ in spans:
                if b > last:
                    parts += [raw[last : max(a, last)], f"<{kind}>" if a >= last else ""]
                    last = b
            out.append(None if old is None else "".join(parts) + raw[last:])
        return pd.Series(out, dtype=object)

    return replace(text)
