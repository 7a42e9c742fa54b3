"""Words of many texts at once, as numpy arrays.

Splitting and hashing run over the joined bytes of a batch of texts, not word
by word, which keeps tasks that look at every word of a corpus cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_LOWER = bytes(range(256)).lower()
#: Byte maps for ``split``: what is no part of a word becomes a space.
BY_SPACE = bytes(0x20 if b in SPACE else b for b in range(256))
ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in _LOWER)

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[0x20] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words in order: the text each belongs to and a 64-bit hash of its bytes."""

    text: np.ndarray
    hash: np.ndarray
    #: First word of each text, and behind the last one the number of words.
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def chunks(texts, most: int = 512 << 10) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts as UTF-8 (null: empty), with the place of the first; a run
    ends once it holds ``most`` bytes, so its memory follows the longest text.
    Arrays made from a run take many times its bytes."""
    run, size, begin = [], 0, 0
    for i, text in enumerate(texts):
        run.append(b"" if text is None else text.encode())
        size += len(run[-1])
        if size >= most:
            yield begin, run
            run, size, begin = [], 0, i + 1
    if run:
        yield begin, run


def split(texts: list[bytes], table: bytes) -> Words:
    """The words of ``texts`` after mapping their bytes by ``table``."""
    joined = np.frombuffer(b" ".join([b"", *texts, b""]).translate(table), np.uint8)
    inside = (joined != 0x20).view(np.int8)
    turn = np.flatnonzero(np.diff(inside))
    start, end = turn[::2] + 1, turn[1::2] + 1
    before = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    first = np.searchsorted(start, before + 1)
    if not len(start):
        return Words(np.empty(0, np.int64), np.empty(0, np.uint64), first)
    power = np.cumprod(np.full(int((end - start).max()) + 1, _BASE))
    length = np.diff(np.append(start, len(joined)))
    place = np.arange(start[0], len(joined)) - np.repeat(start, length)
    np.minimum(place, len(power) - 1, out=place)  # what follows a word counts as zero
    value = _BYTE[joined[start[0] :]] * power[place]
    hashed = mix(np.add.reduceat(value, start - start[0]))
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), hashed, first)


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and which of them lie within one text."""
    m = max(0, len(words.hash) - n + 1)
    out = np.zeros(m, np.uint64)
    for i in range(n):
        out = mix(out * _BASE + words.hash[i : i + m])
    return out, words.text[:m] == words.text[n - 1 : n - 1 + m]
