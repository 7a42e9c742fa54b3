"""Which tokens of two tokenizers cover the same bytes, and which of them belong together.

A byte-level tokenizer and a piece tokenizer cut the same text at different
places. Where both end a token, the text falls into groups that hold the same
bytes on both sides. Token pairs that often end together show how to carry
embeddings or probabilities from one vocabulary to the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import chunks

#: No token of either tokenizer reaches across a single space between two other characters.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Stretches of text whose tokens a task remembers, and the longest one kept; beyond that many it begins anew.
REMEMBERED, LONGEST = 400_000, 64
#: A token pair is one number: the id of side a, shifted by so many bits, and the id of side b.
ID_BITS = 21

_GROUPS = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The place in ``long`` of the first value that is not below each of ``short``.

    Both ascend, and the last value of ``long`` is not below any. Each search
    begins at ``start``, no later than its answer, doubles its step until it has
    passed the value and then halves what lies between. All searches advance together.
    """
    low, high = start.copy(), start.copy()
    behind, step = np.flatnonzero(long[high] < short), 1
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, len(long) - 1)
        behind, step = behind[long[high[behind]] < short[behind]], step * 2
    between = np.flatnonzero(low < high)
    while len(between):
        middle = (low[between] + high[between]) >> 1
        below = long[middle] < short[between]
        low[between[below]] = middle[below] + 1
        high[between[~below]] = middle[~below]
        between = between[low[between] < high[between]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray, a_start: np.ndarray, b_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in ``a`` and in ``b`` of the ends that both hold; the shorter list searches the longer one.

    ``a_start`` gives for each end of ``b`` a rank in ``a`` from which to search, and ``b_start`` the reverse.
    """
    if len(a) > len(b):
        return common_ends(b, a, b_start, a_start)[::-1]
    place = gallop(a, b, b_start)
    found = b[place] == a
    return np.flatnonzero(found), place[found]


class Side:
    """Token ids of remembered stretches for one tokenizer, and the bytes of its tokens."""

    def __init__(self, token_bytes: list[bytes], encode):
        self.bytes, self.encode = token_bytes, encode
        self.length = np.array([len(t) for t in token_bytes], np.int64)
        width = len(str(len(token_bytes)))
        self.digits = np.array([str(i) for i in range(len(token_bytes))], f"S{width}").view(np.uint8).reshape(-1, width)
        self.forget()

    def forget(self) -> None:
        self.begin, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def learn(self, stretches: list[str]) -> np.ndarray:
        """Add stretches; true for those whose tokens give back a space and the stretch."""
        ids = self.encode(stretches)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))])
        return np.array([b"".join([self.bytes[i] for i in x]) == b" " + s.encode() for x, s in zip(ids, stretches, strict=True)], bool)

    def tokens(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the stretches ``at``, one behind the other, and how many each has."""
        size = self.begin[at + 1] - self.begin[at]
        last = np.cumsum(size)
        return self.ids[np.arange(last[-1] if len(last) else 0) + np.repeat(self.begin[at] - (last - size), size)], size


def _byte_level(tokenizer: str) -> Side:
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(tokenizer)
    made.encode_special_tokens = True
    # Printable bytes stand for themselves; the others follow from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    names = [made.id_to_token(i) or "" for i in range(made.get_vocab_size())]
    known = [bytes(byte[c] for c in name) if all(c in byte for c in name) else b"" for name in names]
    return Side(known, lambda texts: [x.ids for x in made.encode_batch([" " + t for t in texts], add_special_tokens=False)])


def _pieces(model: bytes) -> Side:
    from sentencepiece import SentencePieceProcessor

    made = SentencePieceProcessor(model_proto=model)
    names = [made.id_to_piece(i) for i in range(made.get_piece_size())]
    known = [bytes([int(n[3:5], 16)]) if made.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Side(known, lambda texts: made.encode(texts, num_threads=1))


class Aligner:
    """Token groups of whole texts, for one pair of tokenizers."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a, self.b = _byte_level(byte_tokenizer), _pieces(piece_model)
        self.place: dict[str, int] = {}
        self.exact = np.zeros(0, bool)

    def _places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The remembered stretches of each text, one behind the other, and how many each has."""
        if len(self.place) > REMEMBERED:
            self.place, self.exact = {}, np.zeros(0, bool)
            self.a.forget(), self.b.forget()
        parts = [CUT.split(t) if t else [] for t in texts]
        if new := list(set().union(*parts).difference(self.place)):
            self.place.update(zip(new, range(len(self.exact), len(self.exact) + len(new)), strict=True))
            self.exact = np.concatenate([self.exact, self.a.learn(new) & self.b.learn(new)])
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(parts)), np.int64, int(size.sum()))
        for long in [s for s in new if len(s) > LONGEST]:
            del self.place[long]
        return at, size

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``token_groups`` behind doc_id."""
        at, size = self._places(texts)
        text = np.repeat(np.arange(len(texts)), size)
        broken = np.unique(text[~self.exact[at]])
        kept = ~np.isin(text, broken)
        at, text = at[kept], text[kept]
        (a, a_size), (b, b_size) = self.a.tokens(at), self.b.tokens(at)
        a_end, b_end = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        first = lambda own, other: np.repeat(np.cumsum(other) - other, own)
        i, j = common_ends(a_end, b_end, first(b_size, a_size), first(a_size, b_size))
        edges = np.arange(len(texts) + 1)
        a_text, b_text = np.repeat(text, a_size), np.repeat(text, b_size)
        group_text = a_text[i]
        count = lambda owner: pa.array(np.diff(np.searchsorted(owner, edges)))
        links, times = np.unique(group_text << 2 * ID_BITS | a[i] << ID_BITS | b[j], return_counts=True)
        owner, pair = links >> 2 * ID_BITS, links & ((1 << 2 * ID_BITS) - 1)
        offsets = pa.array(np.searchsorted(owner, edges), pa.int32())
        return [count(a_text), count(b_text), count(group_text), self._written(a, b, i, j, a_text, b_text, edges), pa.ListArray.from_arrays(offsets, pa.array(pair)), pa.ListArray.from_arrays(offsets, pa.array(times))]

    def _written(self, a, b, i, j, a_text, b_text, edges) -> pa.Array:
        """The groups of each text, as ``1,2|3;4|5,6``."""
        width = max(self.a.digits.shape[1], self.b.digits.shape[1])
        cells = np.zeros((len(a) + len(b), width + 1), np.uint8)
        text = np.zeros(len(cells), np.int64)
        a_size, b_size = np.diff(i, prepend=-1), np.diff(j, prepend=-1)
        a_at = np.arange(len(a)) + np.repeat(np.cumsum(b_size) - b_size, a_size)
        b_at = np.arange(len(b)) + np.repeat(np.cumsum(a_size), b_size)
        for side, ids, place, last, owner, sign in ((self.a, a, a_at, i, a_text, b"|"), (self.b, b, b_at, j, b_text, b";")):
            cells[place, : side.digits.shape[1]] = side.digits[ids]
            cells[place, width] = ord(",")
            cells[place[last], width] = ord(sign)
            text[place] = owner
        ends = np.searchsorted(text, edges)
        cells[ends[1:][np.diff(ends) > 0] - 1, width] = 0
        used = np.concatenate([[0], np.cumsum(np.count_nonzero(cells, axis=1))])[ends]
        flat = cells.ravel()
        return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(used.astype(np.int32)), pa.py_buffer(flat[flat != 0]))


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def token_groups(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Token groups of each row of ``docs`` (doc_id, text), for two tokenizer files.

    The text behind one space is tokenised by ``byte_tokenizer`` (byte-level BPE,
    JSON) as side a and by ``piece_model`` (pieces with byte fallback) as side b.
    Returns the number of tokens of each side and of ``groups``, the groups
    themselves (``1,2|3;4|5``: ids of a, ids of b), and the token pairs that end
    together: each distinct one once in ``pairs``, with ``ID_BITS``, and how often in ``times``.

    Null and empty texts have no tokens, nor have texts that a tokenizer does not
    give back byte by byte. Equal rows stay separate; an empty table gives an empty one.
    """
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_model, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for begin, texts in chunks((x.as_py() for x in batch.column(1)), 2 << 20):
                ids = batch.column(0).slice(begin, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *aligner.align([t.decode() for t in texts])], schema=_GROUPS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def link_counts(groups: DataFrame) -> DataFrame:
    """How often each token pair of ``groups`` (pairs, times) ends together anywhere: pair, count, and
    ``best`` where no other pair with the same token of side b does so more often."""
    piece = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    each = groups.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("p.pairs", "p.times")
    counts = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    highest = counts.groupBy(piece.alias("piece")).agg(F.max("count").alias("highest"))
    return counts.join(highest, piece == F.col("piece")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def judge_links(groups: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to stored ``groups``: links that are the best of their piece, and
    the sum of all links' counts.

    The counts are sent to every task. Their number is bounded by the two
    vocabularies, whatever the texts: of two tokens that end together the shorter one
    ends the longer, and a token has no more endings than bytes.
    """
    counts = link_counts(groups).toPandas().sort_values("pair")
    shared = groups.sparkSession.sparkContext.broadcast((counts["pair"].to_numpy(np.int64), counts["count"].to_numpy(np.int64), counts["best"].to_numpy(bool)))
    kept = [c for c in groups.columns if c not in ("pairs", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = shared.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy(zero_copy_only=False)
            at = np.searchsorted(pair, pairs.flatten().to_numpy(zero_copy_only=False))
            ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy(zero_copy_only=False))])
            total = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[ends]).astype(np.int64))
            columns = [batch.column(c) for c in kept] + [total(times * best[at]), total(times * count[at])]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_best", "count_sum"])

    schema = groups.select(*kept).schema.add("n_best", "long").add("count_sum", "long")
    return groups.mapInArrow(run, schema)
