"""Pack tokenised documents into training sequences of one length.

Harmonic packing: a piece of at most 1/j of a sequence, but more than 1/(j+1),
belongs to class j, and every sequence of class j takes exactly j pieces. No
task has to know what another one packs, so nothing is shuffled.
"""

from __future__ import annotations

import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cohortkit.llm.words import chunks

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
#: Words whose ids a task remembers; then it begins anew.
REMEMBERED = 700_000
#: Bytes of text whose words are looked up together.
TOGETHER = 2 << 20


class Spelling(dict):
    """How a byte-level tokenizer writes each letter within a word, for ``str.translate``; a space if it splits words there."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str("a" + chr(letter)))
        self[letter] = pieces[0][0][1:] if len(pieces) == 1 else " "
        return self[letter]


class WordEncoder:
    """Token ids of whole texts from remembered ids of their words.

    For byte-level tokenizers that ignore case, never join across white space,
    drop it, and split runs of letters from signs. Each different word of a run
    of texts is looked up once. A new one that is letters, with or without signs
    behind them, goes straight to the tokenizer's model: finding out anew how to
    split such a word takes longer than encoding it.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.spelling = Spelling(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.place = {"": 0}
        self.begin, self.ids = np.zeros(2, np.int64), np.zeros(0, np.uint32)

    def _pieces(self, word: str) -> list[str]:
        """What the model is to encode of a word, if that is plain to see."""
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return []
        signs = [word[len(letters) :]] if len(letters) < len(word) else []
        if letters.isascii():
            return [letters.lower(), *signs]
        spelled = letters.translate(self.spelling)
        return [] if " " in spelled or not is_normalized("NFC", letters) else [spelled, *signs]

    def _learn(self, new: list[str]) -> None:
        ids, sizes, plain, rest = array("I"), [], [], []
        for word in new:
            if pieces := self._pieces(word):
                before = len(ids)
                for piece in pieces:
                    ids.extend([token.id for token in self.model.tokenize(piece)])
                sizes.append(len(ids) - before)
                plain.append(word)
            else:
                rest.append(word)
        for found in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False):
            ids.extend(found.ids)
            sizes.append(len(found.ids))
        self.place.update(zip(chain(plain, rest), range(len(self.place), len(self.place) + len(new)), strict=True))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes, dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def encode(self, texts: list[bytes], end: int) -> list[np.ndarray]:
        """The ids of each text, and ``end`` behind them."""
        if len(self.place) > REMEMBERED:
            self._forget()
        whole = {i: self.tokenizer.encode(t.decode(), add_special_tokens=False).ids for i, t in enumerate(texts) if b"<|" in t}
        words = pc.ascii_split_whitespace(pa.array([b"" if i in whole else t for i, t in enumerate(texts)], pa.string()))
        found = words.values.dictionary_encode()
        different = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [word for word in different if word not in self.place]:
            self._learn(new)
        at = np.fromiter(map(self.place.__getitem__, different), np.int64, len(different))[found.indices.to_numpy()]
        size = self.begin[at + 1] - self.begin[at]
        last = np.cumsum(size)
        ids = self.ids[np.arange(last[-1] if len(last) else 0) + np.repeat(self.begin[at] - (last - size), size)]
        ends = np.concatenate([[0], last])[words.offsets.to_numpy()]
        return [np.array([*whole[i], end], np.uint32) if i in whole else np.append(ids[a:b], np.uint32(end)) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True))]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def cuts(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Cut a document into (start, length) pieces that leave little of their share of a sequence unused.

    Whole sequences go first. What is left stays whole if it nearly fills its
    class's share; else the next smaller share is cut off, which fits exactly.
    """
    start = 0
    while start < length:
        left = length - start
        share = capacity // left
        if not share:
            piece = capacity
        elif (capacity // share - left) * 64 <= left or left <= 32:
            piece = left
        else:
            piece = capacity // (share + 1)
        yield start, piece
        start += piece


class Packer:
    """Open sequences of one task, one for each class of piece lengths."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        at = 0
        for piece in pieces:
            yield *piece, self.next_id, at
            at += len(piece[2])
        self.next_id += 1

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; yields the pieces of each sequence that it fills."""
        for start, length in cuts(len(ids), self.capacity):
            share = self.capacity // length
            self.open[share].append((doc, start, ids[start : start + length], len(ids)))
            if len(self.open[share]) == share:
                yield from self._close(self.open.pop(share))

    def finish(self) -> Iterator[tuple]:
        """Pack what the unfilled sequences hold: whole sequences, then ones of a power of two, which need no padding."""
        rest = [piece for share in sorted(self.open) for piece in self.open[share]]
        left = sum(len(piece[2]) for piece in rest)
        while left:
            room, run = min(self.capacity, 1 << (left.bit_length() - 1)), []
            left -= room
            while room:
                doc, start, ids, total = rest.pop(0)
                run.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (doc, start + room, ids[room:], total))
                room -= len(run[-1][2])
            yield from self._close(run)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end: int = 2) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every token into sequences.

    Returns one row per piece: the part ``start``, ``length`` of the document's
    ids (``tokens``: unsigned 32-bit, little-endian; ``end`` closes a document)
    and its place, sequence_id and offset. A sequence is to be padded to
    ``capacity`` unless its length is a power of two. Null and empty texts are
    documents of one id. Equal rows are packed each for itself. An empty table
    has no sequences. Sequences never span tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        doc, start, ids, total, sequence, offset = zip(*pieces, strict=True)
        columns = doc, start, [len(x) for x in ids], [x.astype("<u4").tobytes() for x in ids], total, sequence, offset
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, done = _encoder(shared.value), Packer(capacity, TaskContext.get().partitionId() << 36), []
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for begin, texts in chunks((x.as_py() for x in batch.column(1)), TOGETHER):
                for doc, tokens in zip(ids[begin:], encoder.encode(texts, end), strict=False):
                    done += packer.add(doc, tokens)
                if done:
                    yield rows(done)
                    done = []
        if done := list(packer.finish()):
            yield rows(done)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
