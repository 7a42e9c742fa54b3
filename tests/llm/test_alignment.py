"""Tokens of two tokenizers over the same text, against a plain count."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.llm import alignment, queries

#: Made up for the test: odd spaces, signs that look like special tokens, and characters of several bytes.
TEXTS = [None, "", " ", "\n", "  two  spaces ", "a b c\n d", "<|endoftext|> </s> x", "▁a b", "日本語 テキスト", "a\x00b\x1c c", "😀 ok 👍🏽", "don't stop\t\tnow", "x" * 300, "the cat and the dog " * 9, "the cat and the dog " * 9]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, queries.BYTE_TOKENIZER), os.path.join(folder, queries.PIECE_TOKENIZER)


def plain_groups(text, byte_tokenizer, pieces):
    """Groups as lists of ids, from tokens of the whole text at once."""
    if not text:
        return []
    a = byte_tokenizer.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in b]
    raw = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names, strict=True)]
    if b"".join(raw) != (" " + text).encode():
        return []
    # Every byte of the text is one character of the byte-level tokens.
    a_ends = np.cumsum([len(t) for t in a.tokens]).tolist()
    b_ends = np.cumsum([len(t) for t in raw]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a.ids[i:k], b[j:m]))
        i, j = k, m
    return groups


def plain_report(texts, files):
    import sentencepiece
    from tokenizers import Tokenizer

    byte_tokenizer, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_tokenizer.encode_special_tokens = True
    all_groups = [plain_groups(t, byte_tokenizer, pieces) for t in texts]
    counts = Counter((a[-1], b[-1]) for groups in all_groups for a, b in groups)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for groups in all_groups:
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        yield sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest


def test_search_finds_the_first_value_that_is_not_below():
    random = np.random.default_rng(5)
    for _ in range(50):
        long = np.unique(random.integers(0, 500, random.integers(1, 200)))
        short = np.sort(random.integers(0, long[-1] + 1, 40))
        answer = np.searchsorted(long, short)
        assert (alignment.gallop(short, long, np.zeros(40, np.int64)) == answer).all()
        assert (alignment.gallop(short, long, np.maximum(0, answer - 3)) == answer).all()


def test_alignment_equals_a_plain_count(spark, table, files, tmp_path):
    docs = table(TEXTS).withColumnRenamed("source", "pairs")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.token_alignment(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == list(plain_report(TEXTS, files))


def test_alignment_of_given_and_of_no_documents(spark, table, files, odd_dir, tmp_path):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").distinct().limit(80).collect()}
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/some/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_alignment(spark, f"{tmp_path}/some").collect()}
    assert got == dict(zip(docs, plain_report(docs.values(), files), strict=True))
    table([]).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.token_alignment(spark, f"{tmp_path}/none").count() == 0
