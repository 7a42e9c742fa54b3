"""Archives, near duplicates, packing, url rules, toxicity and the pipeline."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import io
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm import archives, neardup, packing, queries, toxicity, urls

PAGES = "page_id long, url string, html string"


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_return_every_page(spark, scratch):
    pages = [(5, "http://a.example/é\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (7, "u", ""), (8, "u", "b" * 3_000_000), (None, "u", "<p>é</p>"), (None, None, "c"), (2, None, "<p>é</p>")]
    written = archives.write_archives(spark.createDataFrame(pages, PAGES).withColumn("sha", F.lit(1)), f"file://{scratch}/a")
    rows = archives.read_archives(written).collect()
    assert not any(r.problem for r in rows)
    first = {None: 7, "": 7, "<p>é</p>": 2, "b" * 3_000_000: 8, "c": None}
    expected = [("None" if p is None else str(p), len((h or "").encode()), sha1(h), None if first[h] in (p, None) else f"urn:page:{first[h]}") for p, _, h in pages]
    got = [(r.record_id[9:] if "page" in r.record_id else "None", r.payload_bytes, r.payload_digest, r.refers_to) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r.record_type == "revisit" for r in rows if r.refers_to} == {True}
    assert all(sha1(r.payload.decode()) == r.payload_digest for r in rows if r.record_type == "response")
    assert archives.read_archives(archives.write_archives(spark.createDataFrame([], PAGES))).count() == 0


def _records(data: bytes):
    return list(archives.salvage(pa.PythonFile(io.BytesIO(data), mode="r")))


@pytest.mark.parametrize("packed", [True, False])
def test_reader_recovers_what_follows_damage(packed):
    """The damage is made up: a flipped byte, a cut record, and text between records."""
    parts = [archives._record(i, f"http://x/{i}", b"WARC/1.1\r\n payload %d " % i * 50, None, "2024-01-01T00:00:00Z") for i in range(6)]
    if not packed:
        parts = [gzip.decompress(p) for p in parts]
    assert [r["record_id"] for r in _records(b"".join(parts))] == [f"urn:page:{i}" for i in range(6)]
    flipped = bytearray(parts[1])
    flipped[len(flipped) // 2] ^= 0x55
    data = parts[0] + flipped + parts[2] + b"\x1f\x8b\x08 no record" + parts[3] + parts[4][:-30] + parts[5] + parts[0][:40]
    rows = _records(data)
    assert [r["record_id"] for r in rows if "record_id" in r] == [f"urn:page:{i}" for i in (0, 2, 3, 5)]
    assert sum(r["length"] for r in rows) == len(data)
    gaps = [(r["offset"], r["length"]) for r in rows if "problem" in r]
    assert gaps[0] == (len(parts[0]), len(parts[1])) and len(gaps) == 4


def plain_print(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, radius):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    every = sorted(root)
    for i, a in enumerate(every):
        for b in every[i + 1 :]:
            if (a ^ b).bit_count() <= radius:
                root[find(a)] = find(b)
    return {p: find(p) for p in prints}


def test_masks_hide_any_three_bits():
    masks = neardup.covering_masks(list(range(64)), 3)
    random = np.random.default_rng(2)
    for _ in range(3000):
        bits = sum(1 << int(b) for b in random.choice(64, 3, replace=False))
        assert any(not m & bits for m in masks)


@pytest.mark.parametrize("bucket", [2048, 3])
def test_links_connect_what_a_comparison_of_all_pairs_connects(spark, monkeypatch, bucket):
    monkeypatch.setattr(neardup, "BUCKET", bucket)
    random = np.random.default_rng(4)
    prints = [0, (1 << 64) - 1, 1 << 63]
    for _ in range(40):  # chains of near fingerprints, and some far ones
        p = int(random.integers(0, 2**64, dtype=np.uint64))
        for _ in range(int(random.integers(1, 12))):
            prints.append(p)
            for b in random.choice(64, int(random.integers(1, 6)), replace=False):
                p ^= 1 << int(b)
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    roots = {int(np.int64(r.node).view(np.uint64)): r.root for r in neardup.components(neardup.links(frame)).collect()}
    expected = plain_components(prints, 3)
    groups = {}
    for p in prints:
        groups.setdefault(expected[p], set()).add(roots.get(p, int(np.uint64(p).view(np.int64))))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_components_of_a_long_chain(spark):
    edges = spark.range(500).select((F.col("id") * 7919 % 501).alias("a"), ((F.col("id") + 1) * 7919 % 501).alias("b"))
    assert {r.root for r in neardup.components(edges).collect()} == {0}
    assert neardup.components(edges.limit(0)).count() == 0


def test_near_duplicates_of_odd_texts(table):
    long = " ".join(f"w{i}" for i in range(400))
    texts = ["", None, " \n", "One two", "one TWO", long, long + " end", long.replace("w200", "x"), "é é é é", "a b c d"]
    rows = neardup.near_duplicates(table(texts).unionByName(table(texts[:1]))).collect()
    prints = [plain_print(t) for t in texts]
    roots, low = plain_components(prints, 3), {}
    for i, p in enumerate(prints):
        low.setdefault(roots[p], i)
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert int(np.int64(r.fingerprint).view(np.uint64)) == prints[r.doc_id]
        assert r.component_id == low[roots[prints[r.doc_id]]]
    assert neardup.near_duplicates(table(texts).limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    return os.path.join(folder, queries.TOKENIZER) if folder else pytest.skip("TOKENIZER_DIR is not set")


TEXTS = [
    None, "", "Hello, World! it's don't <|endoftext|> x", "a\u0301 \u00e1 \u212a \u0130 \u03a3\u03a3 \u00a0 b\u2028c 12ab ab, ab. (ab) ab.. ab'", "word " * 9000, "x" * 5000,
    "naïve Straße 東京 123 !!! \x85 \x1c",
]


def test_packing_keeps_every_token_once(spark, table, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    docs = {r.doc_id: r.text for r in table(TEXTS).collect()} | {100 + i: " ".join(f"t{k}" for k in range(i * 13)) for i in range(60)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumn("offset", F.lit("x"))
    rows = packing.pack(frame.repartition(3), tokenizer_file).collect()
    found, sequences = {}, {}
    for r in rows:
        assert len(r.tokens) == 4 * r.length and r.length > 0
        found.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc, text in docs.items():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        parts = sorted(found[doc], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.tokens for r in parts), "<u4").tolist() == ids
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts)])[:-1].tolist()
        assert {r.doc_tokens for r in parts} == {len(ids)}
    padding = 0
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        total = sum(r.length for r in parts)
        assert [r.offset for r in parts] == np.cumsum([0, *(r.length for r in parts)])[:-1].tolist() and total <= 4096
        padding += 0 if total & (total - 1) == 0 else 4096 - total
    assert padding < 0.02 * sum(r.length for r in rows)
    assert packing.pack(frame.limit(0), tokenizer_file).count() == 0


def test_tokenizer_splits_only_words_that_need_it(tokenizer_file):
    """Words of letters go to the model at once, as splitting them again takes most of the time."""
    from tokenizers import Tokenizer

    plain, split = Tokenizer.from_file(tokenizer_file), []

    class Recorder:
        def encode_batch_fast(self, words, **options):
            split.extend(words)
            return plain.encode_batch_fast(words, **options)

    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    encoder.tokenizer = Recorder()
    text = " The the, (thing) \u00c9t\u00e9... don't\n\u03a3\u0391\u03a3 \u6771\u4eac! 12ab \u0130a"
    ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
    assert [x.tolist() for x in encoder.encode([text.encode(), b"", text.encode()], 2)] == [ids, [2], ids]
    assert split == ["(thing)", "don't", "12ab", "\u0130a"]


def test_letters_that_compose_only_in_lower_case_keep_their_ids(tokenizer_file):
    from tokenizers import Tokenizer

    text = "T\u0308a J\u030c xH\u0331, t\u0308a"
    with open(tokenizer_file, encoding="utf-8") as f:
        found = packing.WordEncoder(f.read()).encode([text.encode()], 2)
    assert found[0].tolist() == [*Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids, 2]


URLS = [
    "http://www.Example.com/en/1?x=/fr/", "https://a.example.com/en/1", "https://example.com", "https://xexample.net/es/", "ftp://n.net/fr/?a=1#b", "net/es/1", None, "", "://net/es/", "a://b://net/fr/",
    "https://x.net/ES/1", "https://x.net:80/es/1", "http://?q=http://example.com/en/", "http://u.example.org/a\nb/c",
]


def plain_url(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(r, v) for r, v in queries.URL_RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, *(max(fits, key=lambda f: len(f[0])) if fits else (None, None))


def test_url_rules_and_mined_rules(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)] + [(50, "https://shop.example.org/cheap/pills/7"), (51, "https://news.example.org/cheap/3"), (51, "https://news.example.org/cheap/3")], "page_id long, url string")
    labelled = spark.createDataFrame([(f"https://{h}.example.org/{a}/{b}/{i}", h == "shop" and a == "cheap") for i in range(20) for h in ("shop", "news") for a in ("cheap", "good") for b in ("pills", "cars")] + [(None, True), ("x", None)], "url string, blocked boolean")
    rows = urls.judge_urls(pages, queries.URL_RULES, labelled, support=0.01).collect()
    assert len(rows) == len(URLS) + 3
    for r in rows:
        if r.page_id < 50:
            host, path, rule, verdict = plain_url(URLS[r.page_id])
            assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow")
    assert sorted((r.page_id, r.verdict) for r in rows if r.page_id >= 50) == [(50, "block"), (51, "allow"), (51, "allow")]
    mined = {frozenset(r.tokens) for r in urls.mine_rules(labelled, support=0.01).collect()}
    assert mined == {frozenset({x, "path:cheap"}) for x in ("host:shop.example.org",)}
    assert {r.verdict for r in urls.judge_urls(pages, (), labelled.limit(0)).collect()} == {"allow"}


def test_few_labelled_urls_make_no_rule(spark):
    few = [(f"https://h{i}.example.org/p{i % 7}", i % 10 == 0) for i in range(60)]
    many = [(f"https://bad.example.org/{i}", True) for i in range(30)]
    mined = lambda rows: {tuple(r.tokens) for r in urls.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean")).collect()}
    assert mined(few) == set()
    assert mined(few + many) == {("host:bad.example.org",), ("path:#",)}


@pytest.mark.parametrize("also_good", [False, True])
def test_long_shared_paths_are_mined_in_time(spark, also_good):
    """Forty blocked urls share a path of thirty words, and in one case some good ones on another host do too."""
    path = "/".join(f"word{i}" for i in range(30))
    rows = [(f"https://bad.example.org/{path}/{i}", True) for i in range(40)] + [(f"https://good.example.org/page{i}", False) for i in range(200)]
    rows += [(f"https://good.example.org/{path}/{i}", False) for i in range(40 * also_good)]
    labelled = spark.createDataFrame(rows, "url string, blocked boolean")
    started = time.monotonic()
    rules = urls.mine_rules(labelled)
    found = {r.url for r in urls.matches(labelled, rules).collect()}
    assert time.monotonic() - started < 60
    assert found == {u for u, blocked in rows_of(labelled) if blocked} and ("host:bad.example.org",) in {tuple(r.tokens) for r in rules.collect()}


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_toxicity_is_learnt_from_other_documents(spark, table):
    random = np.random.default_rng(9)
    clean, rude = [f"w{i}" for i in range(300)], ["vermin", "fools", "rubbish"]
    words = [list(random.choice(clean, 60)) + (list(random.choice(rude, 4)) if i % 5 == 0 else []) for i in range(1200)]
    docs = table([" ".join(random.permutation(w)) for w in words] + ["", None, "you vermin fools " * 2000])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(800)] + [(801, None)], "doc_id long, label int")
    weights = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity("text", weights).alias("score")).collect()}
    assert sum((scores[i] >= 0.5) == (i % 5 == 0) for i in range(800, 1200)) >= 390
    assert scores[1200] == scores[1201] < 0.5 < scores[1202] <= 1
    assert not toxicity.train(docs, labels.limit(0)).any()


def test_one_row_of_each_near_duplicate_group_stays(spark, table):
    long = " ".join(f"w{i}" for i in range(400))
    other = " ".join(f"v{i}" for i in range(400))
    third = " ".join(f"u{i}" for i in range(400))
    rows = [(2, long), (5, long + " end"), (5, other), (5, other), (9, other), (None, third), (None, third), (7, "x y z a b"), (None, "x y z a b")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], table([]).schema)
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(2, long), (5, other), (None, third), (7, "x y z a b")], key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.quality_rules, corpus_pipeline.near_duplicates, corpus_pipeline.benchmark_passages, corpus_pipeline.personal_data], ids=lambda s: s.__name__)
def test_stages_keep_columns_whatever_their_names(spark, table, odd_dir, stage):
    names = ["row", "key", "row_id", "row_hash", "dropped_key", "counts", "stratum"]
    docs = table([" ".join(f"word{i}{k}" for k in range(40)) for i in range(5)]).withColumns({n: F.lit(n) for n in names})
    kept = stage(spark, docs, odd_dir)
    assert kept.columns == docs.columns and kept.count() == 5
    assert {tuple(r[n] for n in names) for r in kept.collect()} == {tuple(names)}
    assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_stages_drop_rows_and_not_doc_ids(spark, table, odd_dir):
    clean = " ".join(f"w{i}" for i in range(400))
    passage = next(r.text for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect() if r.text and len(r.text.split()) > 12)
    for stage, bad in ((corpus_pipeline.quality_rules, "too short"), (corpus_pipeline.benchmark_passages, f"{clean} {passage}")):
        rows = [(3, clean), (3, bad), (None, clean), (None, bad), (4, None)]
        docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], table([]).schema)
        kept = sorted(((r.doc_id, r.text) for r in stage(spark, docs, odd_dir).collect() if r.text), key=str)
        assert kept == sorted([(3, clean), (None, clean)], key=str)


def test_pipeline_keeps_clean_documents_and_packs_them(spark, odd_dir, tokenizer_file):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        assert kept.limit(1).count() == 1
    packed = corpus_pipeline.run(spark, odd_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
