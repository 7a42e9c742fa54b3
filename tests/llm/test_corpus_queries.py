"""The corpus queries as a whole, on tables with nulls and repeated rows, against plain Python, and on empty tables."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import archives, queries, toxicity
from tests.llm.test_corpus_jobs import plain_components, plain_print


def rows_of(spark, root, table):
    return spark.read.parquet(os.path.join(root, f"{table}.parquet")).collect()


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is None, str(x)) for x in r])


def test_archives_list_every_page(spark, odd_dir):
    pages = rows_of(spark, odd_dir, "pages")
    first = {}
    for p in pages:
        if p.page_id is not None:
            first[p.html or ""] = min(p.page_id, first.get(p.html or "", p.page_id))
    got = queries.page_archives(spark, odd_dir).collect()
    sha = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
    assert ordered(r[:3] for r in got) == ordered((p.page_id, len((p.html or "").encode()), sha(p.html or "")) for p in pages)
    by_digest = {sha(h): i for h, i in first.items()}
    for r in got:
        original = by_digest.get(r.payload_digest)
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == original or original is None else ("revisit", original))


def test_damage_to_an_archive_is_not_passed_over(spark, odd_dir, monkeypatch):
    """The lost bytes are made up: the archives are read back with a gap."""
    read = archives.read_archives
    gap = lambda written, **options: read(written, **options).withColumn("problem", F.when(F.col("record_id").isNotNull(), "no record"))
    monkeypatch.setattr(archives, "read_archives", gap)
    with pytest.raises(Exception, match="no record"):
        queries.page_archives(spark, odd_dir).collect()


def test_packed_pieces_hold_the_tokens_of_their_place(spark, odd_dir):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(folder, queries.TOKENIZER))
    docs = rows_of(spark, odd_dir, "documents")
    tokens = [(d.doc_id, plain.encode(d.text or "", add_special_tokens=False).ids + [2]) for d in docs]
    pieces = queries.packed_documents(spark, odd_dir).collect()
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in tokens)
    by_id = {}
    for doc_id, ids in tokens:
        by_id.setdefault(doc_id, []).append(np.array(ids, "<u4"))
    for p in pieces:
        fits = [ids for ids in by_id[p.doc_id] if len(ids) == p.doc_tokens]
        assert p.ids_crc32 in {zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for ids in fits}


def test_near_duplicate_groups_equal_a_comparison_of_all_pairs(spark, odd_dir):
    docs = [(d.doc_id, plain_print(d.text)) for d in rows_of(spark, odd_dir, "documents")]
    roots, low = plain_components({p for _, p in docs}, 3), {}
    for doc_id, p in docs:
        if doc_id is not None:
            low[roots[p]] = min(doc_id, low.get(roots[p], doc_id))
    got = queries.near_duplicate_groups(spark, odd_dir).select("doc_id", "fingerprint", "component_id").collect()
    assert ordered(got) == ordered((i, f"{p:016x}", low.get(roots[p])) for i, p in docs)


def plain_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule, _ in queries.URL_RULES:
        site, start = rule.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fitting.append(rule)
    return host, path, max(fitting, key=len, default=None)


def test_url_verdicts_follow_the_longest_rule(spark, odd_dir):
    got = queries.url_verdicts(spark, odd_dir).collect()
    assert ordered(r[:4] for r in got) == ordered((p.page_id, *plain_rule(p.url)) for p in rows_of(spark, odd_dir, "pages"))
    listed = dict(queries.URL_RULES)
    assert all(r.verdict == listed[r.rule] if r.rule else r.verdict in ("allow", "block") for r in got)


def test_held_out_labels_do_not_change_toxicity_scores(spark, odd_dir, scratch):
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 0
    got = queries.toxicity_scores(spark, odd_dir).collect()
    docs, labels = (spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    assert ordered((r.doc_id, bool(r.held_out)) for r in got) == ordered((d.doc_id, held_out(d.doc_id)) for d in docs.collect())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    docs.write.parquet(f"{scratch}/documents.parquet")
    turned = [(r.doc_id, r.quality, 1 - r.toxic if held_out(r.doc_id) and r.toxic is not None else r.toxic) for r in labels.collect()]
    spark.createDataFrame(turned, labels.schema).write.parquet(f"{scratch}/labels.parquet")
    assert ordered(queries.toxicity_scores(spark, scratch).collect()) == ordered(got)


def test_toxicity_weights_equal_a_plain_ftrl():
    """One coordinate at a time, as in the published update rule."""
    random = np.random.default_rng(5)
    rows = [np.unique(random.integers(0, 12, 5)) for _ in range(60)]
    labels = np.array([float(3 in r or random.random() < 0.1) for r in rows])
    alpha, beta, l1, l2 = 0.7, 1.0, 0.5, 0.1
    z, n = {}, {}

    def weight(i):
        if abs(z.get(i, 0.0)) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for _ in range(3):
        for row, label in zip(rows, labels, strict=True):
            now = {int(i): weight(int(i)) for i in [*row, toxicity.SIZE - 1]}
            slope = 1 / (1 + math.exp(-sum(now.values()))) - label
            for i, w in now.items():
                rate = (math.sqrt(n.get(i, 0.0) + slope**2) - math.sqrt(n.get(i, 0.0))) / alpha
                z[i] = z.get(i, 0.0) + slope - rate * w
                n[i] = n.get(i, 0.0) + slope**2
    found = toxicity.fit(rows, labels, passes=3, alpha=alpha, beta=beta, l1=l1, l2=l2)
    assert set(np.flatnonzero(found)) <= set(z) and found[3] > 0
    assert all(found[i] == pytest.approx(weight(i), abs=1e-5) for i in z)


REPORTS = [
    queries.page_archives, queries.near_duplicate_groups, queries.document_secrets, queries.url_verdicts, queries.document_quality, queries.personal_data,
    queries.benchmark_contamination, queries.toxicity_scores, queries.document_licenses, queries.unrepeated_documents,
]


@pytest.fixture(scope="module")
def empty_dir(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in ("documents", "pages", "benchmark", "labels"):
        spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")).limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("query", REPORTS, ids=lambda q: q.__name__)
def test_empty_tables_give_empty_reports(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
