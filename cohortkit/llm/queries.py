"""The corpus operators over the tables of a data folder.

Each function takes the session and the folder and returns one row per
document, page or piece. Spans are written as ``kind:start:end``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import alignment, archives, contamination, licenses, neardup, packing, personal, quality, repeats, secrets, toxicity, urls
from cohortkit.llm.storage import store
from cohortkit.sources.tables import read_table

URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...], base: Column) -> DataFrame:
    """Counts by kind and a digest of the spans in ``base``, and the list of all ``spans``."""
    counts = [F.size(F.filter(base.kind, lambda kind: kind == k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back.

    Fails if any bytes of the archives can't be read, as pages would be missing.
    """
    written = archives.write_archives(read_table(spark, root, "pages"))
    page = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    damaged = F.raise_error(F.concat(F.lit("damaged archive: "), "problem")).cast("boolean")
    records = archives.read_archives(written, payloads=False).where(F.when(F.col("problem").isNotNull(), damaged).otherwise(True))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def packed_documents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(_documents(spark, root), os.path.join(folder, TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash of three-word shingles, three bits apart at most."""
    found = neardup.near_duplicates(_documents(spark, root), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    found = secrets.find_secrets(_documents(spark, root))
    kinds = ("assign", "access", "hex")
    return _span_report(found, kinds, F.filter("spans", lambda s: s.kind.isin(*kinds)))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page, by the rule list or by rules mined from labelled pages.

    A page shows the document whose number its path names after the language; its
    url is labelled by that document's quality.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    labels = read_table(spark, root, "labels").where("quality is not null").select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).alias("blocked"))
    shown = F.regexp_extract("url", r"://[^/?#]+/[a-z]+/([0-9]+)", 1).try_cast("long")
    labelled = pages.join(labels, shown == F.col("labelled_id")).select("url", "blocked")
    return urls.judge_urls(pages, URL_RULES, labelled)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    return judged_quality(_documents(spark, root), read_table(spark, root, "labels"))


def judged_quality(docs: DataFrame, labels: DataFrame, *keep: str) -> DataFrame:
    """Count ``docs`` (doc_id, text, lang) and judge them, with cutoffs for each language
    from ``labels`` (doc_id, quality). Short and repetitive documents fail in any case.
    The columns ``keep`` of ``docs`` are carried along."""
    counted = store(quality.count_text(docs.withColumn("stratum", F.col("lang")), "doc_id", "stratum", *keep), "text-counts")
    good = labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    # Stored, so that Spark knows their size and need not move the counted rows to join them.
    limits = store(quality.cutoffs(counted.join(good, F.col("doc_id") == F.col("good_id"), "left_semi")), "quality-cutoffs")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = quality.judge(counted, limits).withColumn("base_failed", failed)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (F.col("kept") & ~F.col("base_failed")).alias("kept"), *keep)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = _documents(spark, root)
    found = docs.select("doc_id", personal.personal_spans("text", personal.train(docs)).alias("spans"))
    return _span_report(found, personal.KINDS, F.filter("spans", lambda s: ~s.learnt))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark."""
    found = contamination.contamination(_documents(spark, root), read_table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. A fifth of the labels, by the CRC of the doc_id, is never learnt from."""
    docs, held_out = _documents(spark, root), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    weights = toxicity.train(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_documents(spark, root))


def token_alignment(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common its matches are in all of them."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    groups = alignment.token_groups(_documents(spark, root), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    judged = alignment.judge_links(store(groups.withColumn("groups_sha256", digest).drop("groups"), "token-groups"))
    return judged.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without passages of 35 words that also occur elsewhere."""
    found = repeats.without_repeats(_documents(spark, root), 35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
