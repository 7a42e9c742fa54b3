"""License notices in texts, by voting on diagonals; Spark expressions only.

Every pair of neighbouring words of a document is joined to the same pair in
the notices. Pairs that belong to one copy of a notice lie on one diagonal: the
place in the document less the place in the notice. Diagonals a few words apart
are merged, so a copy with words put in or left out still counts as one. In
merged diagonals, spans are then verified: their pairs must ascend in the notice,
and the words that tell it from other notices must be there.

Whole license texts are found in the same way by runs of four words. As a paragraph
may be missing, their diagonals may lie further apart, and of texts that share
most paragraphs the one counts of which most is found.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.license_texts import TEXTS
from cohortkit.llm.storage import store

#: Phrases that name a license wherever all their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices that may be reworded a little, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the apache license v2 0": "apache-2.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license v2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license v3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution 4 0 international license": "cc-by",
    "mozilla public license version 2 0": "mpl",
}
#: Words by which neighbouring diagonals may differ, and the share of a notice that must be found.
DRIFT, SHARE = 3, 0.7
#: The same for whole license texts: a paragraph, and over half of the text.
TEXT_DRIFT, TEXT_SHARE = 90, 0.55
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    # Of the letters that lower() changes besides A-Z, none becomes one that ends a word.
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BREAKS), "")


def telling_words(notices: dict[str, str]) -> dict[str, list[int]]:
    """For each notice the places of the words that a copy cannot do without.

    These are version numbers (a 0 after them may be left out), and words missing
    from a notice with another label that is else near enough to pass for this one.
    """
    split = {text: [w for w in re.split(_BREAKS, text.lower()) if w] for text in notices}
    pairs = {text: list(zip(words, words[1:], strict=False)) for text, words in split.items()}
    found = {}
    for text, words in split.items():
        near = [set(split[t]) for t in notices if notices[t] != notices[text] and sum(p in pairs[t] for p in pairs[text]) >= SHARE * len(pairs[text])]
        found[text] = [i for i, w in enumerate(words) if re.fullmatch("v?[1-9][0-9]*", w) or any(w not in other for other in near)]
    return found


def _pairs(words: str) -> Column:
    """Neighbouring words of an array column; none if it has fewer than two."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(F.slice(words, 1, n).alias("a"), F.slice(words, 2, n).alias("b"))


def _copies(matches: Column, pairs: Column, told: Column) -> Column:
    """Spans (begin, end, votes) of a notice among ``matches`` (place, back), sorted; ``back`` is
    less the place in the notice, so of pairs at one place at most one joins a span.

    For each match the best chain that ends there is kept: places ascend in the text
    and in the notice, and neighbours lie at most DRIFT diagonals apart. Chains are
    compared by how many words of ``told`` they hold, then by pairs, then by how late they begin.
    """
    chain = "struct<told: int, votes: int, begin: long>"
    state = F.struct(F.array().cast(f"array<struct<place: long, at: int, chain: {chain}>>").alias("recent"), F.array().cast("array<struct<begin: long, end: long, votes: int>>").alias("spans"))

    def extend(state: Column, match: Column) -> Column:
        place, at = match.place, -match.back
        # A word in the middle of two neighbouring pairs counts once.
        held = lambda last: F.size(F.filter(told, lambda w: (w == at + 1) | ((w == at) & (last != at - 1))))
        fits = lambda r: (r.place < place) & (r.at < at) & (F.abs((place - at) - (r.place - r.at)) <= DRIFT)
        longer = F.transform(F.filter(state.recent, fits), lambda r: F.struct((r.chain.told + held(r.at)).alias("told"), (r.chain.votes + 1).alias("votes"), r.chain.begin.alias("begin")))
        alone = F.struct(held(F.lit(-2)).alias("told"), F.lit(1).alias("votes"), place.alias("begin"))
        new = F.struct(place.alias("place"), at.alias("at"), F.array_max(F.array_append(longer, alone)).alias("chain"))
        near = F.filter(state.recent, lambda r: r.place >= place - pairs - DRIFT)
        return F.struct(F.array_append(near, new).alias("recent"), state.spans.alias("spans"))

    def step(state: Column, match: Column) -> Column:
        best = F.element_at(state.recent, -1)
        whole = (best.chain.told == F.size(told)) & (best.chain.votes >= pairs * SHARE)
        span = F.struct(best.chain.begin.alias("begin"), (best.place + 1).alias("end"), best.chain.votes.alias("votes"))
        return F.struct(state.recent.alias("recent"), F.when(whole, F.array_append(state.spans, span)).otherwise(state.spans).alias("spans"))

    # A one-element array binds the extended state, so it is computed once a match.
    both = lambda s, m: F.element_at(F.transform(F.array(extend(s, m)), lambda x: step(x, m)), 1)
    return F.aggregate(matches, state, both, lambda s: s.spans)


def _best(spans: DataFrame) -> DataFrame:
    """``spans`` (doc_id, copy, label, begin, end, share) without those that overlap a better one.

    Spans are taken from the largest share down; equally good ones all stay, as in "version 2 or version 3".
    """
    by = Window.partitionBy("doc_id", "copy").orderBy("begin", "end")
    before = F.max("end").over(by.rowsBetween(Window.unboundedPreceding, -1))
    groups = spans.withColumn("new", F.coalesce(F.col("begin") > before, F.lit(True)).cast("int")).withColumn("group", F.sum("new").over(by))
    ordered = F.reverse(F.array_sort(F.collect_list(F.struct("share", "begin", "end", "label"))))
    groups = groups.groupBy("doc_id", "copy", "group").agg(ordered.alias("spans"))
    beaten = lambda kept, s: F.exists(kept, lambda k: (k.share > s.share) & (k.label != s.label) & (k.begin <= s.end) & (s.begin <= k.end))
    kept = F.aggregate("spans", F.filter("spans", lambda s: F.lit(False)), lambda kept, s: F.when(beaten(kept, s), kept).otherwise(F.array_append(kept, s)))
    return groups.select("doc_id", "copy", F.inline(kept))


def _runs(words: str) -> Column:
    """Hashes of all runs of four words of an array column, each from two pairs."""
    pairs = F.transform(_pairs(words), lambda p: F.xxhash64(p.a, p.b))
    n = F.greatest(F.size(words) - 3, F.lit(0))
    return F.transform(F.arrays_zip(F.slice(pairs, 1, n).alias("a"), F.slice(pairs, 3, n).alias("b")), lambda p: F.xxhash64(p.a, p.b))


def _whole_texts(split: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Spans (doc_id, copy, label, begin, end, share) of license ``texts`` in ``split`` (doc_id, copy, words)."""
    rows = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in texts.items()])
    known = split.sparkSession.range(1).select(F.inline(rows)).withColumn("words", _words("text"))
    known = known.select("label", (F.size("words") - 3).alias("runs"), F.posexplode(_runs("words")).alias("at", "hash"))
    placed = split.select("doc_id", "copy", F.posexplode(_runs("words")).alias("place", "hash"))
    diagonal = (F.col("place") - F.col("at")).alias("diagonal")
    votes = placed.join(known, "hash").groupBy("doc_id", "copy", "label", "runs", diagonal).agg(F.collect_set("at").alias("found"))
    by = Window.partitionBy("doc_id", "copy", "label").orderBy("diagonal")
    votes = store(votes, "license-text-votes").withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(by) > TEXT_DRIFT).cast("int"))
    match = F.transform("found", lambda at: F.struct((F.col("diagonal") + at).alias("place"), at.alias("at")))
    merged = votes.withColumn("group", F.sum("new").over(by)).groupBy("doc_id", "copy", "label", "runs", "group").agg(F.array_sort(F.flatten(F.collect_list(match))).alias("m"))
    # Only runs that come later in the license than the one before them in the text are verified, each once.
    after = F.filter(F.zip_with(F.col("m.at"), F.concat(F.array(F.lit(-1)), F.col("m.at")), lambda at, last: F.when(at > last, at)), lambda at: at.isNotNull())
    share = F.size(F.array_distinct(after)) / F.col("runs")
    return merged.select("doc_id", "copy", "label", F.array_min("m.place").alias("begin"), (F.array_max("m.place") + 3).alias("end"), share.alias("share")).where(F.col("share") >= TEXT_SHARE)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, texts: dict[str, str] = TEXTS) -> DataFrame:
    """License phrases and notices in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words; n_base, first_word, last_word and base_labels for
    exact phrases; ``labels`` with those of notices and of whole license ``texts``; and
    score, the largest share of any of them that was found. Where notices overlap, the
    best one counts, and so for texts. Null texts have no words. Rows equal in
    doc_id and text have equal results, as each text is judged once per doc_id.
    """
    spark = docs.sparkSession
    told = telling_words(notices)
    entries = [(text, label, True, []) for text, label in phrases.items()] + [(text, label, False, told[text]) for text, label in notices.items()]
    # As literals, whose size Spark knows: it then joins them without moving the documents' pairs.
    rows = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.array(*map(F.lit, places)).cast("array<int>").alias("told")) for i, (text, label, exact, places) in enumerate(entries)])
    known = spark.range(1).select(F.inline(rows)).withColumn("words", _words("text"))
    known = known.select("notice", "label", "exact", "told", (F.size("words") - 1).alias("pairs"), F.posexplode(_pairs("words")).alias("at", "pair")).withColumn("hash", F.xxhash64("pair.a", "pair.b"))

    keys = ["doc_id", F.xxhash64("text").alias("copy")]
    split = docs.select(*keys, _words("text").alias("words"))
    placed = split.select("doc_id", "copy", F.posexplode(_pairs("words")).alias("place", "pair")).select("doc_id", "copy", "place", F.xxhash64("pair.a", "pair.b").alias("hash"), "pair")
    same = placed.join(known.withColumnRenamed("pair", "known"), "hash").where("pair = known")
    diagonal = (F.col("place") - F.col("at")).alias("diagonal")
    notice = ["doc_id", "copy", "notice", "label", "exact", "told", "pairs"]
    votes = store(same.groupBy(*notice, diagonal).agg(F.collect_set("at").alias("found")), "license-votes")

    exact = votes.where("exact and size(found) = pairs")
    by = Window.partitionBy("doc_id", "copy", "notice").orderBy("diagonal")
    loose = votes.where("not exact").withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(by) > DRIFT).cast("int")).withColumn("run", F.sum("new").over(by))
    match = F.transform("found", lambda at: F.struct((F.col("diagonal") + at).cast("long").alias("place"), (-at).alias("back")))
    loose = loose.groupBy(*notice, "run").agg(F.array_sort(F.flatten(F.collect_list(match))).alias("matches")).where(F.size("matches") >= F.col("pairs") * SHARE)
    loose = loose.select("doc_id", "copy", "label", "pairs", F.inline(_copies(F.col("matches"), F.col("pairs"), F.col("told"))))
    loose = _best(loose.select("doc_id", "copy", "label", "begin", "end", (F.col("votes") / F.col("pairs")).alias("share")))
    loose = loose.unionByName(_best(_whole_texts(split, texts)))
    spans = exact.select("doc_id", "copy", "label", "diagonal", F.lit(1.0).alias("share"), F.lit(True).alias("base")).unionByName(loose.select("doc_id", "copy", "label", F.col("begin").cast("int").alias("diagonal"), "share", F.lit(False).alias("base")))
    base = F.when(F.col("base"), F.col("diagonal")).cast("long")
    found = spans.groupBy("doc_id", "copy").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"), F.max("share").alias("score"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
    )
    found = found.withColumnsRenamed({"doc_id": "found_id", "copy": "found_copy"})
    rows = docs.select(*keys, F.size(_words("text")).cast("long").alias("n_words"))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("copy") == F.col("found_copy")), "left")
    text = lambda c: F.array_join(F.array_sort(F.coalesce(c, F.array().cast("array<string>"))), ",").alias(c)
    return joined.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word", text("base_labels"), text("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
