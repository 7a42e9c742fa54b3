"""URL verdicts from a curated rule list, and from rules mined out of labelled URLs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import store

#: Standard deviations below a rule's share of blocked URLs at which its lower bound lies: 99% one-sided.
DEVIATIONS = 2.326


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def listed(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule (``example.com/en/``, verdict) fits its host and all subdomains, for
    paths that start with its path.
    """
    rule = verdict = None
    for text, says in sorted(rules, key=lambda r: -len(r[0])):
        name, _, begin = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + begin)
        rule = (F.when if rule is None else rule.when)(fits, F.lit(text))
        verdict = (F.when if verdict is None else verdict.when)(fits, F.lit(says))
    return (F.lit(None).cast("string"),) * 2 if rule is None else (rule, verdict)


def tokens(urls: DataFrame) -> DataFrame:
    """Distinct ``url`` values with their distinct tokens: scheme, host and its parents,
    host labels, path words (numbers as one token), ending and query keys."""
    host, path = url_parts(F.col("url"))
    words = F.transform(F.filter(F.split(F.lower(path), "[/._-]+"), lambda w: w != ""), lambda w: F.concat(F.lit("path:"), F.when(w.rlike("^[0-9]+$"), F.lit("#")).otherwise(w)))
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    keys = F.transform(F.regexp_extract_all("url", F.lit(r"[?&]([^=&#]+)="), 1), lambda k: F.concat(F.lit("query:"), k))
    scheme = F.array(F.concat(F.lit("scheme:"), F.substring_index("url", ":", 1)))
    return urls.where("url is not null").select("url").distinct().select("url", F.array_distinct(F.concat(scheme, parents, words, keys)).alias("tokens"))


def _lower_bound(blocked: Column, n: Column) -> Column:
    """Wilson's lower bound of the share ``blocked`` of ``n``."""
    share, square = blocked / n, DEVIATIONS**2
    return (share + square / (2 * n) - DEVIATIONS * F.sqrt(share * (1 - share) / n + square / (4 * n * n))) / (1 + square / n)


def mine_rules(labelled: DataFrame, support: float = 0.001, confidence: float = 0.8) -> DataFrame:
    """Rules (rule, tokens) for URLs to block, from ``labelled`` (url, blocked).

    Of the URLs that a rule fits, at least the share ``confidence`` (below 1) must be
    blocked, also by Wilson's lower bound, so a few URLs never make a rule, however small
    the table; and its blocked URLs are at least the share ``support`` of all. Labels of
    one url may differ: each row counts.

    Tokens that suffice alone are found by counting. FP-growth then looks for combinations
    of the others, as one with a sufficient token would block nothing more. Tokens that
    occur in exactly the same URLs count as one there, the first by name, for else all
    their subsets would be combinations. A rule is left out if a part of its tokens already
    makes a rule as sure as it. ``tokens`` begins with the rarest.
    """
    if not 0 <= confidence < 1:
        raise ValueError("confidence must be at least 0 and below 1")
    label = "blocked"
    known = tokens(labelled).withColumnRenamed("url", "known_url")
    rows = labelled.where("blocked is not null").join(known, F.col("url") == F.col("known_url"))
    rows = store(rows.select(F.monotonically_increasing_id().alias("row"), "tokens", "blocked"), "url-labels")
    n = rows.count()
    # With fewer blocked URLs the bound is out of reach even if all are blocked.
    least = math.ceil(DEVIATIONS**2 * confidence / (1 - confidence))
    least = max(least, math.ceil(support * n))
    each = rows.select("row", "blocked", F.explode("tokens").alias("token"))
    where = F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("where")
    counts = each.groupBy("token").agg(F.count("*").alias("n"), F.count_if("blocked").alias("bad"), where).where(F.col("bad") >= least)
    counts = store(counts.withColumn("sure", (F.col("bad") >= F.col("n") * confidence) & (_lower_bound(F.col("bad"), F.col("n")) >= confidence)), "url-tokens")
    single = counts.where("sure").select(F.array("token").alias("tokens"), (F.col("bad") / F.col("n")).alias("confidence"))

    items = counts.where("not sure").groupBy("n", "where").agg(F.min("token").alias("token")).select("token")
    baskets = each.join(items, "token").groupBy("row", "blocked").agg(F.collect_list("token").alias("tokens"))
    baskets = store(baskets.select(F.when(F.col("blocked"), F.array_append("tokens", label)).otherwise(F.col("tokens")).alias("items")), "url-baskets")
    held = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(held, 1)), minConfidence=confidence).fit(baskets)
    bad = F.col("support") * held
    sure = model.associationRules.where((F.col("consequent") == F.array(F.lit(label))) & (_lower_bound(bad, bad / F.col("confidence")) >= confidence))
    by_rarity = sure.select("antecedent", "confidence", F.explode("antecedent").alias("token")).join(counts.select("token", "n"), "token")
    several = by_rarity.groupBy("antecedent", "confidence").agg(F.array_sort(F.collect_list(F.struct("n", "token")))["token"].alias("tokens")).select("tokens", "confidence")
    found = store(single.unionByName(several).withColumn("rule", F.concat_ws(" ", "tokens")), "url-rules")
    # A wider rule has its rarest token in every rule that it covers.
    index = found.select("rule", "tokens", "confidence", F.explode("tokens").alias("token"))
    wider = found.select(F.col("tokens").alias("part"), F.col("confidence").alias("surety"), F.element_at("tokens", 1).alias("token"))
    covered = (F.size("part") < F.size("tokens")) & (F.col("surety") >= F.col("confidence")) & (F.size(F.array_except("part", "tokens")) == 0)
    return found.join(index.join(wider, "token").where(covered).select("rule").distinct(), "rule", "left_anti").select("rule", "tokens")


def matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``url`` values that hold all tokens of a rule, through an index from each rule's rarest token."""
    index = rules.select(F.col("tokens").alias("wanted"), F.element_at("tokens", 1).alias("token"))
    held = tokens(urls).select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    return held.where(F.size(F.array_except("wanted", "tokens")) == 0).select("url").distinct()


def judge_urls(pages: DataFrame, listing: Sequence[tuple[str, str]], labelled: DataFrame, support: float = 0.001, confidence: float = 0.8) -> DataFrame:
    """Rows of ``pages`` (page_id, url) with host, path, rule and verdict.

    The verdict is that of the longest fitting rule of ``listing``. Where none
    fits, ``block`` if a mined rule matches, else ``allow``; so for null urls.
    """
    host, path = url_parts(F.col("url"))
    rule, verdict = listed(F.col("host"), F.col("path"), listing)
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "listed": verdict})
    blocked = matches(rows.where("rule is null"), mine_rules(labelled, support, confidence)).select(F.col("url").alias("blocked_url"))
    rows = rows.join(blocked, F.col("rule").isNull() & (F.col("url") == F.col("blocked_url")), "left")
    mined = F.when(F.col("blocked_url").isNotNull(), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("listed", mined).alias("verdict"))
