"""URL filtering: allow and block rules, and trust spread over links between hosts for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.shared import cut_lineage, table

#: (host and path prefix, verdict). A rule holds for its host and all subdomains; the longest that fits decides.
RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
]
#: Share of a host's score that moves on along links.
DAMPING = 0.85
#: Propagation ends when no host's score has grown by more than this share of itself since the last look.
TOLERANCE = 1e-6
#: Steps of propagation between two looks, at which the scores are saved.
STEPS = 8
#: A host without a rule is blocked if its distrust exceeds its trust this many times.
THRESHOLD = 1.0

_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ? or #, with A-Z lower-cased; empty for null or without ://."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty for null or without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda each: len(each[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` has host, trust and distrust (the scores that restarts return to), ``links`` source, target and
    weight. Returns host, trust and distrust. A host's outgoing share is split by weight; a host without links in
    a direction passes nothing on. Links of a host to itself don't count.

    Scores only grow from step to step. Each host's growth is measured against its own score, so a host far from
    every seed, whose score is small, is reached and settled like any other.
    """
    links = links.where("source != target")
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    totals = both.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    shares = cut_lineage(both.join(totals, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("weight") / F.col("total") * damping).alias("share")))
    start = cut_lineage(seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, score)")).where("score > 0"))
    restart = start.withColumn("score", F.col("score") * (1 - damping))
    scores, moving = restart, not shares.isEmpty()
    while moving:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(STEPS):
            moved = scores.withColumnRenamed("host", "source").join(shares, ["kind", "source"]).select(
                F.col("target").alias("host"), "kind", (F.col("score") * F.col("share")).alias("score"))
            scores = restart.unionByName(moved).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        scores = cut_lineage(scores)
        growth = F.col("score") - F.coalesce("before", F.lit(0.0))
        moving = not scores.join(before, ["host", "kind"], "left").where(growth > tolerance * F.col("score")).isEmpty()
    return scores.groupBy("host").agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """Allow or block every page, by rule or by what its host is linked with.

    ``pages`` has page_id, url and html; other columns are ignored. Pages that a rule allows give their host trust,
    pages that one blocks give it distrust. Trust moves along links between hosts, distrust against them: a host
    that links to bad ones is suspect. A page without a rule is blocked if its host's distrust exceeds
    ``threshold`` times its trust; unknown hosts are allowed. A null url, or one without ://, has an empty host
    and path, and no rule fits it; null html has no links. Returns page_id, host, path, rule (or null), verdict,
    trust and distrust.
    """
    html = F.col("html") if "html" in pages.columns else F.lit(None).cast("string")
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    count = {v: F.count_if(F.col("match.verdict") == v).cast("double") for v in ("allow", "block")}
    seeds = judged.where("match is not null").groupBy("host").agg(count["allow"].alias("trust"), count["block"].alias("distrust"))
    targets = F.array_distinct(F.regexp_extract_all(html, F.lit(_LINK), F.lit(1)))
    links = pages.select(url_host(F.col("url")).alias("source"), F.explode(targets).alias("target")).groupBy(
        "source", _lower(F.col("target")).alias("target")).agg(F.count("*").cast("double").alias("weight"))
    hosts = spread(seeds, links)
    by_host = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages."""
    return judge_pages(table(spark, folder, "pages"))
