"""Mixing sources: temperature-scaled shares, drawn as permuted blocks within token budgets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlytics.llm.shared import cut_lineage, table

#: Entropy of the mixture, as a share of that of equal parts.
EVENNESS = 0.95
#: How often a source's text may be repeated on average.
MAX_REPEATS = 4.0
#: Documents in one block of a permutation.
BLOCK_DOCS = 10_000


def choose_exponent(shares: DataFrame, evenness: float = EVENNESS, max_repeats: float = MAX_REPEATS) -> float:
    """The exponent in [0, 1] that brings the mixture's entropy down to the target and no source over the repetition limit.

    ``shares`` has one row per source with its positive ``share`` of all tokens; weights are share ** exponent,
    normalised. Entropy and repetition both fall as the exponent grows, so it is found by bisection. Shares that
    are more even than the target as they are keep the exponent 1.
    """
    def holds(exponent: float) -> bool:
        power = F.exp(F.log("share") * exponent)
        n, total, logs, most = shares.agg(
            F.count("*"), F.sum(power), F.sum(power * F.log(power)), F.max(power / F.col("share"))).first()
        return not n or math.log(total) - logs / total <= evenness * math.log(n) and most / total <= max_repeats

    low, high = 0.0, 1.0
    for _ in range(12):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def mix_sources(docs: DataFrame, evenness: float = EVENNESS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Draw a training mixture with as many tokens as ``docs``, its sources weighted more evenly.

    ``docs`` has doc_id, source and text; other columns are ignored. Tokens are runs of characters other than white
    space. Each source gets a token budget by its weight (see ``choose_exponent``). It is met by whole passes over
    the source and a part of one more: that pass's documents are permuted in blocks, blocks are taken in order
    while they fit, and the one at the border gives its first documents. A document is drawn only if it fits whole,
    so a source falls short of its budget by less than one document. A null source is a source of its own; sources
    without any token are passed over once.

    Returns one row per drawn document and pass: doc_id, source, n_tokens, epoch (0 for the first pass) and
    position (0 to 1). Reading in order of position keeps the mixture even all along.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    key = F.xxhash64(F.col("source").isNull(), "source").alias("key")
    counted = cut_lineage(docs.select("doc_id", "source", key, tokens.alias("n_tokens")))
    sources = cut_lineage(counted.groupBy("key").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs")))
    everything = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.where("tokens > 0").select((F.col("tokens") / max(everything, 1)).alias("share"))
    exponent = choose_exponent(shares, evenness, max_repeats)
    weights = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    share = F.col("tokens") / max(everything, 1)
    passes = F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent)) / weights / share).otherwise(1.0)
    plan = sources.select("key", passes.alias("passes"), F.floor(passes).alias("whole"),
                          ((passes - F.floor(passes)) * F.col("tokens")).alias("budget"),
                          F.ceil(F.col("n_docs") / BLOCK_DOCS).alias("n_blocks"))
    spot = F.pmod(F.xxhash64("doc_id", "epoch"), F.lit(2**52)) / 2**52
    rows = (
        counted.join(plan, "key").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), "whole")))
        .withColumn("spot", spot).withColumn("block", F.floor(F.col("spot") * F.col("n_blocks")))
    )
    whole, part = rows.where("epoch < whole"), rows.where("epoch = whole and budget > 0")
    in_order = Window.partitionBy("key").orderBy("block")
    blocks = part.groupBy("key", "block", "budget").agg(F.sum("n_tokens").alias("size")).withColumn(
        "left", F.col("budget") - F.sum("size").over(in_order) + F.col("size"))
    open_blocks = blocks.where("left > 0").select("key", "block", "size", "left")
    part = part.join(open_blocks, ["key", "block"])
    in_block = Window.partitionBy("key", "block").orderBy("spot", "doc_id")
    border = part.where("size > left").withColumn("used", F.sum("n_tokens").over(in_block)).where("used <= left")
    drawn = [each.select("doc_id", "source", "n_tokens", "epoch", ((F.col("epoch") + F.col("spot")) / F.col("passes")).alias("position"))
             for each in (whole, part.where("size <= left"), border)]
    return drawn[0].unionByName(drawn[1]).unionByName(drawn[2]).withColumn("position", F.least("position", F.lit(1.0)))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture drawn from all documents."""
    return mix_sources(table(spark, folder, "documents"))
