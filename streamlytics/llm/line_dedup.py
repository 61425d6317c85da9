"""Repeated lines: keep a line that many documents share only in the last of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.shared import cut_lineage, table

#: Shorter lines, in code points after trimming, are never dropped.
MIN_CHARS = 20
#: Documents that share a line before it counts as repeated.
MIN_DOCS = 3

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """Hash of a line, trimmed and with A-Z lower-cased; null for short lines."""
    trimmed = F.btrim(line, F.lit(_SPACE))
    # lower() equals the A-Z rule on ASCII text and is much faster than translate().
    lowered = F.when(F.octet_length(trimmed) == F.char_length(trimmed), F.lower(trimmed)).otherwise(
        F.translate(trimmed, _UPPER, _LOWER))
    return F.when(F.char_length(trimmed) >= MIN_CHARS, F.xxhash64(lowered))


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """For documents that lose lines, a bitmap of the lines to drop.

    ``docs`` has doc_id (unique, not null) and text. Lines are separated by \\n; null text is one empty line. Lines
    are equal when they are after trimming ASCII white space and lower-casing A-Z. A line of 20 or more characters
    found in three or more documents stays only in the one with the largest doc_id, there in all its places.
    Returns doc_id and dropped: an array of 64-bit words in which bit p % 64 of word p / 64 marks line p. It ends
    with the last word that is not zero, and documents that keep all lines have no row.

    Only hashes are shuffled. Document counts and the last document of a line are combined before the shuffle, and
    the join back is sorted by hash and splits large keys, so a line that a third of all documents hold doesn't
    meet in one task.
    """
    hashes = cut_lineage(docs.select("doc_id", F.transform(_lines(F.col("text")), _key).alias("hashes")))
    once = hashes.select("doc_id", F.explode(F.array_distinct(F.array_compact("hashes"))).alias("hash"))
    shared = once.groupBy("hash").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    places = hashes.select("doc_id", F.posexplode("hashes").alias("line", "hash")).where("hash is not null")
    dropped = places.join(shared.where(F.col("n_docs") >= MIN_DOCS), "hash").where("doc_id < keeper")
    words = dropped.groupBy("doc_id", F.expr("line div 64").cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, line % 64))").alias("bits"))
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    sparse = words.groupBy("doc_id").agg(by_word.alias("bits"), F.max("word").alias("last"))
    return sparse.select("doc_id", F.transform(
        F.sequence(F.lit(0), "last"), lambda word: F.coalesce(F.col("bits")[word], F.lit(0).cast("long"))).alias("dropped"))


def _is_dropped(dropped: Column, line: Column) -> Column:
    word = F.coalesce(F.get(dropped, F.floor(line / 64).cast("int")), F.lit(0).cast("long"))
    return F.getbit(word, (line % 64).cast("int")) == 1


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that ``keep_bitmaps`` marks.

    Adds n_lines and n_dropped, unless ``docs`` has columns of these names. Remaining lines are joined by \\n; text
    with nothing to drop, null included, stays as it is, and so do rows without doc_id. Other columns stay; n_chars,
    if there, follows the text.
    """
    columns = docs.columns
    marked = docs.join(keep_bitmaps(docs).withColumnRenamed("dropped", "__dropped"), "doc_id", "left")
    lines, dropped = _lines(F.col("text")), F.col("__dropped")
    kept = F.filter(lines, lambda line, at: ~_is_dropped(dropped, at))
    cut = marked.withColumn("__n_lines", F.size(lines).cast("long")).withColumn("__kept", F.when(dropped.isNotNull(), kept))
    cut = cut.withColumn("__n_dropped", F.when(dropped.isNull(), 0).otherwise(F.col("__n_lines") - F.size("__kept")).cast("long"))
    cut = cut.withColumn("text", F.when(dropped.isNull(), F.col("text")).otherwise(F.array_join("__kept", "\n")))
    if "n_chars" in columns:
        cut = cut.withColumn("n_chars", F.when(dropped.isNull(), F.col("n_chars")).otherwise(F.char_length("text")))
    return cut.select(*columns, *(F.col(f"__{name}").alias(name) for name in ("n_lines", "n_dropped") if name not in columns))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document and a digest of the text that stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


#: The report in DuckDB SQL, as the tests' reference.
LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(keeper) FILTER (WHERE doc_id < keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE keeper IS NULL OR doc_id >= keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""
