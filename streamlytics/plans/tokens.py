"""Token accounting for flat token streams, stored in blocks that cut documents anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.operators.scans import keyed_scan
from streamlytics.sources.topics import read_table

SEPARATOR = 0
#: Blocks of a stream that one task numbers at a time.
CHUNK_BLOCKS = 65_536


def _piece_sizes(tokens: Column, separator: int) -> Column:
    """Tokens before, between and after the separators of a block; null tokens are left out."""
    present = F.array_compact(F.coalesce(tokens, F.array().cast("array<int>")))
    borders = F.concat(
        F.array(F.lit(-1)), F.filter(F.transform(present, lambda token, at: F.when(token == separator, at)), lambda at: at.isNotNull()),
        F.array(F.size(present)))
    # Each border less the one before it; the lambda's argument keeps the borders from being found once per piece.
    return F.get(F.transform(F.array(borders), lambda all_borders: F.zip_with(
        F.slice(all_borders, 2, F.size(all_borders) - 1), F.slice(all_borders, 1, F.size(all_borders) - 1),
        lambda end, start: (end - start - 1).cast("long"))), F.lit(0))


def token_count_report(spark: SparkSession, data_dir: str, separator: int = SEPARATOR) -> DataFrame:
    """Tokens of every document of every stream: ``stream_id, position, tokens, closed``.

    Each separator closes a document; text after the last one is a document that isn't closed. Blocks are cut into
    pieces on their own, a running count of separators gives each piece its document, and pieces are added up per
    document. Only sizes are shuffled, and a long stream is numbered in chunks of blocks.
    """
    blocks = read_table(spark, data_dir, "token_streams").select(
        "stream_id", "block", _piece_sizes(F.col("tokens"), separator).alias("sizes")).dropDuplicates(["stream_id", "block"])
    numbered = keyed_scan(
        blocks, ["stream_id"], ["block"], F.floor(F.col("block") / CHUNK_BLOCKS), running={"separators": (F.size("sizes") - 1).cast("long")})
    pieces = numbered.select("stream_id", "separators", F.size("sizes").alias("n"), F.posexplode("sizes").alias("piece", "size"))
    documents = pieces.groupBy("stream_id", (F.col("separators") - F.col("n") + 1 + F.col("piece")).alias("position")).agg(
        F.sum("size").alias("tokens"), F.bool_or(F.col("piece") < F.col("n") - 1).alias("closed"))
    return documents.where("closed or tokens > 0")


TOKEN_COUNT_REPORT_SQL = """
WITH flat AS (
  SELECT stream_id, block, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM token_streams
), numbered AS (
  SELECT stream_id, token, coalesce(sum(CASE WHEN token = 0 THEN 1 ELSE 0 END) OVER (
    PARTITION BY stream_id ORDER BY block, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS position
  FROM flat WHERE token IS NOT NULL
)
SELECT stream_id, CAST(position AS BIGINT) AS position, count(*) FILTER (WHERE token <> 0) AS tokens, bool_or(token = 0) AS closed
FROM numbered GROUP BY 1, 2
"""
