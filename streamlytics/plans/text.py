"""Word-count jobs over the text-line feed (``line_id, origin, arrival_ts, line``).

Two tokenizers are in use:

* the batch word count lower-cases and splits at runs of non-word
  characters, dropping empty tokens (:func:`word_tokens`);
* the socket and topic jobs split at single spaces, Java ``String.split``
  style, keeping leading and inner empty tokens (:func:`java_split`).

``arrival_ts`` stands in for the processing-time clock and for event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.functions.text import NON_WORD_RUN, SINGLE_SPACE, java_split, word_tokens
from streamlytics.operators.scans import keyed_scan, seq_chunk
from streamlytics.operators.windows import tumbling
from streamlytics.plans.pairs import inactivity_counts
from streamlytics.sources.topics import read_table

LINES = "text_lines"
WINDOW_SECONDS = 5
LINE_CHUNK = 1 << 16


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def words(df: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per lower-cased word token: ``line_id, position, word`` (position from 1)."""
    return df.select("line_id", F.posexplode(word_tokens(F.col(line_col))).alias("_pos", "word")).select(
        "line_id", (F.col("_pos") + 1).cast("int").alias("position"), "word"
    )


def count_words(tokens: DataFrame) -> DataFrame:
    """Occurrences per word; partial counts are combined map-side, so head words stay cheap."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every word in the text lines."""
    return count_words(words(lines(spark, data_dir)))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Counts as text lines ``(word,count)``, the form the word-count job writes."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))


def write_word_count(counts: DataFrame, path: str) -> None:
    """Write one ``(word,count)`` line per word to the folder ``path``."""
    word_count_lines(counts).write.mode("overwrite").text(path)


def running_word_counts(tokens: DataFrame, chunk_size: int = LINE_CHUNK) -> DataFrame:
    """Running count per word at every token, in ``line_id, position`` order."""
    scanned = keyed_scan(
        tokens, ["word"], ["line_id", "position"], seq_chunk("line_id", chunk_size), running={"count": F.lit(1)}
    )
    return scanned.select("line_id", "position", "word", F.col("count").cast("bigint").alias("count"))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-word count emitted at every token, in line order."""
    return running_word_counts(words(lines(spark, data_dir)))


def space_tokens(df: DataFrame) -> DataFrame:
    """Tokens split at single spaces, Java style: ``line_id, position, word`` plus ``arrival_ts``."""
    present = df.where(F.col("line").isNotNull())
    return present.select(
        "line_id", "arrival_ts", F.posexplode(java_split(F.col("line"), SINGLE_SPACE)).alias("_pos", "word")
    ).select("line_id", "arrival_ts", (F.col("_pos") + 1).cast("int").alias("position"), "word")


def windowed_word_count(spark: SparkSession, data_dir: str, time_col: str = "arrival_ts") -> DataFrame:
    """Counts per space-separated token and 5-second window of arrival time."""
    tokens = space_tokens(lines(spark, data_dir))
    return tumbling(tokens, time_col, WINDOW_SECONDS, ["word"], [F.count(F.lit(1)).alias("count")])


def socket_windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The socket job's counting applied to the line feed, windowed by the processing clock.

    Each line is stamped when processed, so window bounds depend on the run;
    the tokens and their totals do not.
    """
    tokens = space_tokens(lines(spark, data_dir)).withColumn("processed_at", F.current_timestamp())
    return tumbling(tokens, "processed_at", WINDOW_SECONDS, ["word"], [F.count(F.lit(1)).alias("count")])


def word_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each space-separated token as its own row: ``line_id, position, word``."""
    return space_tokens(lines(spark, data_dir)).select("line_id", "position", "word")


def word_messages(tokens: DataFrame) -> DataFrame:
    """Tokens as unkeyed messages: ``key`` null, ``value`` the word in UTF-8."""
    return tokens.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("word"), "UTF-8").alias("value"))


def case_words(feed: DataFrame) -> DataFrame:
    """Words of the lines with their arrival time: case kept, with an empty word before a leading separator."""
    present = feed.where(F.col("line").isNotNull())
    return present.select("arrival_ts", F.explode(java_split(F.col("line"), NON_WORD_RUN)).alias("word"))


def inactivity_word_count(spark: SparkSession, data_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Per word (case kept), its cumulative count whenever it then stays unseen for a minute.

    Tokens of one line share its arrival time, so occurrences are first
    counted per word and time; the scan then runs on those counts.
    """
    per_time = case_words(lines(spark, data_dir)).groupBy("word", "arrival_ts").agg(F.count(F.lit(1)).alias("_n"))
    return inactivity_counts(
        per_time, ["word"], "arrival_ts", ["arrival_ts"], count=F.col("_n"), gap_seconds=gap_seconds
    )


# Reference SQL (DuckDB) over the line feed, used by the tests. DuckDB's
# string_split_regex keeps trailing empty tokens, so they are trimmed by position.
_TOKENS_SQL = r"""
SELECT line_id, list_filter(string_split_regex(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
FROM text_lines WHERE line IS NOT NULL
"""
WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(toks) AS word FROM ({_TOKENS_SQL})) GROUP BY 1
"""
WORD_COUNT_RUNNING_SQL = f"""
SELECT line_id, position, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS BIGINT) AS count
FROM (SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS word FROM ({_TOKENS_SQL}))
"""


def _java_split_sql(pattern: str) -> str:
    return rf"""
SELECT line_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts,
  CASE WHEN line = '' THEN [''] ELSE
    list_slice(parts, 1, coalesce(list_max(list_transform(list_zip(parts, range(1, len(parts) + 1)),
                                          lambda z: CASE WHEN z[1] <> '' THEN z[2] END)), 0)) END AS toks
FROM (SELECT *, string_split_regex(line, '{pattern}') AS parts FROM text_lines WHERE line IS NOT NULL)
"""


_SPACE_SPLIT_SQL = _java_split_sql(" ")
WORD_RELAY_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS word FROM ({_SPACE_SPLIT_SQL})
"""
WINDOWED_WORD_COUNT_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS window_end, word,
       CAST(count(*) AS BIGINT) AS count
FROM (SELECT arrival_ts, unnest(toks) AS word FROM ({_SPACE_SPLIT_SQL})) GROUP BY 1, 2, 3
"""
_WORD_SPLIT_SQL = _java_split_sql("[^A-Za-z0-9_]+")
INACTIVITY_WORD_COUNT_SQL = f"""
WITH t AS (
  SELECT word, arrival_ts, count(*) AS n FROM (SELECT arrival_ts, unnest(toks) AS word FROM ({_WORD_SPLIT_SQL}))
  GROUP BY 1, 2
), s AS (
  SELECT word, arrival_ts, sum(n) OVER w AS count, lead(arrival_ts) OVER w AS nxt
  FROM t WINDOW w AS (PARTITION BY word ORDER BY arrival_ts ROWS UNBOUNDED PRECEDING)
)
SELECT word, CAST(count AS BIGINT) AS count, arrival_ts + INTERVAL 60 SECOND AS emit_time
FROM s WHERE nxt IS NULL OR nxt > arrival_ts + INTERVAL 60 SECOND
"""
