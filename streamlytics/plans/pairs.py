"""Jobs over the key/value tuple feed (``seq, key, value, ts``) and the people feed.

``seq`` is the arrival order and ``ts`` the event time. Running results are
computed with chunked per-key scans, so the hot key (a tenth of the feed) is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.functions.time import shift_seconds
from streamlytics.operators.scans import keyed_scan, seq_chunk, time_chunk
from streamlytics.operators.transforms import countdown
from streamlytics.operators.windows import tumbling, window_max_by
from streamlytics.sources.topics import read_table

PAIRS = "pair_feed"
PEOPLE = "people_feed"
SEQ_CHUNK = 1 << 20
TIME_CHUNK_SECONDS = 3600
INACTIVITY_SECONDS = 60


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAIRS)


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PEOPLE)


def double_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row out per row in: each value doubled (overflow is an error, never a wrap)."""
    return pairs(spark, data_dir).select("seq", "key", (F.col("value") * 2).alias("doubled"))


def nonzero_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose value is not zero; a null value fails the test and is dropped."""
    return pairs(spark, data_dir).where(F.col("value") != 0).select("seq", "key", "value")


def running_sum(df: DataFrame, chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """Per-key running total of ``value`` in ``seq`` order, one row per input row."""
    scanned = keyed_scan(df, ["key"], ["seq"], seq_chunk("seq", chunk_size), running={"running_sum": F.col("value")})
    return scanned.select("seq", "key", "running_sum")


def running_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key running total over the tuple feed."""
    return running_sum(pairs(spark, data_dir))


def count_window_average(df: DataFrame, chunk_size: int = SEQ_CHUNK) -> DataFrame:
    """After every two non-null values of a key, their mean truncated toward zero.

    Values are numbered per key in ``seq`` order; the second of each pair
    reads its partner with a one-row look-back. A leftover value emits nothing.
    """
    present = df.where(F.col("value").isNotNull())
    scanned = keyed_scan(
        present, ["key"], ["seq"], seq_chunk("seq", chunk_size),
        running={"_n": F.lit(1)}, preceding={"_prev": F.col("value")},
    )
    second = scanned.where(F.col("_n") % 2 == 0)
    return second.select("key", "seq", F.expr("(value + _prev) div 2").alias("average"))


def count_window_average_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-value integer means per key over the tuple feed."""
    return count_window_average(pairs(spark, data_dir))


def inactivity_counts(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    order: list[str],
    count: F.Column | None = None,
    gap_seconds: int = INACTIVITY_SECONDS,
    chunk_seconds: int = TIME_CHUNK_SECONDS,
) -> DataFrame:
    """Emit a key's cumulative count whenever it then stays silent for more than ``gap_seconds``.

    In event-time order, a row emits ``(keys, count, emit_time = time + gap)``
    when the key's next row is strictly more than ``gap_seconds`` later or
    never comes. The count is never reset. ``count`` weights rows (for
    pre-aggregated input); by default each row counts once.
    """
    weight = count if count is not None else F.lit(1)
    scanned = keyed_scan(
        df, keys, order, time_chunk(time_col, chunk_seconds),
        running={"count": weight}, following={"_next": F.col(time_col)},
    )
    quiet = F.col("_next").isNull() | (F.col("_next") > shift_seconds(F.col(time_col), gap_seconds))
    return scanned.where(quiet).select(
        *keys, F.col("count").cast("bigint").alias("count"), shift_seconds(F.col(time_col), gap_seconds).alias("emit_time")
    )


def inactivity_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key of the tuple feed, cumulative counts at each 60-second silence."""
    return inactivity_counts(pairs(spark, data_dir), ["key"], "ts", ["ts", "seq"])


def tumbling_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the sum of values in 5-second event-time windows."""
    return tumbling(pairs(spark, data_dir), "ts", 5, ["key"], [F.sum("value").alias("total")])


def oldest_person_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each 5-second window, the whole record with the greatest age; earliest arrival wins ties."""
    rows = people(spark, data_dir).select("seq", "name", "gender", "age", "ts")
    return window_max_by(rows, "ts", 5, "age", "seq")


def countdown_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed every non-null age through the subtract-one loop, emitting every step."""
    seeds = people(spark, data_dir).where(F.col("age").isNotNull()).select("seq", F.col("age").alias("seed"))
    return countdown(seeds, "seed")


# Reference SQL (DuckDB) over the feeds, used by the tests.
DOUBLE_VALUES_SQL = "SELECT seq, key, value * 2 AS doubled FROM pair_feed"
NONZERO_VALUES_SQL = "SELECT seq, key, value FROM pair_feed WHERE value <> 0"
RUNNING_SUM_BY_KEY_SQL = """
SELECT seq, key, CAST(sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM pair_feed
"""
COUNT_WINDOW_AVERAGE_SQL = """
SELECT key, seq, CAST(trunc((value + prev) / 2) AS BIGINT) AS average FROM (
  SELECT key, seq, value, lag(value) OVER w AS prev, row_number() OVER w AS n
  FROM pair_feed WHERE value IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY seq)
) WHERE n % 2 = 0
"""
INACTIVITY_COUNT_BY_KEY_SQL = """
SELECT key, count, (ts AT TIME ZONE 'UTC') + INTERVAL 60 SECOND AS emit_time FROM (
  SELECT key, ts, lead(ts) OVER w AS nxt, CAST(row_number() OVER w AS BIGINT) AS count
  FROM pair_feed WINDOW w AS (PARTITION BY key ORDER BY ts, seq)
) WHERE nxt IS NULL OR nxt > ts + INTERVAL 60 SECOND
"""
TUMBLING_SUM_BY_KEY_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, ts AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 5 SECOND, ts AT TIME ZONE 'UTC') + INTERVAL 5 SECOND AS window_end,
       key, CAST(sum(value) AS BIGINT) AS total
FROM pair_feed GROUP BY 1, 2, 3
"""
OLDEST_PERSON_PER_WINDOW_SQL = """
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, seq, name, gender, age, ts FROM (
  SELECT time_bucket(INTERVAL 5 SECOND, ts AT TIME ZONE 'UTC') AS window_start, seq, name, gender, age,
         ts AT TIME ZONE 'UTC' AS ts,
         row_number() OVER (PARTITION BY time_bucket(INTERVAL 5 SECOND, ts AT TIME ZONE 'UTC') ORDER BY age DESC, seq) AS r
  FROM people_feed WHERE age IS NOT NULL
) WHERE r = 1
"""
COUNTDOWN_ITERATION_SQL = """
SELECT seq, age AS seed, CAST(step AS INTEGER) AS step, CAST(age - step AS INTEGER) AS value, age - step <= 0 AS is_exit
FROM people_feed, range(1, greatest(age, 1) + 1) AS r(step) WHERE age IS NOT NULL
"""
