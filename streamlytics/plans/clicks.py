"""Jobs over the page-click topic: 15-second click counts and their lateness.

Click messages are JSON ``{"timestamp": "dd-MM-yyyy hh:mm:ss:SSS", "page": ...}``
written on a 12-hour clock without an AM/PM marker, so every event time falls
before noon of its date. Pages are compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.operators.formats import Decoded, decode_clicks, encode_click_statistics
from streamlytics.operators.windows import flag_late, tumbling
from streamlytics.sources.topics import read_table

TOPIC_TABLE = "click_topic"
ARRIVAL = ("timestamp", "partition", "offset")
WINDOW_SECONDS = 15
# Allowed disorder of the click job's event-time watermark.
DISORDER_SECONDS = 0.2


def decoded(spark: SparkSession, data_dir: str) -> Decoded:
    """The click topic decoded, with repeated capture rows removed."""
    return decode_clicks(read_table(spark, data_dir, TOPIC_TABLE))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks: ``topic, partition, offset, timestamp, event_time, page``."""
    return decoded(spark, data_dir).valid


def decoded_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid click messages as ``partition, offset, event_time, page``."""
    return clicks(spark, data_dir).select("partition", "offset", "event_time", "page")


def count_clicks(valid: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Clicks per page and 15-second window: ``windowStart, windowEnd, page, count``."""
    return tumbling(
        valid, time_col, WINDOW_SECONDS, ["page"], [F.count(F.lit(1)).alias("count")],
        start_name="windowStart", end_name="windowEnd",
    )


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per page per 15-second event-time window; nothing is dropped as late."""
    return count_clicks(clicks(spark, data_dir))


def click_statistics_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click counts as JSON statistics messages in the producer's time pattern."""
    return encode_click_statistics(click_counts(spark, data_dir))


def late_clicks(valid: DataFrame) -> DataFrame:
    """Tag clicks that arrive after the 200 ms watermark closed their window."""
    return flag_late(valid, "event_time", WINDOW_SECONDS, DISORDER_SECONDS, ARRIVAL)


def late_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and page, on-time and late clicks under the 200 ms watermark."""
    flagged = late_clicks(clicks(spark, data_dir))
    return tumbling(
        flagged, "event_time", WINDOW_SECONDS, ["page"],
        [F.count_if(~F.col("is_late")).alias("on_time_count"), F.count_if(F.col("is_late")).alias("late_count")],
        start_name="windowStart", end_name="windowEnd",
    )


def approx_top_pages(spark: SparkSession, data_dir: str, k: int = 10, tracked: int = 10000) -> DataFrame:
    """The ``k`` most clicked pages with estimated counts, in bounded memory.

    A frequent-items sketch of at most ``tracked`` counters is built per task
    and merged, so memory does not grow with the number of distinct pages;
    estimates are within about ``3.5 / tracked`` of the click total.
    """
    valid = clicks(spark, data_dir)
    top = valid.agg(F.expr(f"approx_top_k(page, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("page"), F.col("count").cast("bigint").alias("clicks_estimate")
    )


# Reference SQL (DuckDB) over the captured topic, used by the tests.
VALID_CLICKS_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, decode(value) AS v
  FROM click_topic
), j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m
), f AS (
  SELECT topic, partition, "offset", timestamp,
         CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp') END AS ts,
         CASE WHEN json_type(o, '$.page') = 'VARCHAR' THEN json_extract_string(o, '$.page') END AS page
  FROM j WHERE o IS NOT NULL
), t AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
                  AND CAST(substr(ts, 12, 2) AS INTEGER) BETWEEN 1 AND 12
             THEN TRY_CAST(substr(ts, 7, 4) || '-' || substr(ts, 4, 2) || '-' || substr(ts, 1, 2) || ' '
                  || lpad(CAST(CAST(substr(ts, 12, 2) AS INTEGER) % 12 AS VARCHAR), 2, '0')
                  || substr(ts, 14, 6) || '.' || substr(ts, 21, 3) AS TIMESTAMP) END AS event_time
  FROM f
)
SELECT topic, partition, "offset", timestamp, event_time, page FROM t
WHERE event_time IS NOT NULL AND page IS NOT NULL
"""

DECODED_CLICKS_SQL = f"""
SELECT partition, "offset", event_time, page FROM ({VALID_CLICKS_SQL})
"""

CLICK_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 15 SECOND, event_time) AS windowStart,
       time_bucket(INTERVAL 15 SECOND, event_time) + INTERVAL 15 SECOND AS windowEnd,
       page, CAST(count(*) AS BIGINT) AS count
FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

LATE_CLICK_REPORT_SQL = f"""
WITH f AS (
  SELECT *, time_bucket(INTERVAL 15 SECOND, event_time) AS ws,
         coalesce(max(event_time) OVER (ORDER BY timestamp, partition, "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  >= time_bucket(INTERVAL 15 SECOND, event_time) + INTERVAL 15200 MILLISECOND, false) AS is_late
  FROM ({VALID_CLICKS_SQL})
)
SELECT ws AS windowStart, ws + INTERVAL 15 SECOND AS windowEnd, page,
       CAST(count(*) FILTER (WHERE NOT is_late) AS BIGINT) AS on_time_count,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_count
FROM f GROUP BY 1, 2, 3
"""
