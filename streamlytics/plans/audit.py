"""Capture audits across all four topic tables.

These reports check a captured topic before jobs trust it: repeated capture
rows, missing offsets, conflicting copies, how many messages fail their
decoder, and how far event time lags the broker clock (to choose watermark
delays).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.operators.formats import decode_behavior, decode_clicks, decode_payments, decode_transactions
from streamlytics.sources.topics import message_bit, message_block, read_table

TOPIC_TABLES = ("txn_topic", "click_topic", "payment_topic", "behavior_topic")
DECODERS = {
    "txn_topic": decode_transactions,
    "click_topic": decode_clicks,
    "payment_topic": decode_payments,
    "behavior_topic": decode_behavior,
}
# Event-time column of each decoded topic that carries one.
EVENT_TIME = {"txn_topic": "transaction_time", "click_topic": "event_time", "behavior_topic": "transaction_time"}

# Lag buckets: name and exclusive upper bound in seconds (the last is open).
LAG_BUCKETS = (("under_2s", 2), ("under_1m", 60), ("under_1h", 3600), ("under_1d", 86400))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def topic_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: rows, messages, repeats, offset range, gaps, nulls, conflicts.

    First one row per message ``(topic, partition, offset)`` (an even key, so
    no hot partition), then one per topic partition.
    """
    rows = _union([read_table(spark, data_dir, t).select("topic", "partition", "offset", "key", "value", "timestamp")
                   for t in TOPIC_TABLES])
    copy = F.struct("key", "value", "timestamp")
    per_message = rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"),
        (~F.min(copy).eqNullSafe(F.max(copy))).cast("int").alias("_conflict"),
    )
    per_partition = per_message.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("_null").cast("bigint").alias("null_values"),
        F.sum("_conflict").cast("bigint").alias("conflicting"),
    )
    return per_partition.select(
        "topic", "partition", "rows", "messages", (F.col("rows") - F.col("messages")).alias("repeated_rows"),
        "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "null_values", "conflicting",
    )


def message_blocks(checked: DataFrame) -> DataFrame:
    """One row for up to 64 consecutive offsets of a partition, with a bit for each message and for each valid one.

    Copies of a message fall on the same bit.
    """
    bit = message_bit()
    return checked.groupBy("topic", "partition", message_block().alias("block")).agg(
        F.bit_or(bit).alias("found"), F.coalesce(F.bit_or(F.when(F.col("is_valid"), bit)), F.lit(0)).alias("valid"))


def malformed_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: distinct messages, and how many pass or fail that topic's decoder."""
    checked = _union([DECODERS[t](read_table(spark, data_dir, t), dedupe=False).checked for t in TOPIC_TABLES])
    found, valid = F.bit_count("found"), F.bit_count("valid")
    return message_blocks(checked).groupBy("topic").agg(
        F.sum(found).alias("messages"), F.sum(valid).alias("valid"), F.sum(found - valid).alias("malformed"))


def lag_bucket(lag_micros: F.Column) -> F.Column:
    """Bucket name of a broker-minus-event lag in microseconds."""
    expr = F.when(lag_micros < 0, F.lit("negative"))
    for name, bound in LAG_BUCKETS:
        expr = expr.when(lag_micros < F.lit(bound * 1_000_000), F.lit(name))
    return expr.otherwise(F.lit("over_1d"))


def event_time_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and lag bucket: messages and the largest lag in seconds."""
    lags = _union([
        DECODERS[t](read_table(spark, data_dir, t)).valid.select(
            "topic", (F.unix_micros("timestamp") - F.unix_micros(EVENT_TIME[t])).alias("_lag")
        )
        for t in EVENT_TIME
    ])
    return lags.groupBy("topic", lag_bucket(F.col("_lag")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"), (F.max("_lag") / F.lit(1e6)).alias("max_lag_seconds")
    )


# Reference SQL (DuckDB) over the captured topics, used by the tests.
TOPIC_CAPTURE_AUDIT_SQL = """
WITH r AS (
  SELECT topic, partition, "offset", key, value, timestamp FROM txn_topic
  UNION ALL SELECT topic, partition, "offset", key, value, timestamp FROM click_topic
  UNION ALL SELECT topic, partition, "offset", key, value, timestamp FROM payment_topic
  UNION ALL SELECT topic, partition, "offset", key, value, timestamp FROM behavior_topic
), m AS (
  SELECT topic, partition, "offset", count(*) AS n, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nul,
         CASE WHEN count(DISTINCT (key, value, timestamp)) > 1 THEN 1 ELSE 0 END AS conflict
  FROM r GROUP BY 1, 2, 3
)
SELECT topic, partition, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing_offsets,
       CAST(sum(nul) AS BIGINT) AS null_values, CAST(sum(conflict) AS BIGINT) AS conflicting
FROM m GROUP BY 1, 2
"""


def _reference_sql() -> tuple[str, str]:
    from streamlytics.plans.behavior import VALID_BEHAVIOR_SQL
    from streamlytics.plans.clicks import VALID_CLICKS_SQL
    from streamlytics.plans.payments import VALID_PAYMENTS_SQL
    from streamlytics.plans.transactions import VALID_TRANSACTIONS_SQL

    valid = {
        "txn_topic": VALID_TRANSACTIONS_SQL,
        "click_topic": VALID_CLICKS_SQL,
        "payment_topic": VALID_PAYMENTS_SQL,
        "behavior_topic": VALID_BEHAVIOR_SQL,
    }
    counts = "\nUNION ALL ".join(
        f"SELECT topic, count(*) AS valid FROM ({valid[t]}) GROUP BY 1" for t in TOPIC_TABLES
    )
    ids = "\nUNION ALL ".join(f'SELECT DISTINCT topic, partition, "offset" FROM {t}' for t in TOPIC_TABLES)
    malformed = f"""
WITH v AS ({counts}), a AS (SELECT topic, count(*) AS messages FROM ({ids}) GROUP BY 1)
SELECT a.topic, CAST(messages AS BIGINT) AS messages, CAST(coalesce(valid, 0) AS BIGINT) AS valid,
       CAST(messages - coalesce(valid, 0) AS BIGINT) AS malformed
FROM a LEFT JOIN v USING (topic)
"""
    lags = "\nUNION ALL ".join(
        f"SELECT topic, epoch_us(timestamp) - epoch_us({EVENT_TIME[t]}) AS lag FROM ({valid[t]})" for t in EVENT_TIME
    )
    profile = f"""
SELECT topic,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag < 2000000 THEN 'under_2s' WHEN lag < 60000000 THEN 'under_1m'
            WHEN lag < 3600000000 THEN 'under_1h' WHEN lag < 86400000000 THEN 'under_1d' ELSE 'over_1d' END AS bucket,
       CAST(count(*) AS BIGINT) AS messages, max(lag) / 1e6 AS max_lag_seconds
FROM ({lags}) GROUP BY 1, 2
"""
    return malformed, profile


MALFORMED_MESSAGE_COUNTS_SQL, EVENT_TIME_LAG_PROFILE_SQL = _reference_sql()
