"""The topic archive: typed tables of all messages by event day, and what they hold."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.operators.formats import (
    Decoded, decode_behavior, decode_clicks, decode_payments, decode_transactions, payment_time,
)
from streamlytics.plans.behavior import VALID_BEHAVIOR_SQL
from streamlytics.plans.clicks import VALID_CLICKS_SQL
from streamlytics.plans.payments import TIMED_PAYMENTS_SQL
from streamlytics.plans.transactions import VALID_TRANSACTIONS_SQL


def _archived(decode: Callable[..., Decoded], event_at: Callable[[], Column]) -> Callable[[DataFrame], DataFrame]:
    """A decoder for streams whose rows, valid and malformed, carry their event time as ``event_at``."""

    def decoder(topic: DataFrame) -> DataFrame:
        return decode(topic, dedupe=False).both.withColumn("event_at", event_at())

    return decoder


#: Decoder of each archived table.
ARCHIVES = {
    "transactions": _archived(decode_transactions, lambda: F.col("transaction_time")),
    "clicks": _archived(decode_clicks, lambda: F.col("event_time")),
    "payments": _archived(decode_payments, lambda: payment_time(F.col("createTime"))),
    "behavior": _archived(decode_behavior, lambda: F.col("transaction_time")),
}


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """Messages per topic and event day in the archive at ``path``, with the first and last event time.

    Messages without a readable event time are under a null day.
    """
    stored = [spark.read.parquet(f"{path}/{kind}").select("topic", F.col("day").cast("date").alias("day"), "event_at") for kind in ARCHIVES]
    return reduce(DataFrame.unionByName, stored).groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.min("event_at").alias("first_event"), F.max("event_at").alias("last_event"))


# Reference SQL (DuckDB) over the captured topics, used by the tests.
ARCHIVE_REPORT_SQL = f"""
SELECT topic, CAST(event_at AS DATE) AS day, count(*) AS messages, min(event_at) AS first_event, max(event_at) AS last_event
FROM (SELECT topic, transaction_time AS event_at FROM ({VALID_TRANSACTIONS_SQL})
      UNION ALL SELECT topic, event_time FROM ({VALID_CLICKS_SQL})
      UNION ALL SELECT topic, created_at FROM ({TIMED_PAYMENTS_SQL})
      UNION ALL SELECT topic, transaction_time FROM ({VALID_BEHAVIOR_SQL}))
GROUP BY 1, 2
"""
