"""Jobs over the payment-order topic: province totals and payment reports.

Payment messages are JSON objects with ``createTime`` (text), ``orderId``,
``payAmount``, ``payPlatform`` and ``provinceId``. Province ids 0 to 6 map to
names; any other id, or none, gives a null province that forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlytics.functions.lookup import index_document_id, province_name
from streamlytics.operators.aggregates import top_k
from streamlytics.operators.formats import PAYMENT_FIELDS, Decoded, decode_payments, payment_time
from streamlytics.operators.windows import tumbling
from streamlytics.sources.topics import read_table

TOPIC_TABLE = "payment_topic"
TOP_PROVINCES = 7


def decoded(spark: SparkSession, data_dir: str) -> Decoded:
    """The payment topic decoded, with repeated capture rows removed."""
    return decode_payments(read_table(spark, data_dir, TOPIC_TABLE))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payment messages with their province name."""
    return decoded(spark, data_dir).valid.withColumn("province", province_name(F.col("provinceId")))


def decoded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payment messages as ``partition, offset`` and the five decoded fields."""
    return decoded(spark, data_dir).valid.select("partition", "offset", *PAYMENT_FIELDS)


def province_totals(valid: DataFrame) -> DataFrame:
    """Total ``payAmount`` per province name (null province included)."""
    return valid.groupBy("province").agg(F.sum("payAmount").alias("pay_amount"))


def payments_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of payments per province name: ``province, pay_amount``."""
    return province_totals(payments(spark, data_dir))


def province_documents(totals: DataFrame) -> DataFrame:
    """Index documents for province totals: ``_id`` is the province or ``n/a``."""
    return totals.select(index_document_id(F.col("province")).alias("_id"), "province", "pay_amount")


def largest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest orders of each province (null is one too): ``province, rank, orderId, payAmount, createTime``.

    An order sent more than once counts by its largest message. Tasks keep ``k`` orders of a province each before
    they are brought together, so a province may hold most orders.
    """
    sent = payments(spark, data_dir).where("orderId is not null and payAmount is not null")
    counted = F.max_by(F.struct("province", "payAmount", "createTime"), F.struct("payAmount", -F.col("partition"), -F.col("offset")))
    orders = sent.groupBy("orderId").agg(counted.alias("order")).select("orderId", "order.*")
    largest_first = Window.partitionBy("province").orderBy(F.desc("payAmount"), "orderId")
    ranked = orders.withColumn("rank", F.row_number().over(largest_first)).where(F.col("rank") <= k)
    return ranked.select("province", "rank", "orderId", "payAmount", "createTime")


def _shown_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments_by_province(spark, data_dir).where(
        F.col("province").isNotNull() & F.col("pay_amount").isNotNull()
    )


def top_provinces_by_sum(spark: SparkSession, data_dir: str, k: int = TOP_PROVINCES) -> DataFrame:
    """Pie-chart query: the ``k`` largest province totals and each one's share of them."""
    ranked = top_k(_shown_provinces(spark, data_dir), k, [F.col("pay_amount").desc(), F.col("province").asc()])
    shown = ranked.agg(F.sum("pay_amount").alias("_shown"))
    return ranked.crossJoin(F.broadcast(shown)).select(
        "rank", "province", "pay_amount", (F.col("pay_amount") / F.col("_shown")).alias("share")
    )


def top_provinces_by_max(spark: SparkSession, data_dir: str, k: int = TOP_PROVINCES) -> DataFrame:
    """Bar-chart query: the ``k`` provinces with the largest document value.

    The index holds one document per province, so the maximum is the total.
    """
    docs = _shown_provinces(spark, data_dir).groupBy("province").agg(F.max("pay_amount").alias("max_pay_amount"))
    ranked = top_k(docs, k, [F.col("max_pay_amount").desc(), F.col("province").asc()])
    return ranked.select("rank", "province", "max_pay_amount")


def province_platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment count and total per province name and platform."""
    return payments(spark, data_dir).groupBy("province", "payPlatform").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payAmount").alias("pay_amount")
    )


def payment_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment amounts per province.

    ``percentile_approx`` keeps a mergeable quantile summary per task; each
    answer is an actual amount whose rank is within ``1 / accuracy`` of the target.
    """
    amounts = payments(spark, data_dir).where(F.col("payAmount").isNotNull())
    q = F.percentile_approx("payAmount", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("province").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q")).select(
        "province", "payments",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def payments_per_minute_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per one-minute window of creation time and per platform."""
    timed = payments(spark, data_dir).withColumn("created_at", payment_time(F.col("createTime")))
    return tumbling(
        timed.where(F.col("created_at").isNotNull()), "created_at", 60, ["payPlatform"],
        [F.count(F.lit(1)).alias("payments")],
    )


def province_payment_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, highest, lowest and last payment per province and hour of creation, for a candlestick chart.

    Payments without an amount or a readable creation time are left out. Equal
    times are ordered by partition and offset; nothing is dropped as late.
    """
    timed = payments(spark, data_dir).withColumn("created_at", payment_time(F.col("createTime")))
    order = F.struct("created_at", "partition", "offset")
    return tumbling(
        timed.where("created_at is not null and payAmount is not null"), "created_at", 3600, ["province"],
        [F.min_by("payAmount", order).alias("open"), F.max("payAmount").alias("high"), F.min("payAmount").alias("low"),
         F.max_by("payAmount", order).alias("close"), F.count(F.lit(1)).alias("payments")],
    )


def payment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed and null payment messages, each once: ``partition, offset, value``."""
    return decoded(spark, data_dir).quarantine.select("partition", "offset", "value")


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids sent in two or more messages, and whether all copies carry the same payload.

    ``same_payload`` compares the smallest and largest payload with null-safe
    equality, which needs no distinct aggregation.
    """
    valid = payments(spark, data_dir).where(F.col("orderId").isNotNull())
    payload = F.struct("createTime", "payAmount", "payPlatform", "provinceId")
    grouped = valid.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("messages"), F.min(payload).alias("_lo"), F.max(payload).alias("_hi")
    )
    return grouped.where(F.col("messages") >= 2).select(
        "orderId", "messages", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_payload")
    )


# Reference SQL (DuckDB) over the captured topic, used by the tests.
VALID_PAYMENTS_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, decode(value) AS v
  FROM payment_topic
), j AS (
  SELECT * FROM m WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
), typed AS (
  SELECT *,
    coalesce(json_type(v, '$.createTime'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(v, '$.orderId'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(v, '$.payAmount'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(v, '$.payPlatform'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(v, '$.provinceId'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AS ok
  FROM j
)
SELECT topic, partition, "offset", timestamp,
       json_extract_string(v, '$.createTime') AS createTime,
       TRY_CAST(json_extract_string(v, '$.orderId') AS BIGINT) AS orderId,
       TRY_CAST(json_extract_string(v, '$.payAmount') AS DOUBLE) AS payAmount,
       TRY_CAST(json_extract_string(v, '$.payPlatform') AS INTEGER) AS payPlatform,
       TRY_CAST(json_extract_string(v, '$.provinceId') AS INTEGER) AS provinceId,
       CASE TRY_CAST(json_extract_string(v, '$.provinceId') AS INTEGER)
         WHEN 0 THEN 'Beijing' WHEN 1 THEN 'Shanghai' WHEN 2 THEN 'Hangzhou' WHEN 3 THEN 'Shenzhen'
         WHEN 4 THEN 'Jiangxi' WHEN 5 THEN 'Chongqing' WHEN 6 THEN 'Xizang' END AS province
FROM typed WHERE ok
"""

DECODED_PAYMENTS_SQL = f"""
SELECT partition, "offset", createTime, orderId, payAmount, payPlatform, provinceId FROM ({VALID_PAYMENTS_SQL})
"""

PAYMENTS_BY_PROVINCE_SQL = f"""
SELECT province, sum(payAmount) AS pay_amount FROM ({VALID_PAYMENTS_SQL}) GROUP BY 1
"""

TOP_PROVINCES_BY_SUM_SQL = f"""
WITH r AS (
  SELECT CAST(row_number() OVER (ORDER BY pay_amount DESC, province) AS INTEGER) AS rank, province, pay_amount
  FROM ({PAYMENTS_BY_PROVINCE_SQL}) WHERE province IS NOT NULL AND pay_amount IS NOT NULL
  QUALIFY rank <= 7
)
SELECT rank, province, pay_amount, pay_amount / sum(pay_amount) OVER () AS share FROM r
"""

TOP_PROVINCES_BY_MAX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pay_amount DESC, province) AS INTEGER) AS rank, province,
       pay_amount AS max_pay_amount
FROM ({PAYMENTS_BY_PROVINCE_SQL}) WHERE province IS NOT NULL AND pay_amount IS NOT NULL
QUALIFY rank <= 7
"""

PROVINCE_PLATFORM_TOTALS_SQL = f"""
SELECT province, payPlatform, CAST(count(*) AS BIGINT) AS payments, sum(payAmount) AS pay_amount
FROM ({VALID_PAYMENTS_SQL}) GROUP BY 1, 2
"""

TIMED_PAYMENTS_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(createTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,3}})?')
               THEN TRY_CAST(createTime AS TIMESTAMP) END AS created_at
FROM ({VALID_PAYMENTS_SQL})
"""

PAYMENTS_PER_MINUTE_PLATFORM_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, created_at) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, created_at) + INTERVAL 1 MINUTE AS window_end,
       payPlatform, CAST(count(*) AS BIGINT) AS payments
FROM ({TIMED_PAYMENTS_SQL}) WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""

REPEATED_ORDER_IDS_SQL = f"""
SELECT orderId, CAST(count(*) AS BIGINT) AS messages,
       count(DISTINCT (createTime, payAmount, payPlatform, provinceId)) = 1 AS same_payload
FROM ({VALID_PAYMENTS_SQL}) WHERE orderId IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

LARGEST_ORDERS_SQL = f"""
WITH orders AS (
  SELECT * FROM ({VALID_PAYMENTS_SQL}) WHERE orderId IS NOT NULL AND payAmount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY payAmount DESC, partition, "offset") = 1
)
SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY payAmount DESC, orderId) AS INTEGER) AS rank,
       orderId, payAmount, createTime
FROM orders QUALIFY rank <= 10
"""
