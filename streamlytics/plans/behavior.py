"""Jobs over the shop-behaviour topic (``user_id,item_id,category_id,behavior,ts``).

Behaviour values are kept exactly as written: ``buy``, ``BUY`` and `` buy``
are different behaviours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlytics.functions.time import hour_start, utc_day
from streamlytics.operators.aggregates import top_k
from streamlytics.operators.formats import Decoded, decode_behavior
from streamlytics.operators.windows import tumbling
from streamlytics.plans.tables import declare_table
from streamlytics.sources.topics import read_table

TOPIC_TABLE = "behavior_topic"
VIEW_NAME = "user_behavior"
WATERMARK = "5 seconds"
BEHAVIOR_COLUMNS = ("partition", "offset", "user_id", "item_id", "category_id", "behavior", "transaction_time")


def decoded(spark: SparkSession, data_dir: str) -> Decoded:
    """The behaviour topic decoded, with repeated capture rows removed."""
    return decode_behavior(read_table(spark, data_dir, TOPIC_TABLE))


def behavior_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour rows with their message id and broker time."""
    return decoded(spark, data_dir).valid


def behavior_feed(spark: SparkSession, data_dir: str, view: str = VIEW_NAME) -> DataFrame:
    """Declare the decoded topic as a named table with a 5-second watermark and scan it.

    The same declaration serves a streaming read of the topic; on a bounded
    read the watermark drops nothing.
    """
    declare_table(behavior_rows(spark, data_dir).select(*BEHAVIOR_COLUMNS), view, "transaction_time", WATERMARK)
    return spark.table(view)


def behavior_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and exact distinct users per one-minute window and behaviour."""
    return tumbling(
        behavior_rows(spark, data_dir), "transaction_time", 60, ["behavior"],
        [F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")],
    )


def approx_distinct_users_hourly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Events and approximate distinct users per hour and behaviour.

    HyperLogLog++ sketches are merged across tasks, so memory per group is
    fixed by ``rsd`` rather than by the number of users.
    """
    rows = behavior_rows(spark, data_dir)
    return rows.groupBy(hour_start(F.col("transaction_time")).alias("hour_start"), "behavior").agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("users_estimate")
    )


def top_items_by_buys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items bought most often (behaviour exactly ``buy``); ties by item id."""
    buys = behavior_rows(spark, data_dir).where(F.col("behavior") == "buy")
    per_item = buys.groupBy("item_id").agg(F.min("category_id").alias("category_id"), F.count(F.lit(1)).alias("buys"))
    ranked = top_k(per_item, k, [F.col("buys").desc(), F.col("item_id").asc()])
    return ranked.select("rank", "item_id", "category_id", "buys")


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the first view: users who viewed, who then filled a cart, and who then bought.

    A user bought after a cart if some cart lies between their first view and
    their last purchase, so three extremes per user and one pass over the carts
    decide everything. Carts of the same second count as one, which bounds what
    the busiest user brings to the join.
    """
    steps = behavior_rows(spark, data_dir).select("user_id", "behavior", F.col("transaction_time").alias("at"))
    users = steps.where(F.col("behavior").isin("pv", "buy")).groupBy("user_id").agg(
        F.min(F.when(F.col("behavior") == "pv", F.col("at"))).alias("viewed"),
        F.max(F.when(F.col("behavior") == "buy", F.col("at"))).alias("last_buy"))
    users = users.where("viewed is not null")
    carts = steps.where(F.col("behavior") == "cart").select("user_id", "at").distinct()
    reached = carts.join(users, "user_id").where("at >= viewed").groupBy("user_id").agg(
        F.lit(1).alias("carter"), F.max(F.when(F.col("at") <= F.col("last_buy"), 1)).alias("buyer"))
    return users.join(reached, "user_id", "left").groupBy(utc_day(F.col("viewed")).alias("day")).agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carter").alias("carters"), F.count("buyer").alias("buyers"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by the day they first appear, and the share of each group active on every later day."""
    days = behavior_rows(spark, data_dir).select("user_id", utc_day(F.col("transaction_time")).alias("_day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("_day").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_day", F.date_diff("_day", "cohort_day").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active_users"))
    everyone = F.max("active_users").over(Window.partitionBy("cohort_day"))  # all are active on day 0
    return active.withColumn("cohort_users", everyone).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories that the same users buy, and how much more often than chance (``lift``).

    A basket holds each category once, so it brings no more pairs than the
    result has rows, however often its user buys.
    """
    buys = behavior_rows(spark, data_dir).where(F.col("behavior") == "buy")
    baskets = buys.select("user_id", "category_id").distinct()
    sizes = baskets.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("user_id").alias("baskets"))
    other = baskets.withColumnRenamed("category_id", "category_b")
    pairs = baskets.withColumnRenamed("category_id", "category_a").join(other, "user_id").where("category_a < category_b")
    counted = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("users"))
    sized = counted.join(sizes.toDF("category_a", "_a"), "category_a").join(sizes.toDF("category_b", "_b"), "category_b")
    return sized.join(F.broadcast(total)).select(  # a single row
        "category_a", "category_b", "users",
        (F.col("users").cast("double") * F.col("baskets") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))


# Reference SQL (DuckDB) over the captured topic, used by the tests.
VALID_BEHAVIOR_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, decode(value) AS v
  FROM behavior_topic
), s AS (
  SELECT *, regexp_full_match(v, '(-?[0-9]+),(-?[0-9]+),(-?[0-9]+),([^,]*),([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})') AS shape
  FROM m
), t AS (
  SELECT topic, partition, "offset", timestamp,
         TRY_CAST(CASE WHEN shape THEN split_part(v, ',', 1) END AS BIGINT) AS user_id,
         TRY_CAST(CASE WHEN shape THEN split_part(v, ',', 2) END AS BIGINT) AS item_id,
         TRY_CAST(CASE WHEN shape THEN split_part(v, ',', 3) END AS BIGINT) AS category_id,
         CASE WHEN shape THEN split_part(v, ',', 4) END AS behavior,
         TRY_CAST(CASE WHEN shape THEN split_part(v, ',', 5) END AS TIMESTAMP) AS transaction_time
  FROM s
)
SELECT * FROM t WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND transaction_time IS NOT NULL
"""

BEHAVIOR_FEED_SQL = f"""
SELECT partition, "offset", user_id, item_id, category_id, behavior, transaction_time FROM ({VALID_BEHAVIOR_SQL})
"""

BEHAVIOR_COUNTS_PER_MINUTE_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, transaction_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, transaction_time) + INTERVAL 1 MINUTE AS window_end,
       behavior, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ({VALID_BEHAVIOR_SQL}) GROUP BY 1, 2, 3
"""

TOP_ITEMS_BY_BUYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY buys DESC, item_id) AS INTEGER) AS rank, item_id, category_id, buys
FROM (SELECT item_id, min(category_id) AS category_id, CAST(count(*) AS BIGINT) AS buys
      FROM ({VALID_BEHAVIOR_SQL}) WHERE behavior = 'buy' GROUP BY 1)
QUALIFY rank <= 10
"""

EXACT_DISTINCT_USERS_HOURLY_SQL = f"""
SELECT date_trunc('hour', transaction_time) AS hour_start, behavior, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ({VALID_BEHAVIOR_SQL}) GROUP BY 1, 2
"""

PURCHASE_FUNNEL_SQL = f"""
WITH b AS (SELECT user_id, behavior, transaction_time AS ts FROM ({VALID_BEHAVIOR_SQL})),
v AS (SELECT user_id, min(ts) AS viewed FROM b WHERE behavior = 'pv' GROUP BY 1),
c AS (SELECT user_id, min(ts) AS filled FROM b JOIN v USING (user_id) WHERE behavior = 'cart' AND ts >= viewed GROUP BY 1),
p AS (SELECT user_id, min(ts) AS bought FROM b JOIN c USING (user_id) WHERE behavior = 'buy' AND ts >= filled GROUP BY 1)
SELECT CAST(viewed AS DATE) AS day, count(*) AS viewers, count(filled) AS carters, count(bought) AS buyers
FROM v LEFT JOIN c USING (user_id) LEFT JOIN p USING (user_id) GROUP BY 1
"""

USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(transaction_time AS DATE) AS day FROM ({VALID_BEHAVIOR_SQL})),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY 1),
s AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, count(*) AS active_users, any_value(cohort_users) AS cohort_users,
       count(*) / any_value(cohort_users) AS retention
FROM d JOIN c USING (user_id) JOIN s USING (cohort_day) GROUP BY 1, 2
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, category_id AS c FROM ({VALID_BEHAVIOR_SQL}) WHERE behavior = 'buy'),
n AS (SELECT c, count(*) AS n FROM b GROUP BY 1)
SELECT x.c AS category_a, y.c AS category_b, count(*) AS users,
       count(*)::DOUBLE * (SELECT count(DISTINCT user_id) FROM b) / (any_value(p.n)::DOUBLE * any_value(q.n)) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.c < y.c JOIN n p ON p.c = x.c JOIN n q ON q.c = y.c GROUP BY 1, 2
"""
