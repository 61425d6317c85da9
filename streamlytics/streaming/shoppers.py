"""Live reports about shop users and items. Late rows count, and correct what was reported before."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlytics.operators.formats import decode_behavior
from streamlytics.plans.shoppers import unbought_carts
from streamlytics.streaming.jobs import BatchSink, distinct_stream_messages, start_batches


def start_hot_items(rows: DataFrame, path: str, checkpoint: str, k: int = 3, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Rank the ``k`` items viewed most in each hour, every five minutes, from a stream of decoded behaviour rows.

    ``path/rankings/batch=<n>`` holds the rankings of the hours that micro-batch ``n`` changed, and ``path/steps`` the
    views of each item by micro-batch and five-minute step. An hour is counted again from its steps when views of it
    arrive, however late.
    """
    views = rows.where(F.col("behavior") == "pv").select("transaction_time", "item_id")

    def rank(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy(F.window("transaction_time", "5 minutes").start.alias("step"), "item_id").agg(F.count(F.lit(1)).alias("views"))
        counts.write.mode("overwrite").parquet(f"{path}/steps/batch={number}")
        stored = batch.sparkSession.read.schema("step timestamp, item_id long, views long, batch int").parquet(f"{path}/steps")
        steps = stored.where(F.col("batch") <= number)
        hours = F.window("step", "1 hour", "5 minutes").start.alias("window_start")
        changed = steps.where(F.col("batch") == number).select("step").distinct().select(hours).distinct()
        totals = steps.select(hours, "item_id", "views").join(changed, "window_start", "left_semi").groupBy("window_start", "item_id").agg(
            F.sum("views").alias("views"))
        best = Window.partitionBy("window_start").orderBy(F.desc("views"), "item_id")
        ranked = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).withColumn(
            "window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
        ranked.select("window_start", "window_end", "rank", "item_id", "views").write.mode("overwrite").parquet(f"{path}/rankings/batch={number}")

    return start_batches(views, rank, checkpoint, trigger=trigger)


def hot_items(spark: SparkSession, path: str) -> DataFrame:
    """The latest rankings that :func:`start_hot_items` wrote to ``path``."""
    rankings = spark.read.parquet(f"{path}/rankings")
    latest = rankings.groupBy("window_start").agg(F.max("batch").alias("batch"))
    return rankings.join(latest, ["window_start", "batch"], "left_semi").drop("batch")


def start_user_profiles(topic: DataFrame, sink: BatchSink, checkpoint: str, trigger: Mapping[str, object] | None = None,
                        captured: bool = True) -> StreamingQuery:
    """Upsert one document per shop user: what they did, when they were first and last seen, and their main category."""
    def times(behavior: str):
        return F.count_if(F.col("behavior") == behavior)

    valid = distinct_stream_messages(decode_behavior(topic, dedupe=False).valid, captured)
    profiles = valid.groupBy("user_id").agg(
        times("pv").alias("views"), times("cart").alias("carts"), times("fav").alias("favs"), times("buy").alias("buys"),
        F.min("transaction_time").alias("first_seen"), F.max("transaction_time").alias("last_seen"),
        F.mode("category_id", deterministic=True).alias("top_category"))
    return start_batches(profiles, sink, checkpoint, "update", trigger)


def start_abandoned_carts(topic: DataFrame, path: str, checkpoint: str, wait_seconds: int = 86_400,
                          trigger: Mapping[str, object] | None = None, captured: bool = True) -> StreamingQuery:
    """Find carts that users fill but don't buy, as behaviour messages stream in; read them with :func:`abandoned_carts`.

    Cart and purchase rows are kept in ``path/steps``. Each micro-batch judges all carts of its users again, so a late
    row may join, split, open or close any cart, and writes them to ``path/carts``.
    """
    valid = distinct_stream_messages(decode_behavior(topic, dedupe=False).valid, captured)
    steps = valid.where(F.col("behavior").isin("cart", "buy")).select("user_id", "item_id", "behavior", "transaction_time", "partition", "offset")

    def judge(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/steps/batch={number}")
        known = batch.sparkSession.read.parquet(f"{path}/steps").where(F.col("batch") <= number)
        users = known.where(F.col("batch") == number).select("user_id").distinct()
        carts = unbought_carts(known.join(users, "user_id", "left_semi"), wait_seconds)
        of_user = carts.groupBy("user_id").agg(F.collect_list(F.struct("opened_at", "abandoned_at", "item_ids")).alias("carts"))
        users.join(of_user, "user_id", "left").write.mode("overwrite").parquet(f"{path}/carts/batch={number}")

    return start_batches(steps, judge, checkpoint, "append", trigger)


def abandoned_carts(spark: SparkSession, path: str, now: str | None = None) -> DataFrame:
    """The carts known to be abandoned at the UTC time ``now``, or those that will be if nothing more arrives."""
    latest = spark.read.parquet(f"{path}/carts").groupBy("user_id").agg(F.max_by("carts", "batch").alias("carts"))
    carts = latest.select("user_id", F.inline("carts"))
    return carts if now is None else carts.where(F.col("abandoned_at") <= F.to_timestamp(F.lit(f"{now}Z")))
