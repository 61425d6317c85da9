"""Reports about shop users and the items they choose, from the shop-behaviour topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlytics.functions.time import MICROS_PER_SECOND, shift_seconds
from streamlytics.operators.accumulators import accumulate
from streamlytics.operators.aggregates import top_k
from streamlytics.operators.graphs import linked_groups
from streamlytics.operators.scans import time_chunk
from streamlytics.plans.behavior import VALID_BEHAVIOR_SQL, behavior_rows


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item that a user bought, once."""
    return behavior_rows(spark, data_dir).where(F.col("behavior") == "buy").select("user_id", "item_id").distinct()


def _visits(stretches: DataFrame, gap_seconds: int) -> DataFrame:
    """``user_id, stretch, visit_start`` for stretches of ``gap_seconds`` with the times of their ``first`` and ``last`` row.

    Rows in one stretch always share a visit, so only stretches are put in order. A busy user has no more of them than
    the time span holds.
    """
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(silence > gap_seconds * MICROS_PER_SECOND, F.lit(True)), F.col("first"))
    return stretches.withColumn("_begins", begins).select(
        "user_id", "stretch", F.last("_begins", ignorenulls=True).over(in_order).alias("visit_start"))


def shopping_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits of shop users: a visit ends when its user does nothing for more than ``gap_seconds``."""
    rows = behavior_rows(spark, data_dir).select(
        "user_id", "item_id", "transaction_time", time_chunk("transaction_time", gap_seconds).alias("stretch"), (F.col("behavior") == "buy").alias("buy"))
    items = rows.groupBy("user_id", "stretch", "item_id").agg(
        F.min("transaction_time").alias("first"), F.max("transaction_time").alias("last"), F.count(F.lit(1)).alias("n"), F.max("buy").alias("buy"))
    visits = _visits(items.groupBy("user_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")), gap_seconds)
    return items.join(visits, ["user_id", "stretch"]).groupBy("user_id", F.col("visit_start").alias("session_start")).agg(
        F.max("last").alias("session_end"), F.sum("n").alias("events"), F.count_distinct("item_id").alias("items"), F.max("buy").alias("bought"))


def unbought_carts(rows: DataFrame, wait_seconds: int = 86_400) -> DataFrame:
    """Carts that users filled and left: ``user_id, opened_at, abandoned_at, item_ids``, from decoded behaviour rows.

    A purchase closes the open cart. Between two silences of more than ``wait_seconds`` a user can therefore leave only
    one cart, that of the rows after the last purchase.
    """
    steps = rows.where(F.col("behavior").isin("cart", "buy")).select(
        "user_id", "item_id", "behavior", F.struct("transaction_time", "partition", "offset").alias("step"),
        time_chunk("transaction_time", wait_seconds).alias("stretch"))
    stretches = steps.groupBy("user_id", "stretch").agg(
        F.min("step.transaction_time").alias("first"), F.max("step.transaction_time").alias("last"),
        F.max(F.when(F.col("behavior") == "buy", F.col("step"))).alias("bought"))
    visits = stretches.join(_visits(stretches, wait_seconds), ["user_id", "stretch"]).select(
        "user_id", "stretch", "visit_start", F.max("bought").over(Window.partitionBy("user_id", "visit_start")).alias("bought"))
    left = steps.join(visits, ["user_id", "stretch"]).where("bought is null or step > bought")
    return left.groupBy("user_id", "visit_start").agg(
        F.min("step.transaction_time").alias("opened_at"), F.max("step.transaction_time").alias("_last"), F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    ).select("user_id", "opened_at", shift_seconds(F.col("_last"), wait_seconds).alias("abandoned_at"), "item_ids")


def linked_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users who are linked, directly or through others, by buying the same items.

    Every buyer of an item is linked to its smallest buyer only, so a popular item brings one link per buyer.
    """
    bought = _purchases(spark, data_dir)
    smallest = bought.groupBy("item_id").agg(F.min("user_id").alias("b"))
    nodes = linked_groups(bought.join(smallest, "item_id").select(F.col("user_id").alias("a"), "b"))
    groups = nodes.groupBy("leader").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_users"))
    return nodes.join(groups, "leader").select(F.col("node").alias("user_id"), "group_id", "group_users")


def _likeness(weight: Column, buyers: str) -> Column:
    """``weight`` over the root of ``buyers``, in decimals, so that the order of rows doesn't change a sum."""
    return (weight.cast("double") / F.sqrt(F.col(buyers).cast("double"))).cast("decimal(28,15)")


def item_suggestions(spark: SparkSession, data_dir: str, k: int = 10, long_basket: int = 200) -> DataFrame:
    """Up to ``k`` items for each buyer that they haven't bought, by what buyers of the same items chose.

    Two items are alike by the buyers they share over the root of the product of their buyers. The item pairs of a
    basket grow with the square of its size, so those of baskets with more than ``long_basket`` items are never listed.
    What such a basket adds to a suggestion depends only on the items shared with it and on how many buyers the
    suggested item has. See :func:`_from_long_baskets`.
    """
    bought = _purchases(spark, data_dir)
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    is_long = F.col("size") > long_basket
    short = bought.join(sizes.where(~is_long & (F.col("size") > 1)), "user_id").select("user_id", "item_id")
    pairs = short.join(short.withColumnRenamed("item_id", "other"), "user_id").where("item_id != other")
    shared = pairs.groupBy("item_id", "other").agg(F.count(F.lit(1)).alias("shared"))
    alike = shared.join(buyers, "item_id").join(buyers.toDF("other", "m"), "other").select(
        "item_id", "other", (F.col("shared") / F.sqrt(F.col("n").cast("double") * F.col("m"))).cast("decimal(28,15)").alias("likeness"))
    by_short = bought.join(alike, "item_id").select("user_id", F.col("other").alias("item_id"), "likeness")

    long = bought.join(sizes.where(is_long), "user_id").select(F.col("user_id").alias("long_user"), "item_id")
    places, weights, candidates = _from_long_baskets(bought, long, buyers, sizes, k)
    scores = by_short.unionByName(candidates.withColumn("likeness", F.lit(0).cast("decimal(28,15)"))).groupBy("user_id", "item_id").agg(
        F.sum("likeness").alias("by_short"))
    new = scores.join(bought, ["user_id", "item_id"], "left_anti").join(places.select("item_id", "long_users", "n"), "item_id", "left")
    scored = new.join(weights, ["user_id", "long_users"], "left").withColumn(
        "score", F.round(F.col("by_short") + F.coalesce(_likeness(F.col("weight"), "n"), F.lit(0)), 6).cast("double")).where("score > 0")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")


def _from_long_baskets(bought: DataFrame, long: DataFrame, buyers: DataFrame, sizes: DataFrame, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the baskets ``long`` add to suggestions, without their item pairs.

    Items in the same long baskets and with as many buyers form a group: long baskets add the same to each of them.

    - places: ``item_id, long_users, n, place``, each item's group and its place there by id
    - weights: ``user_id, long_users, weight``, what a user shares with the long baskets of a group
    - candidates: ``user_id, item_id``, every item that long baskets alone can bring among a user's best ``k``. From
      each group, a user needs only as many items as they can have bought and ``k`` more, and none from groups behind
      that many better items.
    """
    in_group = Window.partitionBy("long_users", "n").orderBy("item_id")
    places = long.groupBy("item_id").agg(F.sort_array(F.collect_set("long_user")).alias("long_users")).join(buyers, "item_id").withColumn(
        "place", F.row_number().over(in_group))
    groups = places.groupBy("long_users", "n").agg(F.count(F.lit(1)).alias("items"))

    part = (1 / F.sqrt(F.col("n").cast("double"))).cast("decimal(20,18)")
    near = bought.join(long.join(buyers, "item_id"), "item_id").where("user_id != long_user").groupBy("user_id", "long_user").agg(F.sum(part).alias("part"))
    of_group = groups.select("long_users").distinct().withColumn("long_user", F.explode("long_users"))
    weights = near.join(of_group, "long_user").groupBy("user_id", "long_users").agg(F.sum("part").alias("weight"))

    needed = F.col("size") + k
    better = Window.partitionBy("user_id").orderBy(F.desc("millionths")).rangeBetween(Window.unboundedPreceding, -1)
    reached = weights.join(groups, "long_users").join(sizes, "user_id").withColumn(
        "millionths", (F.round(_likeness(F.col("weight"), "n"), 6) * 1_000_000).cast("bigint")).withColumn(
        "better", F.coalesce(F.sum("items").over(better), F.lit(0))).where(F.col("better") < needed)
    candidates = reached.select("user_id", "long_users", "n", F.explode(F.sequence(F.lit(1), F.least("items", needed).cast("int"))).alias("place")).join(
        places, ["long_users", "n", "place"]).select("user_id", "item_id")
    return places, weights, candidates


class FadingSum:
    """A count whose past halves every ``half_life`` microseconds: the state is the sum and the time it holds for."""

    def __init__(self, half_life: int):
        self.half_life = half_life

    def create(self) -> tuple[float, int | None]:
        return 0.0, None

    def add(self, state: tuple[float, int | None], at: int) -> tuple[float, int | None]:
        return self.merge(state, (1.0, at))

    def merge(self, state: tuple[float, int | None], other: tuple[float, int | None]) -> tuple[float, int | None]:
        if state[1] is None or other[1] is None:
            return other if state[1] is None else state
        (earlier, then), (later, now) = sorted((state, other), key=lambda part: part[1])
        return later + earlier * 0.5 ** ((now - then) / self.half_life), now

    def result(self, state: tuple[float, int | None]) -> tuple[float, int | None]:
        return state


def trending_items(spark: SparkSession, data_dir: str, k: int = 10, half_life_hours: int = 24) -> DataFrame:
    """The ``k`` items of most interest at the time of the last view: a view counts half after each ``half_life_hours``."""
    half_life = half_life_hours * 3600 * MICROS_PER_SECOND
    views = behavior_rows(spark, data_dir).where(F.col("behavior") == "pv").select("item_id", F.unix_micros("transaction_time").alias("at"))
    interest = accumulate(views, ["item_id"], ["at"], FadingSum(half_life), "interest double, at long")
    now = interest.agg(F.max("at").alias("now"))
    faded = F.col("interest") * F.pow(F.lit(0.5), (F.col("now") - F.col("at")) / half_life)
    current = interest.join(F.broadcast(now)).select("item_id", F.round(faded, 6).alias("interest"))  # a single row
    return top_k(current, k, [F.desc("interest"), F.asc("item_id")]).select("rank", "item_id", "interest")


# Reference SQL (DuckDB) over the captured topic, used by the tests.
SHOPPING_SESSIONS_SQL = f"""
WITH b AS (SELECT user_id, item_id, behavior, transaction_time AS ts FROM ({VALID_BEHAVIOR_SQL})),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM b),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(DISTINCT item_id) AS items,
       bool_or(behavior = 'buy') AS bought
FROM s GROUP BY user_id, visit
"""

ABANDONED_CARTS_SQL = f"""
WITH b AS (SELECT * FROM ({VALID_BEHAVIOR_SQL}) WHERE behavior IN ('cart', 'buy')),
o AS (SELECT *, lead(transaction_time) OVER w AS next_time, lag(transaction_time) OVER w AS last_time, lag(behavior) OVER w AS last_behavior
      FROM b WINDOW w AS (PARTITION BY user_id ORDER BY transaction_time, partition, "offset")),
c AS (SELECT *, sum(CASE WHEN behavior = 'cart' AND last_behavior = 'cart' AND transaction_time - last_time <= INTERVAL 24 HOUR THEN 0 ELSE 1 END)
        OVER (PARTITION BY user_id ORDER BY transaction_time, partition, "offset") AS cart FROM o)
SELECT user_id, min(transaction_time) AS opened_at, max(transaction_time) + INTERVAL 24 HOUR AS abandoned_at,
       list_sort(list(DISTINCT item_id)) AS item_ids
FROM c GROUP BY user_id, cart
HAVING bool_and(behavior = 'cart') AND bool_or(next_time IS NULL OR next_time - transaction_time > INTERVAL 24 HOUR)
"""

HOT_ITEMS_SQL = f"""
WITH v AS (SELECT time_bucket(INTERVAL 5 MINUTE, transaction_time) AS slot, item_id, count(*) AS n
           FROM ({VALID_BEHAVIOR_SQL}) WHERE behavior = 'pv' GROUP BY 1, 2),
w AS (SELECT slot - INTERVAL 5 MINUTE * back AS window_start, item_id, CAST(sum(n) AS BIGINT) AS views FROM v, range(12) t(back) GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS INTEGER) AS rank, item_id, views
FROM w QUALIFY rank <= 3
"""

USER_PROFILES_SQL = f"""
WITH b AS (SELECT * FROM ({VALID_BEHAVIOR_SQL})),
c AS (SELECT user_id, category_id FROM b GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1)
SELECT user_id, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
       min(transaction_time) AS first_seen, max(transaction_time) AS last_seen, any_value(c.category_id) AS top_category
FROM b JOIN c USING (user_id) GROUP BY user_id
"""

LINKED_BUYERS_SQL = f"""
WITH RECURSIVE b AS MATERIALIZED (SELECT DISTINCT user_id, item_id FROM ({VALID_BEHAVIOR_SQL}) WHERE behavior = 'buy'),
link AS MATERIALIZED (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM b x JOIN b y USING (item_id)),
reach AS (SELECT a, b FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_users FROM reach GROUP BY 1
"""

ITEM_SUGGESTIONS_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, item_id FROM ({VALID_BEHAVIOR_SQL}) WHERE behavior = 'buy'),
n AS (SELECT item_id, count(*) AS n FROM b GROUP BY 1),
alike AS (SELECT x.item_id AS i, y.item_id AS j, count(*) / sqrt(any_value(p.n)::DOUBLE * any_value(q.n)) AS likeness
          FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id != y.item_id
          JOIN n p ON p.item_id = x.item_id JOIN n q ON q.item_id = y.item_id GROUP BY 1, 2),
s AS (SELECT user_id, j AS item_id, round(sum(likeness), 6) AS score FROM b JOIN alike ON i = item_id GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank, item_id, score
FROM s ANTI JOIN b USING (user_id, item_id) WHERE score > 0 QUALIFY rank <= 10
"""

TRENDING_ITEMS_SQL = f"""
WITH v AS (SELECT item_id, epoch_us(transaction_time) AS t FROM ({VALID_BEHAVIOR_SQL}) WHERE behavior = 'pv'),
s AS (SELECT item_id, round(sum(0.5 ** (((SELECT max(t) FROM v) - t) / 86400e6)), 6) AS interest FROM v GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY interest DESC, item_id) AS INTEGER) AS rank, item_id, interest FROM s QUALIFY rank <= 10
"""
