"""Jobs over the card-transaction topic: the hourly spend report and its kin.

Every job decodes the CSV messages ``account_id,amount,transaction_time``,
counts each message ``(topic, partition, offset)`` once and ignores the
message key. Malformed values never reach a total; they are available as the
decoder's quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.functions.time import hour_start, shift_seconds, utc_day
from streamlytics.operators.aggregates import top_k
from streamlytics.operators.folds import Combine, fold, running_fold
from streamlytics.operators.formats import Decoded, decode_transactions, encode_transactions, transaction_columns
from streamlytics.operators.scans import keyed_scan, time_chunk
from streamlytics.operators.windows import flag_late
from streamlytics.sources.topics import MESSAGE_ID, distinct_messages, from_offsets, read_table

TOPIC_TABLE = "txn_topic"
ARRIVAL = ("timestamp", "partition", "offset")

# Constants of the small-then-large fraud rule: a payment below SMALL_AMOUNT
# directly followed, within ALERT_WINDOW_SECONDS, by one above LARGE_AMOUNT.
SMALL_AMOUNT = 1
LARGE_AMOUNT = 500
ALERT_WINDOW_SECONDS = 60


def decoded(spark: SparkSession, data_dir: str) -> Decoded:
    """The transaction topic decoded, with repeated capture rows removed."""
    return decode_transactions(read_table(spark, data_dir, TOPIC_TABLE))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions: ``topic, partition, offset, timestamp, account_id, amount, transaction_time``."""
    return decoded(spark, data_dir).valid


def decoded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transaction messages as typed rows named by partition and offset."""
    return transactions(spark, data_dir).select("partition", "offset", "account_id", "amount", "transaction_time")


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed and null transaction messages, each once: ``partition, offset, value``."""
    return decoded(spark, data_dir).quarantine.select("partition", "offset", "value")


def hourly_spend(txns: DataFrame) -> DataFrame:
    """Spend per account and UTC hour: ``account_id, log_ts, amount``.

    A plain grouping on the floored time, not a windowed aggregate: late
    messages still update their hour, and on a stream every key's state is
    kept. Partial sums are combined map-side, so a hot account costs one row
    per task and hour in the shuffle.
    """
    return txns.groupBy("account_id", hour_start(F.col("transaction_time")).alias("log_ts")).agg(
        F.sum("amount").alias("amount")
    )


def spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly spend per account over every valid transaction message."""
    return hourly_spend(transactions(spark, data_dir))


def account_totals(spark: SparkSession, data_dir: str, as_of: F.Column | None = None) -> DataFrame:
    """Dashboard metric: total spend per account as ``time, metric, value``.

    ``metric`` is the account id as text; ``time`` is ``as_of`` or the moment
    the query runs.
    """
    report = spend_report(spark, data_dir)
    totals = report.groupBy("account_id").agg(F.sum("amount").alias("value"))
    clock = as_of if as_of is not None else F.current_timestamp()
    return totals.select(clock.alias("time"), F.col("account_id").cast("string").alias("metric"), "value")


def top_accounts_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest total spend; ties by account id."""
    totals = transactions(spark, data_dir).groupBy("account_id").agg(F.sum("amount").alias("amount"))
    ranked = top_k(totals, k, [F.col("amount").desc(), F.col("account_id").asc()])
    return ranked.select("rank", "account_id", "amount")


def alerts(txns: DataFrame) -> DataFrame:
    """The detector stub: one alert per transaction, carrying its account id.

    It keeps no per-account state, so the keyed stream needs no shuffle.
    """
    return txns.select("partition", "offset", F.col("account_id").alias("id"))


def transaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per valid transaction message."""
    return alerts(transactions(spark, data_dir))


def small_then_large(txns: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Alert when a transaction above ``LARGE_AMOUNT`` directly follows, within
    a minute, one below ``SMALL_AMOUNT`` on the same account.

    Per account the order is ``transaction_time, partition, offset``. The
    predecessor is found with a chunked scan, so a hot account is split by hour.
    """
    scanned = keyed_scan(
        txns,
        keys=["account_id"],
        order=["transaction_time", "partition", "offset"],
        chunk=time_chunk("transaction_time", chunk_seconds),
        preceding={"prev_amount": F.col("amount"), "prev_time": F.col("transaction_time")},
    )
    hit = (
        (F.col("amount") > LARGE_AMOUNT)
        & (F.col("prev_amount") < SMALL_AMOUNT)
        & (F.col("prev_time") >= shift_seconds(F.col("transaction_time"), -ALERT_WINDOW_SECONDS))
    )
    return scanned.where(hit).select("partition", "offset", F.col("account_id").alias("id"), "transaction_time")


def small_then_large_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-then-large alerts over the transaction topic."""
    return small_then_large(transactions(spark, data_dir))


def branch_of(amount: F.Column) -> F.Column:
    """``small`` below 1, ``large`` above 500, ``regular`` otherwise."""
    return F.when(amount < SMALL_AMOUNT, "small").when(amount > LARGE_AMOUNT, "large").otherwise("regular")


def route_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid transaction tagged with its branch (small, large, regular)."""
    txns = transactions(spark, data_dir)
    return txns.select("partition", "offset", "account_id", "amount", branch_of(F.col("amount")).alias("branch"))


def write_routes(routed: DataFrame, path: str) -> None:
    """Write each branch to its own folder ``branch=<name>`` in one pass over the input."""
    routed.write.mode("overwrite").partitionBy("branch").parquet(path)


def encode_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions re-encoded as keyed CSV messages."""
    return encode_transactions(transactions(spark, data_dir))


def late_transactions(txns: DataFrame, delay_seconds: float = 5.0) -> DataFrame:
    """Tag transactions that arrive after a ``delay_seconds`` watermark closed their hour."""
    return flag_late(txns, "transaction_time", 3600, delay_seconds, ARRIVAL)


def late_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, on-time and late transaction counts under the 5-second watermark."""
    flagged = late_transactions(transactions(spark, data_dir))
    return flagged.groupBy(hour_start(F.col("transaction_time")).alias("log_ts")).agg(
        F.count_if(~F.col("is_late")).alias("on_time"), F.count_if(F.col("is_late")).alias("late")
    )


def spend_report_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly spend counting only transactions that beat the 5-second watermark.

    This is the result a watermarked hourly window gives when replayed in
    arrival order: closed hours drop their late messages and free their state.
    """
    flagged = late_transactions(transactions(spark, data_dir))
    return hourly_spend(flagged.where(~F.col("is_late")))


def spend_report_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the spend report that producer retries inflated, with what was really spent.

    Messages whose values are equal byte for byte are one transaction sent
    again. Equal values are counted first, so each is decoded once.
    """
    messages = distinct_messages(read_table(spark, data_dir, TOPIC_TABLE).select(*MESSAGE_ID, "value"))
    sent = messages.groupBy("value").agg(F.count(F.lit(1)).alias("_sent"))
    fields = transaction_columns()
    txns = sent.select("_sent", *(column.alias(name) for name, column in fields.items())).dropna(subset=list(fields))
    hours = txns.groupBy("account_id", hour_start(F.col("transaction_time")).alias("log_ts")).agg(
        F.sum(F.col("amount") * F.col("_sent")).alias("reported_amount"), F.sum("amount").alias("actual_amount"),
        F.sum(F.col("_sent") - 1).alias("extra_messages"))
    return hours.where("extra_messages > 0")


def _later_usual(earlier: tuple, later: tuple) -> tuple:
    """The usual amount after two stretches: the later one starts from the earlier level, not from its own first amount."""
    first, share, level = earlier
    then_first, then_share, then_level = later
    return first, share * then_share, then_level + then_share * (level - then_first)


def usual_amount(weight: float = 0.1) -> tuple[dict[str, Column], Combine]:
    """State and combine function of the fold behind :func:`account_spend_baseline`."""
    amount = F.col("amount").cast("double")
    return {"first": amount, "share": F.lit(1.0 - weight), "usual": amount}, _later_usual


def account_spend_baseline(spark: SparkSession, data_dir: str, weight: float = 0.1) -> DataFrame:
    """Each transaction beside its account's usual amount just before and just after it.

    The usual amount starts at the account's first amount and moves by
    ``weight`` of the distance towards each further one, in order of
    transaction time, partition and offset.
    """
    txns = transactions(spark, data_dir).select("partition", "offset", "account_id", "amount", "transaction_time")
    folded = running_fold(
        txns, ["account_id"], ["transaction_time", "partition", "offset"], time_chunk("transaction_time"), *usual_amount(weight))
    return folded.select("partition", "offset", "account_id", "amount",
                         F.col("before_usual").alias("usual_before"), F.col("after_usual").alias("usual_after"))


def _join_rises(earlier: tuple, later: tuple) -> tuple:
    """Rises of two stretches: count, first and last amount, length of the rise at the start, at the end, and of the longest."""
    n, first, last, head, tail, longest = earlier
    then_n, then_first, then_last, then_head, then_tail, then_longest = later
    goes_on = last < then_first
    return (
        n + then_n, first, then_last,
        head + then_head if goes_on and head == n else head,
        tail + then_tail if goes_on and then_tail == then_n else then_tail,
        max(longest, then_longest, tail + then_head if goes_on else 0),
    )


def longest_rising_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day, the longest run of transactions each larger than the one before.

    Long runs show someone feeling for a card's limit.
    """
    txns = transactions(spark, data_dir).withColumn("day", utc_day(F.col("transaction_time")))
    one, amount = F.lit(1).cast("bigint"), F.col("amount")
    folded = fold(
        txns, ["account_id", "day"], ["transaction_time", "partition", "offset"], time_chunk("transaction_time"),
        {"transactions": one, "first": amount, "last": amount, "head": one, "tail": one, "longest_rise": one}, _join_rises)
    return folded.select("account_id", "day", "transactions", "longest_rise")


def read_topic_from_offsets(
    spark: SparkSession, data_dir: str, starts: Mapping[int, str | int] | None = None
) -> DataFrame:
    """The transaction topic from per-partition start positions, each message once."""
    topic = read_table(spark, data_dir, TOPIC_TABLE)
    return from_offsets(topic, starts).select("partition", "offset", "key", "value", "timestamp")


# Reference SQL (DuckDB) over the captured topic, used by the tests.
VALID_TRANSACTIONS_SQL = r"""
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp,
         decode(value) AS v
  FROM txn_topic
), p AS (
  SELECT *, regexp_full_match(v, '(-?[0-9]+),(-?[0-9]+),([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?)') AS shape
  FROM m
), t AS (
  SELECT topic, partition, "offset", timestamp,
         TRY_CAST(CASE WHEN shape THEN split_part(v, ',', 1) END AS BIGINT) AS account_id,
         TRY_CAST(CASE WHEN shape THEN split_part(v, ',', 2) END AS BIGINT) AS amount,
         TRY_CAST(CASE WHEN shape THEN split_part(v, ',', 3) END AS TIMESTAMP) AS transaction_time
  FROM p
)
SELECT * FROM t WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL
"""

TRANSACTION_QUARANTINE_SQL = f"""
SELECT DISTINCT m.partition, m."offset", m.value FROM txn_topic m
ANTI JOIN ({VALID_TRANSACTIONS_SQL}) v ON m.partition = v.partition AND m."offset" = v."offset"
"""

DECODED_TRANSACTIONS_SQL = f"""
SELECT partition, "offset", account_id, amount, transaction_time FROM ({VALID_TRANSACTIONS_SQL})
"""

SPEND_REPORT_SQL = f"""
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, CAST(sum(amount) AS BIGINT) AS amount
FROM ({VALID_TRANSACTIONS_SQL}) GROUP BY 1, 2
"""

TOP_ACCOUNTS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, account_id) AS INTEGER) AS rank, account_id, amount
FROM (SELECT account_id, CAST(sum(amount) AS BIGINT) AS amount FROM ({VALID_TRANSACTIONS_SQL}) GROUP BY 1)
QUALIFY rank <= 10
"""

TRANSACTION_ALERTS_SQL = f"""
SELECT partition, "offset", account_id AS id FROM ({VALID_TRANSACTIONS_SQL})
"""

SMALL_THEN_LARGE_ALERTS_SQL = f"""
SELECT partition, "offset", account_id AS id, transaction_time FROM (
  SELECT *, lag(amount) OVER w AS prev_amount, lag(transaction_time) OVER w AS prev_time
  FROM ({VALID_TRANSACTIONS_SQL})
  WINDOW w AS (PARTITION BY account_id ORDER BY transaction_time, partition, "offset")
) WHERE amount > 500 AND prev_amount < 1 AND prev_time >= transaction_time - INTERVAL 60 SECOND
"""

ROUTE_TRANSACTIONS_SQL = f"""
SELECT partition, "offset", account_id, amount,
       CASE WHEN amount < 1 THEN 'small' WHEN amount > 500 THEN 'large' ELSE 'regular' END AS branch
FROM ({VALID_TRANSACTIONS_SQL})
"""

ENCODE_TRANSACTIONS_CSV_SQL = f"""
SELECT partition, "offset", CAST(account_id AS VARCHAR) AS key,
       CAST(account_id AS VARCHAR) || ',' || CAST(amount AS VARCHAR) || ',' || strftime(transaction_time, '%Y-%m-%d %H:%M:%S') AS value
FROM ({VALID_TRANSACTIONS_SQL})
"""

_LATE_FLAGGED_SQL = f"""
SELECT *, coalesce(max(transaction_time) OVER (ORDER BY timestamp, partition, "offset"
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          >= date_trunc('hour', transaction_time) + INTERVAL 1 HOUR + INTERVAL 5 SECOND, false) AS is_late
FROM ({VALID_TRANSACTIONS_SQL})
"""

LATE_TRANSACTION_REPORT_SQL = f"""
SELECT date_trunc('hour', transaction_time) AS log_ts,
       CAST(count(*) FILTER (WHERE NOT is_late) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late
FROM ({_LATE_FLAGGED_SQL}) GROUP BY 1
"""

SPEND_REPORT_BOUNDED_STATE_SQL = f"""
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, CAST(sum(amount) AS BIGINT) AS amount
FROM ({_LATE_FLAGGED_SQL}) WHERE NOT is_late GROUP BY 1, 2
"""

READ_TOPIC_FROM_OFFSETS_SQL = """
SELECT DISTINCT partition, "offset", key, value, timestamp AT TIME ZONE 'UTC' AS timestamp FROM txn_topic
"""

SPEND_REPORT_OVERCOUNT_SQL = f"""
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, CAST(sum(amount * sent) AS BIGINT) AS reported_amount,
       CAST(sum(amount) AS BIGINT) AS actual_amount, CAST(sum(sent - 1) AS BIGINT) AS extra_messages
FROM (SELECT m.value, any_value(v.account_id) AS account_id, any_value(v.amount) AS amount,
             any_value(v.transaction_time) AS transaction_time, count(*) AS sent
      FROM ({VALID_TRANSACTIONS_SQL}) v
      JOIN (SELECT DISTINCT partition, "offset", value FROM txn_topic) m ON m.partition = v.partition AND m."offset" = v."offset"
      GROUP BY 1)
GROUP BY 1, 2 HAVING sum(sent - 1) > 0
"""

LONGEST_RISING_AMOUNTS_SQL = f"""
WITH steps AS (
  SELECT account_id, CAST(transaction_time AS DATE) AS day, transaction_time, partition, "offset",
         CASE WHEN amount > lag(amount) OVER w THEN 0 ELSE 1 END AS starts
  FROM ({VALID_TRANSACTIONS_SQL})
  WINDOW w AS (PARTITION BY account_id, CAST(transaction_time AS DATE) ORDER BY transaction_time, partition, "offset")
), runs AS (
  SELECT account_id, day, sum(starts) OVER (PARTITION BY account_id, day ORDER BY transaction_time, partition, "offset") AS run
  FROM steps
)
SELECT account_id, day, CAST(sum(n) AS BIGINT) AS transactions, max(n) AS longest_rise
FROM (SELECT account_id, day, run, count(*) AS n FROM runs GROUP BY 1, 2, 3) GROUP BY 1, 2
"""
