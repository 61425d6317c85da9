"""Message codecs: topic payloads to typed rows and back.

Each decoder splits a topic frame into valid typed rows and a quarantine of
the malformed messages (partition, offset and raw value). Validity is a
declared shape checked with anchored regular expressions and ``try_*`` casts,
so a bad message never fails the job and never reaches a total. All of it is
built-in Column expressions evaluated in the JVM.

Decoders keep the message id columns so that callers can drop repeated
capture rows after narrowing to the decoded columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.functions.time import format_utc, parse_utc
from streamlytics.sources.topics import distinct_messages


class Decoded(NamedTuple):
    """A decoded topic: typed rows, the messages set aside, every message with
    its ``is_valid`` verdict (for counting both sides in one pass), and both
    sides in one frame (for writing them in one pass): typed columns, verdict,
    and the ``value`` of malformed messages."""

    valid: DataFrame
    quarantine: DataFrame
    checked: DataFrame
    both: DataFrame


def _text() -> Column:
    return F.col("value").cast("string")


def _split_valid(tagged: DataFrame, typed_cols: list[str], dedupe: bool) -> Decoded:
    """Split a frame tagged with ``_ok`` into deduplicated valid rows and quarantine."""
    tagged = tagged.withColumn("is_valid", F.coalesce(F.col("_ok"), F.lit(False))).drop("_ok")
    ok = F.col("is_valid")
    valid = tagged.select("topic", "partition", "offset", *typed_cols, "is_valid")
    quarantine = tagged.where(~ok).select("topic", "partition", "offset", "value")
    checked = tagged.select("topic", "partition", "offset", "is_valid")
    both = tagged.select("topic", "partition", "offset", *typed_cols, "is_valid", F.when(~ok, F.col("value")).alias("value"))
    if dedupe:
        valid = distinct_messages(valid)  # before the filter, which would otherwise decode each message once more
        quarantine = distinct_messages(quarantine)
        checked = distinct_messages(checked)
        both = distinct_messages(both)
    return Decoded(valid.where("is_valid").drop("is_valid"), quarantine, checked, both)


# --- transactions: CSV ``account_id,amount,transaction_time`` -----------------

TXN_PATTERN = r"^(-?[0-9]+),(-?[0-9]+),([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,3})?)\z"
TXN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]"


def transaction_columns() -> dict[str, Column]:
    """Typed transaction fields parsed from ``value``; all null when malformed."""
    text = _text()
    matched = text.rlike(TXN_PATTERN)
    account = F.when(matched, F.regexp_extract(text, TXN_PATTERN, 1).try_cast("bigint"))
    amount = F.when(matched, F.regexp_extract(text, TXN_PATTERN, 2).try_cast("bigint"))
    ts = F.when(matched, parse_utc(F.regexp_extract(text, TXN_PATTERN, 3), TXN_TIME_FORMAT))
    return {"account_id": account, "amount": amount, "transaction_time": ts}


def decode_transactions(topic: DataFrame, dedupe: bool = True) -> Decoded:
    """Decode CSV transaction messages ``account_id,amount,transaction_time``.

    Valid means exactly two base-10 integers within BIGINT (optional leading
    minus) and a real calendar time ``yyyy-MM-dd HH:mm:ss`` with an optional
    dot and 1 to 3 fraction digits, taken as UTC. No spaces, quotes or extra
    fields. The message key is ignored.
    """
    cols = transaction_columns()
    tagged = topic.select(
        "topic", "partition", "offset", "value", "timestamp",
        *[c.alias(n) for n, c in cols.items()],
    ).withColumn(
        "_ok",
        F.col("account_id").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_time").isNotNull(),
    )
    return _split_valid(tagged, ["timestamp", *cols], dedupe)


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions to keyed CSV messages, as the transaction producer writes them.

    ``key`` is the account id as decimal text and ``value`` is
    ``account_id,amount,yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractions of a second.
    """
    return transactions.select(
        *[c for c in ("partition", "offset") if c in transactions.columns],
        F.col("account_id").cast("string").alias("key"),
        F.concat_ws(
            ",",
            F.col("account_id").cast("string"),
            F.col("amount").cast("string"),
            format_utc(F.col("transaction_time"), "yyyy-MM-dd HH:mm:ss"),
        ).alias("value"),
    )


# --- clicks: JSON ``{"timestamp": "dd-MM-yyyy hh:mm:ss:SSS", "page": ...}`` ---

CLICK_TIME = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}):([0-9]{3})\z"


def _read_json(text: Column, fields: Mapping[str, str]) -> Column:
    """The ``fields`` (name and type) of a text that is one JSON object, as a struct with the verdict ``ok``.

    A field that is absent or null is null. The object is not ok if a field has another JSON type or is out of
    range; other fields may hold anything. The parser ignores what follows a complete value, so the text is read
    inside an array and its keys inside an object: no text can close both.
    """
    names = ", ".join(f"{name} {'variant' if kind == 'string' else kind}" for name, kind in fields.items())
    inside = F.from_json(
        F.concat(F.lit('{"m":['), text, F.lit('],"end":1}')), f"m array<struct<{names}>>, end int, _malformed string",
        {"columnNameOfCorruptRecord": "_malformed", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    keys = F.json_object_keys(F.concat(F.lit('{"m":'), text, F.lit("}")))

    def checked(parsed: Column) -> Column:
        found = F.get(parsed["inside"]["m"], F.lit(0))
        ok = parsed["inside"]["_malformed"].isNull() & found.isNotNull() & (F.size(parsed["inside"]["m"]) == 1) & (
            parsed["inside"]["end"] == 1) & (parsed["keys"] == F.array(F.lit("m")))
        values = []
        for name, kind in fields.items():
            value = found[name]
            if kind == "string":
                ok = ok & F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))
                value = F.try_variant_get(value, "$", "string")
            values.append(value.alias(name))
        return F.struct(*values, F.coalesce(ok, F.lit(False)).alias("ok"))

    # A lambda's argument is computed once, however often the lambda names it.
    return F.get(F.transform(F.array(F.struct(inside.alias("inside"), keys.alias("keys"))), checked), F.lit(0))


def parse_click_time(text: Column, twelve_hour: bool = True) -> Column:
    """Parse ``dd-MM-yyyy hh:mm:ss:SSS`` as UTC.

    With ``twelve_hour`` (the producer's form) the hour is 01 to 12 with no
    AM/PM marker: 12 reads as 0 and 01 to 11 as themselves, so every time
    falls before noon. Otherwise the hour is ``HH``, 00 to 23.
    """
    parts = [F.regexp_extract(text, CLICK_TIME, i) for i in range(1, 8)]
    day, month, year, hour, minute, second, milli = parts
    hour_num = hour.try_cast("int")
    if twelve_hour:
        hour_ok = hour_num.between(1, 12)
        hour24 = F.lpad((hour_num % 12).cast("string"), 2, "0")
    else:
        hour_ok = hour_num.between(0, 23)
        hour24 = hour
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), hour24, F.lit(":"), minute,
                   F.lit(":"), second, F.lit("."), milli)
    return F.when(text.rlike(CLICK_TIME) & hour_ok, parse_utc(iso, "yyyy-MM-dd HH:mm:ss.SSS"))


def format_click_time(ts: Column, twelve_hour: bool = True) -> Column:
    """Format an instant as ``dd-MM-yyyy hh:mm:ss:SSS`` (``HH`` when not twelve-hour)."""
    return format_utc(ts, "dd-MM-yyyy hh:mm:ss:SSS" if twelve_hour else "dd-MM-yyyy HH:mm:ss:SSS")


def decode_clicks(topic: DataFrame, dedupe: bool = True, twelve_hour: bool = True) -> Decoded:
    """Decode JSON click messages into ``event_time`` and ``page``.

    Valid means a JSON object with a string ``page`` (not null) and a string
    ``timestamp`` in the producer's pattern; unknown fields are ignored.
    """
    read = topic.withColumn("_json", _read_json(_text(), {"timestamp": "string", "page": "string"}))
    tagged = read.select(
        "topic", "partition", "offset", "value", "timestamp", F.col("_json.ok").alias("_object"),
        parse_click_time(F.col("_json.timestamp"), twelve_hour).alias("event_time"), "_json.page",
    ).withColumn("_ok", F.col("_object") & F.col("event_time").isNotNull() & F.col("page").isNotNull())
    return _split_valid(tagged, ["timestamp", "event_time", "page"], dedupe)


def encode_click_statistics(stats: DataFrame, twelve_hour: bool = True) -> DataFrame:
    """Window counts to JSON statistics messages ``{windowStart, windowEnd, page, count}``."""
    return stats.select(
        F.to_json(
            F.struct(
                format_click_time(F.col("windowStart"), twelve_hour).alias("windowStart"),
                format_click_time(F.col("windowEnd"), twelve_hour).alias("windowEnd"),
                F.col("page"),
                F.col("count"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("value")
    )


# --- payments: JSON order messages ------------------------------------------

PAYMENT_FIELDS = {"createTime": "string", "orderId": "bigint", "payAmount": "double", "payPlatform": "int", "provinceId": "int"}
PAYMENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,3})?\z"


def decode_payments(topic: DataFrame, dedupe: bool = True) -> Decoded:
    """Decode JSON payment messages with a declared schema.

    Missing fields and JSON nulls give null and unknown fields are ignored; a
    value that is not a JSON object or holds a field of the wrong JSON type
    (a quoted number, a fractional id, an id beyond its integer range) is malformed.
    """
    read = topic.withColumn("_json", _read_json(_text(), PAYMENT_FIELDS))
    tagged = read.select(
        "topic", "partition", "offset", "value", "timestamp", *(f"_json.{name}" for name in PAYMENT_FIELDS), F.col("_json.ok").alias("_ok"))
    return _split_valid(tagged, ["timestamp", *PAYMENT_FIELDS], dedupe)


def payment_time(create_time: Column) -> Column:
    """``createTime`` as a UTC instant; ``.77`` means 770 ms; null when it does not match."""
    return F.when(create_time.rlike(PAYMENT_TIME), parse_utc(create_time, "yyyy-MM-dd HH:mm:ss[.SSS]"))


# --- shop behaviour: CSV ``user_id,item_id,category_id,behavior,ts`` ----------

BEHAVIOR_PATTERN = (
    r"^(-?[0-9]+),(-?[0-9]+),(-?[0-9]+),([^,]*),([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z"
)


def decode_behavior(topic: DataFrame, dedupe: bool = True) -> Decoded:
    """Decode CSV behaviour messages ``user_id,item_id,category_id,behavior,ts``.

    Exactly five fields: three base-10 integers within BIGINT, the behaviour
    as any text (kept exactly, case and spaces included), and a real calendar
    time ``yyyy-MM-dd HH:mm:ss`` taken as UTC.
    """
    text = _text()
    matched = text.rlike(BEHAVIOR_PATTERN)

    def field(i: int) -> Column:
        return F.regexp_extract(text, BEHAVIOR_PATTERN, i)

    tagged = topic.select(
        "topic", "partition", "offset", "value", "timestamp",
        F.when(matched, field(1).try_cast("bigint")).alias("user_id"),
        F.when(matched, field(2).try_cast("bigint")).alias("item_id"),
        F.when(matched, field(3).try_cast("bigint")).alias("category_id"),
        F.when(matched, field(4)).alias("behavior"),
        F.when(matched, parse_utc(field(5), "yyyy-MM-dd HH:mm:ss")).alias("transaction_time"),
    ).withColumn(
        "_ok",
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("category_id").isNotNull()
        & F.col("transaction_time").isNotNull(),
    )
    return _split_valid(
        tagged, ["timestamp", "user_id", "item_id", "category_id", "behavior", "transaction_time"], dedupe
    )
