"""Continuous forms of the report jobs, for any streaming source.

Each ``start_*`` function takes a streaming frame (a Kafka read, or files of
captured messages), builds the same transformation as the batch job and
starts a checkpointed query. Offsets, aggregation state and sink progress
live in ``checkpoint``, so a stopped query resumes where it left off.

Sinks that receive totals (report tables, index documents) are written with
``foreachBatch`` upserts: replaying a micro-batch after a failure rewrites the
same totals and changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlytics.functions.lookup import index_document_id, province_name
from streamlytics.functions.time import utc_day
from streamlytics.operators.formats import (
    decode_behavior, decode_clicks, decode_payments, decode_transactions, encode_click_statistics, encode_transactions, payment_time,
)
from streamlytics.operators.windows import tumbling
from streamlytics.plans.archive import ARCHIVES
from streamlytics.plans.behavior import BEHAVIOR_COLUMNS
from streamlytics.plans.clicks import DISORDER_SECONDS, WINDOW_SECONDS
from streamlytics.plans.payments import province_totals
from streamlytics.plans.tables import start_table
from streamlytics.plans.text import case_words, count_words, space_tokens, word_messages, words
from streamlytics.plans.transactions import hourly_spend
from streamlytics.sinks.index import bulk_actions, bulk_bodies, deliver_bulk
from streamlytics.sinks.jdbc import jdbc_upsert
from streamlytics.sinks.messages import as_messages
from streamlytics.sources.topics import MESSAGE_ID, message_bit, message_block
from streamlytics.streaming.keyed import keyed_state_store, overspending, silent_keys

BatchSink = Callable[[DataFrame, int], None]


def _start(df: DataFrame, checkpoint: str, mode: str, sink: BatchSink | None = None,
           path: str | None = None, trigger: Mapping[str, object] | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def distinct_stream_messages(messages: DataFrame, captured: bool = True) -> DataFrame:
    """Drop repeated copies of a message, however late they come.

    Only captured tables hold copies; they cost one row of state per message
    for good. A topic read from the broker has none: pass ``captured=False``.
    """
    return messages.dropDuplicates(list(MESSAGE_ID)) if captured else messages


MESSAGE_BLOCK = ("topic", "partition", "_block")


def _keep_messages(rows: DataFrame, number: int, seen: str) -> None:
    """Store which messages micro-batch ``number`` holds in folder ``seen``, as a bit each: 64 that follow each other share a row."""
    blocks = rows.groupBy("topic", "partition", message_block().alias("_block")).agg(F.bit_or(message_bit()).alias("_found"))
    blocks.write.mode("overwrite").parquet(f"{seen}/batch={number}")


def _new_messages(batch: DataFrame, number: int, seen: str) -> DataFrame:
    """The rows of micro-batch ``number`` whose message is in no earlier one, by what :func:`_keep_messages` stored, each once.

    A replayed micro-batch gives the same rows again.
    """
    # Dealt out by block, rows needn't move again to be compared with the earlier blocks.
    rows = batch.withColumn("_block", message_block()).repartition(*MESSAGE_BLOCK).dropDuplicates([*MESSAGE_BLOCK, "offset"])
    if number:
        stored = batch.sparkSession.read.schema("topic string, partition int, _block long, _found long, batch int").parquet(seen)
        earlier = stored.where(F.col("batch") < number).groupBy(*MESSAGE_BLOCK).agg(F.bit_or("_found").alias("_seen"))
        is_new = F.coalesce(F.col("_seen").bitwiseAND(message_bit()), F.lit(0)) == 0
        rows = rows.join(earlier, list(MESSAGE_BLOCK), "left").where(is_new)
    return rows.select(*batch.columns)


def _once_per_window(valid: DataFrame, time_col: str, delay: str, size: str, keys: list[str], value: Column) -> DataFrame:
    """One row per message with its ``_w`` window, ``keys`` and ``_value``.

    Grouping by window first makes the window's end decide what is late: a row
    behind the watermark still counts while its window is open.
    """
    window = F.window(time_col, size).alias("_w")
    return valid.withWatermark(time_col, delay).groupBy(window, *keys, *MESSAGE_ID).agg(F.max(value).alias("_value"))


def _messages_per_window(valid: DataFrame, time_col: str, delay: str, size: str, keys: list[str], count: str) -> DataFrame:
    """Messages per ``_w`` window and ``keys``, each counted once, as column ``count``.

    What is late is decided as in :func:`_once_per_window`. State holds a bit per message, not a row: up to 64 messages
    of a partition that follow each other share a row.
    """
    window = F.window(time_col, size).alias("_w")
    blocks = valid.withWatermark(time_col, delay).groupBy(window, *keys, "topic", "partition", message_block().alias("_block")).agg(
        F.bit_or(message_bit()).alias("_found"))
    return blocks.groupBy("_w", *keys).agg(F.sum(F.bit_count("_found")).alias(count))


def upsert_sink(url: str, table: str, keys: list[str], options: Mapping[str, str] | None = None,
                dialect: str = "standard") -> BatchSink:
    """A micro-batch sink that upserts totals into a database table keyed by ``keys``.

    ``dialect`` is ``standard`` (``MERGE``) or ``mysql``.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        jdbc_upsert(batch, url, table, keys, staging=f"{table}_staging", dialect=dialect, options=options)

    return sink


def index_upsert_sink(target: str, index: str, id_col: str = "_id", actions_per_request: int = 32) -> BatchSink:
    """A micro-batch sink that upserts documents by id.

    ``target`` is the index service's bulk address (``http://host:9200/_bulk``)
    or a folder that keeps the request bodies.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        docs = batch.drop("_id")
        actions = bulk_actions(batch, index, F.col(id_col), docs.columns)
        deliver_bulk(bulk_bodies(actions, actions_per_request), target, epoch)

    return sink


def start_quarantine(quarantine: DataFrame, path: str, checkpoint: str,
                     trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Append malformed messages (topic, partition, offset, raw value) to ``path``, each once."""
    return _start(distinct_stream_messages(quarantine), checkpoint, "append", path=path, trigger=trigger)


def start_spend_report(topic: DataFrame, sink: BatchSink, checkpoint: str,
                       trigger: Mapping[str, object] | None = None,
                       quarantine_path: str | None = None, captured: bool = True) -> list[StreamingQuery]:
    """Hourly spend per account, upserting new totals after every micro-batch.

    Late messages update their hour without limit, so every (account, hour)
    stays in state, as in the batch report.
    """
    decoded = decode_transactions(topic, dedupe=False)
    report = hourly_spend(distinct_stream_messages(decoded.valid, captured))
    queries = [_start(report, os.path.join(checkpoint, "report"), "update", sink=sink, trigger=trigger)]
    if quarantine_path:
        queries.append(start_quarantine(decoded.quarantine, quarantine_path, os.path.join(checkpoint, "quarantine"), trigger))
    return queries


def start_payments_by_province(topic: DataFrame, sink: BatchSink, checkpoint: str,
                               trigger: Mapping[str, object] | None = None,
                               quarantine_path: str | None = None, captured: bool = True) -> list[StreamingQuery]:
    """Province totals upserted as one document per province (id the name or ``n/a``)."""
    decoded = decode_payments(topic, dedupe=False)
    valid = distinct_stream_messages(decoded.valid, captured).withColumn("province", province_name(F.col("provinceId")))
    totals = province_totals(valid).select(index_document_id(F.col("province")).alias("_id"), "province", "pay_amount")
    queries = [_start(totals, os.path.join(checkpoint, "index"), "update", sink=sink, trigger=trigger)]
    if quarantine_path:
        queries.append(start_quarantine(decoded.quarantine, quarantine_path, os.path.join(checkpoint, "quarantine"), trigger))
    return queries


def start_word_count(lines: DataFrame, sink: BatchSink, checkpoint: str,
                     trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Word counts kept up to date: each micro-batch emits the new totals of the words it saw."""
    counts = count_words(words(lines.where(F.col("line").isNotNull())))
    return _start(counts, checkpoint, "update", sink=sink, trigger=trigger)


def start_click_counts(topic: DataFrame, checkpoint: str, stats_path: str, messages_path: str | None = None,
                       trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Clicks per page and 15-second window with 200 ms of allowed disorder.

    Each window is emitted once, when the watermark passes its end; clicks for
    a closed window are dropped. Rows go to ``stats_path`` and, encoded as JSON
    statistics messages, to ``messages_path``.
    """
    decoded = decode_clicks(topic, dedupe=False)
    delay = f"{int(DISORDER_SECONDS * 1000)} milliseconds"
    counts = _messages_per_window(decoded.valid, "event_time", delay, f"{WINDOW_SECONDS} seconds", ["page"], "count").select(
        F.col("_w.start").alias("windowStart"), F.col("_w.end").alias("windowEnd"), "page", "count")

    def sink(batch: DataFrame, epoch: int) -> None:
        # Each micro-batch overwrites its own folder, so a replayed batch is harmless.
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{stats_path}/batch_id={epoch}")
        if messages_path:
            encode_click_statistics(batch).write.mode("overwrite").parquet(f"{messages_path}/batch_id={epoch}")
        batch.unpersist()

    return _start(counts, checkpoint, "append", sink=sink, trigger=trigger)


def start_arrival_counts(rows: DataFrame, keys: list[str], seconds: int, sink: BatchSink, checkpoint: str,
                         trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Rows per tumbling window of the clock at arrival: ``_id, window_start, window_end, keys, count``.

    ``_id`` names the window and its keys. Each micro-batch is stamped with its own start and upserts the totals of the
    windows it touched. The clock only moves on, so nothing is late and state
    is freed a minute after a window has passed.
    """
    stamped = rows.withColumn("arrived_at", F.current_timestamp()).withWatermark("arrived_at", "1 minute")
    counts = tumbling(stamped, "arrived_at", seconds, keys, [F.count(F.lit(1)).alias("count")])
    counts = counts.select(F.to_json(F.struct("window_start", *keys)).alias("_id"), "*")
    return _start(counts, checkpoint, "update", sink=sink, trigger=trigger)


def start_payments_per_minute(topic: DataFrame, path: str, checkpoint: str, delay: str = "5 seconds",
                              trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Payments per minute of creation and platform, each window appended to ``path`` once, when it closes."""
    valid = decode_payments(topic, dedupe=False).valid.withColumn("created_at", payment_time(F.col("createTime")))
    counts = _messages_per_window(valid.where("created_at is not null"), "created_at", delay, "1 minute", ["payPlatform"], "payments").select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "payPlatform", "payments")
    return _start(counts, checkpoint, "append", path=path, trigger=trigger)


def start_archive(topic: DataFrame, kind: str, path: str, checkpoint: str, trigger: Mapping[str, object] | None = None,
                  captured: bool = True) -> StreamingQuery:
    """Land a topic's valid messages in ``path/<kind>`` by event day, the malformed ones in ``path/quarantine/<kind>``.

    ``kind`` is a key of :data:`streamlytics.plans.archive.ARCHIVES`. Every
    message is decoded and stored once, however late. Within a day, each
    micro-batch has its own folder, which a replay overwrites.
    """
    seen = os.path.join(checkpoint, "seen")

    def land(batch: DataFrame, number: int) -> None:
        rows = (_new_messages(batch, number, seen) if captured else batch).persist()
        # One task per core writes: each task adds a file to each of its days.
        few = rows.coalesce(batch.sparkSession.sparkContext.defaultParallelism)
        valid = few.where("is_valid").drop("is_valid", "value").withColumns({"day": utc_day(F.col("event_at")), "batch": F.lit(number)})
        valid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(os.path.join(path, kind))
        malformed = few.where(~F.col("is_valid")).select(*MESSAGE_ID, "value")
        malformed.write.mode("overwrite").parquet(os.path.join(path, "quarantine", kind, f"batch={number}"))
        if captured:
            _keep_messages(few, number, seen)
        rows.unpersist()

    return _start(ARCHIVES[kind](topic), os.path.join(checkpoint, kind), "append", sink=land, trigger=trigger)


def start_behavior_table(topic: DataFrame, table: str, path: str, quarantine_path: str, checkpoint: str,
                         trigger: Mapping[str, object] | None = None, captured: bool = True) -> list[StreamingQuery]:
    """Land the shop-behaviour topic in the catalog table ``table`` (files in ``path``), malformed messages in ``quarantine_path``."""
    decoded = decode_behavior(topic, dedupe=False)
    valid = distinct_stream_messages(decoded.valid, captured).select(*BEHAVIOR_COLUMNS)
    return [
        start_table(valid, table, os.path.join(checkpoint, "table"), trigger, path),
        start_quarantine(decoded.quarantine, quarantine_path, os.path.join(checkpoint, "quarantine"), trigger),
    ]


def start_overspending_alerts(topic: DataFrame, path: str, checkpoint: str, trigger: Mapping[str, object] | None = None,
                              captured: bool = True) -> StreamingQuery:
    """Append an alert to ``path`` whenever an account's spending above its allowance passes the limit."""
    # Malformed messages go after the copies: a filter right on the decoder would decode each message once more.
    messages = distinct_stream_messages(decode_transactions(topic, dedupe=False).both, captured)
    with keyed_state_store(topic.sparkSession):
        return start_append(overspending(messages.where("is_valid")), path, checkpoint, trigger)


def start_silent_words(lines: DataFrame, path: str, checkpoint: str, delay: str = "1 hour",
                       trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Append each word's count to ``path`` whenever it then stays unseen for more than a minute of arrival time."""
    with keyed_state_store(lines.sparkSession):
        counts = silent_keys(case_words(lines), "word", "arrival_ts", delay=delay)
        return start_append(counts.withColumnRenamed("key", "word"), path, checkpoint, trigger)


def start_batches(df: DataFrame, sink: BatchSink, checkpoint: str, mode: str = "append",
                  trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Hand each micro-batch and its number to ``sink``, which must bear being given one again after a failure."""
    return _start(df, checkpoint, mode, sink=sink, trigger=trigger)


def rows_dropped(query: StreamingQuery) -> int:
    """How many rows came too late for their window, by the query's own progress records.

    Spark keeps the last ``spark.sql.streaming.numRecentProgressUpdates`` records of a running query.
    """
    return sum(int(step.numRowsDroppedByWatermark) for progress in query.recentProgress for step in progress.stateOperators)


def start_append(df: DataFrame, path: str, checkpoint: str,
                 trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Append a stream's rows to Parquet files; the file sink's log makes it exactly once."""
    return _start(df, checkpoint, "append", path=path, trigger=trigger)


def start_spend_report_bounded(topic: DataFrame, path: str, checkpoint: str, delay: str = "5 seconds",
                               trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Hourly spend with a watermark on transaction time, each hour emitted once when it closes.

    Closed hours free their state; transactions arriving after the watermark
    passed their hour are dropped. Copies of a message are in the same hour, so
    they are removed there.
    """
    decoded = decode_transactions(topic, dedupe=False)
    once = _once_per_window(decoded.valid, "transaction_time", delay, "1 hour", ["account_id"], F.col("amount"))
    hourly = once.groupBy("_w", "account_id").agg(F.sum("_value").alias("amount")).select(
        "account_id", F.col("_w.start").alias("log_ts"), "amount")
    return _start(hourly, checkpoint, "append", path=path, trigger=trigger)


def start_route_transactions(topic: DataFrame, path: str, checkpoint: str,
                             trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Route each micro-batch of transactions to ``branch=small|large|regular`` folders.

    The batch is written once, partitioned by branch, so the input is read
    once for all three outputs; a replayed batch overwrites its own folder.
    """
    from streamlytics.plans.transactions import branch_of

    decoded = decode_transactions(topic, dedupe=False)
    routed = distinct_stream_messages(decoded.valid).select("partition", "offset", "account_id", "amount", branch_of(F.col("amount")).alias("branch"))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").partitionBy("branch").parquet(f"{path}/batch_id={epoch}")

    return _start(routed, checkpoint, "append", sink=sink, trigger=trigger)


def start_publish(messages: DataFrame, checkpoint: str, topic: str | None = None,
                  kafka_options: Mapping[str, str] | None = None, folder: str | None = None,
                  trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Publish a stream of ``key, value`` messages to a Kafka topic, or append them to ``folder``."""
    if kafka_options is None:
        return start_append(messages, folder, checkpoint, trigger)
    writer = messages.writeStream.format("kafka").option("topic", topic).option("checkpointLocation", checkpoint)
    return writer.options(**kafka_options).trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def start_alerts(topic: DataFrame, checkpoint: str, captured: bool = True, **target) -> StreamingQuery:
    """Publish one alert per valid transaction message: key and value are its account id as text.

    ``target`` names the topic or folder, as in :func:`start_publish`.
    """
    valid = distinct_stream_messages(decode_transactions(topic, dedupe=False).valid, captured)
    account = F.col("account_id").cast("string")
    return start_publish(as_messages(valid.select(account.alias("id")), "id", "id"), checkpoint, **target)


def start_transaction_messages(topic: DataFrame, checkpoint: str, captured: bool = True, **target) -> StreamingQuery:
    """Publish valid transactions again as CSV messages keyed by account; ``target`` is as in :func:`start_publish`."""
    valid = distinct_stream_messages(decode_transactions(topic, dedupe=False).valid, captured)
    return start_publish(as_messages(encode_transactions(valid), "key"), checkpoint, **target)


def start_word_relay(lines: DataFrame, checkpoint: str, **target) -> StreamingQuery:
    """Publish every word of a stream of lines as its own message without a key."""
    return start_publish(word_messages(space_tokens(lines)), checkpoint, **target)
