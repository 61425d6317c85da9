"""Sinks (database upserts, index bulk bodies) and streaming state across restarts."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from streamlytics.plans.pairs import count_window_average, inactivity_counts, running_sum
from streamlytics.sinks.index import bulk_actions, bulk_bodies, store_bulk, stored_documents
from streamlytics.streaming import jobs, state

T0 = datetime(2026, 2, 2)


def derby() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def test_bulk_bodies_hold_ten_actions_and_upsert_by_id(spark, scratch_dir):
    docs = spark.range(25).select(F.col("id").cast("string").alias("_id"), (F.col("id") % 3).alias("v")).coalesce(1)
    bodies = bulk_bodies(bulk_actions(docs, "idx", F.col("_id"), ["v"]), 10)
    assert sorted(r.actions for r in bodies.collect()) == [5, 10, 10]
    folder = os.path.join(scratch_dir, "index")
    store_bulk(bodies, folder, 0)
    newer = spark.createDataFrame([("3", 99)], "_id string, v long")
    store_bulk(bulk_bodies(bulk_actions(newer, "idx", F.col("_id"), ["v"]), 10), folder, 1)
    content = {r._id: r.v for r in stored_documents(spark, folder, "v long").collect()}
    assert len(content) == 25 and content["3"] == 99 and content["4"] == 1


def _stream_in_two_runs(spark, scratch_dir, df, build):
    inbox, out, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "out", "ckpt"))
    pieces = [df.where(F.col("seq") % 3 == i) for i in range(3)]
    for run in ([0, 1], [2]):
        for i in run:
            pieces[i].coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        jobs.start_append(build(stream), out, ckpt, {"availableNow": True}).awaitTermination()
    return spark.read.parquet(out)


def _feed(spark):
    rows = [(i, i % 4, None if i % 7 == 0 else (i * 37) % 101 - 50, T0 + timedelta(seconds=(i * 53) % 997))
            for i in range(1, 300)]
    return spark.createDataFrame(rows, "seq long, key long, value long, ts timestamp")


def test_running_sum_stream_equals_batch_across_restart(spark, scratch_dir):
    # Pieces interleave seq values, so state must carry totals between micro-batches.
    df = _feed(spark)
    ordered = [df.where(F.col("seq").between(lo, lo + 98 if lo == 1 else lo + 99)) for lo in (1, 100, 200)]
    inbox, out, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "out", "ckpt"))
    for run in ([0, 1], [2]):
        for i in run:
            ordered[i].coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        jobs.start_append(state.running_sum_stream(stream), out, ckpt, {"availableNow": True}).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("seq", "key", "running_sum").collect())
    want = sorted(tuple(r) for r in running_sum(df).collect())
    assert got == want


def test_count_window_average_stream_equals_batch(spark, scratch_dir):
    df = _feed(spark)
    ordered = [df.where(F.col("seq").between(lo, lo + 98 if lo == 1 else lo + 99)) for lo in (1, 100, 200)]
    inbox, out, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "out", "ckpt"))
    for run in ([0, 1], [2]):
        for i in run:
            ordered[i].coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        jobs.start_append(state.count_window_average_stream(stream), out, ckpt, {"availableNow": True}).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("key", "seq", "average").collect())
    want = sorted(tuple(r) for r in count_window_average(df).collect())
    assert got == want


def test_inactivity_stream_with_disorder_equals_batch(spark, scratch_dir):
    df = _feed(spark).select("seq", "key", "ts")
    # The end marker falls in the last piece (seq % 3 == 2), after all real rows.
    end = spark.createDataFrame([(10_001, -1, datetime(2100, 1, 1))], df.schema)
    marked = df.unionByName(end)
    out = _stream_in_two_runs(spark, scratch_dir, marked,
                              lambda s: state.inactivity_count_stream(s, "key", "ts", 60, "20 minutes"))
    got = sorted(tuple(r) for r in out.where("key >= 0").select("key", "count", "emit_time").collect())
    want = sorted(tuple(r) for r in inactivity_counts(df, ["key"], "ts", ["ts", "seq"]).collect())
    assert got == want


def test_bounded_spend_stream_lies_between_on_time_and_all(spark, data_dirs, scratch_dir):
    from streamlytics.plans.transactions import hourly_spend, late_transactions, transactions

    data_dir = data_dirs["sf0.001"]
    topic = spark.read.parquet(f"{data_dir}/txn_topic.parquet")
    # Replay in arrival order, in three pieces; the last piece ends with a
    # made-up far-future transaction that closes every hour, removed below.
    end = spark.createDataFrame(
        [(None, b"-1,0,2100-01-01 00:00:00", "end", 0, 0, datetime(2100, 1, 1), 0)], topic.schema
    )
    order = F.unix_micros("timestamp")
    bounds = topic.select(order.alias("o")).approxQuantile("o", [1 / 3, 2 / 3], 0.0)
    pieces = [topic.where(order <= bounds[0]), topic.where((order > bounds[0]) & (order <= bounds[1])),
              topic.where(order > bounds[1]).unionByName(end)]
    inbox, out, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "out", "ckpt"))
    for run in ([0, 1], [2]):
        for i in run:
            pieces[i].coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        jobs.start_spend_report_bounded(stream, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    got = {(r.account_id, r.log_ts): r.amount for r in spark.read.parquet(out).where("account_id >= 0").collect()}
    txns = transactions(spark, data_dir)
    on_time = {(r.account_id, r.log_ts): r.amount
               for r in hourly_spend(late_transactions(txns).where(~F.col("is_late"))).collect()}
    everything = {(r.account_id, r.log_ts): r.amount for r in hourly_spend(txns).collect()}
    assert set(on_time) <= set(got) <= set(everything)
    for key, amount in got.items():
        low, high = sorted((on_time.get(key, 0), everything[key]))
        assert low <= amount <= high or on_time.get(key) is None
