"""Live shop reports in pieces equal the answer over all rows; index readers see complete batches only."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import assert_same, duck, rows_of
from streamlytics.plans import shoppers as reports
from streamlytics.plans.behavior import behavior_rows
from streamlytics.sinks.index import bulk_actions, bulk_bodies, store_bulk, stored_documents
from streamlytics.sources.topics import TOPIC_SCHEMA, read_table
from streamlytics.streaming import jobs, shoppers

TRIGGER = {"availableNow": True}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unbought_carts(spark, data_dirs, scale):
    carts = reports.unbought_carts(behavior_rows(spark, data_dirs[scale]))
    assert_same(carts, duck(data_dirs[scale]), reports.ABANDONED_CARTS_SQL)


def test_reports_in_two_pieces(spark, data_dirs, scratch_dir):
    # The later half by offset comes first, so the second piece corrects what the first one reported.
    topic = read_table(spark, data_dirs["odd"], "behavior_topic").select(*TOPIC_SCHEMA.fieldNames())
    middle = topic.approxQuantile("offset", [0.5], 0)[0]
    for piece in (F.col("offset") > middle, F.col("offset") <= middle):
        topic.where(piece).write.mode("append").parquet(f"{scratch_dir}/topic")
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{scratch_dir}/topic")
        rows = jobs.distinct_stream_messages(jobs.decode_behavior(stream, dedupe=False).valid)
        for query in (
            shoppers.start_hot_items(rows, f"{scratch_dir}/hot", f"{scratch_dir}/c1", trigger=TRIGGER),
            shoppers.start_user_profiles(stream, jobs.index_upsert_sink(f"{scratch_dir}/users", "users", "user_id"), f"{scratch_dir}/c2", TRIGGER),
            shoppers.start_abandoned_carts(stream, f"{scratch_dir}/carts", f"{scratch_dir}/c3", trigger=TRIGGER),
        ):
            query.awaitTermination()
    con = duck(data_dirs["odd"])
    assert_same(shoppers.hot_items(spark, f"{scratch_dir}/hot"), con, reports.HOT_ITEMS_SQL)
    carts = shoppers.abandoned_carts(spark, f"{scratch_dir}/carts")
    assert_same(carts, con, reports.ABANDONED_CARTS_SQL)
    by_then = shoppers.abandoned_carts(spark, f"{scratch_dir}/carts", "2026-02-05 00:00:00")
    assert rows_of(by_then) == rows_of(carts.where("abandoned_at <= timestamp'2026-02-05 00:00:00'"))
    columns = "user_id long, views long, carts long, favs long, buys long, first_seen timestamp, last_seen timestamp, top_category long"
    assert_same(stored_documents(spark, f"{scratch_dir}/users", columns).drop("_id"), con, reports.USER_PROFILES_SQL)


def test_hot_items_recount_late_hours_without_state(spark, scratch_dir):
    pieces = ([("10:01", 1), ("10:02", 2), ("12:00", 3)], [("10:04", 2)])  # the last view comes two hours late
    for piece in pieces:
        rows = spark.createDataFrame([(f"2026-02-02 {time}:00", item, "pv") for time, item in piece], "at string, item_id long, behavior string")
        rows.select(F.to_timestamp("at").alias("transaction_time"), "item_id", "behavior").write.mode("append").parquet(f"{scratch_dir}/rows")
        stream = spark.readStream.schema("transaction_time timestamp, item_id long, behavior string").parquet(f"{scratch_dir}/rows")
        query = shoppers.start_hot_items(stream, f"{scratch_dir}/hot", f"{scratch_dir}/checkpoint", k=1, trigger=TRIGGER)
        query.awaitTermination()
        assert not [step for progress in query.recentProgress for step in progress.stateOperators]
    got = shoppers.hot_items(spark, f"{scratch_dir}/hot").collect()
    assert sorted((r.item_id, r.views) for r in got) == [(2, 2)] * 12 + [(3, 1)] * 12


def test_failed_write_leaves_the_index_as_it_was(spark, scratch_dir):
    def store(rows, batch_id):
        store_bulk(bulk_bodies(bulk_actions(rows, "idx", F.col("id"), ["id", "v"]), 2), f"{scratch_dir}/index", batch_id)

    def content():
        return {r._id: r.v for r in stored_documents(spark, f"{scratch_dir}/index", "v long").collect()}

    first = spark.range(6, numPartitions=3).selectExpr("cast(id AS string) AS id", "id AS v")
    store(first, 0)
    before = content()
    assert before == {str(i): i for i in range(6)}
    broken = first.withColumn("v", F.when(F.col("v") == 5, F.raise_error(F.lit("made up for the test")).cast("long")).otherwise(-F.col("v")))
    with pytest.raises(PySparkException):
        store(broken, 1)
    assert content() == before
    store(first.withColumn("v", F.col("v") + 10), 1)
    store(first.where("v < 2").withColumn("v", F.lit(7)), 0)  # a replayed earlier batch doesn't hide the later one
    assert content() == {str(i): i + 10 for i in range(6)}


def test_late_rows_are_counted(spark, scratch_dir):
    def piece(start, times):
        rows = [(None, f"1,5,2026-02-02 {time}".encode(), "t", 0, start + i, None, 0) for i, time in enumerate(times)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{scratch_dir}/topic")
        query = jobs.start_spend_report_bounded(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", trigger=TRIGGER)
        query.awaitTermination()
        return jobs.rows_dropped(query)

    assert piece(0, ["01:10:00", "05:00:10"]) == 0
    assert piece(10, ["01:20:00", "02:59:59", "03:10:00", "05:00:00"]) == 3
