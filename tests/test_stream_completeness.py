"""Streams fed one made-up message at a time lose nothing that is not late, and keep integers exact."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from streamlytics.operators.formats import decode_clicks, decode_payments
from streamlytics.plans.pairs import count_window_average, running_sum
from streamlytics.sinks.index import stored_documents
from streamlytics.sources.topics import TOPIC_SCHEMA
from streamlytics.streaming import jobs, state

T0 = datetime(2026, 2, 2, 10)
NOW = {"availableNow": True}


def message(value, offset, minutes=0.0, partition=0):
    return (None, value.encode(), "topic", partition, offset, T0 + timedelta(minutes=minutes), 0)


def feed(spark, folder, schema, batches, start):
    """Run ``start(stream)`` after each batch of rows has been added to the streamed folder."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        started = start(spark.readStream.schema(schema).parquet(f"{folder}/in"))
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()


def test_spend_report_counts_a_lagging_partition_once(spark, scratch_dir):
    txn = "1,{},2026-02-02 10:00:00"
    batches = [[message(txn.format(1000), 0)], [message(txn.format(20), 1, 60)], [message(txn.format(100), 0, 5, 1)],
               [message(txn.format(100), 0, 5, 1), message("bad", 2), message("bad", 2)], [message("bad", 2)]]
    def sink(batch, epoch):
        batch.write.mode("overwrite").parquet(f"{scratch_dir}/out/batch={epoch}")
    feed(spark, scratch_dir, TOPIC_SCHEMA, batches,
         lambda s: jobs.start_spend_report(s, sink, f"{scratch_dir}/c", NOW, f"{scratch_dir}/bad"))
    assert spark.read.parquet(f"{scratch_dir}/out").agg(F.max("amount")).first()[0] == 1120
    assert spark.read.parquet(f"{scratch_dir}/bad").count() == 1


def test_bounded_spend_keeps_late_rows_of_an_open_hour(spark, scratch_dir):
    values = ["1,1000,2026-02-02 10:10:00", "1,100,2026-02-02 10:50:00", "1,11,2026-02-02 10:20:00",
              "2,0,2026-02-03 10:00:00", "1,9,2026-02-02 10:59:00", "2,0,2026-02-05 10:00:00"]
    feed(spark, scratch_dir, TOPIC_SCHEMA, [[message(v, i), message(v, i)] for i, v in enumerate(values)],
         lambda s: jobs.start_spend_report_bounded(s, f"{scratch_dir}/out", f"{scratch_dir}/c", trigger=NOW))
    got = spark.read.parquet(f"{scratch_dir}/out").where("account_id = 1").collect()
    assert [r.amount for r in got] == [1111]


def test_click_counts_keep_late_clicks_of_an_open_window(spark, scratch_dir):
    times = ["02-02-2026 10:00:00:000", "02-02-2026 10:00:10:000", "02-02-2026 10:00:05:000", "02-02-2026 10:00:01:000",
             "03-02-2026 10:00:00:000", "04-02-2026 10:00:00:000"]
    batches = [[message(f'{{"timestamp":"{t}","page":"/a"}}', i)] * 2 for i, t in enumerate(times)]
    feed(spark, scratch_dir, TOPIC_SCHEMA, batches, lambda s: jobs.start_click_counts(s, f"{scratch_dir}/c", f"{scratch_dir}/out", trigger=NOW))
    first = spark.read.parquet(f"{scratch_dir}/out").orderBy("windowStart").first()
    assert (first.windowStart, first["count"]) == (T0, 4)


def test_messages_that_follow_each_other_share_a_row_of_state(spark, scratch_dir):
    clicks = [message('{"timestamp":"02-02-2026 10:00:00:000","page":"/a"}', i) for i in range(200)]
    end = message('{"timestamp":"03-02-2026 10:00:00:000","page":"/a"}', 200)
    spark.createDataFrame([*clicks, *clicks, end], TOPIC_SCHEMA).write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{scratch_dir}/in")
    query = jobs.start_click_counts(stream, f"{scratch_dir}/c", f"{scratch_dir}/out", trigger=NOW)
    query.awaitTermination()
    assert max(step.numRowsUpdated for progress in query.recentProgress for step in progress.stateOperators) == 5
    assert {r["count"] for r in spark.read.parquet(f"{scratch_dir}/out").collect()} >= {200}


def test_payments_per_minute_close_each_window_once(spark, scratch_dir):
    times = ["02 10:00:01", "02 10:00:50", "02 10:00:20", "02 10:02:00", "02 10:00:30", "03 10:00:00", "04 10:00:00"]
    values = [f'{{"createTime":"2026-02-{t}","payPlatform":null}}' for t in times]
    feed(spark, scratch_dir, TOPIC_SCHEMA, [[message(v, i)] * 2 for i, v in enumerate(values)] + [[message("{}", 9)]],
         lambda s: jobs.start_payments_per_minute(s, f"{scratch_dir}/out", f"{scratch_dir}/c", trigger=NOW))
    got = {r.window_start: r.payments for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert got == {T0: 3, T0 + timedelta(minutes=2): 1, T0 + timedelta(days=1): 1}  # the fifth came after its minute had closed


def test_arrival_windows_count_every_row_by_the_clock(spark, scratch_dir):
    feed(spark, scratch_dir, "name string", [[("a",), ("b",)], [("a",)], [(None,)]], lambda s: jobs.start_arrival_counts(
        s, ["name"], 1, jobs.index_upsert_sink(f"{scratch_dir}/idx", "names"), f"{scratch_dir}/c", NOW))
    got = stored_documents(spark, f"{scratch_dir}/idx", "window_start timestamp, name string, count long").collect()
    assert len({r.window_start for r in got}) > 1
    assert sorted((str(r.name), r["count"]) for r in got) == [("None", 1), ("a", 1), ("a", 1), ("b", 1)]


def test_archive_keeps_each_message_once_by_event_day(spark, scratch_dir):
    values = ['{"createTime":"2026-02-02 10:00:00"}', '{"createTime":"2026-01-01 23:59:59.5"}', '{"createTime":"soon"}', "bad"]
    feed(spark, scratch_dir, TOPIC_SCHEMA, [[message(v, i)] * 2 for i, v in enumerate(values)] + [[message(values[0], 0)]],
         lambda s: jobs.start_archive(s, "payments", f"{scratch_dir}/out", f"{scratch_dir}/c", NOW))
    rows = spark.read.parquet(f"{scratch_dir}/out/payments").select("offset", F.col("day").cast("string")).collect()
    assert sorted(map(tuple, rows)) == [(0, "2026-02-02"), (1, "2026-01-01"), (2, None)]
    assert [r.offset for r in spark.read.parquet(f"{scratch_dir}/out/quarantine/payments").collect()] == [3]


def test_archive_keeps_no_row_of_state_per_message(spark, scratch_dir):
    ended = []

    def start(stream):
        started = jobs.start_archive(stream, "transactions", f"{scratch_dir}/out", f"{scratch_dir}/c", NOW)
        ended.extend(started if isinstance(started, list) else [started])
        return started

    def stored():
        return sorted(r.offset for r in spark.read.parquet(f"{scratch_dir}/out/transactions").collect())

    messages = [message(f"1,{i},2026-02-0{2 + i % 2} 10:00:00", i) for i in range(200)]
    feed(spark, scratch_dir, TOPIC_SCHEMA, [messages[:150], messages[100:] + [message("bad", 200)]], start)
    assert stored() == list(range(200))
    assert not [step for query in ended for progress in query.recentProgress for step in progress.stateOperators]
    # As after a crash before the commit: the second micro-batch is written again.
    for name in ("1", ".1.crc"):
        os.remove(f"{scratch_dir}/c/transactions/commits/{name}")
    start(spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{scratch_dir}/in")).awaitTermination()
    assert ended[-1].recentProgress
    assert stored() == list(range(200))
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine/transactions").count() == 1


def test_overspending_decodes_each_message_once(spark, scratch_dir, capsys):
    values = ["1,3000,2026-02-02 10:00:00", "bad", "1,3000,2026-02-02 10:00:00", None, "1,3000,2026-02-02 10:00:00", "2,5501,2026-02-02 10:00:00"]
    rows = [message(value, i) if value else (None, None, *message("", i)[2:]) for i, value in enumerate(values)]
    ended = []

    def start(stream):
        ended.append(jobs.start_overspending_alerts(stream, f"{scratch_dir}/out", f"{scratch_dir}/c", NOW))
        return ended[-1]

    feed(spark, scratch_dir, TOPIC_SCHEMA, [rows[:3] * 2, rows[1:] * 2], start)
    alerts = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert sorted((r.offset, r.account_id, int(r.excess)) for r in alerts) == [(4, 1, 7500), (5, 2, 5001)]
    capsys.readouterr()
    ended[-1].explain()
    decoding = [line for line in capsys.readouterr().out.splitlines() if "RLIKE(" in line and "FileScan" not in line]
    assert len(decoding) == 1 and "Project [" in decoding[0]


def test_transactions_are_published_as_keyed_messages(spark, scratch_dir):
    feed(spark, scratch_dir, TOPIC_SCHEMA, [[message("7,-5,2026-02-02 10:00:00.250", 0), message("x", 1)]],
         lambda s: jobs.start_transaction_messages(s, f"{scratch_dir}/c", folder=f"{scratch_dir}/out", trigger=NOW))
    got = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert [(bytes(r.key), bytes(r.value)) for r in got] == [(b"7", b"7,-5,2026-02-02 10:00:00")]


def test_alerts_and_words_are_published(spark, scratch_dir):
    feed(spark, f"{scratch_dir}/a", TOPIC_SCHEMA, [[message("7,5,2026-02-02 10:00:00", 0), message("x", 1)]],
         lambda s: jobs.start_alerts(s, f"{scratch_dir}/a/c", folder=f"{scratch_dir}/a/out", trigger=NOW))
    assert [(bytes(r.key), bytes(r.value)) for r in spark.read.parquet(f"{scratch_dir}/a/out").collect()] == [(b"7", b"7")]
    feed(spark, f"{scratch_dir}/w", "line_id long, arrival_ts timestamp, line string", [[(1, T0, "to be  to")]],
         lambda s: jobs.start_word_relay(s, f"{scratch_dir}/w/c", folder=f"{scratch_dir}/w/out", trigger=NOW))
    assert sorted(bytes(r.value) for r in spark.read.parquet(f"{scratch_dir}/w/out").collect()) == [b"", b"be", b"to", b"to"]  # two spaces enclose an empty word


def test_word_counts_take_words_of_any_length(spark, scratch_dir):
    feed(spark, scratch_dir, "line_id long, line string", [[(1, "a " + "x" * 40_000)], [(2, "a")]],
         lambda s: jobs.start_word_count(s, jobs.index_upsert_sink(f"{scratch_dir}/idx", "words", "word"), f"{scratch_dir}/c", NOW))
    got = {len(r.word): r["count"] for r in stored_documents(spark, f"{scratch_dir}/idx", "word string, count long").collect()}
    assert got == {1: 2, 40_000: 1}


BIG = 2**53 + 1
PAIRS = [(1, 1, BIG), (2, 1, None), (3, 1, 2**63 - 1 - BIG), (4, 2, -3), (5, 2, 0), (6, 3, None), (7, 4, 2**63 - 1), (8, 4, 2**63 - 3)]


def test_keyed_state_is_exact_beside_nulls(spark, scratch_dir):
    schema = "seq long, key long, value long"
    for name, stream, batch, pairs in (
        ("sum", state.running_sum_stream, running_sum, PAIRS[:6]),
        ("mean", state.count_window_average_stream, count_window_average, PAIRS[:6]),
    ):
        folder = f"{scratch_dir}/{name}"
        feed(spark, folder, schema, [pairs[:2], pairs[2:]], lambda s, f=folder, go=stream: jobs.start_append(go(s), f"{f}/out", f"{f}/c", NOW))
        want = batch(spark.createDataFrame(pairs, schema))
        assert sorted(map(tuple, spark.read.parquet(f"{folder}/out").select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    folder = f"{scratch_dir}/over"
    with pytest.raises(Exception, match="overflows BIGINT"):
        feed(spark, folder, schema, [PAIRS[6:]], lambda s: jobs.start_append(state.running_sum_stream(s), f"{folder}/out", f"{folder}/c", NOW))


def test_running_sums_of_a_group_share_one_state_but_not_their_total(spark, scratch_dir):
    # Made-up pairs: each key takes turns; some keys and values are null.
    pairs = [(i, None if i % 50 == 7 else i % 50 - 20, None if i % 50 == i // 50 or i % 50 == 3 else BIG + i) for i in range(300)]
    ended = []

    def start(stream):
        ended.append(jobs.start_append(state.running_sum_stream(stream, groups=2), f"{scratch_dir}/out", f"{scratch_dir}/c", NOW))
        return ended[-1]

    schema = "seq long, key long, value long"
    feed(spark, scratch_dir, schema, [pairs[:120], pairs[120:121], pairs[121:]], start)
    want = running_sum(spark.createDataFrame(pairs, schema)).collect()
    got = spark.read.parquet(f"{scratch_dir}/out").select("seq", "key", "running_sum").collect()
    assert sorted(got) == sorted(want)
    assert ended[-1].recentProgress[-1].stateOperators[0].numRowsTotal == 3  # that of null keys too


PAYMENTS = {
    '{"orderId":1}': True, ' {"orderId":1}\n': True, '{"orderId":1,"extra":{"createTime":5}}': True, "{}": True,
    '{"createTime":null,"payAmount":3,"payPlatform":0}': True, '{"payAmount":1.5e3}': True,
    "": False, "  ": False, '{"orderId":1} trailing': False, '{"orderId":1}{"orderId":2}': False, '{"orderId":1},{"orderId":2}': False,
    "{'orderId':1}": False, '{"payAmount":"NaN"}': False, '{"payAmount":"Infinity"}': False, '{"payAmount":NaN}': False,
    '{"orderId":"1"}': False, '{"orderId":1.5}': False, '{"provinceId":3000000000}': False, '{"createTime":5}': False,
    "[1]": False, "null": False, '{"orderId":1': False, '{"orderId":1}]}': False,
}
CLICK = '"timestamp":"02-02-2026 10:00:00:000"'
CLICKS = {
    f'{{{CLICK},"page":"/a"}}': True, f'{{{CLICK},"page":"/a","ref":{{"page":7}}}}': True, f'{{{CLICK},"page":"/a"}} x': False,
    f'{{{CLICK},"page":7}}': False, f'{{{CLICK},"page":null}}': False, f"{{{CLICK},'page':'/a'}}": False, f'{{{CLICK}}}': False,
}


@pytest.mark.parametrize("decode, cases", [(decode_payments, PAYMENTS), (decode_clicks, CLICKS)])
def test_json_decoders_accept_one_object_with_matching_types(spark, decode, cases):
    topic = spark.createDataFrame([message(value, i) for i, value in enumerate(cases)], TOPIC_SCHEMA)
    verdicts = {r.offset: r.is_valid for r in decode(topic).checked.collect()}
    assert {value: verdicts[i] for i, value in enumerate(cases)} == cases
