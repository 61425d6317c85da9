"""Decoders: valid rows, quarantine, and every message in exactly one of them."""

from __future__ import annotations

from datetime import datetime

import pytest

from streamlytics.operators.formats import (
    decode_behavior,
    decode_clicks,
    decode_payments,
    decode_transactions,
    encode_transactions,
)
from streamlytics.plans.audit import message_blocks
from streamlytics.sources.topics import TOPIC_SCHEMA

T0 = datetime(2026, 2, 2, 0, 0, 0)


def topic(spark, values, repeat_first=False):
    """A made-up topic capture: one message per value, offsets from 100."""
    rows = [(None, None if v is None else v.encode(), "t", 0, 100 + i, T0, 0) for i, v in enumerate(values)]
    if repeat_first:
        rows.append(rows[0])
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def split(decoded):
    valid = {r["offset"]: r for r in decoded.valid.collect()}
    bad = {r["offset"] for r in decoded.quarantine.collect()}
    return valid, bad


def test_transactions(spark):
    values = [
        "1,500,2026-02-02 00:01:19", "-2,-5,2026-02-02 00:01:19.5", "3,abc,2026-02-02 00:00:00",
        "3,12.50,2026-02-02 00:00:00", "4,1,2026-02-02T00:00:00Z", "5,1", "6,1,2026-02-02 00:00:00,web", "",
        None, "7,1,2026-02-30 00:00:00", "99999999999999999999,1,2026-02-02 00:00:00", " 8,1,2026-02-02 00:00:00",
    ]
    valid, bad = split(decode_transactions(topic(spark, values, repeat_first=True)))
    assert set(valid) == {100, 101}
    assert bad == set(range(102, 112))
    assert valid[101]["amount"] == -5 and valid[101]["transaction_time"] == datetime(2026, 2, 2, 0, 1, 19, 500000)


def test_transaction_encoding_round_trips(spark):
    values = ["1,500,2026-02-02 00:01:19.250", "-2,0,2026-02-03 23:59:59"]
    enc = encode_transactions(decode_transactions(topic(spark, values)).valid).orderBy("offset").collect()
    assert [(r["key"], r["value"]) for r in enc] == [("1", "1,500,2026-02-02 00:01:19"), ("-2", "-2,0,2026-02-03 23:59:59")]


def test_clicks(spark):
    values = [
        '{"timestamp":"02-02-2026 12:03:43:853","page":"/index"}',
        '{"timestamp":"02-02-2026 01:03:43:853","page":"/Help ","agent":"x"}',
        '{"timestamp":"02-02-2026 12:03:43:853","page":null}',
        '{"timestamp":"02-02-2026 12:03:43:853"}',
        '{"timestamp":"2026-02-02 05:03:23","page":"/index"}',
        '{"timestamp":"02-02-2026 12',
        '{"timestamp":"02-02-2026 12:03:43:853","page":5}',
        None,
    ]
    valid, bad = split(decode_clicks(topic(spark, values)))
    assert set(valid) == {100, 101}
    assert bad == set(range(102, 108))
    assert valid[100]["event_time"] == datetime(2026, 2, 2, 0, 3, 43, 853000)
    assert valid[101]["page"] == "/Help "


def test_payments(spark):
    values = [
        '{"createTime":"2026-02-02 00:08:10","orderId":1,"payAmount":41215.75,"payPlatform":0,"provinceId":3}',
        '{"createTime":"2026-02-02 00:08:10","orderId":2,"payAmount":null,"was":1.0,"payPlatform":0,"provinceId":7}',
        '{"createTime":"2026-02-02 00:08:10","orderId":3,"payAmount":5,"provinceId":1}',
        '{"createTime":"2026-02-02 00:08:10","orderId":4,"payAmount":"6993.83","payPlatform":0,"provinceId":4}',
        '{"createTime":"2026-02-02 00:08:10","orderId":5,"payAmount":88246.603',
        '{"createTime":"2026-02-02 00:08:10","orderId":6,"payAmount":1.0,"payPlatform":0,"provinceId":1.5}',
        '{"createTime":7,"orderId":7}',
        "[1,2]",
        None,
    ]
    valid, bad = split(decode_payments(topic(spark, values)))
    assert set(valid) == {100, 101, 102}
    assert bad == set(range(103, 109))
    assert valid[101]["payAmount"] is None and valid[102]["payPlatform"] is None


def test_behavior(spark):
    values = [
        "20000192,30002783,9194,cart,2026-02-02 00:02:13",
        "20000387,30000005,9263,PV,2026-02-02 03:27:00",
        "20000341,30001198,9004, pv,2026-02-04 20:27:10",
        "20000429,30000000,9315,pv,2026-02-04T21:15:54",
        "20000020,30000824,9003",
        None,
    ]
    valid, bad = split(decode_behavior(topic(spark, values)))
    assert set(valid) == {100, 101, 102}
    assert bad == {103, 104, 105}
    assert valid[102]["behavior"] == " pv"


@pytest.mark.parametrize("decoder", [decode_transactions, decode_clicks, decode_payments, decode_behavior])
def test_every_message_lands_once(spark, data_dirs, decoder):
    name = {decode_transactions: "txn_topic", decode_clicks: "click_topic",
            decode_payments: "payment_topic", decode_behavior: "behavior_topic"}[decoder]
    df = spark.read.parquet(f"{data_dirs['odd']}/{name}.parquet")
    decoded = decoder(df)
    messages = df.select("topic", "partition", "offset").distinct().count()
    assert decoded.valid.count() + decoded.quarantine.count() == messages
    assert decoded.valid.join(decoded.quarantine, ["topic", "partition", "offset"]).count() == 0


@pytest.mark.parametrize("decode, good", [
    (decode_payments, '"payAmount":5,"provinceId":0'), (decode_clicks, '"timestamp":"02-02-2026 12:03:43:853","page":"/index"')])
def test_json_messages_are_one_object_with_any_other_fields(spark, decode, good):
    """Texts made up to leave the parser's frame are malformed; repeated and nested unknown fields are not."""
    right = [f"{{{good}}}", f' {{{good},"x":1,"x":2}} ', f'{{{good},"x":{{"y":1,"y":[2]}}}}']
    wrong = [f"{{{good}}}{rest}" for rest in (
        '],"k":[{"a":1}', '}],"end":1}', ",null", ",{}", "}", " x", ',"end":1', '],"end":1,"k":[1')] + ["null", "5", "[]", f"[{{{good}}}]", f"{{{good},}}", ""]
    valid, bad = split(decode(topic(spark, right + wrong)))
    assert set(valid) == set(range(100, 100 + len(right)))
    assert bad == set(range(100 + len(right), 100 + len(right) + len(wrong)))


def test_payment_fields_of_another_type_are_malformed(spark):
    wrong = ['"payAmount":"5"', '"payAmount":"NaN"', '"payAmount":""', '"orderId":1.5', '"orderId":99999999999999999999',
             '"payPlatform":3000000000', '"createTime":5', '"createTime":{"a":1}', '"provinceId":true']
    valid, bad = split(decode_payments(topic(spark, [f"{{{field}}}" for field in wrong] + ['{"createTime":null,"orderId":null}'])))
    assert set(valid) == {100 + len(wrong)} and len(bad) == len(wrong)


def test_messages_are_counted_in_blocks_of_64(spark):
    ids = spark.range(100, 740).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "id % 10 > 0 AS is_valid")
    blocks = message_blocks(ids.unionAll(ids)).selectExpr("bit_count(found) AS n", "bit_count(valid) AS ok").collect()
    assert len(blocks) == 11
    assert (sum(b.n for b in blocks), sum(b.ok for b in blocks)) == (640, 576)
