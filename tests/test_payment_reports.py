"""Payment candles and quarantine on messages made up for the test."""

from __future__ import annotations

from datetime import datetime

from streamlytics.plans import payments
from streamlytics.sources.topics import TOPIC_SCHEMA

T0 = datetime(2026, 2, 2, 10)
VALUES = [
    '{"createTime":"2026-02-02 10:30:00","payAmount":5,"provinceId":0}', '{"createTime":"2026-02-02 10:10:00","payAmount":7,"provinceId":0}',
    '{"createTime":"2026-02-02 10:30:00","payAmount":1,"provinceId":0}', '{"createTime":"2026-02-02 10:20:00","payAmount":9,"provinceId":0}',
    '{"createTime":"2026-02-02 11:00:00","payAmount":2,"provinceId":99}', '{"createTime":"x","payAmount":3}', '{"payAmount":"3"}', None,
]


def test_candles_and_quarantine(spark, scratch_dir):
    rows = [(None, v and v.encode(), "pay", 0, i, T0, 0) for i, v in enumerate(VALUES)]
    spark.createDataFrame(rows + rows[:3], TOPIC_SCHEMA).write.parquet(f"{scratch_dir}/payment_topic.parquet")
    candles = payments.province_payment_candles(spark, scratch_dir).orderBy("window_start").collect()
    assert [tuple(c)[3:] for c in candles] == [(7.0, 9.0, 1.0, 1.0, 4), (2.0, 2.0, 2.0, 2.0, 1)]
    assert candles[0].window_start == T0 and candles[1].province is None
    assert sorted(r.offset for r in payments.payment_quarantine(spark, scratch_dir).collect()) == [6, 7]
