"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from streamlytics.functions.time import hour_start
from streamlytics.plans import behavior, clicks, payments


def test_top_pages_within_bound(spark, data_dirs):
    d = data_dirs["odd"]
    exact = {r.page: r.n for r in clicks.clicks(spark, d).groupBy("page").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = {r.page: r.clicks_estimate for r in clicks.approx_top_pages(spark, d).collect()}
    assert len(got) <= 10
    for page, est in got.items():
        assert abs(est - exact[page]) <= 0.001 * n
        assert exact[page] >= c10 - 0.002 * n
    for page, cnt in exact.items():
        if cnt > c10 + 0.002 * n:
            assert page in got


def test_distinct_users_within_bound(spark, data_dirs):
    d = data_dirs["odd"]
    rows = behavior.behavior_rows(spark, d)
    exact = {
        (r.h, r.behavior): r.u
        for r in rows.groupBy(hour_start(F.col("transaction_time")).alias("h"), "behavior")
        .agg(F.count_distinct("user_id").alias("u")).collect()
    }
    for r in behavior.approx_distinct_users_hourly(spark, d).collect():
        want = exact[(r.hour_start, r.behavior)]
        assert abs(r.users_estimate - want) <= (2 if want < 20 else 0.1 * want)


def test_quantiles_are_amounts_of_the_right_rank(spark, data_dirs):
    d = data_dirs["odd"]
    amounts = {}
    for r in payments.payments(spark, d).where("payAmount IS NOT NULL").select("province", "payAmount").collect():
        amounts.setdefault(r.province, []).append(r.payAmount)
    for r in payments.payment_amount_quantiles(spark, d).collect():
        values = sorted(amounts[r.province])
        n = len(values)
        assert r.payments == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
