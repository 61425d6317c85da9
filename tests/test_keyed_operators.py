"""Keyed running operators, windows and lateness on small made-up inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from streamlytics.operators.scans import keyed_scan, seq_chunk
from streamlytics.operators.transforms import countdown, iterate
from streamlytics.operators.windows import flag_late, window_max_by
from streamlytics.plans.pairs import count_window_average, inactivity_counts, running_sum
from streamlytics.plans.transactions import hourly_spend

T0 = datetime(2026, 2, 2)


def pairs_df(spark, rows):
    return spark.createDataFrame([(i + 1, k, v, T0) for i, (k, v) in enumerate(rows)], "seq long, key long, value long, ts timestamp")


def test_running_sum_golden(spark):
    out = running_sum(pairs_df(spark, [(1, 1), (1, 2), (2, 2), (2, 2)]), chunk_size=1)
    assert sorted((r.key, r.running_sum) for r in out.collect()) == [(1, 1), (1, 3), (2, 2), (2, 4)]


def test_running_sum_is_null_until_first_value(spark):
    out = running_sum(pairs_df(spark, [(1, None), (1, 5), (1, None), (1, -2)]), chunk_size=2)
    assert [r.running_sum for r in out.orderBy("seq").collect()] == [None, 5, 5, 3]


def test_chunked_scan_equals_single_chunk(spark):
    rng = random.Random(7)
    # A hot key 7 holds most rows, so it spans many chunks.
    rows = [(7 if rng.random() < 0.6 else rng.randint(1, 5), rng.choice([None, rng.randint(-50, 50)])) for _ in range(500)]
    df = pairs_df(spark, rows)
    small = keyed_scan(df, ["key"], ["seq"], seq_chunk("seq", 16), running={"s": F.col("value")},
                       following={"nxt": F.col("value")}, preceding={"prv": F.col("value")})
    whole = keyed_scan(df, ["key"], ["seq"], F.lit(0), running={"s": F.col("value")},
                       following={"nxt": F.col("value")}, preceding={"prv": F.col("value")})
    cols = ["seq", "s", "nxt", "prv"]
    assert sorted(small.select(cols).collect()) == sorted(whole.select(cols).collect())


def test_count_window_average_golden(spark):
    out = count_window_average(pairs_df(spark, [(1, 3), (1, 5), (1, 7), (1, 4), (1, 2)]), chunk_size=2)
    assert [r.average for r in out.orderBy("seq").collect()] == [4, 5]


def test_count_window_average_truncates_toward_zero(spark):
    out = count_window_average(pairs_df(spark, [(1, -3), (1, None), (1, -4)]))
    assert [r.average for r in out.collect()] == [-3]


def inactivity(spark, seconds, gap=60):
    df = spark.createDataFrame([(i, 1, T0 + timedelta(seconds=s)) for i, s in enumerate(seconds)], "seq long, key long, ts timestamp")
    out = inactivity_counts(df, ["key"], "ts", ["ts", "seq"], gap_seconds=gap, chunk_seconds=30)
    return sorted((r["count"], (r.emit_time - T0).total_seconds()) for r in out.collect())


def test_inactivity_emits_at_each_gap_without_reset(spark):
    assert inactivity(spark, [1, 10, 200]) == [(2, 70.0), (3, 260.0)]


def test_inactivity_gap_must_be_strictly_longer(spark):
    assert inactivity(spark, [1, 61]) == [(2, 121.0)]


def test_window_max_by_prefers_earliest_on_tie(spark):
    people = spark.createDataFrame(
        [(1, "a", 30, T0), (2, "b", 32, T0 + timedelta(seconds=1)), (3, "c", 32, T0 + timedelta(seconds=2)),
         (4, "d", 18, T0 + timedelta(seconds=6)), (5, "e", None, T0 + timedelta(seconds=7)),
         (6, "f", None, T0 + timedelta(seconds=11))],
        "seq long, name string, age int, ts timestamp",
    )
    got = sorted((r.window_start, r.seq) for r in window_max_by(people, "ts", 5, "age", "seq").collect())
    assert got == [(T0, 2), (T0 + timedelta(seconds=5), 4)]


def test_flag_late_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        event = T0 + timedelta(seconds=rng.randint(0, 600))
        arrival = event + timedelta(seconds=rng.choice([0, 1, 2, 90, 300]))
        rows.append((arrival, rng.randint(0, 2), i, event))
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, e timestamp")
    got = {r.offset: r.is_late for r in flag_late(df, "e", 15, 0.2, ["timestamp", "partition", "offset"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    top = None
    for arrival, part, off, event in ordered:
        start = T0 + timedelta(seconds=((event - T0).total_seconds() // 15) * 15)
        expected = top is not None and top >= start + timedelta(seconds=15.2)
        assert got[off] == expected, off
        top = event if top is None else max(top, event)


def test_spend_report_golden(spark):
    # Golden case of the spend report: ten transactions in one hour give five totals.
    rows = [(1, 188, "00:12"), (2, 374, "00:47"), (3, 112, "00:36"), (4, 478, "00:03"), (5, 208, "00:08"),
            (1, 379, "00:53"), (2, 351, "00:32"), (3, 320, "00:31"), (4, 259, "00:19"), (5, 273, "00:42")]
    df = spark.createDataFrame(
        [(a, m, datetime(2020, 1, 1, 0, int(t[3:]))) for a, m, t in rows], "account_id long, amount long, transaction_time timestamp"
    )
    got = sorted((r.account_id, r.log_ts, r.amount) for r in hourly_spend(df).collect())
    hour = datetime(2020, 1, 1)
    assert got == [(1, hour, 567), (2, hour, 725), (3, hour, 432), (4, hour, 737), (5, hour, 481)]


def test_iterate_equals_unrolled_countdown(spark):
    seeds = spark.createDataFrame([(i, s) for i, s in enumerate(range(-1, 11))], "seq long, seed int")
    looped = iterate(
        seeds.select("seq", "seed", F.col("seed").alias("value"), F.lit(0).alias("step")),
        lambda df: df.select("seq", "seed", (F.col("value") - 1).alias("value"), (F.col("step") + 1).alias("step")),
        lambda df: F.col("value") > 0,
    )
    got = sorted((r.seq, r.step, r.value) for r in looped.collect())
    want = sorted((r.seq, r.step, r.value) for r in countdown(seeds, "seed").collect())
    assert got == want
    assert len(want) == sum(max(s, 1) for s in range(-1, 11))
