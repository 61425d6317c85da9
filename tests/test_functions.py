"""Scalar helpers: Java-style split, tokenizer, trimming, time parsing and lookups."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from streamlytics.functions import  province_name
from streamlytics.functions.time import floor_time, format_utc, parse_utc
from streamlytics.operators.formats import format_click_time, parse_click_time


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_parse_utc_rejects_impossible_dates(spark):
    assert one(spark, parse_utc(F.col("s"), "yyyy-MM-dd HH:mm:ss"), "2026-02-30 00:00:00") is None
    assert one(spark, parse_utc(F.col("s"), "yyyy-MM-dd HH:mm:ss[.SSS]"), "2026-02-02 01:02:03.5") == datetime(
        2026, 2, 2, 1, 2, 3, 500000
    )


def test_parse_and_format_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        ts = one(spark, format_utc(parse_utc(F.col("s"), "yyyy-MM-dd HH:mm:ss"), "yyyy-MM-dd HH:mm:ss"),
                 "2026-02-02 23:30:00")
        hour = one(spark, format_utc(floor_time(parse_utc(F.col("s"), "yyyy-MM-dd HH:mm:ss"), 3600), "HH:mm"),
                   "2026-02-02 23:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ts == "2026-02-02 23:30:00"
    assert hour == "23:00"


def test_twelve_hour_click_clock(spark):
    # 12 reads as hour 0; 01 to 11 as themselves; 00 and 13 do not fit the producer's clock.
    assert one(spark, parse_click_time(F.col("s")), "02-02-2026 12:00:15:000") == datetime(2026, 2, 2, 0, 0, 15)
    assert one(spark, parse_click_time(F.col("s")), "02-02-2026 01:00:15:000") == datetime(2026, 2, 2, 1, 0, 15)
    assert one(spark, parse_click_time(F.col("s")), "02-02-2026 13:00:15:000") is None
    assert one(spark, parse_click_time(F.col("s")), "02-02-2026 00:00:15:000") is None
    assert one(spark, parse_click_time(F.col("s")), "2026-02-02 05:03:23") is None


def test_click_time_written_on_twelve_hour_clock(spark):
    out = spark.createDataFrame([(datetime(2026, 2, 2, 0, 0, 15),), (datetime(2026, 2, 2, 13, 0, 15),)], "t timestamp")
    got = [r[0] for r in out.select(format_click_time(F.col("t"))).collect()]
    assert got == ["02-02-2026 12:00:15:000", "02-02-2026 01:00:15:000"]


def test_province_names_and_out_of_range(spark):
    df = spark.createDataFrame([(i,) for i in (0, 3, 6, 7, -1, None)], "p int")
    got = [r[0] for r in df.select(province_name(F.col("p"))).collect()]
    assert got == ["Beijing", "Shenzhen", "Xizang", None, None, None]


def test_days_do_not_depend_on_the_session_zone(spark, data_dirs):
    from streamlytics.plans import behavior, transactions

    found = {}
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found[zone] = [
                sorted(map(str, query(spark, data_dirs["sf0.001"]).collect()))
                for query in (behavior.purchase_funnel, behavior.user_retention, transactions.longest_rising_amounts)]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found["UTC"] == found["Asia/Tokyo"]
