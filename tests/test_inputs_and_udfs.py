"""Inputs (literal, range, generated, custom reader, text) and user-defined functions."""

from __future__ import annotations

import os

from streamlytics.functions.udfs import province_name_udf, register_scalar, register_table_function
from streamlytics.plans.tables import sql_over


def test_scalar_udf_matches_native_lookup(spark):
    register_scalar(spark, "province_of", province_name_udf, "string")
    got = [r[0] for r in spark.sql("SELECT province_of(id) FROM VALUES (0), (6), (7), (NULL) AS t(id)").collect()]
    assert got == ["Beijing", "Xizang", None, None]


def test_table_udf_in_sql(spark):
    register_table_function(spark)
    got = spark.sql("SELECT t.position, t.word FROM VALUES ('A  B C') AS l(line), LATERAL split_words(l.line) t").collect()
    assert [(r.position, r.word) for r in got] == [(1, "A"), (2, "B"), (3, "C")]


def test_sql_over_a_stream_stays_a_stream(spark, data_dirs):
    stream = spark.readStream.schema(spark.read.parquet(f"{data_dirs['odd']}/user_records.parquet").schema).option(
        "pathGlobFilter", "user_records.parquet").parquet(data_dirs["odd"])
    out = sql_over(spark, stream, "user_stream_view", "SELECT task, id, upper(name) AS upper_name FROM user_stream_view")
    assert out.isStreaming
