"""Item suggestions when baskets are too long for their item pairs to be listed."""

from __future__ import annotations

import random

import duckdb
import pytest

from conftest import assert_same
from streamlytics.plans import shoppers
from streamlytics.sources.topics import TOPIC_SCHEMA


@pytest.mark.parametrize("long_basket", [0, 1, 8, 40])
def test_long_baskets_count_like_all_others(spark, scratch_dir, long_basket):
    # Purchases made up for this test: three users buy much, the others little.
    draw = random.Random(11)
    bought = [(user, draw.randrange(120)) for user in range(60) for _ in range((70, 45, 20)[user] if user < 3 else draw.randrange(1, 5))]
    spark.createDataFrame(
        [(f"{user},{item},1,buy,2026-02-02 10:00:00", offset) for offset, (user, item) in enumerate(bought)], "value string, offset long",
    ).selectExpr(
        "cast(null as binary) key", "cast(value as binary) value", "'shop' topic", "0 partition", "offset",
        "timestamp'2026-02-02 10:00:01' timestamp", "0 timestampType",
    ).select(*TOPIC_SCHEMA.fieldNames()).coalesce(1).write.parquet(f"{scratch_dir}/behavior_topic.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW behavior_topic AS SELECT * FROM read_parquet('{scratch_dir}/behavior_topic.parquet/*.parquet')")
    assert_same(shoppers.item_suggestions(spark, scratch_dir, long_basket=long_basket), con, shoppers.ITEM_SUGGESTIONS_SQL)
