"""Job outputs written to folders: word-count text lines and routed branches."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, duck
from streamlytics.plans.text import word_count, write_word_count
from streamlytics.plans.transactions import route_transactions, write_routes
from streamlytics.plans.users import index_users, user_indexing
from streamlytics.sinks.index import stored_documents


def test_word_count_written_as_text_lines(spark, data_dirs, scratch_dir):
    counts = word_count(spark, data_dirs["odd"])
    out = os.path.join(scratch_dir, "word_count")
    write_word_count(counts, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    want = sorted(f"({r.word},{r['count']})" for r in counts.collect())
    assert sorted(lines) == want


def test_routes_write_one_folder_per_branch(spark, data_dirs, scratch_dir):
    routed = route_transactions(spark, data_dirs["odd"])
    out = os.path.join(scratch_dir, "routes")
    write_routes(routed, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("branch=")) == [
        "branch=large", "branch=regular", "branch=small"]
    back = spark.read.parquet(out)
    assert back.count() == routed.count()
    assert back.where("(branch = 'small' AND amount >= 1) OR (branch = 'large' AND amount <= 500)").count() == 0


def test_users_are_indexed_ten_to_a_request(spark, data_dirs, scratch_dir):
    kept = user_indexing(spark, data_dirs["odd"])
    index_users(kept, scratch_dir + "/index")
    assert spark.read.parquet(scratch_dir + "/index/bodies").agg({"actions": "max"}).first()[0] == 10
    docs = stored_documents(spark, scratch_dir + "/index", "id string, name string")
    assert docs.select("id", "name").exceptAll(kept.select("id", "name")).isEmpty()
    assert docs.count() == kept.count()
