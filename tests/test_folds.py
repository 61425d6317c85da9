"""Folds with a user's function: the account baseline against a plain loop, and chunks against whole keys."""

from __future__ import annotations

import math
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from streamlytics.operators.folds import fold, running_fold
from streamlytics.plans.transactions import account_spend_baseline, transactions


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_baseline_follows_each_account(spark, data_dirs, scale):
    got = {(r.partition, r.offset): r for r in account_spend_baseline(spark, data_dirs[scale]).collect()}
    rows = transactions(spark, data_dirs[scale]).collect()
    assert len(got) == len(rows) > 0
    rows.sort(key=lambda r: (r.account_id, r.transaction_time, r.partition, r.offset))
    for account, of_account in groupby(rows, key=lambda r: r.account_id):
        usual = None
        for row in of_account:
            out = got[row.partition, row.offset]
            assert (out.account_id, out.amount) == (account, row.amount)
            assert (out.usual_before is None) if usual is None else math.isclose(out.usual_before, usual, rel_tol=1e-9, abs_tol=1e-6)
            usual = row.amount if usual is None else 0.9 * usual + 0.1 * row.amount
            assert math.isclose(out.usual_after, usual, rel_tol=1e-9, abs_tol=1e-6)


def test_chunks_do_not_show(spark):
    rows = [(None, 1, "a"), (None, 2, "b"), (7, 1, "c"), (7, 2, "d"), (7, 3, "e"), (7, 9, "f")]
    df = spark.createDataFrame(rows, "key int, seq int, letter string")

    def join(earlier, later):
        return (earlier[0] + later[0],)

    for size in (1, 2, 100):
        chunk = F.floor(F.col("seq") / size)
        whole = fold(df, ["key"], ["seq"], chunk, {"text": F.col("letter")}, join)
        assert {tuple(r) for r in whole.collect()} == {(None, "ab"), (7, "cdef")}
        running = running_fold(df, ["key"], ["seq"], chunk, {"text": F.col("letter")}, join)
        assert running.columns == ["key", "seq", "letter", "before_text", "after_text"]
        assert {tuple(r)[2:] for r in running.collect()} == {
            ("a", None, "a"), ("b", "a", "ab"), ("c", None, "c"), ("d", "c", "cd"), ("e", "cd", "cde"), ("f", "cde", "cdef")}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "key int, seq int, letter string")
    assert running_fold(empty, ["key"], ["seq"], F.col("seq"), {"text": F.col("letter")}, max).count() == 0
