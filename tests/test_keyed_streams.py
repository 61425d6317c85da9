"""Streams with user code per key: stops, restarts and replays don't change what comes out."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamlytics.operators.folds import running_fold
from streamlytics.operators.scans import seq_chunk
from streamlytics.plans.tables import start_table, stream_table
from streamlytics.streaming.folds import start_running_fold
from streamlytics.streaming.keyed import Overspending, keyed_state_store, overspending, silent_keys

T0 = datetime(2026, 2, 2)


def in_pieces(spark, pieces, schema, folder, start):
    """Stream made-up ``pieces`` one by one, stopping the query after each and starting it again."""
    for rows in pieces:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, "inbox"))
        with keyed_state_store(spark):
            start(spark.readStream.schema(schema).parquet(os.path.join(folder, "inbox"))).awaitTermination()


def appended(build, folder):
    def start(stream):
        writer = build(stream).writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint"))
        return writer.trigger(availableNow=True).format("parquet").start(os.path.join(folder, "out"))
    return start


def test_silent_words_are_counted_whatever_the_order_and_the_stops(spark, scratch_dir):
    chance = random.Random(5)
    rows = [(chance.choice(["a", "A", "", "ü"]), T0 + timedelta(microseconds=chance.randrange(3_600_000_000))) for _ in range(120)]
    rows += [("a", T0), ("a", T0), ("a", T0 + timedelta(seconds=60)), ("edge", T0), ("edge", T0 + timedelta(seconds=60, microseconds=1))]
    chance.shuffle(rows)
    end = [("end", datetime(2100, 1, 1))]
    in_pieces(spark, [rows[:50], rows[50:], end], "word string, at timestamp", scratch_dir,
              appended(lambda stream: silent_keys(stream, "word", "at", 60, "2 hours"), scratch_dir))
    times, want = defaultdict(list), []
    for word, at in rows:
        times[word].append(at)
    for word, found in times.items():
        found.sort()
        want += [(word, i + 1, at + timedelta(seconds=60)) for i, at in enumerate(found)
                 if i + 1 == len(found) or found[i + 1] - at > timedelta(seconds=60)]
    got = spark.read.parquet(os.path.join(scratch_dir, "out")).where("key != 'end'").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_overspending_carries_the_excess_over_stops(spark, scratch_dir):
    chance = random.Random(6)
    rows = [(chance.randrange(3), 0, i, T0 + timedelta(seconds=i), chance.choice([10, 900, 2500, 2**62]), T0) for i in range(90)]
    schema = "account_id long, partition int, offset long, timestamp timestamp, amount long, transaction_time timestamp"
    in_pieces(spark, [rows[:20], rows[20:21], rows[21:]], schema, scratch_dir, appended(overspending, scratch_dir))
    excess, want = defaultdict(int), []
    for account, _, offset, _, amount, _ in rows:
        excess[account] = max(0, excess[account] + amount - 500)
        if excess[account] > 5000:
            want.append((offset, excess[account]))
            excess[account] = 0
    got = spark.read.parquet(os.path.join(scratch_dir, "out")).select("offset", F.col("excess").cast("string")).collect()
    assert sorted((offset, int(value)) for offset, value in got) == want


def test_accounts_of_a_group_share_one_state_but_not_their_excess():
    stored, reads = [], []

    def read():
        reads.append(1)
        return stored[-1] if stored else None

    processor = Overspending(500, 5000)
    processor.init(SimpleNamespace(getValueState=lambda *_: SimpleNamespace(get=read, update=stored.append)))
    found = []
    for start in (0, 400):  # made-up transactions: 200 accounts pay 3,000 twice in each micro-batch
        rows = pd.DataFrame({"account_id": [i % 200 for i in range(400)], "offset": range(start, start + 400), "amount": 3000})
        rows = rows.assign(partition=0, timestamp=T0, transaction_time=T0)
        found += [alert for frame in processor.handleInputRows((0,), iter([rows[:150], rows[150:]]), None) for alert in frame["offset"]]
    assert len(reads) == 2
    assert found == [*range(400, 600)]  # the third payment of each account: 3 * 2,500


@pytest.mark.parametrize("replayed", [None, 1])
def test_a_streamed_fold_equals_its_batch_form(spark, scratch_dir, replayed):
    """The fold joins texts, which depends on order; one key holds most rows, cut into chunks of 8."""
    rows = [(i, 7 if i % 4 else i % 3, chr(97 + i % 26)) for i in range(100)]
    fold = ["key"], ["seq"], seq_chunk("seq", 8), {"letters": F.col("letter")}, lambda earlier, later: (earlier[0] + later[0],)

    def write(batch, number):
        batch.write.mode("overwrite").parquet(os.path.join(scratch_dir, "out", f"batch={number}"))

    def start(stream):
        def sink(batch, number):
            write(batch, number)
            if number == replayed and not os.path.exists(os.path.join(scratch_dir, "failed")):
                os.mkdir(os.path.join(scratch_dir, "failed"))
                raise RuntimeError("stopped between write and commit")
        return start_running_fold(
            stream, *fold, sink, os.path.join(scratch_dir, "carried"), os.path.join(scratch_dir, "checkpoint"), {"availableNow": True})

    def restarted(stream):
        query = start(stream)
        try:
            query.awaitTermination()
        except Exception as error:
            assert "between write and commit" in str(error)
            query = start(stream)
        return query

    schema = "seq long, key long, letter string"
    in_pieces(spark, [rows[:30], rows[30:31], rows[31:]], schema, scratch_dir, restarted)
    want = running_fold(spark.createDataFrame(rows, schema), *fold)
    got = spark.read.parquet(os.path.join(scratch_dir, "out")).select(want.columns)
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("large_key", [0, 20, 1000])
def test_a_streamed_fold_carries_every_key_and_cuts_only_large_ones(spark, scratch_dir, monkeypatch, large_key):
    """Made-up letters joined in order; key 7 has over 20 rows in two micro-batches, the null key pauses for one."""
    cut = []

    def watched(rows, *fold, **more):
        cut.append({row.key for row in rows.where(~more["whole"]).select("key").distinct().collect()})
        return running_fold(rows, *fold, **more)

    monkeypatch.setattr("streamlytics.streaming.folds.running_fold", watched)
    rows = [(i, 7 if i % 4 else (None if i % 8 else 1), chr(97 + i % 26)) for i in range(100)]
    pieces = [rows[:40], [row for row in rows[40:50] if row[1] is not None], rows[50:]]

    def start(stream):
        return start_running_fold(
            stream, ["key"], ["seq"], seq_chunk("seq", 8), {"letters": F.col("letter")}, lambda earlier, later: (earlier[0] + later[0],),
            lambda batch, number: batch.write.mode("overwrite").parquet(f"{scratch_dir}/out/batch={number}"),
            f"{scratch_dir}/carried", f"{scratch_dir}/checkpoint", {"availableNow": True}, large_key=large_key)

    in_pieces(spark, pieces, "seq long, key long, letter string", scratch_dir, start)
    so_far, want = {}, []
    for seq, key, letter in (row for piece in pieces for row in piece):
        want.append((seq, key, letter, so_far.get(key), so_far.get(key, "") + letter))
        so_far[key] = want[-1][-1]
    got = spark.read.parquet(f"{scratch_dir}/out").select("seq", "key", "letter", "before_letters", "after_letters").collect()
    assert sorted(map(tuple, got), key=lambda row: row[0]) == want
    assert cut == {0: [{None, 1, 7}, {1, 7}, {None, 1, 7}], 20: [{7}, set(), {7}], 1000: [set()] * 3}[large_key]
    carried = spark.read.parquet(f"{scratch_dir}/carried/batch=2").collect()
    assert sorted(map(tuple, carried), key=repr) == sorted(so_far.items(), key=repr)


def test_a_named_table_grows_with_its_stream_and_is_followed_as_one(spark, scratch_dir):
    name, found = f"letters_{os.path.basename(scratch_dir).replace('-', '_')}", []
    once = {"availableNow": True}
    for rows in ([(1, T0)], [(2, T0), (3, T0)]):
        in_pieces(spark, [rows], "n long, at timestamp", scratch_dir, lambda stream: start_table(
            stream, name, os.path.join(scratch_dir, "checkpoint"), once, os.path.join(scratch_dir, "table")))
        query = stream_table(spark, name, "at", "5 seconds").writeStream.trigger(**once).option(
            "checkpointLocation", os.path.join(scratch_dir, "reader")).foreachBatch(lambda batch, _: found.append([n for n, _ in batch.collect()])).start()
        query.awaitTermination()
    assert sorted(map(sorted, filter(None, found))) == [[1], [2, 3]]
    assert spark.table(name).count() == 3
