"""Keyed streaming state: running folds and event-time timers.

Each operator groups a stream by key (running sums: by group of keys) and runs a pandas function with
``applyInPandasWithState``: Spark hands it every row of the group in the
micro-batch (as Arrow batches) together with the group's checkpointed state.
Rows are sorted by the operator's order column inside the function, since a
micro-batch has no order of its own. State survives restarts through the
query's checkpoint.

A hot key's rows of one micro-batch go to one task; callers who only need
current totals should use an update-mode aggregate instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _rows(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(batches)
    return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]


def _exact(pairs: DataFrame) -> DataFrame:
    """Pairs whose null values are 0 with ``present`` false: pandas keeps integers exact only without nulls."""
    return pairs.select("seq", "key", F.coalesce("value", F.lit(0).cast("long")).alias("value"), F.col("value").isNotNull().alias("present"))


def _checked_cumsum(totals: dict[int, int], rows: pd.DataFrame) -> pd.Series:
    """Running total of each row's key, carried on in ``totals``; null until the key's first non-null term; overflow raises."""
    keys, sums = rows["key"].fillna(0).astype("int64"), []  # rows without a key have a group of their own
    for key, value, present in zip(keys, rows["value"], rows["present"], strict=True):
        if present:
            totals[key] = totals.get(key, 0) + value
            if not -(2**63) <= totals[key] < 2**63:
                raise ArithmeticError("running sum overflows BIGINT")
        sums.append(totals.get(key))
    return pd.Series(sums, dtype="Int64")


def _running_sum_fn(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = _rows(batches).sort_values("seq", kind="stable")
    totals = dict(zip(*state.get, strict=True)) if state.exists else {}
    sums = _checked_cumsum(totals, rows)
    if totals:
        state.update((list(totals), list(totals.values())))
    yield pd.DataFrame({"seq": rows["seq"].to_numpy(), "key": rows["key"].astype("Int64").array, "running_sum": sums.array})


def running_sum_stream(pairs: DataFrame, groups: int = 1024) -> DataFrame:
    """Per-key running total of ``value`` in ``seq`` order, one row out per row in.

    Keys are dealt to ``groups`` groups, a number that must stay the same for a checkpoint: calling Python costs far more
    than adding up a key's few new rows. A group's state holds the totals of its keys so far (absent until a key's first
    non-null value).
    """
    group = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(groups)))
    return _exact(pairs).withColumn("key_group", group).groupBy("key_group").applyInPandasWithState(
        _running_sum_fn,
        outputStructType="seq long, key long, running_sum long",
        stateStructType="keys array<long>, totals array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def _mean(first: int, second: int) -> int:
    """Half the sum truncated toward zero, as integer division in Java and Spark; the sum may exceed 64 bits."""
    total = first + second
    return total // 2 if total >= 0 else -(-total // 2)


def _pair_mean_fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = _rows(batches)
    rows = rows[rows["present"]].sort_values("seq", kind="stable")
    values = rows["value"].astype("int64").to_numpy()
    seqs = rows["seq"].astype("int64").to_numpy()
    if state.exists:
        pending_count, pending_sum = state.get
        if pending_count:
            values = np.concatenate([np.array([pending_sum], "int64"), values])
            seqs = np.concatenate([np.array([-1], "int64"), seqs])
    complete = len(values) // 2 * 2
    firsts, seconds = values[0:complete:2], values[1:complete:2]
    out = pd.DataFrame({
        "key": np.full(len(seconds), key[0], dtype="int64"),
        "seq": seqs[1:complete:2],
        "average": np.array([_mean(a, b) for a, b in zip(firsts.tolist(), seconds.tolist(), strict=True)], "int64"),
    })
    if len(values) > complete:
        state.update((1, int(values[-1])))
    else:
        state.update((0, 0))
    yield out


def count_window_average_stream(pairs: DataFrame) -> DataFrame:
    """After every two non-null values of a key, their mean truncated toward zero.

    State holds the pending count (0 or 1) and its value, so a pair may span
    micro-batches and restarts.
    """
    return _exact(pairs).groupBy("key").applyInPandasWithState(
        _pair_mean_fn,
        outputStructType="key long, seq long, average long",
        stateStructType="pending_count int, pending_sum long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def _inactivity_fn(gap_ms: int):
    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, pending = 0, []
        if state.exists:
            count, pending_text = state.get
            pending = [int(x) for x in pending_text.split(",") if x]
        if not state.hasTimedOut:
            for frame in batches:
                pending.extend(int(x) for x in frame["_t_ms"].tolist())
        pending.sort()
        watermark = state.getCurrentWatermarkMs()
        emitted = []
        while pending and pending[0] < watermark:
            head = pending[0]
            nxt = pending[1] if len(pending) > 1 else None
            if nxt is not None and nxt <= head + gap_ms:
                count += 1
                pending.pop(0)
            elif watermark > head + gap_ms:
                count += 1
                pending.pop(0)
                emitted.append((key[0], count, head + gap_ms))
            else:
                break
        state.update((count, ",".join(str(x) for x in pending)))
        if pending:
            state.setTimeoutTimestamp(max(pending[0] + gap_ms, watermark + 1))
        out = pd.DataFrame(emitted, columns=["key", "count", "_emit_ms"])
        out["emit_time"] = pd.to_datetime(out["_emit_ms"].astype("int64"), unit="ms", utc=True)
        yield out[["key", "count", "emit_time"]]

    return fn


def inactivity_count_stream(
    df: DataFrame, key: str, time_col: str, gap_seconds: int = 60, delay: str = "1 hour"
) -> DataFrame:
    """Emit a key's cumulative count whenever it then stays silent for more than ``gap_seconds``.

    Rows may arrive out of order: they wait in state until the watermark
    (``delay`` behind the latest event time) passes them, so no earlier row
    can still come. A row's emission is decided once the key's next row is
    known to be within the gap, or the watermark passes ``time + gap``; an
    event-time timer wakes the key for the latter. The count is never reset.
    Times are kept to the millisecond.
    """
    keyed = df.withWatermark(time_col, delay).select(
        F.col(key).alias("key"), F.col(time_col), F.unix_millis(F.col(time_col)).alias("_t_ms")
    )
    return keyed.groupBy("key").applyInPandasWithState(
        _inactivity_fn(gap_seconds * 1000),
        outputStructType="key long, count long, emit_time timestamp",
        stateStructType="count long, pending string",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )

