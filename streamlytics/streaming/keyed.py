"""User code with state and timers per key, on streams.

``process_keyed`` runs any ``StatefulProcessor``: it opens named value, list or
map states once per task (``init``), gets every key's new rows, and is woken by
the timers it has set. State and timers live in the query's checkpoint, so a
restart goes on where the query stopped. ``SilentKeys`` and ``Overspending``
are two such processors.

All rows that a key has in a micro-batch go to one task. A fold whose steps can
be joined is split over tasks by :func:`streamlytics.streaming.folds.start_running_fold`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from streamlytics.functions.time import MICROS_PER_SECOND

_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch writes what it changed, not the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which several states and timers per key need.

    A query remembers its store in its checkpoint; others of the session keep theirs.
    """
    before = {name: spark.conf.get(name, None) for name in _STORE}
    for name, value in _STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def process_keyed(
    stream: DataFrame, keys: Sequence[str], processor: StatefulProcessor, output: str,
    event_time: str | None = None, delay: str = "0 seconds",
) -> DataFrame:
    """Rows that ``processor`` yields, with the columns that the schema ``output`` names.

    With ``event_time``, timers follow the watermark, which runs ``delay`` behind the latest event, and rows behind it
    are dropped; without, there are no timers. Start the query inside :func:`keyed_state_store`.
    """
    if event_time:
        stream = stream.withWatermark(event_time, delay)
    return stream.groupBy(*keys).transformWithStateInPandas(
        processor, outputStructType=output, outputMode="Append", timeMode="EventTime" if event_time else "None")


class SilentKeys(StatefulProcessor):
    """A key's cumulative count whenever it then stays silent for more than ``gap_seconds``.

    Rows come as ``time`` in microseconds. They wait in state until the watermark passes them, so their order of
    arrival doesn't matter. A timer wakes the key when its silence is long enough.
    """

    def __init__(self, gap_seconds: int):
        self.gap = gap_seconds * MICROS_PER_SECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "count long, timer long, times array<long>, rows array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new: Counter[int] = Counter()
        for frame in rows:
            new.update(frame["time"].tolist())
        yield from self._settle(key, new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._settle(key, Counter(), timerValues.getCurrentWatermarkInMs())

    def _settle(self, key: tuple, new: Counter[int], watermark_ms: int) -> Iterator[pd.DataFrame]:
        count, timer, times, rows = self.seen.get() or (0, 0, [], [])
        waiting = new + Counter(dict(zip(times, rows, strict=True)))
        passed, order, silent, done = watermark_ms * 1000, sorted(waiting), [], 0
        for at in order:
            following = order[done + 1] if done + 1 < len(order) else None
            is_last = following is None or following > at + self.gap
            if at >= passed or is_last and passed <= at + self.gap:
                break  # an earlier row, or one that ends the silence, may still come
            count, done = count + waiting[at], done + 1
            if is_last:
                silent.append((count, at + self.gap))
        rest = order[done:]
        if rest:
            wake = max((rest[0] + self.gap) // 1000, watermark_ms) + 1
            if timer <= watermark_ms or wake < timer:
                self.handle.registerTimer(wake)
                timer = wake
        self.seen.update((count, timer, rest, [waiting[at] for at in rest]))
        if silent:
            yield pd.DataFrame({
                "key": [key[0]] * len(silent), "count": [n for n, _ in silent],
                "emit_time": pd.to_datetime([at for _, at in silent], unit="us", utc=True)})


def silent_keys(stream: DataFrame, key: str, time_col: str, gap_seconds: int = 60, delay: str = "1 hour") -> DataFrame:
    """Columns ``key``, ``count`` and ``emit_time`` of :class:`SilentKeys` for a stream; keys may have any type."""
    rows = stream.select(F.col(key).alias("key"), time_col, F.unix_micros(F.col(time_col)).alias("time"))
    kind = rows.schema["key"].dataType.simpleString()
    return process_keyed(rows, ["key"], SilentKeys(gap_seconds), f"key {kind}, count long, emit_time timestamp", time_col, delay)


class Overspending(StatefulProcessor):
    """Alerts for accounts that keep spending above an allowance.

    Each transaction adds its amount less the allowance to the account's excess, which never falls below 0. An excess
    above the limit raises an alert and starts again at 0. Rows count in order of arrival.

    A key is a group of accounts, whose state is read and written once for each micro-batch. It holds the accounts with
    an excess above 0.
    """

    def __init__(self, allowance: int, limit: int):
        self.allowance, self.limit = allowance, limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.excesses = handle.getValueState("excesses", "accounts array<long>, excesses array<decimal(38,0)>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        accounts, excesses = self.excesses.get() or ((), ())
        open_excess, alerts = dict(zip(accounts, map(int, excesses), strict=True)), []
        arrived = pd.concat(list(rows), ignore_index=True).sort_values(["timestamp", "partition", "offset"], ignore_index=True)
        for place, (account, amount) in enumerate(zip(arrived["account_id"].tolist(), arrived["amount"].tolist(), strict=True)):
            excess = open_excess.pop(account, 0) + amount - self.allowance
            if excess > self.limit:
                alerts.append((place, Decimal(excess)))
            elif excess > 0:
                open_excess[account] = excess
        self.excesses.update((list(open_excess), [Decimal(excess) for excess in open_excess.values()]))
        if alerts:
            raised = arrived.iloc[[place for place, _ in alerts]]
            yield raised[["partition", "offset", "account_id", "transaction_time"]].assign(excess=[value for _, value in alerts])


def overspending(transactions: DataFrame, allowance: int = 500, limit: int = 5000, groups: int = 1024) -> DataFrame:
    """Alerts of :class:`Overspending` for a stream of decoded transactions, each once, in order of arrival.

    Accounts are dealt to ``groups`` groups, a number that must stay the same for a checkpoint.
    """
    group = F.pmod(F.xxhash64("account_id"), F.lit(groups)).alias("account_group")
    rows = transactions.select(group, "account_id", "partition", "offset", "timestamp", "amount", "transaction_time")
    return process_keyed(
        rows, ["account_group"], Overspending(allowance, limit),
        "partition int, offset long, account_id long, transaction_time timestamp, excess decimal(20,0)")
