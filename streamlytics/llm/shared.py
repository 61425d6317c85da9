"""Helpers of the text operators: tables, words and their hashes, lineage cuts, cells of large groups."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.session import checkpoint_root

#: Lower-cases A-Z and turns every ASCII byte that is no digit or letter into a space; bytes of other characters stay.
_ALNUM = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df``, saved in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def alnum_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters (A-Z lower-cased) and non-ASCII characters of UTF-8 text; null has none."""
    return text.translate(_ALNUM).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z lower-cased; null has none."""
    return text.lower().split() if text else []


class WordMap(dict):
    """A word's value by ``compute``, remembered for a bounded number of words."""

    def __init__(self, compute: Callable[[bytes], float], limit: int = 200_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value

    def array(self, words: list[bytes], dtype: type) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype, len(words))


def word_codes() -> WordMap:
    """64-bit hashes of words."""
    return WordMap(xxhash.xxh64_intdigest)


def as_bytes(name: str = "text") -> Column:
    """A text column as UTF-8 bytes, which Python tasks split faster than str."""
    return F.col(name).cast("binary").alias(name)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal neighbours."""
    if not len(values):
        return np.zeros(0, int), np.zeros(0, int)
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [len(values)]])


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold every row of their keys, from batches sorted by the 64-bit ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and keys[0] != held[-1].column(key)[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def in_cells(rows: DataFrame, key: str, item: str, weight: Column, limit: int) -> DataFrame:
    """Deal groups to cells of bounded weight in which any two rows of a group meet.

    A group (rows of one ``key``) whose summed ``weight`` is within ``limit`` is one cell. A heavier one is cut
    into chunks by a hash of ``item``, and each pair of chunks becomes a cell, so no task holds a whole large
    group. Adds ``cell`` (hash of group and chunk pair) and ``side``: 0 in a cell of one chunk, else 1 or 2.
    """
    chunks = rows.groupBy(key).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("n_chunks"))
    chunk = F.pmod(F.xxhash64(item), F.greatest(F.col("n_chunks"), F.lit(1))).cast("int")
    return (
        rows.join(chunks, key)
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_chunks"), F.lit(1)) - 1)))
        .withColumn("cell", F.xxhash64(key, F.least("chunk", "other"), F.greatest("chunk", "other")))
        .withColumn("side", F.when(F.col("chunk") == F.col("other"), 0).when(F.col("chunk") < F.col("other"), 1).otherwise(2))
        .drop("n_chunks", "chunk", "other")
    )


def reached(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For items 0 to n-1, the first item of the connected group each belongs to.

    ``near(x, rest)`` tells which of ``rest`` are linked to x. Items already reached are never compared again, so
    tight groups take time in proportion to their size.
    """
    first, rest = np.arange(n), np.arange(n)
    while rest.size:
        start, rest = rest[0], rest[1:]
        queue = [start]
        while queue and rest.size:
            linked = near(queue.pop(), rest)
            if linked.any():
                found = rest[linked]
                first[found] = start
                queue.extend(found)
                rest = rest[~linked]
    return first


def kth_largest(df: DataFrame, name: str, k: int) -> float:
    """The k-th largest value of a double column: histograms narrow the range, then one small sort ends the search."""
    low, high = df.agg(F.min(name), F.max(name)).first()
    if k <= 0 or low is None:
        return math.inf
    while low < high:
        step = (high - low) / 1000
        inside = df.where(F.col(name).between(low, high))
        slot = F.least(F.floor((F.col(name) - low) / step), F.lit(999)) if step else F.lit(0)
        counts = inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(name), F.max(name))
        for _, n, slot_low, slot_high in sorted(counts.collect(), reverse=True):
            if k <= n:
                break
            k -= n
        else:
            return low
        if n <= 10_000:
            top = df.where(F.col(name).between(slot_low, slot_high)).orderBy(F.desc(name)).limit(k)
            return top.agg(F.min(name)).first()[0]
        if (slot_low, slot_high) == (low, high):
            return low
        low, high = slot_low, slot_high
    return low
