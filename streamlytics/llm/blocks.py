"""Documents in blocks that share a dictionary.

Some statistics need what the whole corpus says about every word or token pair of a document. Sending a row for
each of them is costly, and a common word would fill one task. Here a task packs a few million words of text into
a block and lists each distinct item of the block once, with its count. Spark adds up the items over all blocks,
and ``answered`` brings the totals back to the blocks, where the documents' own figures are worked out.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.session import run_folder

#: Words of text from which a block is full; a longer document is a block by itself.
BLOCK_WORDS = 4_000_000


class Block(Protocol):
    """Collects documents; ``items`` lists the distinct items in order of their slot, ``docs`` packs the rest."""

    words: int

    def add(self, batch: pa.RecordBatch) -> None: ...

    def items(self) -> dict[str, pa.Array]: ...

    def docs(self) -> bytes: ...


def pack(**arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return zstandard.compress(out.getvalue(), 3)


def unpack(data: bytes) -> Mapping[str, np.ndarray]:
    return np.load(io.BytesIO(zstandard.decompress(data)))


def ids_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids, 0 where null, and which of them are null."""
    return column.fill_null(0).to_numpy(zero_copy_only=False), column.is_null().to_numpy(zero_copy_only=False)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the consecutive stretches of ``values`` that end before ``ends``; empty stretches sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder and read from there."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def in_blocks(docs: DataFrame, start: Callable[[], Block], items: str, limit: int = BLOCK_WORDS) -> DataFrame:
    """Pack ``docs`` into blocks made by ``start``.

    Returns a saved table with two kinds of rows for each ``block``: its items with their ``slot`` and the columns
    that the schema ``items`` names, and one row with ``docs``, the packed documents.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, None

        def flush() -> Iterator[pa.RecordBatch]:
            columns = block.items()
            n = len(next(iter(columns.values())))
            numbers = pa.array(np.full(n, number), pa.int64())
            table = pa.table({"block": numbers, "slot": pa.array(np.arange(n), pa.int32()), **columns, "docs": pa.nulls(n, pa.binary())})
            yield from table.to_batches(max_chunksize=100_000)
            last = {name: pa.nulls(1, column.type) for name, column in columns.items()}
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "slot": pa.nulls(1, pa.int32()), **last, "docs": pa.array([block.docs()], pa.binary())})

        for batch in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            block = block or start()
            block.add(batch)
            if block.words >= limit:
                yield from flush()
                number, block = number + 1, None
        if block:
            yield from flush()

    return saved(docs.mapInArrow(rows, f"block long, slot int, {items}, docs binary"), "blocks")


def answered(blocks: DataFrame, answers: DataFrame, finish: Callable[[bytes, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Rows that ``finish`` makes of each block's packed documents and its ``answers``, a table with block and slot."""
    def one(docs: pa.Table, found: pa.Table) -> pa.Table:
        table = finish(docs.column("docs")[0].as_py(), found)
        return pa.Table.from_batches(table.to_batches(max_chunksize=100_000), table.schema)

    packed = blocks.where("slot is null").select(F.col("block").alias("block"), "docs")  # a column of its own, as answers have it too
    return packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(one, schema)


def by_slot(found: pa.Table, name: str, n: int, dtype: type = np.int64) -> np.ndarray:
    """A column of answers in order of slot, 0 for slots without an answer."""
    values = np.zeros(n, dtype)
    if found.num_rows:
        values[found.column("slot").to_numpy()] = found.column(name).to_numpy()
    return values
