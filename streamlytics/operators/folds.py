"""Folds with a user's own function, split over tasks within a key.

A fold is given as ``state``, the columns that stand for one row, and
``combine``, a function of two such tuples, the earlier stretch of rows first.
``combine`` must be associative, so that stretches of a key can be folded apart
and joined: a key that holds a third of all rows is cut at ``chunk`` borders.
Rows stream through a task in order, and only one state per key is held.
Where Spark has an aggregate for the job, that is faster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Combine = Callable[[tuple, tuple], tuple]


def _values(column: pa.Array) -> list:
    """The column's Python values; numbers go through numpy, many times faster than ``to_pylist``."""
    if column.null_count == len(column):
        return [None] * len(column)
    if column.null_count == 0 and (pa.types.is_integer(column.type) or pa.types.is_floating(column.type)):
        return column.to_numpy().tolist()
    return column.to_pylist()


def _tuples(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[tuple]:
    return zip(*(_values(batch.column(name)) for name in names), strict=True)


def _in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def _fields(df: DataFrame, names: Sequence[str]) -> list[T.StructField]:
    return [df.schema[name] for name in names]


def _reduced(df: DataFrame, keys: Sequence[str], order: Sequence[str], names: Sequence[str], combine: Combine) -> DataFrame:
    """One row per key with the combined state of its rows."""
    keys, names = list(keys), list(names)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = schema = None
        for batch in batches:
            schema = pa.schema([batch.schema.field(name) for name in (*keys, *names)])
            done = []
            for key, value in zip(_tuples(batch, keys), _tuples(batch, names), strict=True):
                if key == current:
                    state = combine(state, value)
                    continue
                if current is not None:
                    done.append(current + state)
                current, state = key, value
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, current + state, strict=True))], schema)

    return _in_order(df, keys, order).mapInArrow(reduce, T.StructType(_fields(df, [*keys, *names])))


def _scanned(df: DataFrame, keys: Sequence[str], order: Sequence[str], names: Sequence[str], combine: Combine) -> DataFrame:
    """Every row with its key's state without and with it, ``_before_*`` and ``_after_*``, in place of its own, and ``_ends`` for a key's last row."""
    keys, names = list(keys), list(names)
    kept = [f for f in df.schema.fields if f.name not in names]
    added = [T.StructField(f"_{side}_{f.name}", f.dataType) for side in ("before", "after") for f in _fields(df, names)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = held = None
        nothing = (None,) * len(names)

        def ended(next_begins: bool) -> pa.RecordBatch:
            columns, begins = held
            return pa.RecordBatch.from_arrays([*columns, pa.array([*begins[1:], next_begins])], [f.name for f in (*kept, *added)] + ["_ends"])

        for batch in batches:
            states, begins = [], []
            for key, value in zip(_tuples(batch, keys), _tuples(batch, names), strict=True):
                before = state if key == current else nothing
                state = value if before is nothing else combine(before, value)
                current = key
                states.append(before + state)
                begins.append(before is nothing)
            if not states:
                continue
            if held:  # whether a batch's last row ends its key shows in the next batch
                yield ended(begins[0])
            kinds = [batch.schema.field(name).type for name in names] * 2
            columns = [pa.array(values, kind) for values, kind in zip(zip(*states, strict=True), kinds, strict=False)]
            held = [batch.column(f.name) for f in kept] + columns, begins
        if held:
            yield ended(True)

    return _in_order(df, keys, order).mapInArrow(scan, T.StructType([*kept, *added, T.StructField("_ends", T.BooleanType())]))


def fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, state: Mapping[str, Column],
         combine: Combine) -> DataFrame:
    """One row per key: ``keys`` and the ``state`` columns folded over the key's rows in ``order``.

    ``order`` must be a total order, and ``chunk`` must not decrease along it.
    For a fold per window, name the window's start among ``keys``.
    """
    rows = df.select(*keys, *order, chunk.alias("_chunk"), *(column.alias(f"_s_{name}") for name, column in state.items()))
    names = [f"_s_{name}" for name in state]
    chunks = _reduced(rows, [*keys, "_chunk"], order, names, combine)
    return _reduced(chunks, keys, ["_chunk"], names, combine).select(*keys, *(F.col(f"_s_{name}").alias(name) for name in state))


def running_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, state: Mapping[str, Column],
                 combine: Combine, whole: Column | None = None, keep: Sequence[str] | None = None, ends: str | None = None) -> DataFrame:
    """Every row with ``before_<name>`` and ``after_<name>``: the key's fold up to the row, without and with it.

    ``before_*`` is null in a key's first row. A key whose rows are all ``whole`` isn't cut at ``chunk`` borders, which
    is faster for keys that fit one task; ``whole`` must be the same, and not null, in all rows of a key. ``keep`` names
    the columns to return, all by default. ``ends`` names a column to add that marks the last row of each chunk, or of
    each key that isn't cut. The other arguments are those of :func:`fold`.
    """
    names = [f"_s_{name}" for name in state]
    if whole is not None:
        chunk = F.when(~whole, chunk)
    keep = list(df.columns if keep is None else keep)
    rows = df.withColumn("_chunk", chunk).withColumns(dict(zip(names, state.values(), strict=True)))
    part = [*keys, "_chunk"]
    cut = rows if whole is None else rows.where(~whole)
    rows = rows.select(*dict.fromkeys([*keep, *keys, *order, "_chunk", *names]))
    chunks = _scanned(_reduced(cut, part, order, names, combine), keys, ["_chunk"], names, combine)
    # What a chunk starts from goes before its rows, as a row of its own.
    starts = chunks.where(F.col(f"_before_{names[0]}").isNotNull()).select(
        *part, F.lit(False).alias("_is_row"), *(F.col(f"_before_{name}").alias(name) for name in names))
    both = rows.withColumn("_is_row", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    scanned = _scanned(both, part, ["_is_row", *order], names, combine).where("_is_row")
    return scanned.select(*keep, *([F.col("_ends").alias(ends)] if ends else []), *(
        F.col(f"_{side}__s_{name}").alias(f"{side}_{name}") for side in ("before", "after") for name in state))
