"""Aggregates with a user's own accumulator, combined in each task before the shuffle.

Where Spark has an aggregate for the job, or one can be put together from its
expressions, that is faster.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MAX_STATES = 100_000


class Accumulator(Protocol):
    """What one group has added up to so far, as any value that can be pickled."""

    def create(self) -> Any:
        """The state of a group without rows."""

    def add(self, state: Any, *values: Any) -> Any:
        """The state with one more row."""

    def merge(self, state: Any, other: Any) -> Any:
        """The state of two parts of a group together; their order must not matter."""

    def result(self, state: Any) -> tuple:
        """The values of the result's columns."""


def _rows(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names), strict=True)


def accumulate(df: DataFrame, keys: Sequence[str], values: Sequence[str], accumulator: Accumulator, result: str,
               max_states: int = MAX_STATES) -> DataFrame:
    """One row per group of ``keys`` with the columns of ``result`` (DDL), from the columns ``values`` of its rows.

    Each task sends one state per group to the shuffle, or several if it meets more than ``max_states`` groups, so
    a hot key costs as many states as there are tasks. Null is a key like any other.
    """
    keys, values = list(keys), list(values)
    key_fields = [df.schema[name] for name in keys]
    result_schema = T.StructType.fromDDL(result)
    result_types = list(to_arrow_schema(result_schema))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        schema = None

        def packed() -> pa.RecordBatch:
            rows = [dict(zip(schema.names, (*key, pickle.dumps(state)), strict=True)) for key, state in states.items()]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            schema = pa.schema([*(batch.schema.field(name) for name in keys), pa.field("_state", pa.binary())])
            for key, row in zip(_rows(batch, keys), _rows(batch, values), strict=True):
                states[key] = accumulator.add(states[key] if key in states else accumulator.create(), *row)
            if len(states) > max_states:
                yield packed()
                states.clear()
        if states:
            yield packed()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = schema = None

        def results(groups: list[tuple]) -> pa.RecordBatch:
            rows = [dict(zip(schema.names, (*key, *accumulator.result(state)), strict=True)) for key, state in groups]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            schema = pa.schema([*(batch.schema.field(name) for name in keys), *result_types])
            done = []
            for key, (packed,) in zip(_rows(batch, keys), _rows(batch, ["_state"]), strict=True):
                if key == current:
                    state = accumulator.merge(state, pickle.loads(packed))
                    continue
                if current is not None:
                    done.append((current, state))
                current, state = key, pickle.loads(packed)
            if done:
                yield results(done)
        if current is not None:
            yield results([(current, state)])

    parts = df.select(*dict.fromkeys([*keys, *values])).mapInArrow(part, T.StructType([*key_fields, T.StructField("_state", T.BinaryType())]))
    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(finish, T.StructType([*key_fields, *result_schema.fields]))
