"""Running folds with a user's function on streams.

The fold of each key is carried from one micro-batch to the next in a table.
Within a micro-batch the rows of most keys are folded in one go. Those of a key
with very many are folded in chunks by many tasks, as in
:mod:`streamlytics.operators.folds`, so a hot key doesn't fill one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlytics.operators.folds import Combine, running_fold

LARGE_KEY = 100_000  # a key with more rows in a micro-batch is cut into chunks


def _with_large_keys(rows: DataFrame, batch: DataFrame, keys: Sequence[str], chunk: Column, limit: int) -> DataFrame:
    """``rows`` with ``_is_large`` for keys that have more than ``limit`` rows in ``batch``, and ``_in_last`` outside their earlier chunks."""
    sizes = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.max(chunk).alias("_last_chunk")).where(F.col("_rows") > limit)
    large = sizes.select(*(F.col(key).alias(f"_of_{key}") for key in keys), "_last_chunk", "_rows")
    # At most one key for each ``limit`` rows: few enough for every task to know.
    marked = rows.join(F.broadcast(large), reduce(and_, (F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys)), "left")
    is_large = F.col("_rows").isNotNull()
    return marked.withColumns({"_is_large": is_large, "_in_last": ~is_large | F.col("_chunk_of").eqNullSafe(F.col("_last_chunk"))})


def start_running_fold(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, state: Mapping[str, Column], combine: Combine,
    sink: Callable[[DataFrame, int], None], carried: str, checkpoint: str, trigger: Mapping[str, object] | None = None,
    large_key: int = LARGE_KEY,
) -> StreamingQuery:
    """Give ``sink`` every row with ``before_<name>`` and ``after_<name>``, the key's fold without and with the row.

    The arguments up to ``combine`` are those of :func:`streamlytics.operators.folds.running_fold`; rows must arrive in
    ``order``, micro-batch by micro-batch. Folder ``carried`` gets the folds of all keys after each micro-batch, under
    its number. A replayed micro-batch starts from the folds before it, so ``sink`` gets the same rows again. Keys with
    more than ``large_key`` rows in a micro-batch are cut at ``chunk`` borders.
    """
    def fold_batch(batch: DataFrame, number: int) -> None:
        spark, inputs = batch.sparkSession, {name: f"_in_{name}" for name in state}
        new = batch.withColumns({inputs[name]: column for name, column in state.items()}).withColumns({"_chunk_of": chunk, "_is_new": F.lit(True)})
        if number:  # a key's carried fold goes before its rows
            earlier = spark.read.schema(new.select(*keys, *inputs.values()).schema).parquet(f"{carried}/batch={number - 1}")
            new = new.unionByName(earlier.withColumn("_is_new", F.lit(False)), allowMissingColumns=True)
        folds = [f"{side}_{name}" for side in ("before", "after") for name in state]
        folded = running_fold(
            _with_large_keys(new, batch, keys, chunk, large_key), keys, ["_is_new", *order], F.col("_chunk_of"),
            {name: F.col(column) for name, column in inputs.items()}, combine,
            whole=~F.col("_is_large"), keep=[*batch.columns, "_is_new", "_in_last"], ends="_ends")
        folded = folded.select(*batch.columns, *folds, "_is_new", (F.col("_ends") & F.col("_in_last")).alias("_is_latest")).persist()
        latest = folded.where("_is_latest").select(*keys, *(F.col(f"after_{name}").alias(column) for name, column in inputs.items()))
        latest.write.mode("overwrite").parquet(f"{carried}/batch={number}")
        sink(folded.where("_is_new").select(*batch.columns, *folds), number)
        folded.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()
