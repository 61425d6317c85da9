"""Row-level transforms: one-in one-out maps, filters, stream splits and loops."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlytics.session import run_folder

StepFn = Callable[[DataFrame], DataFrame]


def map_values(df: DataFrame, **exprs: Column) -> DataFrame:
    """One row in, one row out: replace or add the named columns."""
    return df.withColumns(exprs)


def split_stream(df: DataFrame, branches: Mapping[str, Column]) -> dict[str, DataFrame]:
    """Route one frame to named branches by predicate (a row may match several).

    Each branch is a filter of the same plan. To read the input once for all
    branches, tag rows with a branch column and write one partitioned output,
    or persist the input inside ``foreachBatch`` on streams.
    """
    return {name: df.where(cond) for name, cond in branches.items()}


def countdown(seeds: DataFrame, seed_col: str, step_name: str = "step") -> DataFrame:
    """The subtract-one feedback loop, unrolled: every step of every seed at once.

    Each round maps ``v`` to ``v - 1`` and emits it; results above zero go round
    again. The step comes before the test, so a seed ``s`` yields ``max(s, 1)``
    rows and only the last has ``is_exit``. As the step is affine and the exit
    test monotone, round ``i`` of a seed is ``seed - i``, so all rounds are one
    ``sequence`` expansion with no driver-side loop and no round limit.
    """
    s = F.col(seed_col)
    steps = F.explode(F.sequence(F.lit(1), F.greatest(s, F.lit(1)))).alias(step_name)
    expanded = seeds.select("*", steps)
    value = (s - F.col(step_name)).cast("int")
    return expanded.select(
        *[c for c in seeds.columns],
        F.col(step_name).cast("int").alias(step_name),
        value.alias("value"),
        (value <= 0).alias("is_exit"),
    )


def iterate(
    seed: DataFrame,
    step: StepFn,
    feed_back: Callable[[DataFrame], Column],
    max_rounds: int | None = None,
    new_by: Sequence[str] | None = None,
) -> DataFrame:
    """General feedback loop for steps with no closed form.

    Round ``i`` applies ``step`` to the rows fed back by round ``i - 1`` (the
    seed first) and emits all its rows with ``round = i``; rows for which
    ``feed_back`` holds go round again. The loop ends when nothing is fed back
    or after ``max_rounds``. With ``new_by``, rows whose values in these columns
    an earlier round emitted are dropped, so a search of a graph with cycles ends.

    Each round is written once under the session's checkpoint folder and read
    from there, by the next round and by the result. Only an emptiness check
    reaches the driver. Inside ``foreachBatch`` the loop runs per micro-batch.
    """
    spark, folder, rounds = seed.sparkSession, run_folder(seed.sparkSession, "iterate"), 0
    live = seed
    while True:
        rounds += 1
        out = step(live)
        if new_by:
            out = out.dropDuplicates(list(new_by))
            if rounds > 1:
                seen = emitted.select(*(F.col(name).alias(f"_seen_{name}") for name in new_by))
                same = [F.col(name).eqNullSafe(F.col(f"_seen_{name}")) for name in new_by]
                out = out.join(seen, same, "left_anti")
        out.write.parquet(f"{folder}/round={rounds}")
        emitted = spark.read.schema(T.StructType([*out.schema.fields, T.StructField("round", T.IntegerType())])).parquet(folder)
        live = spark.read.schema(out.schema).parquet(f"{folder}/round={rounds}")
        live = live.where(feed_back(live))
        if rounds == max_rounds or live.isEmpty():
            return emitted
