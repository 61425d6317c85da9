"""Ordered per-key scans: running totals, previous and next rows.

Running results depend on order, so each call names a key, a total order
within the key and a *chunk*: a coarse, order-preserving bucket such as
``seq div 1,000,000`` or the hour of an event time. Rows are scanned inside
``(key, chunk)`` groups in parallel, and a second, much smaller scan over one
row per chunk carries totals and neighbours across chunk borders. A key that
holds a third of all rows is therefore split over many tasks instead of
landing on one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _add(a: Column, b: Column) -> Column:
    """Sum of two nullable totals: null only when both are null, as SQL ``sum`` is."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    running: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    preceding: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-key running sums and next/previous-row values in ``order``.

    ``running`` maps an output name to an expression summed over the key's rows
    up to and including the current one (null until the first non-null term).
    ``following`` and ``preceding`` map an output name to an expression read
    from the key's next or previous row (null at the ends). ``chunk`` must
    not decrease along ``order``.
    """
    running = dict(running or {})
    following = dict(following or {})
    preceding = dict(preceding or {})
    part = [*keys, "_chunk"]
    sort = [F.col(c) for c in order]

    base = df.withColumn("_chunk", chunk)
    for name, expr in running.items():
        base = base.withColumn(f"_r_{name}", expr)
    for name, expr in following.items():
        base = base.withColumn(f"_f_{name}", expr)
    for name, expr in preceding.items():
        base = base.withColumn(f"_p_{name}", expr)

    w_rows = Window.partitionBy(*part).orderBy(*sort)
    w_upto = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base
    for name in running:
        local = local.withColumn(f"_lr_{name}", F.sum(f"_r_{name}").over(w_upto))
    for name in following:
        local = local.withColumn(f"_lf_{name}", F.lead(f"_f_{name}").over(w_rows))
    for name in preceding:
        local = local.withColumn(f"_lp_{name}", F.lag(f"_p_{name}").over(w_rows))
    if following:
        local = local.withColumn("_lf_last", F.lead(F.lit(True)).over(w_rows).isNull())
    if preceding:
        local = local.withColumn("_lp_first", F.lag(F.lit(True)).over(w_rows).isNull())

    order_key = F.struct(*sort)
    chunk_aggs = [F.sum(f"_r_{n}").alias(f"_t_{n}") for n in running]
    if following:
        chunk_aggs.append(F.min_by(F.struct(*[F.col(f"_f_{n}").alias(n) for n in following]), order_key).alias("_head"))
    if preceding:
        chunk_aggs.append(F.max_by(F.struct(*[F.col(f"_p_{n}").alias(n) for n in preceding]), order_key).alias("_tail"))
    if not chunk_aggs:
        return df

    per_chunk = local.groupBy(*part).agg(*chunk_aggs)
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    carried = per_chunk.select(
        *part,
        *[F.sum(f"_t_{n}").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_c_{n}") for n in running],
        *([F.lead("_head").over(w_chunks).alias("_next_head")] if following else []),
        *([F.lag("_tail").over(w_chunks).alias("_prev_tail")] if preceding else []),
    )
    joined = local.join(carried, on=part, how="left")
    out = joined
    for name in running:
        out = out.withColumn(name, _add(F.col(f"_lr_{name}"), F.col(f"_c_{name}")))
    for name in following:
        out = out.withColumn(
            name, F.when(F.col("_lf_last"), F.col(f"_next_head.{name}")).otherwise(F.col(f"_lf_{name}"))
        )
    for name in preceding:
        out = out.withColumn(
            name, F.when(F.col("_lp_first"), F.col(f"_prev_tail.{name}")).otherwise(F.col(f"_lp_{name}"))
        )
    helpers = [c for c in out.columns if c.startswith(("_r_", "_f_", "_p_", "_lr_", "_lf_", "_lp_", "_c_"))]
    helpers += [c for c in ("_chunk", "_next_head", "_prev_tail") if c in out.columns]
    return out.drop(*helpers)


def seq_chunk(col: str, size: int = 1 << 20) -> Column:
    """Chunk of an integer arrival sequence: ``col div size``."""
    return F.floor(F.col(col) / F.lit(size)).cast("bigint")


def time_chunk(col: str, seconds: int = 3600) -> Column:
    """Chunk of an event time: whole ``seconds`` since the epoch."""
    micros = F.unix_micros(F.col(col))
    return F.floor(micros / F.lit(seconds * 1_000_000)).cast("bigint")
