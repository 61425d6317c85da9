"""Grouped totals and ranked top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_sum(df: DataFrame, keys: Sequence[str | Column], value: str, name: str | None = None) -> DataFrame:
    """``GROUP BY keys`` with the sum of ``value`` (null when every value is null).

    Works on batch frames and, in ``update`` output mode, on streams: each
    emitted row carries the key's new total, not a delta.
    """
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``order`` must break every tie. Spark plans ``orderBy().limit()`` as a
    per-partition top-k followed by a merge of at most ``k`` rows per task, so
    no task ever holds more than ``k`` candidates from another.
    """
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
