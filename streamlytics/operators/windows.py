"""Tumbling windows, unkeyed window maxima and late-row accounting.

Windows are aligned to the epoch and use Spark's ``window`` grouping, so the
same call works on a batch frame and on a watermarked stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.functions.time import MICROS_PER_SECOND, floor_time


def tumbling(
    df: DataFrame,
    time_col: str,
    seconds: int,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    start_name: str = "window_start",
    end_name: str = "window_end",
) -> DataFrame:
    """Aggregate per tumbling window ``[start, end)`` of ``seconds`` and per key.

    Partial aggregates are combined before the shuffle, so a hot key or a busy
    window costs one pre-aggregated row per map task.
    """
    grouped = df.groupBy(F.window(F.col(time_col), f"{seconds} seconds").alias("_w"), *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c != "_w"]
    return grouped.select(
        F.col("_w.start").alias(start_name), F.col("_w.end").alias(end_name), *rest
    )


def window_max_by(
    df: DataFrame,
    time_col: str,
    seconds: int,
    value_col: str,
    tie_col: str,
    start_name: str = "window_start",
    end_name: str = "window_end",
) -> DataFrame:
    """The whole row with the largest ``value_col`` in each unkeyed tumbling window.

    Ties go to the smallest ``tie_col`` (the earliest arrival). Rows whose
    value is null are never chosen. ``max_by`` is a mergeable aggregate, so
    each map task sends one candidate per window to the shuffle.
    """
    cols = df.columns
    ranked = df.where(F.col(value_col).isNotNull())
    best = ranked.groupBy(F.window(F.col(time_col), f"{seconds} seconds").alias("_w")).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(value_col), -F.col(tie_col))).alias("_best")
    )
    return best.select(
        F.col("_w.start").alias(start_name), F.col("_w.end").alias(end_name), *[F.col(f"_best.{c}").alias(c) for c in cols]
    )


def flag_late(
    df: DataFrame,
    event_col: str,
    window_seconds: int,
    delay_seconds: float,
    arrival: Sequence[str],
    flag_name: str = "is_late",
) -> DataFrame:
    """Mark rows that arrive after their tumbling window was closed by a watermark.

    A row is late when some row arriving strictly earlier (in ``arrival``
    order, which must be a total order) has an event time of at least its
    window end plus ``delay_seconds``. This is the row-by-row outcome of a
    bounded-disorder watermark.

    Rather than scanning all rows in one global order, each row is summarised
    by the latest window it closes; the first arrival that closes each window
    is a suffix minimum over a table with one row per window, which stays small
    however large the input is. Rows then join that table by window start, and
    adaptive execution broadcasts it once its real size is known.
    """
    length = window_seconds * MICROS_PER_SECOND
    delay = int(round(delay_seconds * MICROS_PER_SECOND))
    arrive = F.struct(*[F.col(c) for c in arrival])
    ev = F.unix_micros(F.col(event_col))
    base = df.withColumn("_arrive", arrive).withColumn(
        "_start", ev - F.pmod(ev, F.lit(length))
    )
    # A row with event time e closes every window whose start is at most
    # e - delay - length. One pass lists, per window start, both the windows
    # rows fall in and the first arrival that closes each window.
    closed_upto = ev - F.lit(delay + length)
    arrive_type = base.select("_arrive").schema["_arrive"].dataType
    marks = base.where(F.col(event_col).isNotNull()).select(
        F.explode(
            F.array(
                F.struct(F.col("_start").alias("_k"), F.lit(None).cast(arrive_type).alias("_first")),
                F.struct((closed_upto - F.pmod(closed_upto, F.lit(length))).alias("_k"), F.col("_arrive").alias("_first")),
            )
        ).alias("_m")
    ).select("_m._k", "_m._first")
    per_start = marks.groupBy("_k").agg(F.min("_first").alias("_first"))
    # The suffix minimum is taken within each day, in parallel, and then over days.
    per_start = per_start.withColumn("_day", F.floor(F.col("_k") / (86_400 * MICROS_PER_SECOND)))
    of_day = Window.partitionBy("_day").orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = per_start.groupBy("_day").agg(F.min("_first").alias("_of_day")).select("_day", F.min("_of_day").over(later_days).alias("_later"))
    first_close = per_start.withColumn("_in_day", F.min("_first").over(of_day)).join(days, "_day").select(
        "_k", F.least("_in_day", "_later").alias("_closed_by"))
    flagged = base.join(first_close, base["_start"] == first_close["_k"], "left").withColumn(
        flag_name, F.coalesce(F.col("_arrive") > F.col("_closed_by"), F.lit(False))
    )
    return flagged.drop("_arrive", "_start", "_k", "_closed_by")


def window_bounds(ts: Column, seconds: int) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned tumbling window holding ``ts``."""
    start = floor_time(ts, seconds)
    return start, F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * MICROS_PER_SECOND))
