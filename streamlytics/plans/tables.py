"""Named tables over sources: declare once, query by name in SQL or the DataFrame API.

A declaration binds a frame (batch or streaming) to a view name, optionally
with an event-time watermark. Queries over a streaming view stay streaming.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def declare_table(df: DataFrame, name: str, event_time: str | None = None, watermark: str | None = None) -> DataFrame:
    """Register ``df`` as temporary view ``name``, with a watermark if given.

    ``withWatermark`` only bounds state on streams; on a bounded frame it is a
    no-op, so one declaration serves both.
    """
    if event_time and watermark:
        df = df.withWatermark(event_time, watermark)
    df.createOrReplaceTempView(name)
    return df


def sql_over(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Expose ``df`` as ``view`` and run ``query`` against it; streams give streams back."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)


def start_table(stream: DataFrame, name: str, checkpoint: str, trigger: Mapping[str, object] | None = None,
                path: str | None = None) -> StreamingQuery:
    """Append a stream to the catalog table ``name``, which is created if missing, each row once.

    The table's files go to ``path``, or to the warehouse. Any session that shares the catalog can query the table
    while it grows, or follow it with :func:`stream_table`.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return (writer.option("path", path) if path else writer).toTable(name)


def stream_table(spark: SparkSession, name: str, event_time: str | None = None, watermark: str | None = None) -> DataFrame:
    """The rows of catalog table ``name`` as a stream, those there already first, with a watermark if given."""
    stream = spark.readStream.table(name)
    return stream.withWatermark(event_time, watermark) if event_time and watermark else stream
