"""Message-topic inputs: broker reads and captured topic tables.

A topic table has the columns of a broker read: ``key``, ``value`` (binary),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
``(topic, partition, offset)`` names one message; a capture that was restarted
may hold the same message twice, as identical rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_ID = ("topic", "partition", "offset")

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def distinct_messages(df: DataFrame) -> DataFrame:
    """Keep one row per message ``(topic, partition, offset)``.

    Copies are identical rows, so any survivor is right. Callers narrow the
    frame to the columns they need first, which keeps the shuffle this causes
    small; the key is spread evenly, so no single message id is hot.
    """
    return df.dropDuplicates(list(MESSAGE_ID))


def message_block() -> Column:
    """The number of the block of 64 consecutive offsets that a message is in."""
    return F.shiftright("offset", 6)


def message_bit() -> Column:
    """The message's own bit among the 64 of its block; copies of a message share it."""
    return F.expr("shiftleft(1L, cast(pmod(offset, 64) as int))")


def kafka_source(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    streaming: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic (needs the Spark Kafka connector on the classpath).

    Returns the broker columns of :data:`TOPIC_SCHEMA`; ``starting_offsets`` is
    ``earliest``, ``latest`` or Kafka's per-partition JSON.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])


def from_offsets(df: DataFrame, starts: Mapping[int, str | int] | None = None) -> DataFrame:
    """Messages at or after a start position per partition, each exactly once.

    ``starts`` maps a partition to ``"earliest"``, ``"latest"`` or the first
    offset to read; partitions not named start at earliest. ``latest`` skips
    everything already present in that partition.
    """
    starts = dict(starts or {})
    cond: Column = F.lit(True)
    latest = [p for p, s in starts.items() if s == "latest"]
    numeric = {p: int(s) for p, s in starts.items() if s not in ("earliest", "latest")}
    if numeric:
        start_col = F.coalesce(
            F.element_at(F.create_map(*[x for p, o in numeric.items() for x in (F.lit(p), F.lit(o))]), F.col("partition")),
            F.lit(None).cast("bigint"),
        )
        cond = cond & (start_col.isNull() | (F.col("offset") >= start_col))
    if latest:
        cond = cond & ~F.col("partition").isin(latest)
    picked = df.where(cond).select("topic", "partition", "offset", "key", "value", "timestamp")
    return distinct_messages(picked)
