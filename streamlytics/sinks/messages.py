"""Message-topic sinks: publish ``key``/``value`` rows to Kafka or to a folder.

Kafka delivery from Spark is at least once: a retried task or replayed batch
may publish a message again. The folder form writes the same ``key, value``
rows as Parquet, for environments without a broker and for tests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, key: str | None = None, value: str = "value") -> DataFrame:
    """``key`` (binary, null when unkeyed) and ``value`` (binary) columns for publishing."""
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), F.col(value).cast("binary").alias("value"))


def publish(
    messages: DataFrame,
    topic: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    folder: str | None = None,
) -> None:
    """Publish a batch of messages to a Kafka topic, or append them to ``folder``."""
    if kafka_options is not None:
        writer = messages.write.format("kafka").option("topic", topic)
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
    elif folder is not None:
        messages.write.mode("append").parquet(folder)
    else:
        raise ValueError("give kafka_options or folder")


def console(df: DataFrame, rows: int = 20) -> None:
    """Print rows, as the print sink does (for demos; it collects ``rows`` rows)."""
    df.show(rows, truncate=False)
