"""Search-index sinks: bulk-index JSON documents, appended or upserted by id.

Bulk request bodies are built per partition with ``mapInPandas`` (Arrow
batches, no shuffle) in chunks of ``actions_per_request`` actions, and sent by
the executors that built them. The transport is separate from payload
building: :func:`send_bulk` posts bodies to an index's ``_bulk`` endpoint,
while :func:`store_bulk` keeps them in a folder for inspection and tests.
"""

from __future__ import annotations

import json
import time
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BODY_SCHEMA = "body string, actions int"


def bulk_actions(docs: DataFrame, index: str, id_col: Column | None = None, doc_cols: list[str] | None = None) -> DataFrame:
    """One NDJSON action pair per document.

    With ``id_col`` the action names the document id, so a later document with
    the same id overwrites it (an upsert carrying totals); without it the index
    assigns ids and delivery is at least once.
    """
    cols = doc_cols or [c for c in docs.columns if c != "_id"]
    meta = {"_index": F.lit(index)}
    if id_col is not None:
        meta["_id"] = id_col
    action = F.to_json(F.struct(F.struct(*[v.alias(k) for k, v in meta.items()]).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return docs.select(F.concat_ws("\n", action, source).alias("action"))


def _chunker(size: int):
    def chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffered: list[str] = []
        for frame in batches:
            buffered.extend(frame["action"].tolist())
            while len(buffered) >= size:
                head, buffered = buffered[:size], buffered[size:]
                yield pd.DataFrame({"body": ["\n".join(head) + "\n"], "actions": [len(head)]})
        if buffered:
            yield pd.DataFrame({"body": ["\n".join(buffered) + "\n"], "actions": [len(buffered)]})

    return chunk


def bulk_bodies(actions: DataFrame, actions_per_request: int = 10) -> DataFrame:
    """Group each partition's actions into request bodies of at most ``actions_per_request``."""
    return actions.mapInPandas(_chunker(actions_per_request), BODY_SCHEMA)


def send_bulk(bodies: DataFrame, endpoint: str, retries: int = 3, backoff_seconds: float = 1.0) -> None:
    """POST every body to ``endpoint`` (``http://host:9200/_bulk``) from the executors."""

    def post(rows) -> None:
        for row in rows:
            for attempt in range(retries + 1):
                req = urllib.request.Request(
                    endpoint, data=row.body.encode("utf-8"), headers={"Content-Type": "application/x-ndjson"}
                )
                try:
                    with urllib.request.urlopen(req, timeout=60) as resp:
                        reply = json.loads(resp.read() or b"{}")
                    if reply.get("errors"):
                        raise RuntimeError(f"bulk request rejected: {str(reply)[:500]}")
                    break
                except OSError:
                    if attempt == retries:
                        raise
                    time.sleep(backoff_seconds * (2**attempt))

    bodies.foreachPartition(post)


def store_bulk(bodies: DataFrame, folder: str, batch_id: int = 0) -> None:
    """Keep bodies in ``folder`` instead of sending them, all of a batch or none.

    Each write goes to a place of its own and counts once it is listed in ``folder/commits``, by one small file. A
    failed write is never listed; a replayed batch takes the place of the earlier one.
    """
    written = f"write-{uuid.uuid4().hex}"
    bodies.write.parquet(f"{folder}/bodies/written={written}")
    commit = bodies.sparkSession.range(1, numPartitions=1).select(
        F.lit(int(batch_id)).alias("batch_id"), F.lit(written).alias("written"), F.current_timestamp().alias("at"))
    commit.write.mode("append").parquet(f"{folder}/commits")


def deliver_bulk(bodies: DataFrame, target: str, batch_id: int = 0) -> None:
    """Send bodies to ``target`` if it is a bulk address (``http://host:9200/_bulk``), else keep them in that folder."""
    if target.startswith(("http://", "https://")):
        send_bulk(bodies, target)
    else:
        store_bulk(bodies, target, batch_id)


def stored_documents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The index content a folder of stored bodies describes: the last document per id.

    Actions without an id are all kept. ``schema`` is the DDL of the documents.
    """
    commits = spark.read.parquet(f"{folder}/commits").groupBy("batch_id").agg(F.max_by("written", "at").alias("written"))
    bodies = spark.read.parquet(f"{folder}/bodies").withColumn("_body", F.monotonically_increasing_id()).join(commits, "written")
    lines = F.split(F.rtrim(F.col("body"), F.lit("\n")), "\n")
    pairs = F.arrays_zip(F.filter(lines, lambda _, i: i % 2 == 0).alias("meta"), F.filter(lines, lambda _, i: i % 2 == 1).alias("doc"))
    joined = bodies.select("batch_id", "_body", F.posexplode(pairs).alias("_pos", "_pair")).select(
        "batch_id", "_body", "_pos", F.get_json_object("_pair.meta", "$.index._id").alias("_id"), F.from_json("_pair.doc", schema).alias("doc"))
    order = F.struct("batch_id", "_body", "_pos")
    with_id = joined.where(F.col("_id").isNotNull()).groupBy("_id").agg(F.max_by("doc", order).alias("doc"))
    without_id = joined.where(F.col("_id").isNull()).select("_id", "doc")
    return with_id.unionByName(without_id).select("_id", "doc.*")
