"""Token counts of documents in flat token files without an index: a scan for end-of-document ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Bytes of token files that one task reads, about.
TASK_BYTES = 128 << 20


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``, as Spark writes paths, and the path within it."""
    scheme, colon, rest = path.partition(":/")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else path).lstrip("/")
    return fs.FileSystem.from_uri(quote(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:/{rest}", safe=":/@"))


def _open_range(path: str) -> BinaryIO:
    store, name = storage(path)
    return store.open_input_file(name)


def _range_reader(open_file: Callable[[str], BinaryIO], block_bytes: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with open_file(file) as stream:
                    stream.seek(block * block_bytes)
                    tokens = stream.read(block_bytes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block], pa.int64()), pa.array([tokens], pa.binary())], ["file", "block", "tokens"])
    return read


def read_token_blocks(
    spark: SparkSession, path: str, block_bytes: int = 4 << 20, open_file: Callable[[str], BinaryIO] | None = None
) -> DataFrame:
    """Blocks (file, block, tokens) of flat token files; ``block_bytes`` must be a multiple of an id's width.

    Tasks read only their byte ranges, so a file of any size is shared among them. ``open_file`` opens a path, as
    Spark writes it, for reading with seek; by default local and shared folders, S3, GCS, Azure and HDFS can be read.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    last = F.greatest(F.ceil(F.col("length") / block_bytes) - 1, F.lit(0))
    block = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")
    size, n_blocks = files.agg(F.sum("length"), F.sum(last + 1)).first()
    tasks = max(1, min(n_blocks or 0, max(spark.sparkContext.defaultParallelism, (size or 0) // TASK_BYTES)))
    return files.select(F.col("path").alias("file"), block).repartition(tasks).mapInArrow(
        _range_reader(open_file or _open_range, block_bytes), "file string, block long, tokens binary")


def _scanner(separator: int, dtype: str):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for block in batch.column("tokens"):
                ids = np.frombuffer(block.as_py() or b"", dtype)
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == separator))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                ["file", "block", "size", "ends"])
    return scan


def document_tokens(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """Count the tokens of every document in flat token streams.

    ``blocks`` has file, block (order within the file) and tokens (bytes of little-endian ids of type ``dtype``);
    other columns are ignored, null or empty blocks add nothing. Each document ends with ``separator``, which isn't
    counted; text after a file's last separator is a document of its own if it has tokens. Two separators in a row
    enclose an empty document. Returns file, document (0 for the file's first), start (position of its first token
    in the file) and n_tokens.

    Tasks search blocks on their own. A prefix scan over one short row per block then tells each block where in
    the file it stands, how many documents ended before it, and where the document it starts in began.
    """
    found = blocks.select("file", "block", "tokens").mapInArrow(
        _scanner(separator, dtype), "file string, block long, size long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("size").over(before), F.lit(0).cast("long"))
    placed = found.withColumn("offset", offset).withColumn("next_start", F.col("offset") + F.get("ends", F.size("ends") - 1) + 1)
    stitched = placed.select(
        "file", "offset", "size", "ends", "next_start",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).cast("long").alias("n_before"),
        F.coalesce(F.max("next_start").over(before), F.lit(0).cast("long")).alias("open_start"))
    ended = stitched.select("file", "offset", "ends", "n_before", "open_start", F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("n_before") + F.col("i")).alias("document"),
        F.when(F.col("i") == 0, F.col("open_start")).otherwise(
            F.col("offset") + F.get("ends", F.col("i") - 1) + 1).alias("start"),
        (F.col("offset") + F.col("end")).alias("stop"))
    rest = stitched.groupBy("file").agg(
        F.sum(F.size("ends")).cast("long").alias("document"), F.coalesce(F.max("next_start"), F.lit(0).cast("long")).alias("start"),
        F.max(F.col("offset") + F.col("size")).alias("stop")).where("stop > start")
    return ended.unionByName(rest).select("file", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"))
