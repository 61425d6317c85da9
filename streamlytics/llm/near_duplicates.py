"""Near-duplicate documents: MinHash with tensored tables, then exact comparison.

Two collections of small keys (two MinHash values each) stand for a document. A table key is a pair of one key
from either collection, so 24 small keys, 48 MinHash values in all, form 144 tables. Rows are shuffled by the
first half of the pair only; the second half is matched inside the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.components import components
from streamlytics.llm.shared import (
    WordMap, as_bytes, cut_lineage, in_cells, reached, runs, spaced_words, table, whole_groups, word_codes,
)

SHINGLE = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
SUBKEYS = 12
HASHES = 4 * SUBKEYS
#: Of 48 MinHash values, texts at the threshold share 36 on average and fewer than 21 once in 100,000 times.
LEAST_EQUAL = 21
#: Shingles that one comparison task holds for one side of a cell.
CELL_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(20240501)
_FLIPS = _RANDOM.integers(0, 2**32, HASHES, np.uint32)
_FACTORS = _RANDOM.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SPREAD = _RANDOM.integers(0, 2**63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, codes: WordMap) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles; a shorter text is one shingle, an empty one none."""
    words = codes.array(spaced_words(text), np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE + 1)
    mixed = np.full(n, len(words) if len(words) < SHINGLE else SHINGLE, np.uint64)
    for i, factor in enumerate(_SPREAD[: len(words)]):
        mixed += words[i : i + n] * factor
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SPREAD[0]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _minhash(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 50_000):
        np.minimum(least, ((short[i : i + 50_000, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=least)
    return least


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: size and hash of its shingle set, first small keys, and its second small keys with one byte of each MinHash value."""
    codes, numbers = word_codes(), np.arange(SUBKEYS, dtype=np.uint64)
    for batch in batches:
        sizes, sets, firsts, seconds = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), codes)
            sizes.append(len(shingles))
            sets.append(xxhash.xxh128_digest(shingles.tobytes()))
            if not len(shingles):
                firsts.append([])
                seconds.append(b"")
                continue
            values = _minhash(shingles)
            pairs = values.astype(np.uint64).reshape(2, SUBKEYS, 2)
            keys = (pairs[:, :, 0] << np.uint64(32)) + pairs[:, :, 1]
            firsts.append(((keys[0] + numbers) * _SPREAD[1]).view(np.int64))
            halves = ((keys[1] * _SPREAD[2]) >> np.uint64(32)).astype(np.uint32)
            seconds.append(halves.tobytes() + (values >> np.uint32(24)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(firsts, pa.list_(pa.int64())), pa.array(seconds, pa.binary())],
            ["doc_id", "n_shingles", "set_hash", "keys", "sketch"],
        )


def _alike(sketches: np.ndarray, x: int, rest: np.ndarray) -> np.ndarray:
    return (sketches[rest] == sketches[x]).sum(axis=1) >= LEAST_EQUAL


def _families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (document, first document) between texts that share a table key and whose sketches may reach the threshold."""
    for rows in whole_groups(batches, "key"):
        keys, ids = rows.column("key").to_numpy(), rows.column("doc_id").to_numpy()
        starts, ends = runs(keys)
        shared = np.repeat(ends - starts > 1, ends - starts)
        if not shared.any():
            continue
        keys, ids = keys[shared].view(np.uint64), ids[shared]
        packed = b"".join(rows.column("sketch").filter(pa.array(shared)).to_pylist())
        packed = np.frombuffer(packed, np.uint8).reshape(len(ids), -1)
        seconds, sketches = np.ascontiguousarray(packed[:, : 4 * SUBKEYS]).view(np.uint32), packed[:, 4 * SUBKEYS :]
        links = []
        for second in seconds.T:
            tables = (keys * _SPREAD[3]) ^ second.astype(np.uint64)
            order = np.argsort(tables, kind="stable")
            tables = tables[order]
            same = tables[1:] == tables[:-1]
            a, b = order[1:][same], order[:-1][same]
            alike = np.concatenate([
                (sketches[a[i : i + 100_000]] == sketches[b[i : i + 100_000]]).sum(axis=1) >= LEAST_EQUAL
                for i in range(0, max(1, len(a)), 100_000)
            ])
            links.append(np.stack([a[alike], b[alike]]))
            # Neighbours that are all alike already join their table's texts; others may be linked past each other.
            broken = np.zeros(len(order), bool)
            broken[1:][same] = ~alike
            for start, end in zip(*runs(tables), strict=True):
                if end - start > 2 and broken[start:end].any():
                    members = order[start:end]
                    first = reached(len(members), lambda x, rest, m=members: _alike(sketches[m], x, rest))
                    links.append(np.stack([members, members[first]]))
        a, b = ids[np.concatenate(links, axis=1)]
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)])[:, a != b], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each shingle set, the first set that links lead to; links are decided on the full sets."""
    sizes = np.array([len(s) for s in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    mark = np.zeros(max((int(c.max()) for c in codes), default=0) + 1, np.int32)
    rest_codes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def near(x: int, rest: np.ndarray) -> np.ndarray:
        if len(rest) not in rest_codes:  # the rest only shrinks, so its length names it
            rest_codes.clear()
            starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
            rest_codes[len(rest)] = np.concatenate([codes[i] for i in rest]), starts
        flat, starts = rest_codes[len(rest)]
        mark[codes[x]] = 1
        common = np.add.reduceat(mark[flat], starts)
        mark[codes[x]] = 0
        return 100 * common >= PERCENT * (sizes[rest] + sizes[x] - common)

    return reached(len(sets), near)


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (document, first document of its group) that hold on the full shingle sets, cell by cell."""
    codes = word_codes()
    for rows in whole_groups(batches, "cell"):
        ids = rows.column("doc_id").to_numpy()
        texts = rows.column("text")
        links = []
        for start, end in zip(*runs(rows.column("cell").to_numpy()), strict=True):
            if end - start > 1:
                first = linked_sets([shingle_set(texts[i].as_py(), codes) for i in range(start, end)])
                links.append(np.stack([ids[start:end], ids[start:end][first]]))
        if links:
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more.

    ``docs`` has doc_id and text; other columns are ignored. Repeated rows give repeated results; a row without
    doc_id is labelled as a copy of others, but joins no texts itself. Words are runs of characters
    other than ASCII white space, A-Z lower-cased. A text of one to four words is one shingle. Null, empty and
    blank texts have no shingles and are linked with nothing. Returns doc_id, n_shingles, component_id (smallest
    doc_id reachable over links) and kept (the document is its component's smallest).

    Equal sets are joined first and only one text of each goes on. Sketches that share a table key and may
    reach the threshold form families; inside a family links are decided on full sets. Families beyond
    CELL_SHINGLES are compared in pairs of chunks over many tasks. A pair just at the threshold shares a table
    with a probability of 0.9999; a pair at 0.8 with 0.99999.
    """
    sketches = cut_lineage(docs.select("doc_id", as_bytes()).mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_hash binary, keys array<long>, sketch binary"))
    full = sketches.where("n_shingles > 0")
    firsts = full.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    distinct = full.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keyed = distinct.select(F.explode("keys").alias("key"), "doc_id", "sketch")
    families = components(
        keyed.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_families, "a long, b long"))
    members = families.select(F.col("node").alias("doc_id"), "component").join(
        sketches.select("doc_id", "n_shingles"), "doc_id")
    cells = in_cells(members, "component", "doc_id", F.col("n_shingles"), CELL_SHINGLES).select("doc_id", "cell")
    links = (
        docs.select("doc_id", as_bytes()).join(cells, "doc_id")
        .repartition("cell").sortWithinPartitions("cell", "doc_id").select("cell", "doc_id", "text")
        .mapInArrow(_confirmed, "a long, b long")
    )
    groups = components(links).select(F.col("node").alias("first_id"), "component")
    component = F.coalesce("component", "first_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_hash").join(firsts, "set_hash", "left").join(groups, "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, folder, "documents"))
