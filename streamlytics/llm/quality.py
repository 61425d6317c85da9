"""Quality selection by importance resampling: hashed n-gram models of good and of raw text, and Gumbel top-k."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.shared import WordMap, as_bytes, cut_lineage, kth_largest, table, word_codes

#: Hashed cells that n-grams are counted in.
CELLS = 2**16
#: Labelled documents used to fit the model of good text, at most.
TRAINING_DOCS = 50_000
#: Log weights are averaged over a text's n-grams and this many neutral ones, so that length doesn't decide.
NEUTRAL = 20
#: Average log weight from which a text counts as like good text.
CUT = -0.2
#: Gumbel noise is divided by this; larger values follow the weights more closely.
SHARPNESS = 100.0

_TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+")
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_REPEAT = np.uint64(1)


def ngram_cells(text: bytes | None, codes: WordMap) -> np.ndarray:
    """Cells of a text's one- and two-token n-grams. Tokens are words and runs of punctuation, A-Z lower-cased.

    A token that repeats the one before is written as one common sign, so that repetition itself can be learnt.
    """
    tokens = codes.array(_TOKEN.findall(text.lower()) if text else [], np.uint64)
    pairs = (tokens[:-1] * _PAIR) ^ tokens[1:]
    repeated = tokens[1:] == tokens[:-1]
    pairs[repeated] = _REPEAT
    singles = tokens.copy()
    singles[1:][repeated] = _REPEAT
    return ((np.concatenate([singles, pairs]) * _PAIR) >> np.uint64(48)).astype(np.int64)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = word_codes(), np.zeros((2, CELLS), np.int64)
    for batch in batches:
        for text, good in zip(batch.column("text"), batch.column("good").to_pylist(), strict=True):
            cells = np.bincount(ngram_cells(text.as_py(), codes), minlength=CELLS)
            counts[0] += cells
            if good:
                counts[1] += cells
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["cell", "raw", "good"])


def log_ratios(raw: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log of each cell's probability in good text over that in raw text, both smoothed by raw shares."""
    shares = (raw + 1) / (raw.sum() + len(raw))
    strength = 0.001 * good.sum() + 1
    return np.log((good + strength * shares) / (good.sum() + strength)) - np.log(shares)


def importance_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Log importance weight of each document: how much likelier its n-grams are, on average, in good text than in all.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1: good); other columns are ignored. The model of
    raw text counts all documents, that of good text a sample of labelled ones (TRAINING_DOCS). Texts that are null
    or hold nothing but white space have no weight (null). Returns doc_id and log_weight.
    """
    texts = docs.select("doc_id", as_bytes())
    sample = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCS)
    marked = texts.join(F.broadcast(sample.withColumn("good", F.lit(True))), "doc_id", "left").select("text", "good")
    cells = marked.mapInArrow(_counts, "cell long, raw long, good long").groupBy("cell").agg(F.sum("raw"), F.sum("good"))
    counts = np.zeros((2, CELLS))
    for batch in cells.toArrow().to_batches():
        cell, raw, good = (column.to_numpy() for column in batch.columns)
        counts[0, cell], counts[1, cell] = raw, good
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(*counts))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch in batches:
            found = [ratios.value[ngram_cells(text.as_py(), codes)] for text in batch.column("text")]
            weights = [float(each.sum()) / (len(each) + NEUTRAL) if len(each) else None for each in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    return texts.mapInArrow(weigh, "doc_id long, log_weight double")


def resample(docs: DataFrame, labels: DataFrame, cut: float = CUT, sharpness: float = SHARPNESS) -> DataFrame:
    """Draw documents without replacement in proportion to their importance, as many as resemble good text.

    Each document's key is its log weight plus Gumbel noise over ``sharpness``; the noise comes from a hash of
    doc_id, so runs agree. The k largest keys are selected, where k counts the documents with a log weight of at
    least ``cut``. Equal keys at the limit are all selected, texts without a weight never. Returns doc_id, log_weight
    and selected.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(2**52)) + 0.5) / 2**52
    keyed = cut_lineage(importance_weights(docs, labels).withColumn(
        "key", F.col("log_weight") - F.log(-F.log(uniform)) / sharpness))
    k = keyed.where(F.col("log_weight") >= cut).count()
    return keyed.select("doc_id", "log_weight", F.coalesce(F.col("key") >= kth_largest(keyed, "key", k), F.lit(False)).alias("selected"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``resample`` selects, with all their columns; rows without doc_id go."""
    selected = resample(docs, labels).where("selected").select("doc_id")
    return docs.join(selected, "doc_id", "left_semi")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight and selection of all documents."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "labels"))
