"""Toxic passages: maximum-scoring segments over the log-odds of words, calibrated by extreme-value statistics."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.shared import WordMap, alnum_words, as_bytes, runs, table

#: Word counts are kept in this many hashed cells, which bounds the model whatever the vocabulary.
CELLS = 2**19
#: Labelled documents that a model is fitted on, at most.
TRAINING_DOCS = 50_000
#: A word borrows from its longest known beginning; beginnings have these lengths in bytes.
PREFIXES = (4, 5, 6)
#: Words' worth of evidence that a word takes over from its beginning.
PRIOR = 20.0
#: Taken off each word's log-odds, so that ordinary text drifts down and only dense passages rise.
DRIFT = 2.0


def _cells(word: bytes) -> list[int]:
    """Cells of a word's beginnings, shortest first, and of the word itself."""
    return [*(xxhash.xxh32_intdigest(word[:n], n) % CELLS for n in PREFIXES), xxhash.xxh32_intdigest(word) % CELLS]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per cell, how often words of clean and of toxic texts fall in it; a word counts once per text."""
    counts, cells_of = np.zeros((2, CELLS), np.int64), WordMap(_cells)
    for batch in batches:
        labels = batch.column("toxic").to_numpy()
        for label in (0, 1):
            for text in batch.column("text").filter(pa.array(labels == label)):
                cells = chain.from_iterable(map(cells_of.__getitem__, set(alnum_words(text.as_py()))))
                np.add.at(counts[label], np.fromiter(cells, np.int64), 1)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["cell", "clean", "toxic"])


class Scorer:
    """Word scores from cell counts, and the passages of a text that they make stand out."""

    def __init__(self, clean: np.ndarray, toxic: np.ndarray, base: float):
        self.clean, self.toxic, self.base = clean, toxic, base
        self.words = WordMap(self.word_score)

    def word_score(self, word: bytes) -> float:
        """Log-odds that a document with this word is toxic, against any document, less DRIFT.

        Each level's Dirichlet prior is the level before: all words, then longer and longer beginnings, then the word.
        """
        share = self.base
        for cell in _cells(word):
            toxic, clean = float(self.toxic[cell]), float(self.clean[cell])
            share = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
        return math.log(share / (1 - share)) - math.log(self.base / (1 - self.base)) - DRIFT

    def passages(self, text: bytes | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and all maximal-scoring word spans (start, end, score), none overlapping."""
        words = alnum_words(text)
        scores = self.words.array(words, np.float64)
        totals = np.concatenate([[0.0], np.cumsum(scores)])
        spans: list[tuple[int, int, float, float, int]] = []  # start, end, total before and after, latest span that starts lower
        for start, end in zip(*(x.tolist() for x in runs(scores > 0)), strict=True):
            if scores[start] <= 0:
                continue
            left, right = totals[start], totals[end]
            while True:
                at = len(spans) - 1
                while at >= 0 and spans[at][2] >= left:
                    at = spans[at][4]
                if at < 0 or spans[at][3] >= right:
                    break
                start, left = spans[at][0], spans[at][2]  # together they score higher
                del spans[at:]
            spans.append((start, end, left, right, at))
        return len(words), [(start, end, right - left) for start, end, left, right, _ in spans]


class Calibration:
    """Turns a passage's score into a chance, given how rare such passages are in ordinary text.

    Scores of ordinary passages fall off exponentially, so the best of a text follows an extreme-value law: the
    chance of one above s among n words is 1 - exp(-rate * n * exp(-decay * s)).
    """

    def __init__(self, rate: float, decay: float, typical: float, base: float):
        self.rate, self.decay, self.typical, self.base = rate, decay, typical, base

    def tail(self, score: float, n_words: int) -> float:
        return -math.expm1(-self.rate * n_words * math.exp(-self.decay * score)) if score > 0 else 1.0

    def toxic(self, score: float, n_words: int) -> float:
        """Odds of a toxic against an ordinary text with such a best passage, as a chance.

        Scores of toxic texts spread evenly up to ``typical``, those of ordinary ones over 1 / decay.
        """
        ordinary = (1 - self.base) * self.tail(score, n_words) * max(1.0, self.decay * self.typical)
        return self.base / (self.base + ordinary)


def _best(scorer):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scorer.value.passages(text.as_py()) for text in batch.column("text")]
            best = [max((span[2] for span in spans), default=0.0) for _, spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int64()), pa.array(best), pa.array([n for n, _ in found], pa.int64())],
                ["toxic", "best", "n_words"])
    return score


def fit(labelled: DataFrame, seed: int = 0):
    """Learn word scores and their calibration from documents with text and toxic (0 or 1).

    Rows without text or label are left out. Returns broadcast scorer and calibration; both have a fixed size.
    """
    rows = labelled.select(as_bytes(), F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    totals = {toxic: n for toxic, n in rows.groupBy("toxic").count().collect()}
    base = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    counts = np.zeros((3, CELLS))
    cells = rows.mapInArrow(_count, "cell long, clean long, toxic long").groupBy("cell").agg(F.sum("clean"), F.sum("toxic"))
    for batch in cells.toArrow().to_batches():
        cell, clean, toxic = (column.to_numpy() for column in batch.columns)
        counts[1, cell], counts[2, cell] = clean, toxic
    context = labelled.sparkSession.sparkContext
    scorer = context.broadcast(Scorer(counts[1].astype(np.float32), counts[2].astype(np.float32), base))
    best = rows.select("text", "toxic").mapInArrow(_best(scorer), "toxic long, best double, n_words long")
    rates = {toxic: row for toxic, *row in best.groupBy("toxic").agg(
        F.count_if(F.col("best") > 0), F.sum("best"), F.sum("n_words")).collect()}
    found, total, n_words = rates.get(0, (0, 0.0, 0))
    toxic_found, toxic_total, _ = rates.get(1, (0, 0.0, 0))
    # One more passage of score 1 keeps the law defined where ordinary text shows none.
    return scorer, Calibration(
        (found + 1) / ((n_words or 0) + 1), (found + 1) / (total + 1), toxic_total / max(toxic_found, 1), base)


def toxic_passages(docs: DataFrame, scorer, calibration: Calibration) -> DataFrame:
    """Score documents and list their toxic passages.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, score (0 to 1: how likely a toxic
    document, from its best passage) and passages (word spans [start, end) with the chance of each, those at or
    above 0.5, in order). Null and empty texts hold no passage and get the score of a text without one.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, passages = [], []
            for text in batch.column("text"):
                n_words, spans = scorer.value.passages(text.as_py())
                rated = [(start, end, calibration.toxic(best, n_words)) for start, end, best in spans]
                scores.append(max((chance for *_, chance in rated), default=calibration.toxic(0.0, n_words)))
                passages.append([{"start": s, "end": e, "chance": c} for s, e, c in rated if c >= 0.5])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(passages, pa.list_(span))], ["doc_id", "score", "passages"])

    return docs.select("doc_id", as_bytes()).mapInArrow(
        score, "doc_id long, score double, passages array<struct<start:long,end:long,chance:double>>")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from two thirds of the labels; the rest is marked as held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    sample = table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id")).limit(TRAINING_DOCS)
    scorer, calibration = fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return toxic_passages(docs, scorer, calibration).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
