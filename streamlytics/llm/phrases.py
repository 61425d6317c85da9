"""Collocations: phrases whose words stand together far more often than their parts would by chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlytics.llm.blocks import answered, by_slot, in_blocks, pack, saved, unpack
from streamlytics.llm.shared import as_bytes, table

#: Longest phrase, in words.
LENGTH = 3
#: Occurrences from which a phrase is a candidate.
MIN_COUNT = 10
#: A phrase goes if a longer one covers this percentage of its occurrences.
COVERED = 50
#: Phrases returned for each language.
TOP = 2000

#: Words of text from which a block is full. The larger it is, the fewer blocks list the same phrase.
BLOCK_WORDS = 6_000_000

#: Lower-cases A-Z and turns what ends a piece of text into a full stop, which no word can hold then.
_PIECES = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def piece_words(text: bytes | None) -> list[bytes]:
    """Words of a text, with ``.`` where a piece ends."""
    return text.translate(_PIECES).replace(b".", b" . ").split() if text else []


class PhraseIndex:
    """Full-text index of a sequence of word ids, in which 0 parts pieces.

    Rows stand for the places of a phrase, sorted by phrase, so a phrase is an interval of rows. ``extend`` steps from
    each row to the word before it (the sequence's Burrows-Wheeler transform) and sorts the rows by that word,
    which turns the intervals of all phrases into those of all phrases longer by one word.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([[0], words]).astype(np.int32)
        self.rows = np.flatnonzero(self.words).astype(np.int32)
        self.interval = np.zeros(len(self.rows), np.int32)
        self._sort()

    def _sort(self) -> None:
        key = self.words[self.rows] * np.int64(self.interval.max(initial=0) + 1) + self.interval
        order = np.argsort(key)
        self.rows, key = self.rows[order], key[order]
        del order
        first = np.diff(key, prepend=-1) != 0
        self.interval, self.starts = np.cumsum(first, dtype=np.int32) - 1, np.flatnonzero(first)

    def extend(self) -> None:
        before = self.words[self.rows - 1] != 0
        self.rows, self.interval = self.rows[before] - 1, self.interval[before]
        self._sort()

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The words of each interval's phrase of ``length`` words, and its number of places."""
        places = self.rows[self.starts]
        return self.words[places[:, None] + np.arange(length)], np.diff(self.starts, append=len(self.rows))


class _Pieces:
    """A block of texts as one sequence of slots of distinct words, by language."""

    def __init__(self):
        self.slots: dict[tuple[str, bytes], int] = {}
        self.runs, self.words = [np.array([-1], np.int32)], 0

    def add(self, batch: pa.RecordBatch) -> None:
        by_language: dict[str, dict[bytes, int]] = {}
        for text, language in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
            words, known = piece_words(text.as_py()), by_language.setdefault(language, {b".": -1})
            for word in words:
                if word not in known:
                    known[word] = self.slots.setdefault((language, word), len(self.slots))
            self.runs += np.fromiter(map(known.__getitem__, words), np.int32, len(words)), self.runs[0]
            self.words += len(words)

    def items(self) -> dict[str, pa.Array]:
        self.sequence = np.concatenate(self.runs)
        languages, words = zip(*self.slots, strict=True) if self.slots else ((), ())
        n = np.bincount(self.sequence[self.sequence >= 0], minlength=len(self.slots))
        return {"lang": pa.array(languages, pa.string()), "word": pa.array(words, pa.binary()), "n": pa.array(n, pa.int64())}

    def docs(self) -> bytes:
        return pack(sequence=self.sequence, n_slots=len(self.slots))


def _index(length: int):
    def phrases(data: bytes, found: pa.Table) -> pa.Table:
        """Counts of a block's phrases of frequent words, by word ids; ids are -1 after the end of a shorter phrase."""
        docs = unpack(data)
        # The slots' ids are numbered again in 32 bits.
        ids = by_slot(found, "id", int(docs["n_slots"]) + 1)  # ids start at 1, and the end of a piece (-1) has 0
        known, short = np.unique(np.append(ids, 0), return_inverse=True)
        index, tables = PhraseIndex(short[docs["sequence"]]), []
        for size in range(2, length + 1):
            index.extend()
            words, n = index.phrases(size)
            columns = [known[words[:, i]] if i < size else np.full(len(n), -1) for i in range(length)]
            tables.append(pa.table([*columns, n], [*(f"w{i}" for i in range(length)), "n"]))
        return pa.concat_tables(tables)
    return phrases


def _number(name: str) -> Column:
    """A count as decimal, so that products of two counts and a million stay exact."""
    return F.col(name).cast("decimal(15,0)")


def _cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The lowest-scoring cut of every phrase in two, the shortest first part among equals."""
    size = F.size("phrase")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cut = cut.withColumns({"left": F.slice("phrase", 1, F.col("k")), "right": F.slice("phrase", F.col("k") + 1, size - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select(F.col("phrase").alias(side), F.col("a").alias(name)), side)
    scored = cut.withColumns({
        "above": F.lit(1_000_000).cast("decimal(7,0)") * (_number("a") * _number("a")), "below": _number("l") * _number("r")})
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    return scored.groupBy("phrase", "a").agg(lowest).select("phrase", "a", "cut.score", "cut.l", "cut.r")


def _uncovered(phrases: DataFrame, length: int, covered: int) -> DataFrame:
    """Phrases without those that a longer one contains in at least ``covered`` percent of their places."""
    inner = [
        phrases.where(F.size("phrase") > size).select(
            F.expr(f"explode(transform(sequence(1, size(phrase) - {size} + 1), at -> slice(phrase, at, {size})))").alias("phrase"), "a")
        for size in range(2, length)
    ]
    if not inner:
        return phrases
    for more in inner[1:]:
        inner[0] = inner[0].unionByName(more)
    longest = inner[0].groupBy("phrase").agg(F.max("a").alias("longer"))
    return phrases.join(longest, "phrase", "left").where(f"longer is null or 100 * longer < {covered} * a").drop("longer")


def collocations(
    docs: DataFrame, length: int = LENGTH, min_count: int = MIN_COUNT, covered: int = COVERED, top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``docs`` has text and lang (null: ``und``); other columns are ignored. Texts are lower-cased (A-Z), cut into
    pieces at ``. , ; : ! ?`` and line ends, and these at spaces and tabs into words; null and empty texts have none,
    and repeated rows count again. Candidates are phrases of 2 to ``length`` words within a piece that occur at least
    ``min_count`` times. A cut of a phrase (a times) in two parts (l and r times) scores a * a / (l * r) in millionths,
    rounded down, and the lowest cut counts. A phrase goes if a longer candidate holds ``covered`` percent of its places.

    Each block of texts gets an index over its frequent words, which lists its phrases; their counts are summed.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    texts = docs.select(as_bytes(), F.coalesce("lang", F.lit("und")).alias("lang"))
    blocks = in_blocks(texts, _Pieces, "lang string, word binary, n long", BLOCK_WORDS)
    items = blocks.where("slot is not null")
    totals = items.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = items.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    words = saved(frequent.withColumn("id", F.monotonically_increasing_id() + 1), "frequent-words")

    ids = [f"w{i}" for i in range(length)]
    answers = items.join(words.select("lang", "word", "id"), ["lang", "word"]).select("block", "slot", "id")
    found = answered(blocks, answers, _index(length), ", ".join(f"{name} long" for name in [*ids, "n"]))
    phrase = F.filter(F.array(*ids), lambda word: word >= 0).alias("phrase")
    # A block lists each phrase once, so adding up before the shuffle would gain nothing.
    phrases = saved(found.repartition(*ids).groupBy(*ids).agg(F.sum("n").alias("a")).where(F.col("a") >= min_count).select(phrase, "a"), "phrases")

    counts = phrases.unionByName(words.select(F.array("id").alias("phrase"), "a"))
    scored = _cuts(_uncovered(phrases, length, covered), counts)
    for i in range(length):
        word = words.select(F.col("id").alias(f"w{i}"), F.col("word").cast("string").alias(f"t{i}"), *["lang"][i:])
        scored = scored.withColumn(f"w{i}", F.try_element_at("phrase", F.lit(i + 1))).join(word, f"w{i}", "left")
    named = scored.withColumn("phrase", F.concat_ws(" ", *(f"t{i}" for i in range(length))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of each language in all documents."""
    return collocations(table(spark, folder, "documents"))
