"""Benchmark decontamination: a suffix automaton of the test items, streamed over training text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.shared import alnum_words, as_bytes, runs, table

#: Consecutive item words that make a match; an item of fewer words matches as a whole.
WINDOW = 10
#: Bytes of item text in one automaton (about 200,000 words). More items are searched in blocks of this size.
BLOCK_BYTES = 1_000_000
#: Documents of which more than this share of words is benchmark text are removed whole.
MAX_COVERAGE = 0.5

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Generalised suffix automaton over the words of all items.

    Reading a text word by word, it knows the longest run of words, ending at the current one, that stands in any
    item. States that end a window name the window's length and items.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._append(state, word)
        self.words = frozenset(word for _, words in items for word in words)
        self.shortest = min((min(window, len(words)) for _, words in items), default=0)
        self.ends: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= size:
                    end = state
                    while self.length[self.link[end]] >= size:
                        end = self.link[end]
                    self.ends.setdefault(end, {}).setdefault(size, set()).add(name)
        # The nearest state up the suffix links that ends a window, the state itself included.
        self.marked = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.ends else self.marked[self.link[state]]

    def _add_state(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the text of ``state`` and ``word`` alone; longer texts of ``target`` stay in it."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add_state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _append(self, state: int, word: bytes) -> int:
        if word in self.next[state]:
            return self._split(state, word, self.next[state][word])
        new = self._add_state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged [start, end) spans of words inside item windows, and the items of those windows."""
        spans: list[list[int]] = []
        found: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return spans, found
        known = np.fromiter(map(self.words.__contains__, words), bool, len(words))
        starts, ends = runs(known)
        long = known[starts] & (ends - starts >= self.shortest)
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            state = length = 0
            for at in range(start, end):
                word = words[at]
                while word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state, length = self.next[state][word], length + 1
                end_state = self.marked[state]
                while end_state:
                    for size, items in self.ends[end_state].items():
                        if size <= length:
                            found |= items
                            first = at + 1 - size
                            while spans and spans[-1][0] >= first:
                                spans.pop()
                            if spans and spans[-1][1] >= first:
                                spans[-1][1] = at + 1
                            else:
                                spans.append([first, at + 1])
                    end_state = self.marked[self.link[end_state]]
        return spans, found


def merged(spans: Iterable[list[int]]) -> list[list[int]]:
    """[start, end) spans in order, with those that overlap or touch made one."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return joined


def without(text: bytes, spans: list[list[int]]) -> bytes:
    """The text with a line break in place of each span of words."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"\n".join([*kept, text[at:]])


class ItemSearch:
    """Searches texts for the items of all blocks. Only one block's automaton is in memory at a time."""

    def __init__(self, blocks: list[Broadcast]):
        self.blocks = list(blocks)
        self.built: Broadcast | None = None
        self.automaton: ItemAutomaton | None = None

    def matches(self, texts: list[bytes | None]) -> list[tuple[int, list[list[int]], set[str]]]:
        """Each text's number of words, merged spans of words inside item windows, and the items of those windows."""
        results = [(0, [], set()) for _ in texts]
        for block in self.blocks:
            if block is not self.built:
                self.automaton = None  # freed before the next is built
                self.automaton = ItemAutomaton((name, alnum_words(text)) for name, text in block.value)
                self.built = block
            for at, text in enumerate(texts):
                words = alnum_words(text)
                spans, items = self.automaton.matches(words)
                _, other_spans, other_items = results[at]
                results[at] = len(words), merged(other_spans + spans) if other_spans else spans, other_items | items
        self.blocks.reverse()  # the next search starts with the automaton at hand
        return results

    def clean(self, texts: list[bytes | None], max_coverage: float) -> list[bytes | None]:
        """The texts without item windows; None for those of which windows cover more than ``max_coverage``."""
        texts = list(texts)
        left, limit = [at for at, text in enumerate(texts) if text], max_coverage
        while left:
            cut = []
            for at, (n_words, spans, _) in zip(left, self.matches([texts[at] for at in left]), strict=True):
                if sum(end - start for start, end in spans) > limit * n_words:
                    texts[at] = None
                elif spans:
                    texts[at] = without(texts[at], spans)
                    cut.append(at)
            left, limit = cut, 1  # words that have become neighbours can match, but no longer remove the text
        return texts


def _item_blocks(items: DataFrame, block_bytes: int) -> list[Broadcast]:
    """Broadcast blocks of items (id, text); only one block at a time is in the driver."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    shared = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.select(F.col("item_id").cast("string"), as_bytes()).distinct().collect()
        shared.append(items.sparkSession.sparkContext.broadcast([(row.item_id or "", row.text) for row in rows]))
    return shared


def _covered(spans: Column) -> Column:
    """Words inside [start, end) spans that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["n"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("n"),
    ))["n"]


def find_contamination(docs: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where benchmark items stand in documents.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Words are runs of digits,
    letters (A-Z lower-cased) and non-ASCII characters. A match is ten consecutive words of an item, or a whole
    item of fewer words; items without words match nothing, repeated items count once, a null item_id is the
    empty string. Returns one row per row of ``docs``: doc_id, n_words, spans (word positions [start, end) of matches),
    n_hit (words inside them), items (sorted ids of the items found). Null and empty texts have no words.
    """
    blocks = _item_blocks(items, block_bytes)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ItemSearch(blocks)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            counts, spans, found = zip(*known.matches([text.as_py() for text in batch.column("text")]), strict=True)
            spans = [[{"start": start, "end": end} for start, end in each] for each in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)),
                 pa.array(map(sorted, found), pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

    hits = docs.select("doc_id", as_bytes()).mapInArrow(
        search, "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>")
    return hits.select("doc_id", "n_words", "spans", _covered(F.col("spans")).alias("n_hit"), "items")


def remove_contamination(
    docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cut benchmark passages out of documents, and drop documents that mostly consist of them.

    Matches are those of ``find_contamination``. A cut leaves a line break. A document goes when matches cover
    more than ``max_coverage`` of its words, those of all items taken together. Passages that only arise where a
    cut joins two ends are cut too. All columns stay as they are; n_chars, if there, follows the text.
    """
    columns = docs.columns
    blocks = _item_blocks(items, block_bytes)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(blocks)
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            cleaned = search.clean(texts, max_coverage)
            kept = pa.array([new is not None or old is None for old, new in zip(texts, cleaned, strict=True)])
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(cleaned, pa.binary())).filter(kept)

    binary = docs.withColumn("text", F.col("text").cast("binary"))
    docs = binary.mapInArrow(clean, binary.schema).withColumn("text", F.col("text").cast("string"))
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
    return docs.select(columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document, with a digest of their ids."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
