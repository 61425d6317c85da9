"""How the tokens of two tokenizers line up: which ids cover the same text, and how often, over a whole corpus."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.blocks import answered, by_slot, ids_of, in_blocks, pack, sums, unpack
from streamlytics.llm.shared import table

#: Words of text from which a block is full. Its distinct words are held with their tokens.
BLOCK_WORDS = 1_500_000
#: How byte-level BPE cuts text before merging.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that stands alone between other characters. No token of either kind reaches across its left side.
_GAP = re.compile(r"(?<=\S) (?=\S)")
_UNEVEN = re.compile(r"\A\s|\s\Z|\s | \s")


def _byte_signs() -> dict[str, int]:
    """The printable sign that byte-level BPE writes for each byte: itself if printable, else the next from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteBpe:
    """A byte-level BPE tokenizer from the text of its JSON file."""

    def __init__(self, spec: str):
        spec, signs = json.loads(spec), _byte_signs()
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(signs[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merges = [ranks[bytes(signs[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))] for m in spec["model"]["merges"]]
        if merges != sorted(merges):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.token = {i: token for token, i in ranks.items()}
        self._encoding = tiktoken.Encoding("bytes", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Ids of a space and each text."""
        return [self._encoding.encode_ordinary(f" {text}") for text in texts]


class PieceBpe:
    """A sentence-piece tokenizer, which puts a space before each text by itself, from the bytes of its model file."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.token = {
            i: bytes([int(self._model.id_to_piece(i)[1:-1], 16)]) if self._model.is_byte(i)
            else self._model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self._model.get_piece_size())
        }

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self._model.encode(list(texts), num_threads=1) if texts else []


def stretches(text: str) -> list[str]:
    """Cut a text at single spaces, which both tokenizers treat alike, so that each stretch is tokenized once."""
    return _GAP.split(text) if _UNEVEN.search(text) else text.split(" ")


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter((i for each in lists for i in each), np.int64, sum(map(len, lists)))


class _Aligned:
    """A block of documents as slots of distinct stretches, each aligned once."""

    def __init__(self, byte_bpe: ByteBpe, piece_bpe: PieceBpe):
        self.sides = byte_bpe, piece_bpe
        self.slots: dict[str, int] = {}
        self.tokens: tuple[list[np.ndarray], list[np.ndarray]] = [], []
        self.lengths: tuple[list[int], list[int]] = [], []
        self.bad: set[int] = set()
        self.ids, self.runs, self.words = [], [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        self.ids.append(batch.column("doc_id"))
        known = len(self.slots)
        for value in batch.column("text"):
            raw = value.as_py() or b""
            text = raw.decode("utf-8", "replace")
            parts = stretches(text) if text else []
            for part in parts:
                if part not in self.slots:
                    self.slots[part] = len(self.slots)
            run = np.fromiter(map(self.slots.__getitem__, parts), np.int32, len(parts))
            self.runs.append(run if len(raw) == len(text.encode()) else run[:0])
            self.words += len(parts)
        new = list(self.slots)[known:]
        both = [side.encode(new) for side in self.sides]
        for slot, part in enumerate(new, known):
            whole = f" {part}".encode()
            for side, found in zip(self.sides, both, strict=True):
                if b"".join(map(side.token.__getitem__, found[slot - known])) != whole:
                    self.bad.add(slot)
        for tokens, lengths, found in zip(self.tokens, self.lengths, both, strict=True):
            found = [[] if slot in self.bad else each for slot, each in enumerate(found, known)]
            tokens.append(_flat(found))
            lengths += map(len, found)

    def _align(self) -> None:
        """Links, groups and their text for every stretch.

        All stretches are laid end to end. Every place where a token of either side ends closes one link, the
        overlap of one token of each side; where both end, it also closes a group.
        """
        if self.bad:
            bad = np.fromiter(self.bad, np.int64)
            self.runs = [run[:0] if np.isin(run, bad).any() else run for run in self.runs]
        tokens = [np.concatenate([*side, np.zeros(0, np.int64)]) for side in self.tokens]
        ends = []
        for side, found in zip(self.sides, tokens, strict=True):
            size = np.zeros(max(side.token) + 1, np.int64)
            size[list(side.token)] = [len(token) for token in side.token.values()]
            ends.append(np.cumsum(size[found]))
        self.n_tokens = [np.array(lengths, np.int64) for lengths in self.lengths]
        limits = np.concatenate([[0], ends[0]])[np.cumsum(self.n_tokens[0])]  # where each stretch ends
        links, groups = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
        self.link_ends = np.searchsorted(links, limits, "right")
        self.group_ends = np.searchsorted(groups, limits, "right")
        a, b = (found[np.searchsorted(end, links)] for found, end in zip(tokens, ends, strict=True))
        self.pairs, self.link_pairs = np.unique(b << 32 | a, return_inverse=True)
        # Text of the groups: ids in order of group, then side, each after the sign that parts it from the one before.
        place = np.concatenate([np.searchsorted(groups, end) * 2 + side for side, end in enumerate(ends)])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate(tokens)[order]
        signs = np.where(np.diff(place, prepend=-1) > 0, place % 2, 2)
        size = max(max(side.token) for side in self.sides) + 1
        written = [sign + str(i) for sign in ";|," for i in range(size)]
        codes, borders = signs * size + ids, [0, *np.cumsum(self.n_tokens[0] + self.n_tokens[1]).tolist()]
        self.text = ["".join(map(written.__getitem__, codes[i:j].tolist())) for i, j in zip(borders, borders[1:], strict=False)]

    def items(self) -> dict[str, pa.Array]:
        self._align()
        used = np.bincount(np.concatenate([*self.runs, np.zeros(0, np.int32)]), minlength=len(self.slots))
        weight = np.repeat(used, np.diff(self.link_ends, prepend=0))
        n = np.bincount(self.link_pairs, weight, len(self.pairs)).astype(np.int64)
        return {"a": pa.array(self.pairs & 0xFFFFFFFF), "b": pa.array(self.pairs >> 32), "n": pa.array(n)}

    def docs(self) -> bytes:
        ids, null = ids_of(pa.chunked_array(self.ids).combine_chunks())
        digests = [hashlib.sha256("".join(map(self.text.__getitem__, run.tolist()))[1:].encode()).digest() for run in self.runs]
        slots, ends = np.concatenate(self.runs), np.cumsum([len(run) for run in self.runs])
        counted = (*self.n_tokens, np.diff(self.group_ends, prepend=0), np.diff(self.link_ends, prepend=0))
        return pack(
            ids=ids, null=null, slots=slots, ends=ends, link_ends=self.link_ends, link_pairs=self.link_pairs.astype(np.int32),
            counts=np.array([sums(each[slots], ends) for each in counted]), digests=np.frombuffer(b"".join(digests), np.uint8))


def _finish(data: bytes, found: pa.Table) -> pa.Table:
    docs = unpack(data)
    slots, ends, link_pairs = docs["slots"], docs["ends"], docs["link_pairs"]
    n_pairs = int(link_pairs.max(initial=-1)) + 1
    n_a, n_b, n_groups, n_links = docs["counts"]
    n_best, count_sum = (
        sums(sums(by_slot(found, name, n_pairs)[link_pairs], docs["link_ends"])[slots], ends) for name in ("best", "count"))
    digests = [digest.tobytes().hex() if n else "" for digest, n in zip(docs["digests"].reshape(-1, 32), n_a, strict=True)]
    return pa.table({
        "doc_id": pa.array(docs["ids"], pa.int64(), mask=docs["null"]), "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
        "n_links": n_links, "n_best": n_best, "count_sum": count_sum, "groups_sha256": pa.array(digests, pa.string())})


class Alignment:
    """Two tokenizers' tokens, linked where their byte ranges in a text overlap.

    ``docs`` has doc_id and text; other columns are ignored. Both tokenizers read a space and the text, without
    special tokens. Null and empty texts, and texts that a tokenizer doesn't reproduce byte for byte, have no
    tokens. Repeated rows count as often as they stand there.

    Links are gathered by id pair in the tasks that tokenize. Spark deals these partial counts by the second
    side's id, adds them up, takes each id's maximum, and returns both to the blocks of documents. A pair that
    every document holds is one row for each block, so no id fills a task.
    """

    def __init__(self, docs: DataFrame, byte_bpe: str, piece_bpe: bytes):
        def start() -> _Aligned:
            return _Aligned(ByteBpe(files.value[0]), PieceBpe(files.value[1]))

        files = docs.sparkSession.sparkContext.broadcast((byte_bpe, piece_bpe))
        texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        self._blocks = in_blocks(texts, start, "a long, b long, n long", BLOCK_WORDS)

    def pairs(self) -> DataFrame:
        """Every linked pair: the ids a and b, its count of links, and best, 1 if no pair of that b has more."""
        pairs = self._blocks.where("slot is not null").groupBy("b", "a").agg(F.sum("n").alias("count")).where("count > 0")
        most = pairs.groupBy("b").agg(F.max("count").alias("most"))
        return pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))

    def documents(self) -> DataFrame:
        """One row per document: doc_id, n_a and n_b (tokens), n_groups (shortest stretches where tokens of both sides
        end), n_links, n_best (links of a best pair), count_sum (of the links' pairs) and groups_sha256, the hash of
        the groups' ids written ``a1,a2|b1;a3|b2`` (empty without tokens)."""
        items = self._blocks.where("slot is not null").select("block", "slot", "a", "b")
        answers = items.join(self.pairs(), ["a", "b"]).select("block", "slot", "count", "best")
        return answered(
            self._blocks, answers, _finish,
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of all documents' tokens in a 50k byte-level and a 32k sentence-piece vocabulary.

    ``tokenizers`` is the folder with their files, by default that of the variable TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as byte_bpe:
        with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as piece_bpe:
            return Alignment(table(spark, folder, "documents"), byte_bpe.read(), piece_bpe.read()).documents()
