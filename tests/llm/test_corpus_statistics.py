"""Operators that hold each document against the whole corpus: plain loops over small tables give the same results."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from streamlytics.llm import blocks, phrases, tokenizer_alignment
from tests.llm.text_tables import rows

LOWER = {i: i + 32 for i in range(65, 91)}
#: Made up for the tests: white space of every kind, signs of tokenizers' own, and other odd texts.
ODD_TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "two  gaps", "three   gaps and\ttab", "line\nend", "line\n\n end \n", "\n", "▁", "a▁b c", "<s> </s>",
    "<|endoftext|> x", "<0x41>", "it's we're", "naïve café — 漢字かな 🙂🙂", "\x00nul", " no break", "x" * 5000, "again again again", "a b " * 300,
]


def lower(text: str | None) -> str:
    return (text or "").translate(LOWER)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (50,))
    for operator in (phrases, tokenizer_alignment):
        monkeypatch.setattr(operator, "BLOCK_WORDS", 50)


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS[:6]]
    return spark.createDataFrame(
        [(None if i == 9 else i, text, "en" if i % 3 else None, "x", i) for i, text in enumerate(texts)],
        "doc_id long, text string, lang string, block string, a int").repartition(3)


def aligned_by_hand(docs: list[tuple]) -> dict[int, tuple]:
    """Links of whole texts, one byte range after the other."""
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    signs = tokenizer_alignment._byte_signs()
    found, counts = {}, Counter()
    for doc_id, text in docs:
        sides = ([], [])
        if text:
            for i in first.encode(" " + text, add_special_tokens=False).ids:
                sides[0].append((i, bytes(signs[c] for c in first.id_to_token(i))))
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(token for _, token in side) != (" " + text).encode() for side in sides):
                sides = ([], [])
        ranges = []
        for side in sides:
            at, spans = 0, []
            for i, token in side:
                spans.append((i, at, at + len(token)))
                at += len(token)
            ranges.append(spans)
        links, groups, i, j = [], [], 0, 0
        group = ([], [])
        while i < len(ranges[0]):
            (a, _, a_end), (b, _, b_end) = ranges[0][i], ranges[1][j]
            links.append((a, b))
            if a_end <= b_end:
                group[0].append(str(a))
            if b_end <= a_end:
                group[1].append(str(b))
            i, j = i + (a_end <= b_end), j + (b_end <= a_end)
            if a_end == b_end:
                groups.append(",".join(group[0]) + "|" + ",".join(group[1]))
                group = ([], [])
        counts.update(links)
        found[doc_id] = len(ranges[0]), len(ranges[1]), groups, links
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {
        doc_id: (n_a, n_b, len(groups), len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, (n_a, n_b, groups, links) in found.items()
    }


def test_alignment_equals_a_plain_walk_over_whole_texts(spark, data_dirs, odd_docs, small_blocks):
    docs = rows(data_dirs["sf0.001"], "select doc_id, text from documents")
    got = tokenizer_alignment.alignment_report(spark, data_dirs["sf0.001"]).collect()
    assert {row[0]: tuple(row)[1:] for row in got} == aligned_by_hand(docs) and len(got) == len(docs)

    odd = odd_docs.fillna(-1, ["doc_id"])
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        alignment = tokenizer_alignment.Alignment(odd_docs, a.read(), b.read())
    got = {row[0] if row[0] is not None else -1: tuple(row)[1:] for row in alignment.documents().collect()}
    assert got == aligned_by_hand(odd.select("doc_id", "text").collect())
    assert alignment.pairs().agg({"count": "sum"}).first()[0] == sum(row[3] for row in got.values())


def scored_by_hand(docs: list[tuple]) -> dict[int, tuple]:
    words = {doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), None] for doc_id, text in docs}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in words}
    counts = Counter(word for doc_id, found in words.items() if not held_out[doc_id] for word in found)
    total = sum(counts.values())
    return {
        doc_id: (held_out[doc_id], len(found), sum(counts[word] > 0 for word in found), total,
                 sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in found))
        for doc_id, found in words.items()
    }


def mined_by_hand(docs: list[tuple], min_count: int) -> dict[str, list[tuple]]:
    counts, words = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = {}
    for lang, f in counts.items():
        candidates, kept = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}, []
        covered = {part for phrase, b in candidates.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * b >= 50 * f[part]}
        for phrase, a in candidates.items():
            if phrase not in covered:
                score, _, left, right = min(
                    (1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        result[lang] = [(phrase.decode(), -a, left, right, words[lang], -score) for score, a, phrase, left, right in sorted(kept)]
    return result


@pytest.mark.parametrize("min_count", [10, 2])
def test_collocations_equal_a_plain_count(spark, data_dirs, odd_docs, small_blocks, min_count):
    for docs in (spark.read.parquet(f"{data_dirs["sf0.001"]}/documents.parquet"), odd_docs):
        got = defaultdict(list)
        for row in phrases.collocations(docs, min_count=min_count).orderBy("lang", "rank").collect():
            assert row.rank == len(got[row.lang]) + 1
            got[row.lang].append((row.phrase, row.a, row.l, row.r, row.n, row.score))
        want = mined_by_hand(docs.select("text", "lang").collect(), min_count)
        assert got == {lang: found[:2000] for lang, found in want.items() if found}


def test_collocations_of_an_empty_table_are_none(spark, odd_docs):
    assert phrases.collocations(odd_docs.limit(0)).count() == 0
