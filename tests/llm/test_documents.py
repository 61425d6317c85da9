"""Document operators against brute force, over whole small tables and over odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from streamlytics.llm import decontamination, license_scan, line_dedup, near_duplicates, toxicity
from streamlytics.llm.shared import WordMap
from text_tables import rows

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def frame(spark, texts):
    """Documents numbered from 0, with a column that no operator asks for."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hash string")


def contamination(docs, items, window=10):
    windows = {}
    for name, text in items:
        item = words(text)
        for i in range(max(1, len(item) - window + 1) if item else 0):
            windows.setdefault(tuple(item[i : i + window]), set()).add(str(name))
    sizes = {len(w) for w in windows}
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(doc) - size + 1):
                if names := windows.get(tuple(doc[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        yield doc_id, len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_contamination_report(spark, data_dirs):
    for folder in data_dirs.values():
        want = contamination(rows(folder, "SELECT doc_id, text FROM documents"), rows(folder, "SELECT item_id, text FROM benchmark WHERE item_id IS NOT NULL"))
        assert sorted(map(tuple, decontamination.contamination_report(spark, folder).collect())) == sorted(want)


ITEMS = ["a b c d e f g h i j k l", "b c d e f g h i j k", "Short one", "", None, "a b a b a b a b a b a", "short ONE"]
TEXTS = [
    "x a b c d e f g h i j k l y", "short, one! short one", "a b " * 12, "", None, "one short", "A-b.c d e f g h i j k L",
    "é short one é", "b c d e f g h i j k " * 3, "a b c d e f g h i x b c d e f g h i j", "w " * 50_000 + "short one",
]


def test_contamination_of_odd_rows(spark):
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    want = [(i, n, hit) for i, n, hit, *_ in contamination(enumerate(TEXTS), enumerate(ITEMS))]
    for block_bytes in (decontamination.BLOCK_BYTES, 20):  # one automaton, then several
        found = decontamination.find_contamination(frame(spark, TEXTS), items, block_bytes)
        assert sorted(map(tuple, found.select("doc_id", "n_words", "n_hit").collect())) == want
        clean = decontamination.remove_contamination(frame(spark, TEXTS), items, 0.9, block_bytes)
        left = {row.doc_id: row.text for row in clean.collect()}
        assert left[0].split() == ["x", "y"] and left[5] == "one short" and left[4] is None and left[3] == ""
        assert 1 not in left and 9 in left
        assert not any(hit for _, _, hit, *_ in contamination(left.items(), enumerate(ITEMS)))
    assert decontamination.find_contamination(frame(spark, TEXTS), items.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0


def test_coverage_counts_the_items_of_all_blocks(spark):
    own, first, second = ([f"{name}{i}" for i in range(n)] for name, n in (("own", 40), ("first", 30), ("second", 30)))
    items = spark.createDataFrame([(i, " ".join(part)) for i, part in enumerate((first, second, first[25:] + second[:5]))], "item_id long, text string")
    texts = [" ".join([*own, *first, *own[:20], *second]), " ".join([*own * 2, *first, *second]), " ".join([*own * 2, *first[:28], *second[2:]])]
    for block_bytes in (decontamination.BLOCK_BYTES, 200, 75):
        clean = decontamination.remove_contamination(frame(spark, texts), items, 0.45, block_bytes).collect()
        assert {row.doc_id: row.text.split() for row in clean} == {1: own * 2, 2: own * 2}


def components(docs):
    """Brute-force near-duplicate groups: doc_id -> (shingles, smallest reachable doc_id)."""
    sets = {}
    for doc_id, text in docs:
        split = (text or "").translate(UPPER).encode().split()
        sets[doc_id] = {tuple(split[i : i + 5]) for i in range(max(1, len(split) - 4))} if split else set()
    label = {i: i for i in sets}
    holders, order = {}, sorted(sets)
    for i in order:
        shared = Counter(j for shingle in sets[i] for j in holders.get(shingle, ()))
        for j, n in shared.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
        for shingle in sets[i]:
            holders.setdefault(shingle, []).append(i)
    return [(i, len(sets[i]), label[i], label[i] == i) for i in order]


def test_near_duplicate_report(spark, data_dirs):
    for folder in data_dirs.values():
        got = near_duplicates.near_duplicate_report(spark, folder)
        assert sorted(map(tuple, got.collect())) == components(rows(folder, "SELECT doc_id, text FROM documents"))


def test_near_duplicates_in_chains_and_large_families(spark, monkeypatch):
    base = [f"w{i}" for i in range(100)]
    chain = [" ".join(base[i * 3 : i * 3 + 60]) for i in range(12)]  # neighbours are linked, ends aren't
    family = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(0, 100, 3)]
    texts = [*chain, None, "", " \t", "one two", "ONE two", "two one", *family, *family[:5], "w " * 30_000]
    want = components(enumerate(texts))
    assert sorted(map(tuple, near_duplicates.near_duplicates(frame(spark, texts)).collect())) == want
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 500)  # families in several cells
    assert sorted(map(tuple, near_duplicates.near_duplicates(frame(spark, texts)).collect())) == want
    assert near_duplicates.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_near_duplicates_of_repeated_rows(spark):
    rows = [(None, "a b"), (3, "a b"), (3, "a b"), (2, "a b"), (None, "x y"), (None, None), (5, "c")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 1, 2, False), (3, 1, 2, False), (3, 1, 2, False), (2, 1, 2, True), (None, 1, None, True), (None, 0, None, True), (5, 1, 5, True)]))


def test_line_dedup_report(spark, data_dirs):
    for folder in data_dirs.values():
        got = sorted(map(tuple, line_dedup.line_dedup_report(spark, folder).collect()))
        assert got == sorted(rows(folder, line_dedup.LINE_DEDUP_SQL))


def test_line_dedup_of_odd_rows(spark):
    line, accents = "A line that three documents share", "Éine zeile mit äkzenten ÉÉÉ"
    texts = [line, f"\t{line.upper()} \nown\n{line}", f"{line}\n{line}\nend", None, "", f"{accents}\nx", accents, accents.replace("Z", "z"),
             "short\nshort", "\n".join(["filler"] * 500 + [line])]
    kept = {row.doc_id: row for row in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [kept[i].text for i in range(5)] == ["", "own", "end", None, ""]
    assert [kept[i].n_dropped for i in range(5)] == [1, 2, 2, 0, 0] and kept[3].n_lines == 1
    assert (kept[5].text, kept[6].text, kept[7].text) == ("x", "", texts[7])
    assert kept[8].text == texts[8] and kept[9].text == texts[9] and kept[9].hash == "x"
    assert line_dedup.drop_repeated_lines(frame(spark, texts).limit(0)).count() == 0


def test_license_scan(spark, data_dirs):
    for folder in data_dirs.values():
        want = []
        for doc_id, text in rows(folder, "SELECT doc_id, text FROM documents"):
            doc = words(text)
            at = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(doc))
                  if doc[i : i + len(phrase.split())] == phrase.split()]
            places = [i for i, _ in at]
            want.append((doc_id, len(doc), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))))
        got = license_scan.license_report(spark, folder)
        assert sorted(map(tuple, got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect())) == sorted(want)


def test_license_notices_match_by_containment(spark):
    texts = ["x y z Licensed under CC BY-NC 4.0. more", "All rights strictly reserved", "licensed under something", None, "",
             "Redistribution and use in source or binary form, with or without modification, are permitted", "mit license " * 1000,
             "all " * 60 + "rights " * 60 + "reserved"]
    got = {r.doc_id: (r.labels, r.n_base) for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert got == {0: ("cc-by-nc", 0), 1: ("all-rights-reserved", 0), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("bsd", 0), 6: ("mit", 1000), 7: ("", 0)}


def test_published_license_notices(spark):
    texts = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": "cc-by-sa",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "To the extent possible under law, the person has waived all copyright and related or neighboring rights to this work": "cc0",
        "// Distributed under the Boost Software License, Version 1.0. (See file)": "boost",
        "It is free software that anyone may use, and the authors of this work are kind": "",
    }
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, list(texts))).collect()}
    assert [got[i] for i in sorted(got)] == list(texts.values())


def test_license_notices_equal_an_exhaustive_search(spark):
    draw = random.Random(3)
    notices = [(label, words(notice)) for label, notice in license_scan.NOTICES]
    texts = []
    for _ in range(150):  # notices with lost, strange and swapped words
        text = []
        for _, notice in draw.choices(notices, k=3):
            text += [word if draw.random() < 0.96 else "x" for word in notice if draw.random() < 0.97] + ["x"] * draw.randrange(20)
        i, j = draw.randrange(len(text)), draw.randrange(len(text))
        text[i], text[j] = text[j], text[i]
        texts.append(" ".join(text))

    sets = [set(notice) for _, notice in notices]
    larger = [[j for j, other in enumerate(sets) if notice < other] for notice in sets]
    added = [set().union(*(notice - other for other in sets if other < notice)) for notice in sets]

    def labels(text):
        doc, found = text.split(), {}
        for n, (_, notice) in enumerate(notices):
            for end in range(len(doc)):
                begin = max(0, end - 2 * len(notice) + 1)
                held = {word: at for at, word in enumerate(doc[begin : end + 1], begin) if word in sets[n]}
                if doc[end] in sets[n] and 10 * len(held) >= 9 * len(sets[n]) and added[n] <= held.keys():
                    found.setdefault(n, []).append((min(held.values()), end))
        return {notices[n][0] for n, places in found.items() for start, end in places
                if not any(s <= start and end <= e for other in larger[n] for s, e in found.get(other, ()))}

    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, texts), phrases={}).collect()}
    assert [got[i] for i in sorted(got)] == [",".join(sorted(labels(text))) for text in texts]
    assert len({label for text in texts for label in labels(text)}) >= 20


def test_nested_license_notices_count_where_they_stand_alone(spark):
    short, share, full = "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "This is licensed under a Creative Commons {} 4.0 International License."
    texts = [f"{short} {'text ' * 50} {share}", f"{share} {share}", f"{short} {share}", full.format("Attribution"),
             full.format("Attribution-ShareAlike"), full.format("Attribution-NonCommercial"), full.format("Attribution-NonCommercial-ShareAlike")]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert got == {0: "cc-by,cc-by-sa", 1: "cc-by-sa", 2: "cc-by,cc-by-sa", 3: "cc-by", 4: "cc-by-sa", 5: "cc-by-nc", 6: "cc-by-nc-sa"}


def test_toxicity_on_held_out_labels(spark, data_dirs):
    folder = data_dirs["sf0.001"].replace("sf0.001", "sf0.01")
    labels = dict(rows(folder, "SELECT doc_id, toxic FROM labels"))
    got = {r.doc_id: r for r in toxicity.toxicity_report(spark, folder).collect()}
    held = [(got[i].predicted, toxic) for i, toxic in labels.items() if got[i].held_out]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items())
    assert sum(a == b for a, b in held) >= 0.9 * len(held)


def maximal_segments(scores):
    """Recursive definition: the best-scoring segment, then those to its left and right."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    total, _, i, j = best
    if total <= 0:
        return []
    return [*maximal_segments(scores[:i]), (i, j, total), *((a + j, b + j, t) for a, b, t in maximal_segments(scores[j:]))]


def test_passages_are_the_maximal_scoring_segments():
    random = np.random.default_rng(5)
    scorer = toxicity.Scorer(np.zeros(1), np.zeros(1), 0.5)
    for _ in range(60):
        scores = random.integers(-60, 50, 25) + random.random(25)
        scorer.words = WordMap(lambda word, s=scores: s[int(word)])
        _, spans = scorer.passages(" ".join(map(str, range(25))).encode())
        assert [span[:2] for span in spans] == [span[:2] for span in maximal_segments(list(scores))]


@pytest.mark.parametrize("labelled", [[], [("bad awful text", 1), ("good text", 0), (None, 1), ("", 0)]])
def test_toxicity_of_odd_rows(spark, labelled):
    model = toxicity.fit(spark.createDataFrame(labelled, "text string, toxic int"))
    got = toxicity.toxic_passages(frame(spark, [None, "", "!", "good text", "word " * 100_000]), *model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got) and got[0].passages == []


def test_every_row_is_searched_by_itself_however_many_blocks_of_items(spark):
    """Repeated rows and rows without an id each get their own result."""
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x y")], "doc_id long, text string")
    items = spark.createDataFrame([(str(i), text) for i, text in enumerate(["b c", "x y", "q", "r s t"])], "item_id string, text string")
    found = [
        sorted(((row.doc_id or 0), row.n_hit, row["items"]) for row in decontamination.find_contamination(docs, items, size).collect())
        for size in (decontamination.BLOCK_BYTES, 3)]
    assert found[0] == found[1] == [(0, 2, ["0"]), (0, 2, ["1"]), (1, 2, ["0"]), (1, 2, ["0"])]
