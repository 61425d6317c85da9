"""License notices in text: an exact containment join between text blocks and notice templates."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.shared import alnum_words, as_bytes, table

#: Consecutive words that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Common notices, by label.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    *((label, f"Licensed under Creative Commons {name} {version}") for label, name, version in (
        ("cc-by", "Attribution", "4.0 International"), ("cc-by", "Attribution", "3.0 Unported"),
        ("cc-by-sa", "Attribution-ShareAlike", "4.0 International"), ("cc-by-sa", "Attribution-ShareAlike", "3.0 Unported"),
        ("cc-by-nc", "Attribution-NonCommercial", "4.0 International"), ("cc-by-nc", "Attribution-NonCommercial", "3.0 Unported"),
        ("cc-by-nd", "Attribution-NoDerivatives", "4.0 International"), ("cc-by-nd", "Attribution-NoDerivs", "3.0 Unported"),
        ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike", "4.0 International"),
        ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike", "3.0 Unported"),
        ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives", "4.0 International"),
        ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivs", "3.0 Unported"))),
    *((label, f"Creative Commons {name} License") for label, name in (
        ("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nc", "Attribution-NonCommercial"),
        ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-nd", "Attribution-NoDerivs"),
        ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
        ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"), ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivs"))),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Affero General Public License as published by the Free Software Foundation"),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, "
                   "without fee, and without a written agreement is hereby granted"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("cddl", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("artistic", "This is free software; you can redistribute it under the terms of the Artistic License 2.0"),
    ("ofl", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    ("eupl", "Licensed under the European Union Public Licence"),
    ("ms-pl", "This license governs use of the accompanying software. If you use the software, you accept this license"),
    ("odbl", "Made available under the Open Database License"),
    ("odc-by", "Made available under the Open Data Commons Attribution License"),
    ("busl", "Use of this software is governed by the Business Source License"),
    ("all-rights-reserved", "All rights reserved"),
]

#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9


class Template:
    """A notice with its distinct words, rarest in the corpus first, and the prefix that any match must touch.

    A match whose rarest word stands at position p holds at most len(words) - p of them, so p is in the prefix.
    """

    def __init__(self, label: str, words: list[bytes], frequency: dict[bytes, int], threshold: float):
        self.label = label
        self.words = sorted(set(words), key=lambda word: (frequency.get(word, 0), word))
        self.needed = math.ceil(threshold * len(self.words) - 1e-9)
        self.prefix = self.words[: len(self.words) - self.needed + 1]
        self.block = 2 * len(words)
        #: Templates that hold all words of this one and more.
        self.larger: list[Template] = []
        #: Words that tell this template from those nested in it; a match needs them all.
        self.required: set[bytes] = set()


def nest(templates: list[Template]) -> None:
    """Tell templates which others they are nested in, and by which words they differ from those nested in them."""
    for template in templates:
        for other in templates:
            if set(template.words) < set(other.words):
                template.larger.append(other)
                other.required |= set(other.words) - set(template.words)


def stretches(words: list[bytes], places: list[int], template: Template) -> list[tuple[int, int, float]]:
    """Where the template matches near one of ``places``: first and last word, and the share of its words between them.

    Only the last ``template.block`` words before each end count. Starts and ends never decrease.
    """
    wanted, found, done = set(template.words), [], 0
    last: dict[bytes, int] = {}
    for at in places:
        end = min(len(words), at + template.block)
        for i in range(max(done, at - template.block + 1), end):
            if words[i] in wanted:
                last[words[i]] = i
                if len(last) >= template.needed:
                    held = {word: place for word, place in last.items() if place > i - template.block}
                    if len(held) >= template.needed and template.required <= held.keys():
                        found.append((min(held.values()), i, len(held) / len(wanted)))
        done = max(done, end)
    return found


def _inside(start: int, end: int, others: list[tuple[int, int, float]]) -> bool:
    at = bisect_left(others, end, key=lambda other: other[1])
    return at < len(others) and others[at][0] <= start


def matching_notices(
    words: list[bytes], present: set[bytes], by_word: dict[bytes, list[Template]]
) -> dict[str, float]:
    """Labels of the templates found in ``words`` with their containment; a match inside that of a larger template doesn't count."""
    places: dict[Template, list[int]] = {}
    for at, word in enumerate(words):
        for template in by_word.get(word, ()):
            places.setdefault(template, []).append(at)
    found = {
        template: stretches(words, at, template) for template, at in places.items()
        if len(present.intersection(template.words)) >= template.needed  # length filter
    }
    labels: dict[str, float] = {}
    for template, matches in found.items():
        larger = [found[other] for other in template.larger if found.get(other)]
        for start, end, share in matches:
            if share > labels.get(template.label, 0.0) and not any(_inside(start, end, others) for others in larger):
                labels[template.label] = share
    return labels


def _frequencies(words: frozenset[bytes]):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                total.update(words.intersection(alnum_words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])
    return count


def _scanner(templates: list[Template], phrases: list[tuple[list[bytes], str]]):
    by_word: dict[bytes, list[Template]] = {}
    for template in templates:
        for word in template.prefix:
            by_word.setdefault(word, []).append(template)
    prefixes = frozenset(by_word)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = alnum_words(text.as_py())
                present, places, base = set(words), [], set()
                for phrase, label in phrases:
                    if present.issuperset(phrase):
                        at = -1
                        for _ in range(words.count(phrase[0])):
                            at = words.index(phrase[0], at + 1)
                            if words[at : at + len(phrase)] == phrase:
                                places.append(at)
                                base.add(label)
                found = {} if prefixes.isdisjoint(present) else matching_notices(words, present, by_word)
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "n_base": len(places),
                    "first_word": min(places, default=None), "last_word": max(places, default=None),
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | found.keys())),
                    "score": 1.0 if base else max(found.values(), default=0.0),
                })
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), *((name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")),
                ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]))
    return scan


def scan_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
    threshold: float = CONTAINMENT,
) -> DataFrame:
    """Label documents by the license phrases and notices they hold.

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of digits, letters (A-Z lower-cased)
    and non-ASCII characters. A phrase is found where its words stand consecutively. A notice is found where a
    stretch of twice its length holds at least ``threshold`` of its distinct words, in any order.
    A notice inside a larger one doesn't count, and one that holds a smaller one needs all the words that it adds. Template words
    are ordered by how many documents hold them; only stretches near one of a template's rarest words are compared,
    which loses no match. Returns doc_id, n_words, n_base (phrase places), first_word and last_word (their smallest
    and largest start, or null), base_labels (of phrases), labels (of phrases and notices), both sorted and joined
    by commas, and score (1 for a phrase, else the best containment). Null and empty texts have no words or labels.
    """
    texts = docs.select("doc_id", as_bytes())
    split = [(label, alnum_words(notice.encode())) for label, notice in notices]
    words = frozenset(word for _, notice in split for word in notice)
    counts = texts.select("text").mapInArrow(_frequencies(words), "word binary, n long").groupBy("word").agg(F.sum("n"))
    frequency = {bytes(word): n for word, n in counts.collect()}  # one row per template word
    templates = [Template(label, notice, frequency, threshold) for label, notice in split]
    nest(templates)
    return texts.mapInArrow(
        _scanner(templates, [(alnum_words(phrase.encode()), label) for phrase, label in phrases.items()]),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(table(spark, folder, "documents"))
