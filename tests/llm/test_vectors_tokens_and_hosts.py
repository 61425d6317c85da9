"""Embedding links, token counts, host trust, quality selection and mixing on small made-up tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from streamlytics.llm import embedding_links, host_trust, mixing, quality, token_counts
from streamlytics.llm.shared import kth_largest


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(7)
    centres = random.normal(size=(12, 16))
    vectors = [(c + random.normal(size=16) * spread).tolist() for c in centres for spread in (0, 0, 0.05, 0.1, 0.2, 0.3, 0.3)]
    data = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] + [0.0] * 15, vectors[0][:8]]
    data += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None), (2001, vectors[0], None)]
    label = {i: i for i, *_ in data}
    count = Counter()
    for i, a, x in data[: len(vectors)]:
        for j, b, y in data[: len(vectors)]:
            if i < j and x == y and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                count[i] += 1
                count[j] += 1
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    want = [(i, count[i], label[i], label[i] == i) for i in sorted(label)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, embedding_links.link_embeddings(table).collect())) == want
    monkeypatch.setattr(embedding_links, "CELL_VECTORS", 10)  # labels in several cells
    assert sorted(map(tuple, embedding_links.link_embeddings(table).collect())) == want
    assert embedding_links.link_embeddings(table.limit(0)).count() == 0


def test_embedding_links_of_repeated_rows(spark):
    rows = [(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (1, [1.0, 0.1], 1), (2, [1.0, 0.0], 1)]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 0, None, True), (None, 0, None, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]))


def test_token_counts_round_trip(spark, scratch_dir):
    random = np.random.default_rng(3)
    sizes = [0, 5, 70, 0, 1, 300, 2, 0]
    ids = np.concatenate([np.append(random.integers(1, 9, n), 0) for n in sizes]).astype("<u2")
    ids.tofile(f"{scratch_dir}/a.bin")
    ids[:-3].tofile(f"{scratch_dir}/b.bin")  # ends inside the text of 2 tokens
    np.zeros(0, "<u2").tofile(f"{scratch_dir}/empty.bin")
    for block_bytes in (2, 14, 1 << 20):
        got = token_counts.document_tokens(token_counts.read_token_blocks(spark, scratch_dir, block_bytes), 0).collect()
        found = {name: [r.n_tokens for r in sorted(got, key=lambda r: r.document) if r.file.endswith(name)] for name in ("a.bin", "b.bin", "empty.bin")}
        assert found == {"a.bin": sizes, "b.bin": [*sizes[:6], 1], "empty.bin": []}


def test_token_files_may_exceed_what_spark_loads_as_one_value(spark, scratch_dir):
    np.array([5, 6, 0, 7, 0], "<u2").tofile(f"{scratch_dir}/a 100%25.bin")
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 4)
    try:
        got = token_counts.document_tokens(token_counts.read_token_blocks(spark, scratch_dir, 4), 0).collect()
    finally:
        spark.conf.unset(limit)
    assert sorted((r.document, r.start, r.n_tokens) for r in got) == [(0, 0, 2), (1, 3, 1)]


PAGES = [
    (1, "http://good.org/a", '<a href="http://fine.net/x">'), (2, "http://WWW.fine.net/?q", None),
    (3, "https://bad.com/de/1", ""), (4, "https://shady.net/p#/de/", "<a href='//bad.com/'><a href=/local>"),
    (5, "http://fine.net", "<A HREF = http://fine.net/self>"), (6, None, None), (7, "no scheme/de/", None), (8, "", ""),
    (9, "http://sub.example.org/es/1", None), (10, "http://xexample.org/en/12", None), (11, "ftp://a://b/c", None),
]


def test_pages_are_judged_by_rule_then_by_links(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_pages(pages).collect()}
    assert got[1] == ("good.org", "/a", "org/", "allow")
    assert got[2] == ("www.fine.net", "/", None, "allow")
    assert got[3] == ("bad.com", "/de/1", "com/de/", "block")
    assert got[4] == ("shady.net", "/p", None, "block")  # it links to a blocked host
    assert got[5] == ("fine.net", "", None, "allow")
    assert got[6] == got[7] == got[8] == ("", "", None, "allow")
    assert got[9][2:] == ("example.org/es/", "block") and got[10][2:] == ("org/", "allow")
    assert got[11][:2] == ("a:", "//b/c")
    assert host_trust.judge_pages(pages.limit(0)).count() == 0


def test_trust_spreads_like_personalised_pagerank(spark):
    links = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "c", 9.0)]
    seeds = spark.createDataFrame([("a", 2.0, 0.0), ("c", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: r for r in host_trust.spread(seeds, spark.createDataFrame(links, "source string, target string, weight double")).collect()}
    move = np.array([[0, 0, 1], [0.25, 0, 0], [0.75, 1, 0]])
    want = np.linalg.solve(np.eye(3) - 0.85 * move, 0.15 * np.array([2.0, 0, 0]))
    assert np.allclose([got[h].trust for h in "abc"], want, rtol=1e-5, atol=0)


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = [(0, "http://bad.com/de/", None), *((i, f"http://h{i}.net/", f"<a href='//{f'h{i - 1}.net' if i > 1 else 'bad.com'}/'>") for i in range(1, 31))]
    got = host_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(got) == 31 and {r.verdict for r in got} == {"block"}


def documents(spark, n=2000):
    text = "plain words about the weather and the sea"
    rows = [(i, f"{text} {i}" if i % 5 else f"BUY!! NOW!! {i} !!", "big" if i % 10 else f"small{i % 3}") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_quality_selection_keeps_good_text(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 600)], "doc_id long, quality int")
    got = {r.doc_id: r.selected for r in quality.resample(docs, labels).collect()}
    assert all(selected == bool(i % 5) for i, selected in got.items())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id long, text string")
    assert quality.resample(odd, labels.limit(0)).count() == 3
    assert quality.resample(odd.limit(0), labels).count() == 0


def test_kth_largest(spark):
    values = [float(i % 97) for i in range(30_000)] + [1e9]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 311, 15_000, 30_001):
        assert kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


def test_mixture_meets_its_budgets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 50)
    docs = documents(spark).withColumn("epoch", F.lit("x"))
    drawn = mixing.mix_sources(docs).collect()
    tokens = Counter()
    for row in docs.collect():
        tokens[row.source] += len(row.text.split())
    got = Counter()
    for row in drawn:
        got[row.source] += row.n_tokens
    shares = np.array([got[s] for s in tokens]) / sum(got.values())
    evenness = -(shares * np.log(shares)).sum() / np.log(len(shares))
    assert max(got[s] / tokens[s] for s in tokens) <= mixing.MAX_REPEATS + 0.01
    assert evenness <= mixing.EVENNESS + 0.01 and abs(sum(got.values()) - sum(tokens.values())) < 10 * len(tokens)
    assert len({(r.doc_id, r.epoch) for r in drawn}) == len(drawn) and all(0 <= r.position <= 1 for r in drawn)
    assert {r.epoch for r in drawn if r.source == "small0"} == {0, 1, 2, 3}


def test_mixture_of_odd_rows(spark):
    odd = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "a b c", None), (4, "a", "b")], "doc_id long, text string, source string")
    assert {r.doc_id for r in mixing.mix_sources(odd).collect()} >= {2, 4}
    assert mixing.mix_sources(odd.limit(0)).count() == 0
