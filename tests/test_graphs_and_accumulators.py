"""Loops over links and aggregates with user-written accumulators, against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from streamlytics.operators.accumulators import accumulate
from streamlytics.operators.graphs import linked_groups
from streamlytics.operators.transforms import iterate


def _groups(links):
    leader = {}

    def find(node):
        while leader.setdefault(node, node) != node:
            node = leader[node]
        return node

    for a, b in links:
        leader[find(a)] = find(b)
    groups = {}
    for node in leader:
        groups.setdefault(find(node), set()).add(node)
    return {frozenset(group) for group in groups.values()}


def test_groups_of_chains_hubs_and_random_links(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)] + [(7000, 7000), (-5, 2**62), (-5, 2**62)]
    links += [(draw.randrange(3000, 3400), draw.randrange(3000, 3400)) for _ in range(150)]
    df = spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long")
    rows = linked_groups(df).collect()
    found = {}
    for row in rows:
        found.setdefault(row.leader, set()).add(row.node)
    assert sum(map(len, found.values())) == len(rows)
    assert {frozenset(group) for group in found.values()} == _groups(links)


def test_no_links(spark):
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_search_of_a_graph_with_a_cycle_ends(spark):
    ways = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (9, 1)], "origin int, place int")

    def onward(at):
        return at.select(F.col("place").alias("origin")).join(ways, "origin").select("place")

    start = spark.createDataFrame([(1,)], "place int")
    reached = iterate(start, onward, lambda rows: F.lit(True), new_by=["place"])
    assert {(r.place, r.round) for r in reached.collect()} == {(2, 1), (3, 2), (1, 3), (4, 3)}


def longest_word():
    class Longest:
        """The longest word and the number of words; no built-in aggregate is involved."""

        def create(self):
            return 0, ""

        def add(self, state, word):
            return self.merge(state, (1, word or ""))

        def merge(self, state, other):
            return state[0] + other[0], max(state[1], other[1], key=lambda word: (len(word), word))

        def result(self, state):
            return state[1], state[0]

    return Longest


@pytest.mark.parametrize("max_states", [1, 1000])
def test_accumulators_meet_every_row_once(spark, max_states):
    rows = [(i % 7 or None, "x" * (i % 11) + str(i)) for i in range(1000)] + [(3, None)]
    df = spark.createDataFrame(rows, "key int, word string").repartition(5)
    got = {r.key: (r.longest, r.n) for r in accumulate(df, ["key"], ["word"], longest_word()(), "longest string, n long", max_states).collect()}
    want = {}
    for key, word in rows:
        n, longest = want.get(key, (0, ""))
        want[key] = n + 1, max(longest, word or "", key=lambda w: (len(w), w))
    assert got == {key: (longest, n) for key, (n, longest) in want.items()}


def test_one_state_for_each_task_and_key(spark):
    df = spark.range(10_000).selectExpr("id % 3 AS key", "'w' AS word").repartition(4)

    class Counted(longest_word()):
        def create(self):
            return 0, ""

        def add(self, state, word):
            return state[0] + 1, state[1]

        def merge(self, state, other):  # counts the parts that met
            return state[0] + other[0], state[1] + other[1] + "+"

    parts = {r.key: (len(r.merges), r.n) for r in accumulate(df, ["key"], ["word"], Counted(), "merges string, n long").collect()}
    assert all(merges <= 3 for merges, _ in parts.values()) and sum(n for _, n in parts.values()) == 10_000
