"""Near-duplicate embeddings: exact threshold pairs by traversing two cover trees at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.components import components
from streamlytics.llm.shared import cut_lineage, in_cells, runs, table, whole_groups

#: Cosine from which two vectors are linked.
COSINE = 0.93
#: Vectors that one task holds for one side of a cell.
CELL_VECTORS = 8192
#: Room for rounding when whole nodes are linked or passed over.
_SLACK = 1e-7
#: Centres whose distances are computed at once.
_BLOCK = 256
#: A node that isn't linked throughout holds at least so many vectors.
_FEW = 64


class Node:
    """Unit vectors within ``radius`` of the first of them; children cover them with half the parent's reach."""

    __slots__ = ("members", "radius", "children")

    def __init__(self, vectors: np.ndarray, members: np.ndarray, reach: float, linked: float):
        self.members, self.radius = members, 0.0
        self.children: list[Node] = []
        if len(members) > 1:
            self.radius = float(_distances(vectors[members[:1]], vectors[members]).max())
        # In a small enough ball all vectors are linked with each other; it needs no children.
        if 2 * self.radius > linked - _SLACK:
            while len(members):
                # The next vectors in order are the centres to try; one that an earlier centre covers is passed over.
                near = vectors[members[:_BLOCK]] @ vectors[members].T >= 1 - reach**2 / 8
                free = np.ones(len(members), bool)
                for i, covered in enumerate(near):
                    if free[i]:
                        covered[i] = True
                        covered &= free
                        child = Node(vectors, members[covered], reach / 2, linked)
                        # A wide ball of few vectors rules out little; its children stand in for it.
                        self.children += child.children if child.children and len(child.members) < _FEW else [child]
                        free ^= covered
                members = members[free]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class Links:
    """Link counts of vectors, and chains that join linked ones, from traversals of node pairs."""

    def __init__(self, vectors: np.ndarray, cosine: float):
        self.vectors, self.cosine, self.linked = vectors, cosine, float(np.sqrt(2 - 2 * cosine))
        self.counts = np.zeros(len(vectors), np.int64)
        self.first = list(range(len(vectors)))

    def tree(self, members: np.ndarray) -> Node:
        return Node(self.vectors, members, 2.0, self.linked)

    def root(self, i: int) -> int:
        while self.first[i] != i:
            self.first[i] = i = self.first[self.first[i]]
        return i

    def _join(self, i: int, j: int) -> None:
        a, b = self.root(int(i)), self.root(int(j))
        self.first[max(a, b)] = min(a, b)

    def within(self, node: Node) -> None:
        """Links among the vectors of one node."""
        if not node.children:
            self.counts[node.members] += len(node.members) - 1
            for i in node.members[1:]:
                self._join(i, node.members[0])
            return
        for child in node.children:
            self.within(child)
        self._between(node.children, node.children, same=True)

    def between(self, a: Node, b: Node) -> None:
        """Links from the vectors of one tree to those of another."""
        self._between([a], [b], same=False)

    def _between(self, a: list[Node], b: list[Node], same: bool) -> None:
        radius = np.array([node.radius for node in b])
        centres = self.vectors[[node.members[0] for node in b]]
        for start in range(0, len(a), _BLOCK):
            part, skip = a[start : start + _BLOCK], start if same else 0
            apart = _distances(self.vectors[[node.members[0] for node in part]], centres[skip:])
            reach = np.array([node.radius for node in part])[:, None] + radius[skip:]
            for i, j in np.argwhere(apart - reach <= self.linked + _SLACK):
                if not same or i < j:
                    self._compare(part[i], b[skip + j], apart[i, j] + reach[i, j])

    def _compare(self, a: Node, b: Node, farthest: float) -> None:
        if farthest <= self.linked - _SLACK:
            self.counts[a.members] += len(b.members)
            self.counts[b.members] += len(a.members)
            for i in a.members:
                self._join(i, b.members[0])
            for j in b.members:
                self._join(j, a.members[0])
        elif a.children or b.children:
            self._between(a.children or [a], b.children or [b], same=False)
        else:  # each ball is linked within, so one link joins both
            linked = self.vectors[a.members] @ self.vectors[b.members].T >= self.cosine
            self.counts[a.members] += linked.sum(axis=1)
            self.counts[b.members] += linked.sum(axis=0)
            if linked.any():
                i, j = np.argwhere(linked)[0]
                self._join(a.members[i], b.members[j])


def _unrepeated(rows: pa.Table) -> pa.Table:
    """The first row of each vector, from rows sorted by cell and vec_id."""
    cells, ids = rows.column("cell").to_numpy(), rows.column("vec_id").to_numpy()
    new = np.ones(len(ids), bool)
    new[1:] = (cells[1:] != cells[:-1]) | (ids[1:] != ids[:-1])
    return rows if new.all() else rows.filter(pa.array(new))


def _linker(cosine: float):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "cell"):
            rows = _unrepeated(rows)
            ids, sides = rows.column("vec_id").to_numpy(), rows.column("side").to_numpy()
            values = rows.column("embedding").combine_chunks()
            found = []
            for start, end in zip(*runs(rows.column("cell").to_numpy()), strict=True):
                flat = values.slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
                flat = flat / np.abs(flat).max(axis=1, keepdims=True)
                links = Links(flat / np.linalg.norm(flat, axis=1, keepdims=True), cosine)
                groups = [np.flatnonzero(sides[start:end] == side) for side in range(3)]
                if len(groups[0]):
                    links.within(links.tree(groups[0]))
                elif len(groups[1]) and len(groups[2]):
                    links.between(links.tree(groups[1]), links.tree(groups[2]))
                linked = np.flatnonzero(links.counts)
                roots = np.array([links.root(int(i)) for i in linked], int)
                found.append(np.stack([ids[start:end][linked], links.counts[linked], ids[start:end][roots]]))
            vec_id, counts, roots = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(vec_id), pa.array(counts), pa.array(roots)], ["vec_id", "n_links", "root"])
    return link


def link_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Count each vector's links and label the groups that links form.

    ``vectors`` has vec_id, embedding (array of numbers) and label; other columns are ignored. Repeated rows are one
    vector and give repeated results; a row without vec_id is linked with nothing.
    Two vectors are linked if their labels are equal and not null, their lengths are equal, and their cosine in
    double precision is at least ``cosine``. Null, empty and zero vectors, and those with a null or non-finite
    component, are linked with nothing. Returns vec_id, n_links, component_id (smallest vec_id reachable) and kept
    (the vector is its component's smallest).

    A label with more than CELL_VECTORS vectors is cut into chunks, and pairs of chunks are compared in separate
    tasks. Groups of copies are counted as whole balls; their pairs are never listed.
    """
    doubles = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", "label", doubles.alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~bad).select(
        "vec_id", F.xxhash64("label", F.size("embedding")).alias("key"), "embedding")
    cells = in_cells(usable, "key", "vec_id", F.lit(1), CELL_VECTORS).select("cell", "side", "vec_id", "embedding")
    linked = cut_lineage(cells.repartition("cell").sortWithinPartitions("cell", "vec_id").mapInArrow(
        _linker(cosine), "vec_id long, n_links long, root long"))
    counts = linked.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
    )


def embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_embeddings(table(spark, folder, "embeddings"))
