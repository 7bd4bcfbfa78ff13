"""Near-duplicate vectors by a dual traversal of cover trees.

Vectors are compared within their label. A label's vectors are dealt into
blocks, and every pair of blocks is one group of rows, so no task holds more
than two blocks however common the label is. In a task each block becomes a
cover tree: nested levels of nodes, each with half the radius of the one
above. Two trees are walked together, and a pair of nodes is left as soon as
the distance of their centres less both covering radii exceeds the threshold.
The pairs that remain are decided by their exact cosine.

A task returns counts and one link per vector, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.llm.components import components
from adwarehouse.llm.grouping import Groups
from adwarehouse.sources.checkpoints import materialize

#: Vectors in a block on average. At 1,000 dimensions a pair of blocks takes 64 MB.
BLOCK_VECTORS = 4000
LEAF = 32
#: Rows of centre distances computed at once.
CHUNK = 512
SLACK = 1e-7


class Node:
    """Members within ``radius`` of ``centre``; either a leaf or split into children."""

    def __init__(self, points: np.ndarray, members: np.ndarray, centre: int, scale: float):
        self.members, self.centre = members, centre
        far = np.sqrt(np.maximum(0, 2 - 2 * (points[members] @ points[centre])))
        self.radius = float(far.max())
        self.children: list[Node] = []
        if len(members) <= LEAF or self.radius <= SLACK:
            return
        while scale > self.radius:
            scale /= 2
        left, reach = members, scale / 2
        while len(left):  # the node's own centre is the first child's, as levels are nested
            first = centre if not self.children else int(left[0])
            near = points[left] @ points[first] >= 1 - reach * reach / 2
            near[left == first] = True
            self.children.append(Node(points, left[near], first, reach))
            left = left[~near]


def close_pairs(a: np.ndarray, tree_a: Node, b: np.ndarray, tree_b: Node, cosine: float):
    """Yield arrays of positions in ``a`` and ``b`` whose cosine is at least ``cosine``."""
    limit = math.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    stack = [(tree_a, tree_b)]
    while stack:
        p, q = stack.pop()
        if not p.children and not q.children:
            x, y = np.nonzero(a[p.members] @ b[q.members].T >= cosine)
            yield p.members[x], q.members[y]
            continue
        ps, qs = p.children or [p], q.children or [q]
        radii, centres = np.array([n.radius for n in qs]), b[[n.centre for n in qs]]
        for at in range(0, len(ps), CHUNK):
            part = ps[at:at + CHUNK]
            apart = np.sqrt(np.maximum(0, 2 - 2 * (a[[n.centre for n in part]] @ centres.T)))
            apart -= np.array([n.radius for n in part])[:, None] + radii
            stack += [(part[i], qs[j]) for i, j in zip(*(x.tolist() for x in np.nonzero(apart <= limit)))]


def _unit_vectors(table: pa.Table, rows: np.ndarray) -> np.ndarray:
    lists = table.column("vector").combine_chunks()
    points = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)[rows]
    points = points / np.abs(points).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _compare(cosine: float):
    """Per pair of blocks: the links of each vector with the other block, and the smallest id of its group."""
    def run(table: pa.Table) -> pa.Table:
        ids, own = table.column("id").to_numpy(), table.column("own").to_numpy()
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        counts, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
        rows = [np.flatnonzero(own == block) for block in (i, j)]
        if rows[0].size and rows[1].size:
            a = _unit_vectors(table, rows[0])
            b = a if i == j else _unit_vectors(table, rows[1])
            trees = [Node(points, np.arange(len(points)), 0, 2.0) for points in ((a,) if i == j else (a, b))]
            for x, y in close_pairs(a, trees[0], b, trees[-1], cosine):
                x, y = rows[0][x], rows[1][y]
                counts += np.bincount(x[x != y], minlength=len(ids))
                if i != j:
                    counts += np.bincount(y, minlength=len(ids))
                apart = groups.label[x] != groups.label[y]
                for pair in zip(x[apart], y[apart]):
                    groups.join(np.array(pair))
        return pa.table({"id": ids, "links": counts, "least": groups.least(ids)}).filter(pa.array(counts > 0))
    return run


def block_pairs(usable: DataFrame, cuts: DataFrame) -> DataFrame:
    """Every vector once for each pair of blocks ``i`` and ``j`` that its own block is part of.

    Pairs are dealt out one by one: the join leaves a label's rows together, and
    without that all its pairs would be compared in one task. A stated number of
    tasks keeps Spark from merging pairs that are small but take long.
    """
    tasks = int(usable.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    return (usable.join(cuts, ["label", "length"]).withColumn("own", F.pmod(F.xxhash64("id"), "cuts").cast("int"))
            .withColumn("other", other).withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .repartition(tasks, "label", "length", "i", "j"))


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                           cosine: float = 0.93, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Per row of ``vectors``: ``id_column``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and their cosine, in double
    precision, is at least ``cosine``. ``component_id`` is the smallest id
    reachable by links; ``kept`` marks the vector that has it.

    NULL, empty and zero vectors, vectors with NULL or non-finite components,
    and rows with a NULL label or id link with nothing. Vectors of different
    length are never linked. Rows that repeat an id are compared each, and
    share the sum of their links. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.col(label_column).alias("label"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("length", F.size("vector"))
    cuts = usable.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / block_vectors).cast("int").alias("cuts"))
    found = materialize(block_pairs(usable, cuts).groupBy("label", "length", "i", "j").applyInArrow(_compare(cosine), "id bigint, links bigint, least bigint"))
    linked = (found.groupBy("id").agg(F.sum("links").alias("links"))
              .join(components(found.select("id", "least")), F.col("id") == F.col("node"), "left").select(F.col("id").alias("node"), "links", "component"))
    return (rows.select("id").join(linked, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
