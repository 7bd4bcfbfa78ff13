"""Hard negatives for contrastive training, from exact integer scores.

Vectors are scaled and rounded down to integers, and a score is their inner
product. It is computed in a residue number system: modulo each of a few small
primes the product of two blocks is one float32 matrix multiplication in which
no sum leaves the exact range, and the remainders give the signed score back.
So ties and bounds are decided exactly, at the speed of float32.

Anchors are a stated part of the table and are compared with all of it, block
by block: first with their own label for the positives, then with all rows for
the negatives whose scores lie in a window below each positive's. Every pair of
blocks returns only the best few rows of each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.sources.checkpoints import materialize

#: The largest primes below 1024. Seven of them tell all 64-bit scores apart.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
#: Terms in one float32 sum: so many products of two centred remainders stay below 2**24.
TERMS = 2 ** 24 // (PRIMES[0] // 2) ** 2
#: Scores stay below this bound; it also marks pairs that don't count.
BOUND = 2 ** 62
#: Rows in a block, and anchors scored at once.
BLOCK_VECTORS = 8192
CHUNK = 128


class Scorer:
    """Exact inner products of integer vectors with the rows of ``rows``."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.longest = rows, _longest(rows)
        self.remainders: dict[int, np.ndarray] = {}

    def scores(self, queries: np.ndarray) -> np.ndarray:
        # A score is at most the product of both lengths; primes are added until they cover that range on both sides of 0.
        reach = 2 * (math.ceil(self.longest * _longest(queries) * (1 + 1e-9)) + 1)
        value, modulus = np.zeros((len(queries), len(self.rows)), np.int64), 1
        for prime in PRIMES:
            if prime not in self.remainders:
                self.remainders[prime] = _centred(self.rows, prime).astype(np.float32)
            own, rows = _centred(queries, prime).astype(np.float32), self.remainders[prime]
            product = np.zeros_like(value)
            for at in range(0, own.shape[1], TERMS):
                product += (own[:, at:at + TERMS] @ rows[:, at:at + TERMS].T).astype(np.int64)
            value += _centred((product - value) % prime * pow(modulus, -1, prime), prime) * modulus
            modulus *= prime
            if modulus > reach:
                return value
        raise OverflowError("scores need more than 64 bits")


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2``."""
    x = x % prime
    return np.where(x > prime // 2, x - prime, x)


def _longest(rows: np.ndarray) -> float:
    return math.sqrt(np.square(rows.astype(np.float64)).sum(axis=1).max(initial=0))


def _vectors(table: pa.Table, scale: float) -> np.ndarray:
    lists = table.column("vector").combine_chunks()
    return np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)).astype(np.int64)


def _chunks(anchors: pa.Table, rows: pa.Table, scale: float) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Some of the anchors at a time, with their scores."""
    scorer = Scorer(_vectors(rows, scale))
    for at in range(0, anchors.num_rows, CHUNK):
        part = anchors.slice(at, CHUNK)
        yield part, scorer.scores(_vectors(part, scale))


def _nearest(count: int, scale: float):
    """Per anchor the ``count`` other rows of the block with the highest scores."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")  # so that ties come by id
        ids, found = rows.column("id").to_numpy(), []
        for part, scores in _chunks(anchors, rows, scale):
            own = part.column("id").to_numpy()
            scores[own[:, None] == ids] = -BOUND
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            found.append((np.repeat(own, best.shape[1]), ids[best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()))
        anchor, row, score = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ())))
        return pa.table({"anchor": anchor, "id": row, "score": score}).filter(pa.array(score > -BOUND))
    return run


def _below(count: int, lowest: int, highest: int, scale: float):
    """Per anchor and positive the first ``count`` rows of other labels within the window below the positive."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels = rows.column("id").to_numpy(), rows.column("label").combine_chunks().dictionary_encode()
        codes = {label: k for k, label in enumerate(labels.dictionary.to_pylist())}
        labels, out = labels.indices.to_numpy(), []
        for part, scores in _chunks(anchors, rows, scale):
            own = np.array([codes.get(label, -1) for label in part.column("label").to_pylist()])
            scores[own[:, None] == labels] = -BOUND
            order = np.argsort(-scores, axis=1, kind="stable")
            for anchor, positives, by, score in zip(part.column("id").to_pylist(), part.column("positives").to_pylist(), order, scores):
                falling = -score[by]
                for p in positives:
                    first, end = np.searchsorted(falling, (-(highest * p["score"] // 100), lowest * -p["score"] // 100 + 1)).tolist()
                    end = min(first + count, end, int(np.searchsorted(falling, BOUND)))
                    out += [(anchor, p["place"], p["id"], p["score"], i, s) for i, s in zip(ids[by[first:end]].tolist(), (-falling[first:end]).tolist())]
        names = ("anchor", "place", "positive", "positive_score", "id", "score")
        return pa.table({name: pa.array([r[k] for r in out], pa.int64()) for k, name in enumerate(names)})
    return run


def _by_blocks(anchors: DataFrame, rows: DataFrame, keys: list[str], block: int, run: Callable, schema: str) -> DataFrame:
    """``run`` for every pair of a block of anchors and a block of rows with equal ``keys``."""
    blocks = lambda df, name: df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
    sizes = blocks(anchors, "across").join(blocks(rows, "down"), keys)
    own, other = (lambda n: F.pmod(F.xxhash64("id"), n).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
    pair = [*keys, "i", "j"]
    # Dealt anew, else all pairs of a common key would stay where the join with the sizes has put them. A stated
    # number of tasks keeps Spark from merging pairs that are small but take long.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = anchors.join(sizes, keys).select(*anchors.columns, own("across").alias("i"), other("down").alias("j"))
    right = rows.join(sizes, keys).select(*rows.columns, other("across").alias("i"), own("down").alias("j"))
    left, right = (side.toDF(*side.columns).repartition(tasks, *pair) for side in (left, right))
    return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(run, schema)


def _first(df: DataFrame, count: int, *group: str) -> DataFrame:
    """The ``count`` rows with the highest scores of each group, with their ``place``."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "id"))
    return df.withColumn("rank", place).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
                        scale: float = 256, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``anchors`` is a condition on ``vectors``. A score is the inner product of
    two vectors whose components ``x`` became ``floor(scale * x)``; higher
    scores come first, then smaller ids. An anchor's positives are its first
    ``positives`` other rows of the same label. For each, the first
    ``negatives`` rows of other labels come whose score is between ``lowest`` and ``highest``
    percent of the positive's (so none where that is negative).

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows take no part when id, label, vector or any component is NULL, the
    vector is empty, a component isn't finite, or scores could exceed 62 bits. Vectors of
    different length aren't compared. Of anchors that share an id the smallest
    by label and vector is used; other rows with equal ids count each.
    """
    reach = F.aggregate(F.col(vector_column), F.lit(0.0), lambda s, x: s + F.pow(F.abs(scale * x.cast("double")) + 1, F.lit(2)))
    usable = vectors.where((reach < float(BOUND)) & (F.size(vector_column) > 0) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    named = [F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"),
             F.size(vector_column).alias("length")]
    rows = usable.select(*named)
    asked = usable.where(anchors).select(*named).groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("a")).select("id", "a.*")
    near = _by_blocks(asked, rows, ["length", "label"], block_vectors, _nearest(positives, scale), "anchor bigint, id bigint, score bigint")
    found = _first(near, positives, "anchor").groupBy("anchor").agg(F.collect_list(F.struct(F.col("rank").alias("place"), "id", "score")).alias("positives"))
    asked = materialize(asked.join(found.withColumnRenamed("anchor", "id"), "id"))
    below = _by_blocks(asked, rows, ["length"], block_vectors, _below(negatives, lowest, highest, scale),
                       "anchor bigint, place bigint, positive bigint, positive_score bigint, id bigint, score bigint")
    return _first(below, negatives, "anchor", "place").select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
