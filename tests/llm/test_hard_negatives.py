"""Hard negatives against all pairs in whole numbers, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adwarehouse.llm import hard_negatives


def plain(rows: list[tuple], scale: float = 256) -> set[tuple]:
    whole = lambda v: [math.floor(scale * x) for x in v]
    fit = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    usable = [(i, label, whole(v)) for i, v, label, _ in rows if i is not None and label is not None and fit(v)]
    out = set()
    for a, label, v in usable:
        if a % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in usable if i != a and len(w) == len(v))
        for p, i, _ in [r for r in ranked if r[2]][:5]:
            near = [r for r in ranked if not r[2] and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
            out |= {(a, i, k + 1, n[1], -p, -n[0]) for k, n in enumerate(near)}
    return out


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_VECTORS, 40])
def test_mined_rows_match_all_pairs(spark, block):
    rnd = np.random.default_rng(5)
    base = rnd.normal(size=(30, 12))
    vectors = np.concatenate((base, base + rnd.normal(scale=0.4, size=(30, 12)), base + rnd.normal(scale=0.8, size=(30, 12)), base[:5]))
    rows = [(k, v.tolist(), int(k % 4 > 1), 1) for k, v in enumerate(vectors)]
    rows += [(900, None, 1, 1), (910, [float("nan")] * 12, 1, 1), (920, [None] + [1.0] * 11, 1, 1), (930, vectors[0].tolist(), None, 1),
             (940, [], 1, 1), (950, [1.0, 2.0], 1, 1), (951, [1.0, 1.0], 1, 1), (952, [1.0, 0.5], 0, 1), (960, [float("inf")] * 12, 0, 1), (970, [0.0] * 12, 0, 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, score int").repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_vectors=block).collect()
    assert len(found) == len({tuple(r) for r in found}) > 100 and {tuple(r) for r in found} == plain(rows)
    if block == 40:
        assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("largest, length", [(3, 5), (300, 64), (40_000, 200), (2 ** 28, 10)])
def test_scores_are_exact_at_every_size(largest, length):
    rnd = np.random.default_rng(largest)
    a, b = (rnd.integers(-largest, largest, (n, length), endpoint=True) for n in (7, 9))
    a[0] = b[0] = largest
    b[1] = -largest
    assert (hard_negatives.Scorer(b).scores(a) == a @ b.T).all()
