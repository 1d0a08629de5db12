"""Histogram selection against sorting all scores."""

import math
import random

import pytest

from membermart.llm import search


def plain_nearest(rows, every, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out, seen = [], set()
    for q, a in usable:
        if q % every or (q, tuple(a)) in seen:
            continue
        seen.add((q, tuple(a)))
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(b) == len(a))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 2e6])
def test_equals_sorting(spark, scale):
    rng = random.Random(8)
    rows = [(i, [scale * rng.uniform(-1, 1) for _ in range(6)]) for i in range(400)]
    rows += [(i, [0.5] * 6) for i in range(400, 700)]  # a very common vector: many ties
    rows += [(700, None), (701, [1.0, None]), (702, [float("nan")] * 6), (703, [float("inf")] * 6), (None, [1.0] * 6),
             (750, [1.0, 2.0]), (751, [3.0, 2.0]), (50, rows[50][1]), (800, [])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, rank int").repartition(5)
    got = search.nearest(df, df.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == plain_nearest(rows, 50, 5)
    assert search.nearest(df.limit(0), df).collect() == []
