"""Separator scan against splitting the whole file at once."""

import random

import numpy as np

from membermart.llm.token_counts import document_tokens


def test_equals_plain_split(spark, tmp_path):
    rng = random.Random(1)
    rows, expected = [], []
    for k, n in enumerate([0, 1, 7, 8, 400, 401]):
        tokens = [rng.choice([9, 9, 1, 2, 3]) if k % 2 else rng.choice([9] + [1] * 20) for _ in range(n)]
        path = f"{tmp_path}/{k}.bin"
        np.array(tokens, "<u2").tofile(path)
        rows.append((path, 2 * n))
        start = document = 0
        for i in range(n + 1):
            if i < n and tokens[i] == 9 or i == n and start < n:
                expected.append((path, document, start, i - start))
                start, document = i + 1, document + 1
    files = spark.createDataFrame(rows, "path string, length long")
    assert sorted(map(tuple, document_tokens(files, separator=9, block_tokens=8).collect())) == sorted(expected)
