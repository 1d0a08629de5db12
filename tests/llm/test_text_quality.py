"""Quality scores: calibration against a brute-force fit, held-out accuracy, odd inputs."""

import os

import numpy as np

from membermart.llm import text_quality
from membermart.llm.tables import read_table


def test_isotonic_curve_is_the_nearest():
    rng = np.random.default_rng(2)
    for _ in range(50):
        n = rng.integers(1, 8)
        good, weight = rng.integers(0, 4, n) / 3, rng.integers(1, 5, n)
        _, curve = text_quality.isotonic_curve(np.arange(n), good, weight)
        # the value at i is the largest over starts a <= i of the smallest mean over ends b >= i
        mean = lambda a, b: np.average(good[a:b + 1], weights=weight[a:b + 1])
        expected = [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
        assert np.allclose(curve, expected)


def test_statistics_do_not_depend_on_neighbours():
    texts = [b"One two, two.\nTHREE!", b"", b"x " * 900, "é|é".encode()]
    joined = text_quality.text_statistics(b"".join(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
    alone = [text_quality.text_statistics(t, np.array([0, len(t)]))[0] for t in texts]
    assert np.allclose(joined, alone)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, folder, "labels")
    rows = (text_quality.score_quality(read_table(spark, folder, "documents"), labels).where("held_out")
            .join(labels, "doc_id").select("score", "predicted", "quality").toPandas())
    assert len(rows) > 800
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    auc = np.mean(good[:, None] > bad[None]) + np.mean(good[:, None] == bad[None]) / 2
    print("auc", auc, "accuracy", (rows.predicted == rows.quality).mean())
    assert auc > 0.9 and (rows.predicted == rows.quality).mean() > 0.9


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (None, "text", 0.0), (2, "", 0.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    for chosen in (labels, labels.limit(0)):
        rows = text_quality.score_quality(docs, chosen).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert text_quality.score_quality(docs.limit(0), labels).collect() == []
