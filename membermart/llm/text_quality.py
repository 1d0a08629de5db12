"""Scoring the quality of texts from their statistics.

Each document is summed up by a few numbers: shares of character classes, word lengths,
repetition. Random Fourier features of these approximate a Gaussian kernel, so that ridge
regression on them can follow curved boundaries, while training needs only sums: every
partition adds up its part of the normal equations. Isotonic calibration then turns the
ridge scores into the share of good documents that they stand for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from membermart.llm.tables import read_table, scan_texts
from membermart.llm.words import split_words
from membermart.session import written

FOURIER_FEATURES = 160
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
CALIBRATION_STEPS = 400
GOOD_FROM = 0.7
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t", "line": b"\n\r",
            "stop": b".,;:'\"-", "mark": b"!?", "rule": b"|_=/\\<>[]{}()", "symbol": b"#$%&*+@^~`"}
STATISTICS = (*_CLASSES, "log_words", "word_length", "length_spread", "long_words", "repeated_next",
              "distinct_words", "words_per_line", "empty")


def text_statistics(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per document."""
    size = np.maximum(np.diff(offsets), 1)
    table = bytearray(256)
    for i, chars in enumerate(_CLASSES.values()):
        for c in chars:
            table[c] = i + 1
    kinds = np.frombuffer(text.translate(bytes(table)), dtype=np.uint8)
    marked = np.flatnonzero(kinds)
    document = np.searchsorted(offsets, marked, side="right") - 1
    n = len(size)
    counts = np.bincount(document * 16 + kinds[marked], minlength=16 * n).reshape(n, 16)[:, 1:len(_CLASSES) + 1]

    words = split_words(text, offsets)
    n_words = np.diff(words.first)
    length = (words.ends - words.starts).astype(float)
    owner = np.repeat(np.arange(n), n_words)
    total = lambda x: np.bincount(owner, weights=x, minlength=n)
    some = np.maximum(n_words, 1)
    mean = total(length) / some
    h = words.hashes()
    again = np.zeros(len(h))
    again[1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((h, owner))
    new = np.ones(len(h))
    new[1:] = (h[order][1:] != h[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    lines = counts[:, list(_CLASSES).index("line")] + 1
    return np.column_stack([
        counts / size[:, None], np.log1p(n_words), mean, np.sqrt(np.maximum(total(length ** 2) / some - mean ** 2, 0)),
        total(length > 12) / some, total(again) / some, np.bincount(owner[order], weights=new, minlength=n) / np.sqrt(some),
        np.log1p(n_words / lines), n_words == 0])


@dataclass
class QualityModel:
    """Scaling of the statistics, random Fourier features, ridge weights and calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines of random projections, whose products approximate a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(20)
        directions = rng.normal(scale=1 / KERNEL_WIDTH, size=(len(STATISTICS), FOURIER_FEATURES))
        x = np.clip((statistics - self.mean) / self.spread, -8, 8) @ directions
        waves = np.cos(x + rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)) * np.sqrt(2 / FOURIER_FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1; 0.5 from a model without training rows."""
        if self.weights is None:
            return np.full(len(statistics), 0.5)
        return np.clip(np.interp(self.raw_scores(statistics), *self.curve), 0, 1)


def isotonic_curve(at: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to the shares ``good`` at the sorted places ``at``."""
    blocks: list[list[float]] = []  # sum of weights, sum of good, number of places
    for g, w in zip(good, weight):
        blocks.append([w, g * w, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return at, np.repeat([b[1] / b[0] for b in blocks], [b[2] for b in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``statistics`` (array<double>) and ``quality`` (0 to 1), a written table."""
    sums = labelled.agg(F.count("*"), *[f(F.col("statistics")[i]) for i in range(len(STATISTICS))
                                        for f in (F.avg, F.stddev_pop)]).first()
    if not sums[0]:
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    model = QualityModel(np.array(sums[1::2]), np.maximum(np.array(sums[2::2]), 1e-6))
    width = FOURIER_FEATURES + 1

    def equations(batches):
        total = np.zeros((width, width + 1))
        for batch in batches:
            z = model.features(_matrix(batch.column(0)))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (labelled.select("statistics", "quality").mapInArrow(equations, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(width * (width + 1))
    total[cells["cell"]] = cells["value"]
    total = total.reshape(width, width + 1)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * sums[0] / width * np.eye(width), total[:, -1])

    @arrow_udf("double")
    def raw(statistics: pa.Array) -> pa.Array:
        return pa.array(model.raw_scores(_matrix(statistics)))

    step = F.round(F.least(F.greatest(raw("statistics"), F.lit(-1.0)), F.lit(2.0)) * CALIBRATION_STEPS)
    curve = (labelled.select(step.alias("step"), "quality").groupBy("step")
             .agg(F.avg("quality").alias("good"), F.count("*").alias("n")).orderBy("step").toPandas())
    model.curve = isotonic_curve(curve["step"].to_numpy() / CALIBRATION_STEPS, curve["good"].to_numpy(),
                                 curve["n"].to_numpy())
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the statistics of every whole text; null texts are empty."""
    def scan():
        def one(ids, text, offsets):
            rows = text_statistics(text, offsets)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
            return {"doc_id": ids, "statistics": pa.ListArray.from_arrays(ends, rows.ravel())}
        return one
    id_type = docs.schema[id_col].dataType.simpleString()
    return scan_texts(docs, scan, f"doc_id {id_type}, statistics array<double>", id_col, text_col)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    Learns from labelled documents that are not held out; repeated labels of a document are
    averaged, null labels left out.
    """
    statistics = written(document_statistics(docs), "text-statistics")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    labelled = written(statistics.where(~held_out()).join(known, "doc_id").select("statistics", "quality"),
                       "labelled-statistics")
    model = fit(labelled)

    @arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.scores(_matrix(rows)))

    return (statistics.select("doc_id", held_out().alias("held_out"), score("statistics").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
