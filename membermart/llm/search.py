"""Exact nearest vectors by distributed histogram selection.

Every query is scored against every row. No scores are sorted or kept: each round, the
partitions count scores in equal bins and a global histogram tells in which bin the kth
highest score of a query lies; the next round splits that bin, until it holds one value.
A last pass returns the rows at or above it, ties broken by the smaller id. A partition
reports only bins above its own kth score, so what it sends does not grow with its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from membermart.llm.tables import read_table
from membermart.session import new_work_dir

NEIGHBOURS = 5
QUERY_EVERY = 50
SCALE = 256
BINS = 2048
#: Queries scored together; their vectors and histograms stay in memory.
QUERY_BLOCK = 1500
ROWS_AT_ONCE = 2048
EXACT = float(1 << 53)


def quantised(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and floor(SCALE * x) of each component, for vectors with finite components only."""
    as_double = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("vec_id"), as_double.alias("x"))
            .select("vec_id", F.transform("x", lambda x: F.floor(x * SCALE).cast("double")).alias("x")))


class QueryBlock:
    """Queries of any lengths; a query is compared with the rows that have as many components."""

    def __init__(self, ids: list[int], vectors: list[list[float]]):
        self.ids = np.array(ids, dtype=np.int64)
        self.groups = {}
        for n in {len(v) for v in vectors}:
            at = np.array([i for i, v in enumerate(vectors) if len(v) == n])
            self.groups[n] = (at, np.array([vectors[i] for i in at]).reshape(len(at), n))

    def scores(self, batch: pa.RecordBatch):
        """Yields (query numbers, row ids, integer scores, which pairs count) for parts of a batch."""
        ids, x = batch.column(0).to_numpy(), batch.column(1)
        sizes = x.value_lengths().to_numpy()
        for n, (at, queries) in self.groups.items():
            rows = np.flatnonzero(sizes == n)
            for i in range(0, len(rows), ROWS_AT_ONCE):
                part = rows[i:i + ROWS_AT_ONCE]
                vectors = x.take(pa.array(part)).flatten().to_numpy().reshape(len(part), n)
                largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(n, 1)
                if largest < EXACT:
                    score = (queries @ vectors.T).astype(np.int64)
                else:  # beyond the whole numbers that doubles hold
                    exact = np.array([[int(v) for v in r] for r in queries], object) @ \
                        np.array([[int(v) for v in r] for r in vectors], object).T
                    score = np.clip(exact, -(1 << 61), 1 << 61).astype(np.int64)
                yield at, ids[part], score, self.ids[at][:, None] != ids[part][None]


def kth_scores(rows: DataFrame, block: QueryBlock, k: int, bound: int) -> np.ndarray:
    """The kth highest score of each query, or -bound where fewer rows take part."""
    spark, n = rows.sparkSession, len(block.ids)
    low, width = np.full(n, -bound, dtype=object), 2 * bound + 1
    missing = np.full(n, k)  # how many of the k highest lie at or below the current bin
    open_queries = np.ones(n, dtype=bool)
    while width > 1:
        step = -(-width // BINS)
        shared = spark.sparkContext.broadcast((block, low.astype(np.int64), missing, width, step))

        def histogram(batches):
            block, low, missing, width, step = shared.value
            counts = np.zeros((len(low), BINS), dtype=np.int32)
            for batch in batches:
                for at, _, score, valid in block.scores(batch):
                    beyond = score - low[at][:, None]
                    valid &= (beyond >= 0) & (beyond < width)
                    cells = (beyond // step + at[:, None] * BINS)[valid]
                    counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape).astype(np.int32)
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            query, bin_ = np.nonzero((counts > 0) & (above < missing[:, None]))
            yield pa.RecordBatch.from_pydict({"query": query.astype(np.int64), "bin": bin_.astype(np.int64),
                                              "n": counts[query, bin_].astype(np.int64)})

        higher = Window.partitionBy("query").orderBy(F.desc("bin"))
        want = spark.createDataFrame([(i, int(m)) for i, m in enumerate(missing)], "query long, missing long")
        totals = (rows.mapInArrow(histogram, "query long, bin long, n long")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n")))
        totals = totals.withColumn("through", F.sum("n").over(higher))
        totals = totals.join(F.broadcast(want), "query")  # QUERY_BLOCK rows or so
        kth = totals.where("through >= missing and through - n < missing").select("query", "bin", F.expr("through - n").alias("above"))
        found = np.zeros(n, dtype=bool)
        for r in kth.collect():
            low[r["query"]] += r["bin"] * step
            missing[r["query"]] -= r["above"]
            found[r["query"]] = True
        open_queries &= found  # the others have fewer than k rows
        low[~open_queries] = -bound
        width = step
    return low.astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k highest integer inner products of each query: query_id, rank, vec_id, score.

    Components are scaled by SCALE and rounded down. Rows with the query's own id do not
    count; fewer than k others give fewer rows. Rows without an id, and vectors that are
    null or hold null or non-finite components, take no part. Equal query rows count once.
    """
    spark = vectors.sparkSession
    rows, asked = quantised(vectors, id_col, vector_col), quantised(queries, id_col, vector_col).distinct()
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    path = new_work_dir(spark, "nearest")
    for b in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).orderBy("vec_id").collect()
        block = QueryBlock([r["vec_id"] for r in chosen], [r["x"] for r in chosen])
        bound = int(min(longest * max([0.0, *(float(np.linalg.norm(r["x"])) for r in chosen)]), float(1 << 61))) + 2
        shared = spark.sparkContext.broadcast((block, kth_scores(rows, block, k, bound)))

        def select(batches):
            block, least = shared.value
            for batch in batches:
                for at, ids, score, valid in block.scores(batch):
                    order = np.argsort(ids, kind="stable")
                    ids, score, valid = ids[order], score[:, order], valid[:, order]
                    tied = valid & (score == least[at][:, None])
                    keep = valid & (score > least[at][:, None]) | tied & (np.cumsum(tied, axis=1) <= k)
                    query, row = np.nonzero(keep)
                    yield pa.RecordBatch.from_pydict({"query": at[query], "query_id": block.ids[at[query]],
                                                      "vec_id": ids[row], "score": score[query, row]})

        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        (rows.mapInArrow(select, "query long, query_id long, vec_id long, score long")
         .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def nearest_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest rows of every QUERY_EVERY-th vector of the embeddings table."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
