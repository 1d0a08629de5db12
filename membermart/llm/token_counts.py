"""Counting the tokens of each document in flat token files.

Such files hold token ids one after the other, with a separator id at the end of every
document and no index. They are cut into blocks that tasks read and search on their own;
a prefix scan over the blocks of a file then stitches together the documents that cross
block boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from membermart.session import written

BLOCK_TOKENS = 4 << 20


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return FileSystem.from_uri(path)


def document_tokens(files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """path, document (from 0), start and n_tokens of every document in the files.

    ``files`` has the columns path and length (in bytes). Tokens are unsigned little-endian
    numbers of ``token_bytes``; separators are not counted. Tokens after the last separator
    of a file form a document of their own. Empty files have no documents.
    """
    def search(batches):
        for batch in batches:
            for path, block, length in zip(*(c.to_pylist() for c in batch.columns)):
                start = block * block_tokens
                size = min(block_tokens, length // token_bytes - start)
                store, name = open_store(path)
                with store.open_input_file(name) as f:
                    data = f.read_at(size * token_bytes, start * token_bytes)
                ends = np.flatnonzero(np.frombuffer(data, dtype=f"<u{token_bytes}") == separator) + start
                if start + size == length // token_bytes and (not len(ends) or ends[-1] < start + size - 1):
                    ends = np.append(ends, start + size)  # the end of the file ends a document too
                yield pa.RecordBatch.from_pydict({"path": [path], "block": pa.array([block], pa.int64()),
                                                  "ends": pa.array([ends], pa.list_(pa.int64()))})

    last = F.greatest(F.ceil(F.floor(F.col("length") / token_bytes) / block_tokens) - 1, F.lit(0))
    blocks = (files.where(F.col("length") >= token_bytes)
              .select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"), "length"))
    found = written(blocks.repartition("path", "block").mapInArrow(search, "path string, block long, ends array<long>"), "token-blocks")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Only one short row for each block is brought together by file; the ends stay spread out.
    totals = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_end"))
    starts = F.transform(F.concat(F.array("last_end"), "ends"), lambda end: end + 1)
    stitched = found.hint("merge").join(totals, ["path", "block"]).withColumn("starts", starts)
    return (stitched.select("path", "documents", "starts", F.posexplode("ends").alias("i", "end"))
            .select("path", (F.col("documents") + F.col("i")).alias("document"), F.col("starts")[F.col("i")].alias("start"),
                    (F.col("end") - F.col("starts")[F.col("i")]).alias("n_tokens")))
