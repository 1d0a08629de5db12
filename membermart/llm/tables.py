"""Shared plumbing: reading the corpus tables, batch scans over texts, written intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from membermart.llm.words import SLICE_BYTES, text_slices


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_texts(docs: DataFrame, scan: Callable[[], Callable], schema: str,
               id_col: str = "doc_id", text_col: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """Run a vectorised scan over every text.

    ``scan()`` is called once in each task and returns a function of (ids, text bytes,
    offsets) that returns a dict of columns. It gets runs of about ``size`` bytes of text, so memory
    stays bounded whatever the size of a partition. Null texts are empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, arrow_schema = scan(), None
        for batch in batches:
            for a, b, text, offsets in text_slices(batch.column(1), size):
                out = one(batch.column(0).slice(a, b - a), text, offsets)
                table = pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                arrow_schema = table.schema
                if table.num_rows:
                    yield table

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, schema)


def scanned(text: Column, scan: Callable[[], Callable], schema: str) -> Column:
    """A struct column with what such a scan finds in each text, for scans of one row per text.

    Only the text goes through Python; the other columns of a row stay where they are. The
    column counts as nondeterministic so that a filter on it does not run the scan again.
    """
    state = []

    def find(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(scan())
        parts = [pa.StructArray.from_arrays(list(out.values()), names=list(out)) for out in (
            state[0](pa.nulls(b - a), data, offsets) for a, b, data, offsets in text_slices(texts))]
        return pa.concat_arrays(parts)

    return arrow_udf(find, f"struct<{schema}>").asNondeterministic()(text)


def strings(text: bytes, offsets: np.ndarray) -> list[str]:
    """The documents of a run as Python strings."""
    cuts = offsets.tolist()
    return [text[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
