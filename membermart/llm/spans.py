"""Spans of characters found in texts: columns that find, list and mask them.

A span is (kind, start, end) in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from membermart.llm.words import text_slices

SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def documents_with(text: bytes, offsets: np.ndarray, markers: Iterable[bytes]) -> set[int]:
    """Numbers of the documents, back to back in ``text``, in which any marker occurs."""
    found = set()
    for marker in markers:
        at = text.find(marker)
        while at >= 0:
            d = int(np.searchsorted(offsets, at, side="right")) - 1
            found.add(d)
            at = text.find(marker, int(offsets[d + 1]))
    return found


def span_column(text: Column, likely: Callable[[bytes, np.ndarray], Iterable[int]],
                find: Callable[[str], list[tuple[str, int, int]]]) -> Column:
    """The spans that ``find`` gives for each text, as an array column.

    ``likely`` names the documents of a batch that can have any, so most texts need no
    more than a fast search for markers. Null texts have no spans.
    """
    @arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        out: list[list] = [[]] * len(texts)
        for first, _, data, offsets in text_slices(texts):
            for d in likely(data, offsets):
                out[first + d] = [{"kind": k, "start": a, "end": b}
                                  for k, a, b in find(data[offsets[d]:offsets[d + 1]].decode())]
        return pa.array(out, _SPANS_ARROW)
    return spans(text)


def replace_spans(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """A text with each span replaced by its kind in brackets; overlapping spans become one."""
    at, pieces = 0, []
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            pieces += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def without_spans(text: Column, spans: Column) -> Column:
    """A text column with the spans of a column of spans replaced; null stays null."""
    @arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([replace_spans(t, [tuple(s.values()) for s in each]) if t and each else t
                         for t, each in zip(texts.to_pylist(), found.to_pylist())], pa.string())
    return replace(text, spans)


def masked(text: Column, likely: Callable[[bytes, np.ndarray], Iterable[int]],
           find: Callable[[str], list[tuple[str, int, int]]]) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one.

    Finds and masks in one go, so that a row passes through Python once. Null stays null.
    """
    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        changed, places = [], []
        for first, _, data, offsets in text_slices(texts):
            for d in sorted(likely(data, offsets)):
                doc = data[offsets[d]:offsets[d + 1]].decode()
                if spans := find(doc):
                    changed.append(replace_spans(doc, spans))
                    places.append(first + d)
        chosen = np.zeros(len(texts), dtype=bool)
        chosen[places] = True
        return pc.replace_with_mask(texts, pa.array(chosen), pa.array(changed, texts.type))
    return mask(text)


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined in the order of the array."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: Iterable[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
