"""Vectorised word splitting and hashing over Arrow text batches.

The scans of this package work on whole batches of documents at once: the text
buffer is lower-cased and classified byte by byte through 256-entry tables, word
edges fall out of one comparison, and each word gets a 64-bit hash. A class of
characters given as ASCII separators treats every non-ASCII character as part of
a word, so working on UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Separators are white space: words are runs of anything else.
SPACE_SEPARATED = bytes(0 if b == 0x20 or 0x09 <= b <= 0x0D else 1 for b in range(256))
#: Words are runs of (lower-cased) letters, digits and non-ASCII characters.
ALPHANUMERIC = bytes(1 if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0
                     for b in range(256))
LONG_WORD = 64
SLICE_BYTES = 4 << 20
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_TAIL_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection, so it adds no collisions)."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive documents.

    ``text`` is the lower-cased text of all documents back to back; word ``i`` is
    ``text[starts[i]:ends[i]]``; document ``d`` owns words ``first[d]:first[d + 1]``.
    """

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, at: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of those at the given places."""
        starts, ends = (self.starts, self.ends) if at is None else (self.starts[at], self.ends[at])
        return hash_slices(self.text, starts, ends)

    def joined(self, start: int, end: int) -> bytes:
        """Words start..end-1 with one space between them."""
        return b" ".join(self.text[a:b] for a, b in zip(self.starts[start:end].tolist(),
                                                        self.ends[start:end].tolist()))


def hash_slices(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of many slices of a byte string, eight bytes at a time."""
    lengths = ends - starts
    h = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    padded = text + b"\0" * 8
    eight = np.ndarray((len(text) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    todo, offset = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD)), 0
    while len(todo):
        left = lengths[todo] - offset
        part = eight[starts[todo] + offset] & _TAIL_MASKS[np.minimum(left, 8)]
        h[todo] = mix(h[todo] ^ part)
        todo, offset = todo[left > 8], offset + 8
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        h[i] = xxhash.xxh64_intdigest(text[starts[i]:ends[i]])
    return h


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes.

    Yields (first row, end row, text bytes, offsets into them); a longer text gets
    a run of its own. Null texts count as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), n)
        a, b = int(offsets[row]), int(offsets[end])
        text = data[a:b].to_pybytes() if b > a else b""
        yield row, end, text, offsets[row:end + 1] - a
        row = end


def split_words(text: bytes, offsets: np.ndarray, word_bytes: bytes = SPACE_SEPARATED) -> Words:
    """Lower-case A-Z and find the words of documents lying back to back in ``text``."""
    text = text.lower()  # of bytes: A-Z only
    inside = np.frombuffer(b"\0" + text.translate(word_bytes) + b"\0", dtype=np.int8)
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before[filled] = 0
    after[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = 0
    starts = np.flatnonzero(here > before)
    ends = np.flatnonzero(here > after) + 1
    return Words(text, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one document, and where each document's begin.

    A document of fewer words, but not none, has one run: all of its words.
    """
    w = words.hashes()
    counts = np.diff(words.first)
    full = np.maximum(counts - size + 1, 0)
    n = len(w) - size + 1
    runs = np.zeros(max(n, 0), dtype=np.uint64)
    if n > 0:
        for i in range(size):
            runs = mix(runs + w[i:i + n])
    short = np.flatnonzero((counts > 0) & (counts < size))
    out_counts = full.copy()
    out_counts[short] = 1
    first = np.concatenate([[0], np.cumsum(out_counts)])
    out = np.empty(first[-1], dtype=np.uint64)
    keep = np.repeat(words.first[:-1] - np.concatenate([[0], np.cumsum(full)[:-1]]), full) + np.arange(full.sum())
    place = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(full)[:-1]]), full) + np.arange(full.sum())
    out[place] = runs[keep]
    for d in short.tolist():
        h = np.zeros(1, dtype=np.uint64)
        for x in w[words.first[d]:words.first[d + 1]]:
            h = mix(h + x)
        out[first[d]] = mix(h ^ np.uint64(size))[0]
    return out, first
