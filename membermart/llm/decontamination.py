"""Finding benchmark passages in documents.

A benchmark item stands for all its windows of 13 consecutive words (or for its whole
text, if it is shorter). Documents are searched for all windows at once by Wu-Manber's
method on words: a table tells for each pair of adjacent words how far the search may
jump before a window could end; where it may not jump, the pair's bucket names the
windows that end so, and a direct comparison of the words confirms an occurrence.
Clean text is thus examined at about every twelfth word.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart.llm.tables import read_table, scanned
from membermart.llm.words import ALPHANUMERIC, Words, mix, split_words

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in so many lies in a benchmark window.
CONTAMINATED_ONE_IN = 20
#: Benchmark text that one pass over the documents searches for; more text takes more passes.
PASS_BYTES = 16 << 20
LANE_WORDS = 256
TABLE_BITS = 20


class WindowSearch:
    """Shift table and buckets for windows of one length.

    ``starts`` names the first word of each window among the benchmark's ``words``, ``owners``
    its item. A bucket is a run of equal values in the sorted ``keys``, which has one entry for
    each distinct window. Only arrays are kept, so the tables of a benchmark take a few times
    the memory of its text.
    """

    def __init__(self, size: int, words: Words, starts: np.ndarray, owners: np.ndarray):
        self.size, self.words = size, words
        self.block = min(2, size)
        self.shift = np.full(1 << TABLE_BITS, size - self.block + 1, dtype=np.uint8)
        hashes = words.hashes()
        pairs = self._pairs(hashes[:len(hashes) - self.block + 1], hashes[self.block - 1:])
        for j in range(size - self.block + 1):  # later places allow shorter jumps, and overwrite
            self.shift[self._slot(pairs[starts + j])] = size - self.block - j
        keys = mix(pairs[starts + size - self.block] ^ mix(pairs[starts]))
        whole = np.zeros(len(starts), dtype=np.uint64)
        for j in range(size):
            whole = mix(whole + hashes[starts + j])
        order = np.lexsort((whole, keys))
        keys, whole = keys[order], whole[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (whole[1:] != whole[:-1])
        self.keys, self.examples = keys[new], starts[order][new].astype(np.int32)
        self.owners, self.cuts = owners[order].astype(np.int32), np.append(np.flatnonzero(new), len(new)).astype(np.int32)

    @staticmethod
    def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(a + mix(b))

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def _pair_ending(self, words: Words, at: np.ndarray) -> np.ndarray:
        last = words.hashes(at)
        return self._pairs(last if self.block == 1 else words.hashes(at - 1), last)

    def find(self, words: Words) -> list[tuple[int, list[int]]]:
        """(index of the first word, places of the items) of every window in the documents."""
        total = len(words.starts)
        at = np.arange(self.block - 1, total, LANE_WORDS)
        stop = np.minimum(at + LANE_WORDS, total)
        found = []
        while len(at):  # all lanes jump ahead together
            pairs = self._pair_ending(words, at)
            shift = self.shift[self._slot(pairs)].astype(np.int64)
            here = shift == 0
            if here.any():
                found.append((at[here], pairs[here]))
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not found:
            return []
        end, pairs = (np.concatenate(x) for x in zip(*found))
        first = end - self.size + 1
        document = np.searchsorted(words.first, end, side="right") - 1
        inside = first >= words.first[document]
        first, pairs = first[inside], pairs[inside]
        opening = self._pair_ending(words, first + self.block - 1)
        keys = mix(pairs ^ mix(opening))
        low, high = (np.searchsorted(self.keys, keys, side=side) for side in ("left", "right"))
        hits = []
        for k in np.flatnonzero(high > low).tolist():
            i = int(first[k])
            here = words.joined(i, i + self.size)
            for w in range(low[k], high[k]):
                j = int(self.examples[w])
                if self.words.joined(j, j + self.size) == here:
                    hits.append((i, self.owners[self.cuts[w]:self.cuts[w + 1]].tolist()))
        return hits


class BenchmarkSearch:
    """Searches for all windows of benchmark items, one for each length of window."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = [item_id for item_id, _ in items]
        texts = [text.encode() for _, text in items]
        self.words = split_words(b"".join(texts), np.cumsum([0, *map(len, texts)]), ALPHANUMERIC)
        counts = np.diff(self.words.first)
        owner = np.repeat(np.arange(len(items)), counts)
        left = self.words.first[1:][owner] - np.arange(len(owner))  # words of the item from here on
        size = np.minimum(counts, window)[owner]
        self.searches = []
        for n in np.unique(size).tolist():
            starts = np.flatnonzero((size == n) & (left >= n))
            self.searches.append(WindowSearch(n, self.words, starts, owner[starts]))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   pass_bytes: int = PASS_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document repeats benchmark items.

    Words are runs of lower-cased letters, digits and non-ASCII characters. Returns one row
    per document: doc_id, n_words, hit_words (places of the words inside any occurrence of a
    window) and items (sorted ids of the items with occurring windows). Null texts have no
    words; benchmark rows without an id or text are left out.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    sc = docs.sparkSession.sparkContext

    def one_pass(k: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        listed = sc.broadcast([tuple(r) for r in part.collect()])  # about pass_bytes of text

        def scan():
            benchmark = BenchmarkSearch(listed.value, window)

            def one(ids, text, offsets):
                words = split_words(text, offsets, ALPHANUMERIC)
                places, found = defaultdict(set), defaultdict(set)
                for search in benchmark.searches:
                    for first, owners in search.find(words):
                        d = int(np.searchsorted(words.first, first, side="right")) - 1
                        at = first - int(words.first[d])
                        places[d].update(range(at, at + search.size))
                        found[d].update(owners)
                n = range(len(ids))
                cuts = offsets.tolist()
                return {"n_words": pa.array(np.diff(words.first)),
                        "hit_words": pa.array([sorted(places.get(d, ())) for d in n], pa.list_(pa.int32())),
                        "items": pa.array([sorted({benchmark.names[i] for i in found.get(d, ())}) for d in n],
                                          pa.list_(pa.string())),
                        "digest": pa.array([xxhash.xxh3_64_intdigest(text[cuts[d]:cuts[d + 1]]) >> 1
                                            if passes > 1 else 0 for d in n], pa.int64())}
            return one

        found = scanned(F.col(text_col), scan, "n_words long, hit_words array<int>, items array<string>, digest long")
        return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")

    found = one_pass(0)
    if passes > 1:
        for k in range(1, passes):
            found = found.union(one_pass(k))
        found = (found.groupBy("doc_id", "digest", "n_words")
                 .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                      (F.count("*") / passes).cast("int").alias("copies"))
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    return found.select("doc_id", "n_words", "hit_words", "items")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts of ``benchmark_hits`` and the decision: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    n_hit = F.size("hit_words").cast("long")
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    return contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
