"""Collocations: phrases whose words occur together far more often than their parts suggest.

Every word of the corpus starts a suffix: the words that follow it in the same piece of text,
up to the longest phrase. Suffixes are sent to tasks by their leading words, in ranges that
Spark samples, so that even the suffixes of one very common word are spread. A task sorts its
pointers to them with multikey three-way quicksort: the partition equal to the pivot at a depth
holds all suffixes with the same leading words, so its size is the count of that phrase, and
partitions too small to hold a frequent phrase are abandoned. Only a phrase at either end of a
range can continue in another task; its partial counts are kept and added up.

A suffix goes no further than frequent pairs of words do. Those are known from a first count
of their hashes, as a bitmap of fixed size: a false match costs some time, never a result.
Equal suffixes of a task are counted before they are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from membermart.llm.tables import read_table, scan_texts
from membermart.llm.words import mix, split_words, text_slices
from membermart.session import written

BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORD_BYTES = bytes(0 if b in b" \t" + BREAKS else 1 for b in range(256))
_BREAK_BYTES = bytes(1 if b in BREAKS else 0 for b in range(256))
# Suffixes are sent with NUL between words, so that their order is that of their words. A NUL
# in a word becomes a tab, which no word has.
SENT, SHOWN = bytes.maketrans(b"\0 ", b"\t\0"), str.maketrans("\t\0", "\0 ")
BITS = 1 << 26
# What a task keeps of these takes several hundred bytes a row.
ROWS_A_TASK = 1 << 18
ROWS_HELD = 1 << 18
# Text that is looked at together; what is kept for each word takes many times as much memory.
RUN_BYTES = 1 << 20
NO_LANGUAGE = "und"


class Suffixes:
    """The words of some documents, hashed with their language, and which are followed by another in their piece."""

    def __init__(self, langs: pa.Array, text: bytes, offsets: np.ndarray):
        self.words = split_words(text, offsets, _WORD_BYTES)
        counts = np.diff(self.words.first)
        self.document = np.repeat(np.arange(len(counts)), counts)
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs.to_pylist()], dtype=np.uint64)
        self.hashes = mix(self.words.hashes() + seeds[self.document])
        piece = np.cumsum(np.frombuffer(text.translate(_BREAK_BYTES), np.int8), dtype=np.int32)[self.words.starts]
        self.followed = (piece[1:] == piece[:-1]) & (self.document[1:] == self.document[:-1])

    def pairs(self) -> np.ndarray:
        """A hash for each word and the next."""
        return mix(self.hashes[:-1] + mix(self.hashes[1:]))

    def counted(self, langs: pa.Array, frequent: np.ndarray, longest: int) -> pa.Table:
        """The distinct suffixes with their counts; one without words counts all words of a document."""
        size, place = len(self.hashes), self.pairs() % np.uint64(BITS)
        on = np.zeros(size + longest, dtype=bool)
        on[:len(place)] = self.followed & ((frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1)
        ahead = np.concatenate([self.hashes, np.zeros(longest, np.uint64)])
        length, run, going = np.ones(size, np.int64), self.hashes, np.ones(size, dtype=bool)
        for k in range(1, longest):
            going = going & on[k - 1:k - 1 + size]
            length += going
            run = np.where(going, mix(run + mix(ahead[k:k + size])), run)
        _, first, n = np.unique(run, return_index=True, return_counts=True)
        text, starts, ends = self.words.text, self.words.starts[first], self.words.ends[first + length[first] - 1]
        phrases = [b" ".join(text[a:b].split()).translate(SENT) for a, b in zip(starts.tolist(), ends.tolist())]
        return pa.table({"lang": pa.concat_arrays([langs.take(pa.array(self.document[first])), langs]),
                         "words": pa.array(phrases + [b""] * len(langs), pa.binary()).cast(pa.string()),
                         "n": np.concatenate([n, np.diff(self.words.first)])})


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap with the places of all pairs of words that occur ``least`` times."""
    def scan():
        def one(langs, text, offsets):
            s = Suffixes(langs, text, offsets)
            found, n = np.unique(s.pairs()[s.followed], return_counts=True)
            return {"hash": pa.array(found.view(np.int64)), "n": pa.array(n, pa.int64())}
        return one

    counts = scan_texts(texts, scan, "hash long, n long", "lang", size=RUN_BYTES).groupBy("hash").agg(F.sum("n").alias("n"))
    # The place of an unsigned hash: BITS divides 2^64, so the sign makes no difference.
    place = F.pmod("hash", F.lit(BITS)) + 1
    rows = (counts.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros((BITS // 8 // 4096, 4096), np.uint8)
    for row in rows:
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def suffixes(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, words, n, block): suffixes as far as phrases can be frequent, counted in each task."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def summed(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(["lang", "words"]).aggregate([("n", "sum")]).rename_columns(["lang", "words", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], pa.scalar(TaskContext.get().partitionId(), pa.int32())

        def sent(table: pa.Table) -> list[pa.RecordBatch]:
            return table.append_column("block", pa.repeat(block, table.num_rows)).to_batches(max_chunksize=1 << 16)

        for batch in batches:
            for a, b, text, offsets in text_slices(batch.column(1), RUN_BYTES):
                langs = batch.column(0).slice(a, b - a)
                held.append(Suffixes(langs, text, offsets).counted(langs, frequent.value, longest))
                if sum(t.num_rows for t in held) > ROWS_HELD:
                    held = [summed(held)]
                    if held[0].num_rows > ROWS_HELD // 2:
                        yield from sent(held.pop())
        if held:
            yield from sent(summed(held))

    return texts.mapInArrow(scan, "lang string, words string, n long, block int")


def equal_partitions(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to the rows of ``keys``; -1 stands after a row's end.

    Yields (a row, depth, weight) for every set of rows that agree in their first ``depth`` keys and
    weigh at least ``least``, and for all those that the least or greatest row belongs to.
    """
    edges = []
    for pick in (np.min, np.max):
        rows = np.arange(len(keys))
        for column in keys.T:
            rows = rows[column[rows] == pick(column[rows])]
        edges.append(rows[0])
    stack = [(np.arange(len(keys)), 0, edges)]
    while stack:
        rows, depth, inside = stack.pop()
        column = keys[rows, depth]
        pivot = column[len(column) // 2]
        for compare, deeper in ((np.less, 0), (np.greater, 0), (np.equal, 1)):
            part = rows[compare(column, pivot)]
            at = [e for e in inside if compare(keys[e, depth], pivot)]
            weight = int(weights[part].sum())
            if not len(part) or weight < least and not at or deeper and pivot < 0:
                continue
            if deeper:
                yield int(part[0]), depth + 1, weight
            if depth + deeper < keys.shape[1]:
                stack.append((part, depth + deeper, at))


def phrase_counts(found: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase, size and n of every phrase of up to ``longest`` words that occurs ``least`` times."""
    def count(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        lists = pc.split_pattern(table["words"].combine_chunks(), "\0")
        names = pa.concat_arrays([table["lang"].combine_chunks(), lists.flatten()]).dictionary_encode()
        rank = np.empty(len(names.dictionary), np.int32)  # number words in the order of their bytes
        rank[pc.sort_indices(names.dictionary).to_numpy()] = np.arange(len(rank))
        codes = rank[names.indices.to_numpy()]
        sizes = pc.list_value_length(lists).to_numpy()
        keys = np.full((len(sizes), longest + 1), -1, np.int32)
        keys[:, 0] = codes[:len(sizes)]
        row = np.repeat(np.arange(len(sizes)), sizes)
        keys[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1] = codes[len(sizes):]
        runs = [r for r in equal_partitions(keys, table["n"].to_numpy(), least) if r[1] > 1]
        rows = table.select(["lang", "words"]).take(pa.array([r[0] for r in runs], pa.int64())).to_pydict()
        phrases = ["\0".join(w.split("\0", d - 1)[:d - 1]).translate(SHOWN) for w, (_, d, _) in zip(rows["words"], runs)]
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(rows["lang"], pa.string()),
            "phrase": pa.array(phrases, pa.string()),
            "size": pa.array([d - 1 for _, d, _ in runs], pa.int32()), "n": pa.array([n for *_, n in runs], pa.int64())})

    tasks = -(-found.count() // ROWS_A_TASK) or 1
    routed = found.where("words != ''").repartitionByRange(tasks, "lang", "words", "block").select("lang", "words", "n")
    parts = routed.mapInArrow(count, "lang string, phrase string, size int, n long")
    return parts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of several words with its weakest cut: lang, phrase, size, a, l, r, n and score."""
    cut = phrases.where("size > 1").withColumnRenamed("n", "a").withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cut = cut.withColumns({"head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - size)")})
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Decimals hold products of counts that 64 bits cannot; div gives the whole part exactly.
    score = F.expr("(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    parts = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn("score", score)
    least = F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")
    return parts.groupBy("lang", "phrase", "size", "a").agg(least).select("lang", "phrase", "size", "a", "cut.*").drop("k")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, covered: int = 100, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A-Z are lower-cased; texts are cut into pieces at ``.,;:!?`` and line breaks, and those into
    words at spaces and tabs. ``a`` counts a phrase of 2 to ``longest`` words, ``l`` and ``r`` the two
    parts of its weakest cut, ``n`` all words of the language; score is 1000 a n / (l r), rounded
    down. A phrase inside a longer one that occurs ``covered`` percent as often is left out. Null
    texts have no words, a null language is ``und``; repeated rows count each time; ties go to the
    more frequent phrase, then to the first by its bytes.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    found = written(suffixes(texts, longest, least), "suffixes")
    phrases = written(phrase_counts(found, longest, least), "phrases")
    totals = found.where("words = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    inner = F.expr("""flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1),
                      i -> array_join(slice(split(phrase, ' '), i, s), ' '))))""")
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("outer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    free = _scored(phrases, totals).join(longer, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (100 * F.col("outer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collocations of each language in the documents table."""
    return collocations(read_table(spark, source_dir, "documents"))
