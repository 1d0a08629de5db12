"""Packing tokenised documents into fixed-length training sequences.

Best-fit decreasing: pieces are placed from longest to shortest, each into the open
sequence with the least room that still holds it. Which sequence that is depends on
lengths alone, so the plan is made from the histogram of piece lengths (at most
``capacity`` entries, whatever the size of the corpus): a segment tree over remaining
capacities finds the tightest open sequences in logarithmic time, and pieces of equal
length go to runs of equal sequences together. Executors then look up each piece's
place in that plan by its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from membermart.llm.tables import read_table, scan_texts, strings
from membermart.session import written

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str):
    """A byte-level BPE encoding from a file of base64 tokens and their ids.

    The id after the last rank stands for ``<|endoftext|>`` where a text holds that string.
    """
    import tiktoken
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(i) for token, i in (line.split() for line in f)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


@lru_cache(maxsize=2)
def _load_tokenizer(ranks_file: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")


def token_ids(ranks_file: str, text: str, special: bool = True) -> np.ndarray:
    """Token ids of a text; with ``special``, the text ``<|endoftext|>`` is one token.

    A text with a very long run of white space is too much for the faster encoder and goes to a
    slower one with the same vocabulary, read from the ``.json`` file beside the ranks.
    """
    encoding = load_encoding(ranks_file)
    try:
        return encoding.encode_to_numpy(text, **({"allowed_special": "all"} if special else {"disallowed_special": ()}))
    except ValueError:
        ids = np.array(_load_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    if special or not (ids == encoding.eot_token).any():
        return ids
    plain = np.array(encoding.encode_ordinary("<|endoftext|>"), dtype=np.uint32)
    return np.concatenate([part for i in ids.tolist() for part in ((plain if i == encoding.eot_token else [i]),)]).astype(np.uint32)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT, keep_ids: bool = True) -> DataFrame:
    """Tokenise whole documents and cut those longer than ``capacity``.

    Every document ends with ``end_id``; a null or empty text is that id alone. Only the
    first piece of a cut document may be shorter than ``capacity``. Returns doc_id, piece,
    start (ids of the document before the piece), length, ids_crc32 (checksum of the ids
    as little-endian 32-bit numbers), slot and block (the piece's number among those of
    its length in its task, and the task) and, with ``keep_ids``, input_ids.
    """
    def scan():
        block, seen = TaskContext.get().partitionId(), {}

        def one(ids, text, offsets):
            out = {k: [] for k in ("row", "piece", "start", "length", "crc", "slot")}
            parts = []
            for row, doc in enumerate(strings(text, offsets)):
                tokens = np.append(token_ids(ranks_file, doc), np.uint32(end_id)).astype("<u4")
                first = len(tokens) % capacity or capacity
                for piece, end in enumerate(range(first, len(tokens) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    part = tokens[start:end]
                    length = end - start
                    slot = seen.get(length, 0)
                    seen[length] = slot + 1
                    for k, v in zip(out, (row, piece, start, length, zlib.crc32(part), slot)):
                        out[k].append(v)
                    if keep_ids:
                        parts.append(part.astype(np.int32))
            columns = {
                "doc_id": ids.take(pa.array(out["row"], pa.int64())),
                "piece": pa.array(out["piece"], pa.int32()), "start": pa.array(out["start"], pa.int64()),
                "length": pa.array(out["length"], pa.int64()), "ids_crc32": pa.array(out["crc"], pa.int64()),
                "slot": pa.array(out["slot"], pa.int64()),
                "block": pa.array([block] * len(out["row"]), pa.int32())}
            if keep_ids:
                columns["input_ids"] = pa.array(parts, pa.list_(pa.int32()))
            return columns
        return one

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
              "ids_crc32 long, slot long, block int" + ", input_ids array<int>" * keep_ids)
    return scan_texts(docs, scan, schema)


class CapacityTree:
    """Segment tree over remaining capacities; a node tells whether any below it has open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.any[node] = bool(self.open[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def push(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.open[room].append((first, count))
            self._mark(room)

    def pop_tightest(self, need: int) -> tuple[int, int, int] | None:
        """Remove and return (room, first sequence, count) with the least room of at least ``need``."""
        node = need + self.size
        while not self.any[node]:
            while node & 1:  # a right child: go up until there is a sibling to the right
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.size
        first, count = self.open[room].pop()
        self._mark(room)
        return room, first, count


def best_fit_plan(histogram: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Place ``histogram[length]`` pieces of each length, longest first, each in the tightest sequence.

    Returns for each length an array of runs (first piece number, pieces per sequence,
    first sequence, offset of the first piece), in order of piece number.
    """
    tree, sequences, plan = CapacityTree(capacity), 0, {}
    for length in sorted(histogram, reverse=True):
        placed, total, runs = 0, histogram[length], []
        while placed < total:
            found = tree.pop_tightest(length)
            if found is None:
                count = -(-(total - placed) // (capacity // length))
                found = (capacity, sequences, count)
                sequences += count
            room, first, count = found
            each = room // length
            full = min(count, (total - placed) // each)
            if full:
                runs.append((placed, each, first, capacity - room))
                tree.push(room - each * length, first, full)
                placed += full * each
            rest = min(total - placed, each) if full < count else 0
            if rest:
                runs.append((placed, each, first + full, capacity - room))
                tree.push(room - rest * length, first + full, 1)
                placed += rest
            tree.push(room, first + full + bool(rest), count - full - bool(rest))
        plan[length] = np.array(runs, dtype=np.int64).reshape(-1, 4)
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to the rows of ``token_pieces``.

    The pieces should be a written table, as they are read twice. An empty table stays empty.
    """
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(best_fit_plan(histogram, capacity))

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                size = int(length[rows[0]])
                runs = plan.value[size]
                run = runs[np.searchsorted(runs[:, 0], number[rows], side="right") - 1]
                i = number[rows] - run[:, 0]
                sequence[rows] = run[:, 2] + i // run[:, 1]
                offset[rows] = run[:, 3] + i % run[:, 1] * size
            names = [n for n in batch.schema.names if n != "number"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [pa.array(sequence), pa.array(offset)],
                names=[*names, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("slot", "block")]
    numbered = pieces.join(bases, ["length", "block"]).select(*kept, (F.col("slot") + F.col("base")).alias("number"))
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return numbered.mapInArrow(place, schema + ", sequence_id long, offset long")


def packed_sequences(spark: SparkSession, docs: DataFrame, ranks_file: str | None = None,
                     keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack all documents; one row per piece."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(written(token_pieces(docs, ranks_file, keep_ids=keep_ids), "token-pieces"))


def packed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 1024 tokens."""
    return packed_sequences(spark, read_table(spark, source_dir, "documents"))
