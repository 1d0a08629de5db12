"""Packing against the tokenizers library and a piece-by-piece best-fit decreasing."""

import os
import random
import zlib

import numpy as np
import pytest

from membermart.llm import packing

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def plain_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(rooms) if r >= n]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_plain_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([5, 16, 37, 100])
    lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 300))]
    plan = packing.best_fit_plan({n: lengths.count(n) for n in set(lengths)}, capacity)
    filled: dict[int, list] = {}
    for n, runs in plan.items():
        for number in range(lengths.count(n)):
            first, each, sequence, offset = runs[np.searchsorted(runs[:, 0], number, side="right") - 1]
            i = number - first
            filled.setdefault(int(sequence + i // each), []).append((int(offset + i % each * n), n))
    rooms = []
    for parts in filled.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        rooms.append(capacity - at)
    assert sorted(rooms) == plain_best_fit(lengths, capacity)


def test_documents_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    texts = ["", None, "a b  c\n\n  d 'll we'll 12.5 éß \U0001f600", "x <|endoftext|> y", "word " * 3000,
             "same text", "same text", " ", "　  tab\t", "lorem ipsum " * 511]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (5, "again", 1)],
                                 "doc_id long, text string, length int")
    rows = packing.packed_sequences(spark, docs, keep_ids=True).collect()
    by_doc, sequences = {}, {}
    for r in rows:
        by_doc.setdefault((r.doc_id, r.doc_id == 5 and r.length < 3 and "again"), []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.input_ids) == r.length <= 1024
        assert r.ids_crc32 == zlib.crc32(np.array(r.input_ids, "<u4").tobytes())
    for i, text in enumerate(texts):
        parts = sorted((r for r in rows if r.doc_id == i and (i != 5 or r.input_ids != tokenizer.encode("again").ids + [2])),
                       key=lambda r: r.piece)
        ids = [x for r in parts for x in r.input_ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 1024 for r in parts[1:])
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 1024
    assert packing.packed_sequences(spark, docs.limit(0)).collect() == []


@pytest.mark.skipif(not TOKENIZERS, reason="needs the vocabulary files")
def test_long_white_space_is_encoded():
    from tokenizers import Tokenizer
    ranks = os.path.join(TOKENIZERS, packing.RANKS_FILE)
    text = "a" + " " * 1_500_000 + "b<|endoftext|>c"
    wanted = Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json").encode(text, add_special_tokens=False).ids
    assert packing.token_ids(ranks, text).tolist() == wanted
    encoding = packing.load_encoding(ranks)
    plain = packing.token_ids(ranks, text, special=False).tolist()
    assert encoding.eot_token not in plain and encoding.decode(plain) == text
