"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from membermart.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, words int, n int, phrase string"


def expected(rows, longest, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found, n = [], totals[lang]
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in good.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in good.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def documents(seed, n):
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "é", "\x01x", "x\x00y", "zu", "ab-c", "\U0001F600"]
    joins = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " : ", "\x0b"]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words[:rng.randint(2, len(words))]) + rng.choice(joins) for _ in range(rng.choice([0, 1, 3, 40])))
        if rng.random() < .4:
            text += "new york city hall is closed"
        rows.append((i, None if i % 17 == 0 else text, rng.choice(["en", "en", "de", None, "und"]), 1, 2, "x"))
    return rows + rows[:5]


@pytest.mark.parametrize("rows_a_task, covered, top", [(1 << 19, 100, 2000), (40, 60, 7)])
def test_equals_plain_count(spark, monkeypatch, rows_a_task, covered, top):
    monkeypatch.setattr(C, "ROWS_A_TASK", rows_a_task)
    rows = documents(3, 300)
    found = C.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=12, covered=covered, top=top)
    wanted = expected(rows, 5, 12, covered, top)
    assert len(wanted) > 20 and sorted(map(tuple, found.collect())) == wanted


def test_no_rows_or_no_words(spark):
    for rows in ([], [(1, None, "en", 1, 1, ""), (2, " .\n", None, 1, 1, "")]):
        assert C.collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_products_beyond_64_bits(spark):
    big = 3_000_000_000_000
    phrases = spark.createDataFrame([("en", "a b", 2, big), ("en", "a", 1, big + 1), ("en", "b", 1, big + 7)],
                                    "lang string, phrase string, size int, n long")
    totals = spark.createDataFrame([("en", 40 * big)], "lang string, n long")
    row = C._scored(phrases, totals).first()
    assert row["score"] == 1000 * big * 40 * big // ((big + 1) * (big + 7))


def test_quicksort_counts_equal_leading_keys():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 4, (500, 3)).astype(np.int32)
    keys[rng.random(500) < .2, 2] = -1
    weights = rng.integers(1, 4, 500)
    counts = Counter()
    for row, w in zip(keys.tolist(), weights.tolist()):
        for d in range(1, 4):
            if row[d - 1] >= 0:
                counts[tuple(row[:d])] += w
    found = {tuple(keys[i, :d].tolist()): w for i, d, w in C.equal_partitions(keys, weights, 30)}
    edges = {tuple(r[:d]) for r in (min(keys.tolist()), max(keys.tolist())) for d in range(1, 4) if r[d - 1] >= 0}
    assert found == {k: w for k, w in counts.items() if w >= 30 or k in edges}
