"""Benchmark search against a search for every window at every place."""

import hashlib
import random
import re
import tracemalloc

from membermart.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    windows = {}
    for item_id, text in items:
        w = words_of(text)
        if item_id is None or not w:
            continue
        n = min(13, len(w))
        for i in range(len(w) - n + 1):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = words_of(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if names := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def made_up_texts():
    rng = random.Random(4)
    vocabulary = ["of", "the", "Émile", "x1", "naïve", "cat", "Dog", "run", "far", "w" * 90]
    phrase = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, phrase(rng.choice([1, 4, 12, 13, 14, 40]))) for i in range(2, 40)]
    items += [(7, "repeated id with another text " * 4), (40, None), (41, "?!"), (None, phrase(20)), (42, items[3][1])]
    docs = []
    for i in range(300):
        parts = [phrase(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            text = rng.choice(items)[1] or ""
            parts += [re.sub(" ", rng.choice([" ", " - ", "\n"]), text).upper(), phrase(rng.randint(0, 400))]
        docs.append((i, rng.choice([" ", ".", ""]).join(parts)))
    return docs + [(300, None), (301, ""), (5, docs[5][1]), (5, docs[5][1]), (None, docs[6][1])], items


def test_equals_brute_force_in_one_or_more_passes(spark):
    docs, items = made_up_texts()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(docs, items)
    assert sorted(map(tuple, decontamination.contamination(df, bench).collect()), key=str) == expected
    split = decontamination.benchmark_hits(df, bench, pass_bytes=700).collect()
    assert sorted((str(r.doc_id), r.n_words, len(r.hit_words), len(r["items"])) for r in split) == \
        sorted((str(e[0]), *e[1:4]) for e in expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert decontamination.contamination(docs.limit(0), bench).collect() == []
    row = decontamination.contamination(docs, bench.limit(0)).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (2, 0, 0, False)


def test_tables_take_a_few_times_the_memory_of_the_text():
    rng = random.Random(2)
    items = [(str(i), " ".join(f"w{rng.randrange(50_000)}" for _ in range(200))) for i in range(2000)]
    size = sum(len(text) for _, text in items)
    tracemalloc.start()
    search = decontamination.BenchmarkSearch(items, 13)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(search.searches) == 1 and kept < 10 * size and peak < 30 * size
