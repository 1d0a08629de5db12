"""Cross-parsing against a plain longest-match parse, and accuracy on held-out documents."""

import os
import random

import numpy as np

from membermart.llm import language
from membermart.llm.tables import read_table


def plain_phrases(text, sample):
    """Cut bytes into the longest parts that occur in ``sample``."""
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        if text[at:at + 1] not in sample:
            end = at + 1
        count, at = count + 1, end
    return count


def test_phrases_equal_plain_parse():
    rng = random.Random(1)
    letters = "abcdé "
    for _ in range(40):
        sample = "".join(rng.choice(letters[:rng.randint(2, 6)]) for _ in range(200)).encode()
        texts = ["".join(rng.choice(letters + "x") for _ in range(rng.randint(0, 300))).encode() for _ in range(9)]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        model = language.build_model({"aa": sample, "bb": b"abcd"})
        s, first = language.symbols(b"".join(texts), offsets)
        got = model.phrases("aa", s, first)
        known = language.symbols(sample, np.array([0, len(sample)]))[0].tobytes()
        for d in range(len(texts)):
            assert got[d] == plain_phrases(s[first[d]:first[d + 1]].tobytes(), known)


def test_long_texts_restart_each_lane():
    text = b"ab" * 3000
    model = language.build_model({"aa": text})
    s, first = language.symbols(text, np.array([0, len(text)]))
    assert model.phrases("aa", s, first)[0] == -(-len(text) // language.LANE)


def test_tables_stay_small_for_large_alphabets():
    """A hundred languages must fit into a worker."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéüñçßøåäöêèàùîôûë", k=rng.randint(2, 9))) for _ in range(3000)]
    model = language.build_model({"aa": " ".join(rng.choices(words, k=12_000)).encode()})
    table = model.tables["aa"]
    assert table.base.nbytes + table.slots.nbytes + table.fresh.nbytes < 2_000_000


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (2, None, "en"), (3, "", None), (4, " 12 !", "de"), (5, "Ж", None),
         (None, "the dog", None), (1, "the cat and the dog", "en")], "doc_id long, text string, lang string")
    model = language.build_model({"en": b"the dog and the cat", "de": b"der hund"})
    rows = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3, 4, None)] == ["en", "und", "und", "und", "en"]
    assert rows[5].lang_pred in ("de", "en") and all(0 <= r.score <= 1 for r in rows.values())
    assert language.document_languages(docs.limit(0)).collect() == []


def test_copies_do_not_crowd_out_a_language(spark):
    copies = spark.range(200_000).selectExpr("'the same text' as text", "'en' as lang")
    others = spark.range(100).selectExpr("concat('another text ', id) as text", "'en' as lang")
    sample = language.sample_texts(copies.union(others))["en"].decode().split("\n")
    assert len(sample) == len(set(sample)) == language.SAMPLE_DOCUMENTS


def test_held_out_accuracy(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    rows = language.document_languages(docs).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
