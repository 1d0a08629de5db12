"""The corpus pipeline on made-up documents: each stage removes what it should and nothing else."""

import os

import corpus_pipeline
from membermart.llm import packing
from membermart.llm.tables import read_table


def test_stages(spark, tmp_path):
    words = " ".join(f"word{i}" for i in range(60))
    bench = "a question about the capital of a country that nobody in this test knows"
    made_up_key = "token='0a1b2c3d4e5f'"
    texts = {1: words, 2: words + " end", 3: "12 34", 4: None, 5: bench, 6: f"here is {made_up_key} for you", 7: "clean text"}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(7, texts[7], "en", "s", 10)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for (name, stage), ids in zip(corpus_pipeline.STAGES, ([1, 2, 5, 6, 7, 7], [1, 5, 6, 7], [1, 6, 7], [1, 6, 7])):
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == ids, name
    assert {r.text for r in kept.collect()} == {words, "here is [assign]' for you", "clean text"}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [1, 6, 7]
    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE))
    assert {encoding.decode(r.input_ids[:-1]) for r in packed} == {r.text for r in kept.collect()}


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "clean text", None), (2, "Ж", None), (3, "12 34", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_runs_on_a_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < read_table(spark, folder, "documents").count()


def test_columns_with_names_used_inside_stay_as_they_are(spark):
    rows = [(1, "some words that are the same here", "a"), (2, "some words that are the same here", "b"), (3, "other", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r["_key"]) for r in kept.collect()) == [(1, "a"), (3, "c")]
