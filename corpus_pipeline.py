"""The corpus pipeline: from raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, source_dir), where docs is what
the step before kept, and returns documents with the same columns; the last returns the
pieces of the packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart.llm import decontamination, language, near_duplicates, packing, secrets
from membermart.llm.tables import read_table
from membermart.session import new_work_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """All columns as one id beside the text, so that an operator returns whole documents."""
    return docs.select(F.struct(*docs.columns).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without any letter."""
    model = language.build_model(language.sample_texts(docs))
    if not model.tables:  # no labelled text to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_whole_rows(docs), model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("doc_id.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates."""
    key = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    groups = near_duplicates.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key")).distinct()
    return (docs.select(F.struct(*docs.columns).alias("document"), key.alias("_key")).join(first, "_key", "left_semi")
            .dropDuplicates(["_key"]).select("document.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items to a contaminating extent."""
    found = decontamination.contamination(_whole_rows(docs), read_table(spark, source_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select("doc_id.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials in the texts by the name of their kind; every document stays."""
    clean = docs.withColumn("text", secrets.without_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of equal length."""
    return packing.packed_sequences(spark, docs, keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the one before."""
    docs, folder = read_table(spark, source_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
