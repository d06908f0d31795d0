"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask secrets, tokenize.

Each stage takes (spark, docs, folder), where `folder` holds the tables that
the stage needs beside the documents, and returns the documents that it keeps;
the last one returns token ids. `run` writes every stage's result to the shared
folder and reads it again, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.llm.bpe import byte_vocabulary, encode_texts
from tablecontracts.llm.decontaminate import without_leaks
from tablecontracts.llm.near_duplicates import without_near_duplicates
from tablecontracts.llm.quality_model import fit_quality, held_out, with_quality
from tablecontracts.llm.secrets import learn_formats, mask_secrets
from tablecontracts.sources.tables import TableFolder, new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = fit_quality(docs, TableFolder(spark, folder).table("labels").where(~held_out()))
    score = "quality"
    while score in docs.columns:
        score += "_"
    return with_quality(docs, model, score).where(F.col(score) >= 0.3).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs, new_work_dir(spark, "near-duplicates"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_leaks(docs, TableFolder(spark, folder).table("benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets within the texts; every document stays."""
    masked = mask_secrets(docs, learn_formats(docs))
    if "n_chars" not in docs.columns:
        return masked
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    return encode_texts(docs, byte_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark),
    ("secret scan", hide_secrets),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the corpus that is left after all stages."""
    work = new_work_dir(spark, "corpus")
    docs = TableFolder(spark, folder).table("documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
