"""From raw documents to packed training sequences, in four stages.

Every stage takes (spark, docs, folder), where ``docs`` is what the stage before kept and
``folder`` holds the input tables. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbook.llm import packing, quality, simhash, substrings
from railbook.llm.common import read, tokenizer_file
from railbook.session import run_dir

LEAST_SCORE = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores LEAST_SCORE or higher."""
    model = quality.train(docs, read(spark, folder, "labels"))
    return docs.where(quality.score("text", model) >= LEAST_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are linked by close fingerprints, the one with the smallest id."""
    groups = simhash.near_duplicates(docs, words=3)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 13 words or more that an earlier one has."""
    cut = substrings.without_repeats(docs, width=13).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to the shared folder and read again."""
    work = run_dir(spark, "corpus")
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
