"""A corpus of documents made ready for training a language model.

Each stage takes what the stage before has kept: documents of good quality,
one of each group of near-duplicates, without passages that stand elsewhere,
without benchmark passages, packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendterms.llm.decontamination import decontaminate
from trendterms.llm.frames import read_table
from trendterms.llm.near_duplicates import one_of_each_group
from trendterms.llm.packing import pack
from trendterms.llm.quality import keep_good
from trendterms.llm.repeated_passages import cut_repeated
from trendterms.session import run_folder

def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; null texts go."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows with a null id stay."""
    return one_of_each_group(docs)


def repeated_passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that a document of a smaller id has; those that lose all words go."""
    return _measured(cut_repeated(docs)).where(F.col("text").isNull() | F.col("text").rlike(r"[\p{L}\p{N}]"))


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly benchmark text go."""
    return _measured(decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens and their places in training sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", quality_stage),
    ("near-duplicates", near_duplicate_stage),
    ("repeated passages", repeated_passage_stage),
    ("benchmark decontamination", decontamination_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each writes its rows to the shared work folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
