"""From raw documents to training sequences.

``run(spark, folder)`` applies the stages below to ``documents.parquet`` of a folder. Each
stage's result is stored as Parquet in the shared folder and read again by the next one,
so lost executors never cost more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gantry.llm.line_rules import clean_documents
from gantry.llm.near_copies import drop_near_copies
from gantry.llm.packing import pack_sequences
from gantry.llm.tokens import tokenizer_file
from gantry.llm.toxicity import fit_toxicity, score_documents
from gantry.session import run_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    return clean_documents(docs)


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic; the model learns from the labelled ones among them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_documents(docs, model, score="_score").filter("_score < 0.5").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, one row for each piece of a document."""
    return pack_sequences(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over all documents of ``folder``."""
    path, docs = run_dir(spark, "corpus-pipeline"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
