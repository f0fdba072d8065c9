"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents:

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderhouse.llm.language import drop_unidentified
from orderhouse.llm.membership import marked
from orderhouse.llm.mixture import mix_sources
from orderhouse.llm.packing import pack_documents
from orderhouse.llm.repeats import remove_repeats
from orderhouse.llm.similar_texts import similar_texts
from orderhouse.llm.storage import saved


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the classifier, fitted to their labels, recognises."""
    return drop_unidentified(docs, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the least id, of each class of near-duplicates; rows that share an id are one document."""
    copies = similar_texts(docs).where("doc_id != class_id")
    return marked(docs, copies, "_copy").where("NOT _copy").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go."""
    left = remove_repeats(docs, with_text=True).where("text != ''")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; rows that share an id are taken alike."""
    mix = saved(mix_sources(docs).select("doc_id", "source", "whole", "repeats"), "mix")
    whole = saved(mix.groupBy(F.col("source").alias("_source")).agg(F.max("whole").alias("_whole")), "whole")
    again = marked(docs, mix.where("repeats > whole"), "_again")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_whole") + F.col("_again").cast("int")))
    return again.join(whole, F.col("source").eqNullSafe(F.col("_source"))).select(*docs.columns, copies.alias("_copy")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identified),
    ("near_copies", without_near_copies),
    ("repeated_passages", without_repeats),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
