"""Prepare a corpus for training: toxic, equal and near-equal documents go, sources are mixed, texts encoded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.bpe import encode_documents
from tallyboard.llm.mixing import mixed_documents
from tallyboard.llm.ordering import stored
from tallyboard.llm.recipes import drop_equal_texts
from tallyboard.llm.simhash import drop_near_duplicates
from tallyboard.llm.toxicity import drop_toxic, fit


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learnt from the folder's labels finds toxic."""
    return drop_toxic(docs, fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), threshold=0.3)


def without_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest doc_id."""
    return drop_equal_texts(docs)


def without_near_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that sources weigh 5, 2, 1 in turn in 1.5 times the corpus."""
    return mixed_documents(docs, pattern=(5, 2, 1), share=1.5, repeats=2).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the vocabulary in the folder TOKENIZER_DIR names."""
    return encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_equal),
    ("near duplicates", without_near_equal),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
