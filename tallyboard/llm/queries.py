"""Named corpus jobs over a folder of document tables, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.alignment import align
from tallyboard.llm.bpe import encode_documents
from tallyboard.llm.hmm import score_documents
from tallyboard.llm.mixing import mix
from tallyboard.llm.nearest import nearest
from tallyboard.llm.recipes import equal_texts
from tallyboard.llm.repeats import without_repeats
from tallyboard.llm.sharding import shard_documents
from tallyboard.llm.simhash import near_duplicates
from tallyboard.llm.toxicity import fit, score


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of equal row count along a Hilbert curve."""
    assigned = shard_documents(_table(spark, folder, "documents"), shards=16)
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "lang",
        "source",
        "curve",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, sources weighted 5, 2, 1 in turn."""
    taken = mix(_table(spark, folder, "documents"), pattern=(5, 2, 1), share=1.5, repeats=2)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "shards")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and the row of the group that stays."""
    return equal_texts(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt without those set aside to measure it."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(documents, labels.where(~held_out))
    return score(documents, model, threshold=0.3).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the first document of its group of near duplicates."""
    grouped = near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document, with the vocabulary in TOKENIZER_DIR."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return encode_documents(_table(spark, folder, "documents"), vocabulary, with_ids=False)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the hidden Markov model, learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_documents(_table(spark, folder, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every vector whose id is divisible by 100."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, and a digest of what is left."""
    left = without_repeats(_table(spark, folder, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary in TOKENIZER_DIR cut every document, and how usual their links are."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return align(_table(spark, folder, "documents"), f"{vocabularies}/byte_bpe_50k.json", f"{vocabularies}/piece_bpe_32k.model")
