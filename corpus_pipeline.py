"""Prepare a document corpus for language-model training.

Five stages, each over everything that the one before kept: drop documents of low
quality, exact and near copies, mix the sources to target weights, and tokenize.
``STAGES`` lists them as functions of (spark, docs, tables folder); ``run`` applies
them to the documents of a folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridecast.llm.bpe import Codec
from stridecast.llm.chunk_dedup import exact_duplicates
from stridecast.llm.line_quality import quality_score, train_quality_model
from stridecast.llm.simhash import near_duplicates
from stridecast.llm.source_mixing import mix_sources, take_copies
from stridecast.session import state_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, by a model learned from the labelled ones."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the largest id of each group of equal texts."""
    return _only(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return _only(docs, near_duplicates(docs, shingle=3, distance=2))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    return take_copies(docs, mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the digest of what they decode to."""
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = docs.select("doc_id", "source", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids",
                          F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix),
    ("bpe encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = state_folder(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def _only(docs: DataFrame, judged: DataFrame) -> DataFrame:
    kept = judged.where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
