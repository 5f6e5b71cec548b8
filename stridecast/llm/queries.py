"""Corpus preparation jobs of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridecast.llm.bpe import Codec
from stridecast.llm.chunk_dedup import exact_duplicates
from stridecast.llm.columns import hash_remainder
from stridecast.llm.language_id import train_language_model
from stridecast.llm.line_quality import quality_score, train_quality_model
from stridecast.llm.passage_dedup import remove_repeated_passages
from stridecast.llm.pii import replace_personal_data
from stridecast.llm.projection_dedup import near_duplicate_vectors
from stridecast.llm.simhash import near_duplicates
from stridecast.llm.source_mixing import mix_sources
from stridecast.llm.toxicity import toxicity_score, train_toxicity_model
from stridecast.llm.url_filter import judge_urls, rule_examples, train_url_model

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return remove_repeated_passages(_read(spark, root, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
        .alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of equal label that nearly coincide, and their groups."""
    return near_duplicate_vectors(_read(spark, root, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_read(spark, root, "documents")).select("doc_id", "fingerprint", "component_id")


def bpe_round_trip(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    codec = Codec(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = _read(spark, root, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = _read(spark, root, "documents")
    held_out = hash_remainder(F.col("doc_id"), 4) == 2
    model = train_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def pseudonymous_documents(spark: SparkSession, root: str, key: str = "corpus-surrogates") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return replace_personal_data(_read(spark, root, "documents"), key)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_duplicates(_read(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which page URLs to allow or block; URLs that a rule decides teach the classifier."""
    pages = _read(spark, root, "pages")
    model = train_url_model(rule_examples(pages, URL_RULES))
    return judge_urls(pages, URL_RULES, model)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with given source weights takes of every document."""
    return mix_sources(_read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    held_out = hash_remainder(F.col("doc_id"), 3) == 1
    model = train_quality_model(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    held_out = hash_remainder(F.col("doc_id"), 5) == 0
    model = train_toxicity_model(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
