"""Exact duplicates by chunk recipes.

Texts are cut where their content says so, each chunk gets an identifier, and
two texts are equal when their ordered lists of identifiers are. Long documents
are therefore compared through a few numbers per chunk.

An identifier is the 64-bit hash of a chunk. A pass over the distinct chunks
finds hashes that stand for several contents; chunks with such a hash are told
apart by their SHA-256 as well, so identifiers are verified, not assumed.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from stridecast.llm.columns import ascii_lower, attach
from stridecast.session import materialize

SMALLEST_CHUNK = 1024
LARGEST_CHUNK = 16384
# A cut falls after a byte whose window hashes below 2**64 / MEAN_DISTANCE.
MEAN_DISTANCE = 2048
WINDOW = 8


def cut_points(data: bytes) -> list[int]:
    """Ends of the content-defined chunks of one text; an empty text has none."""
    size = len(data)
    if size <= SMALLEST_CHUNK:
        return [size] if size else []
    raw = np.frombuffer(data, np.uint8)
    window = np.zeros(size - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        window = (window << np.uint64(8)) | raw[i:size - WINDOW + 1 + i]
    window *= np.uint64(0x9E3779B97F4A7C15)
    window ^= window >> np.uint64(32)
    window *= np.uint64(0xD6E8FEB86659FD93)
    candidates = (np.flatnonzero(window < np.uint64(2 ** 64 // MEAN_DISTANCE)) + WINDOW).tolist()
    ends, start = [], 0
    while size - start > SMALLEST_CHUNK:
        at = bisect.bisect_left(candidates, start + SMALLEST_CHUNK)
        end = min(candidates[at] if at < len(candidates) else size, start + LARGEST_CHUNK, size)
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


@F.arrow_udf(ArrayType(BinaryType()))
def content_chunks(texts: pa.Array) -> pa.Array:
    """Cut each text into its content-defined chunks, as UTF-8 bytes."""
    def chunks(text):
        data = text.as_py().encode()
        ends = cut_points(data)
        return [data[a:b] for a, b in zip([0, *ends], ends)]
    return pa.array([chunks(text) for text in texts], pa.list_(pa.binary()))


def shared_hashes(chunks: DataFrame, chunk_hash: Column) -> list[int]:
    """Hashes that stand for more than one content.

    With n distinct chunks about n * n / 2**65 hashes collide: none for a terabyte,
    some hundred for 100 TB.
    """
    contents = chunks.select(chunk_hash.alias("hash"), "chunk").distinct()
    return [row["hash"] for row in contents.groupBy("hash").count().where("count > 1").collect()]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_bits: int = 64) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: doc_id, keep_id (largest doc_id of the group),
    group_size, kept, normalised (the text's SHA-256) and n_chunks. A null text
    counts as empty, and all empty texts form one group. Repeated rows are members
    of their group like any other, and each row with the surviving id is kept. An
    empty table gives an empty result. Other columns are not read.

    ``hash_bits`` shortens the chunk hash; results don't depend on it.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), ascii_lower(F.col(text_col)).alias("text"))

    def hashed(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - hash_bits) if hash_bits < 64 else F.xxhash64(chunk)

    chunks = texts.select(F.explode(content_chunks("text")).alias("chunk"))
    shared = shared_hashes(chunks, hashed(F.col("chunk")))

    def identifier(chunk: Column) -> Column:
        proof = F.when(hashed(chunk).isin(shared), F.sha2(chunk, 256)) if shared else F.lit(None).cast("string")
        return F.struct(hashed(chunk).alias("hash"), proof.alias("proof"))

    recipes = materialize(
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), content_chunks("text").alias("chunks"))
        .select("doc_id", "text_sha256", F.transform("chunks", identifier).alias("recipe")))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return attach(recipes, groups.where("group_size > 1"), "recipe").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256", F.size("recipe").alias("n_chunks"))
