"""Near-duplicates by SimHash fingerprints and shared blocks.

A fingerprint has a bit set where over half the hashes of a text's word shingles
have it. Fingerprints that differ in at most d of 64 bits agree on all bits of
some k - d out of k blocks, so joining on every choice of k - d blocks finds each
close pair; the bit distance then decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.llm.columns import attach
from stridecast.llm.components import connected_components
from stridecast.session import materialize

BITS = 64
HASH_SEED = 42
# Blocks beyond the allowed distance: more of them give longer keys, so fewer
# pairs meet by chance, at the price of more keys per fingerprint.
SPARE_BLOCKS = 3
# Members of a block that are compared pair by pair; larger blocks go the way of
# ``_links_by_midpoint``, which finds the same components.
PAIRED_BLOCK = 32


def fingerprint(words: list[bytes], shingle: int) -> int:
    """SimHash of a word list, as an unsigned 64-bit number; no words give 0."""
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = [xxhash.xxh64_intdigest(line[a:b], HASH_SEED)
              for a, b in zip(starts, ends[min(shingle, len(words)) - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint of each text's lower-cased (A-Z) words, as a signed long."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [fingerprint((t.as_py() or "").encode().lower().split(), shingle) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))
    return of(text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """Label each document with the group of near-duplicates it belongs to.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits),
    component_id (smallest doc_id reachable over links of at most ``distance``
    differing bits, itself included) and kept. Texts shorter than a shingle are
    hashed whole; null, empty and blank texts have fingerprint zero and are linked
    like any other. Repeated rows share their group. An empty table gives an empty
    result. Other columns are not read.
    """
    marked = materialize(docs.select(F.col(id_col).alias("doc_id"),
                                     fingerprints(F.col(text_col), shingle).alias("bits")))
    nodes = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("node")))
    components = connected_components(close_pairs(nodes, distance))
    groups = (nodes.join(components, "node", "left")
              .select("bits", F.coalesce("component", "node").alias("component_id")))
    return attach(marked, groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def close_pairs(nodes: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints that make the same components as all close pairs."""
    widths = np.array_split(np.arange(BITS), distance + SPARE_BLOCKS)
    masks = [sum(1 << int(bit) for block in chosen for bit in block)
             for chosen in combinations(widths, SPARE_BLOCKS)]
    signed = [mask - 2 ** BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(mask)).alias("key"))
                     for i, mask in enumerate(signed)])
    blocks = nodes.select("node", "bits", F.explode(keys).alias("block"))
    sizes = materialize(blocks.groupBy("block").count().where("count > 1"))
    members = materialize(blocks.join(sizes, "block"))
    small = members.where(F.col("count") <= PAIRED_BLOCK)
    left, right = small.alias("l"), small.alias("r")
    pairs = left.join(right, (F.col("l.block") == F.col("r.block")) & (F.col("l.node") < F.col("r.node"))
                      & (F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= distance))
    pairs = pairs.select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    crowded = members.where(F.col("count") > PAIRED_BLOCK).select("node", "bits").distinct()
    return pairs.unionByName(_links_by_midpoint(crowded, distance))


def _links_by_midpoint(nodes: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints of crowded blocks without pairing them.

    Two fingerprints differ in at most 2r bits exactly when some value differs from
    each in at most r. Every fingerprint names the values around it, and those that
    name the same value are linked to the smallest among them. An odd distance adds
    one flip on one side only.
    """
    near, far = distance // 2, distance - distance // 2

    def flips(most: int) -> list[int]:
        values = [sum(1 << bit for bit in chosen) for n in range(most + 1) for chosen in combinations(range(BITS), n)]
        return [value - 2 ** BITS if value >= 2 ** (BITS - 1) else value for value in values]

    def around(most: int) -> DataFrame:
        values = F.transform(F.array(*[F.lit(x).cast("long") for x in flips(most)]),
                             lambda flip: F.col("bits").bitwiseXOR(flip))
        return nodes.select("node", F.explode(values).alias("value"))

    named = around(near)
    lowest = materialize(named.groupBy("value").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1" if near == far else "n > 0").select("value", "low"))
    reached = around(far).join(lowest, "value")
    return reached.where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()
