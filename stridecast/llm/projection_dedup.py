"""Near-duplicate vectors by counting collisions on random projections.

Each vector is projected on many random lines. On every sorted line a query looks
at the window around itself and counts who else is there; only pairs that share
enough windows are compared by cosine. The count needed follows from how often a
pair at exactly the wanted similarity misses a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridecast.llm.columns import attach
from stridecast.llm.components import connected_components
from stridecast.session import materialize

# Distinct vectors of one label that a task holds from either side.
BLOCK = 2048
LINES = 64
HALF_WIDTH = 0.25
# Chance that a pair at exactly the wanted similarity is counted often enough.
RECALL = 0.9999


@lru_cache(maxsize=64)
def needed_collisions(cosine: float) -> int:
    """Largest count that a pair of that cosine reaches with probability ``RECALL``.

    On a Gaussian line two unit vectors lie a normal distance apart, with variance
    2 - 2 * cosine, so the number of shared windows is binomial.
    """
    chance = erf(HALF_WIDTH / sqrt(2 * max(2 - 2 * cosine, 1e-12)))
    missed = 0.0
    for count in range(LINES + 1):
        missed += comb(LINES, count) * chance ** count * (1 - chance) ** (LINES - count)
        if missed > 1 - RECALL:
            return count
    return LINES


@lru_cache(maxsize=8)
def _lines(dimensions: int) -> np.ndarray:
    return np.random.default_rng(20240229).standard_normal((dimensions, LINES))


def candidate_links(queries: np.ndarray, base: np.ndarray, cosine: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each query (unit vectors) the base rows that are at least that similar."""
    lines, needed = _lines(base.shape[1]), needed_collisions(cosine)
    places = base @ lines
    order = np.argsort(places, axis=0)
    own = queries @ lines
    low, high = (np.stack([np.searchsorted(places[order[:, j], j], own[:, j] + side) for j in range(LINES)])
                 for side in (-HALF_WIDTH, HALF_WIDTH))
    ranked = np.ascontiguousarray(order.T)
    for i, query in enumerate(queries):
        near = np.concatenate([ranked[j, low[j, i]:high[j, i]] for j in range(LINES)])
        often = np.flatnonzero(np.bincount(near, minlength=len(base)) >= needed)
        yield i, often[base[often] @ query >= cosine]


def link_block(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between two blocks of a label: how many each vector has, and its local group.

    Groups are told by their smallest member, so a block of many mutual neighbours
    leaves the task as one row per vector.
    """
    first = rows["block"] == rows["low"]
    a, b = rows[first], rows[rows["block"] == rows["high"]]
    same = rows["low"].iat[0] == rows["high"].iat[0]
    if a.empty or b.empty:
        return pd.DataFrame({"node": [], "links": [], "lowest": []}).astype("int64")
    unit = [np.stack(x["vec"].to_numpy()).astype(float) for x in (a, b)]
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in unit]
    nodes = [x["node"].to_numpy(np.int64) for x in (a, b)]
    copies = [x["copies"].to_numpy(np.int64) for x in (a, b)]
    left, right = [], []
    for i, found in candidate_links(*unit, cosine):
        found = found[nodes[1][found] != nodes[0][i]]
        left.append(np.full(len(found), i))
        right.append(found)
    left, right = np.concatenate(left), np.concatenate(right).astype(int)
    table = pd.DataFrame({"node": nodes[0][left], "links": copies[1][right], "other": nodes[1][right]})
    if not same:
        table = pd.concat([table, pd.DataFrame({"node": nodes[1][right], "links": copies[0][left],
                                                "other": nodes[0][left]})])
    lowest = table.groupby("node")["other"].min()
    lowest = pd.Series(np.minimum(lowest.index, lowest), lowest.index)
    while len(lowest):
        reached = table["other"].map(lowest).groupby(table["node"]).min()
        lower = np.minimum(lowest, reached.reindex(lowest.index))
        if (lower == lowest).all():
            break
        lowest = lower
    return pd.DataFrame({"node": lowest.index, "links": table.groupby("node")["links"].sum().reindex(lowest.index),
                         "lowest": lowest.to_numpy()}).astype("int64")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable, itself included) and kept. Vectors that
    are null, all zero or hold a null or non-finite component, and those with a null
    label, link with nothing. Vectors of different length are never compared. Equal
    vectors are linked with each other and compared with others once. Ids are unique.
    An empty table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label_col).isNotNull() & F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(usable, F.col(label_col)).alias("label"),
                          F.when(usable, vector).alias("vec"))
    rows = rows.withColumn("same", F.when(F.col("vec").isNotNull(), F.sha2(F.concat_ws(",", "label", F.col("vec").cast("array<string>")), 256)))
    distinct = materialize(rows.where("vec IS NOT NULL").groupBy("same", "label", "vec").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    group = F.struct("label", F.size("vec").alias("length"))
    distinct = distinct.withColumn("group", group)
    blocks = distinct.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (attach(distinct.select("group", "node", "copies", "vec"), blocks, "group")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "copies", "vec"))
    found = materialize(dealt.groupBy("group", "low", "high").applyInPandas(
        lambda pdf: link_block(pdf, cosine), "node long, links long, lowest long"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.select("same", "node", "copies").join(counts, "node", "left").join(components, "node", "left")
               .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    return attach(rows.select("vec_id", "same"), classes, "same").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
