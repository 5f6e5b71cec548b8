"""Documents, index summary, vector neighbours and unserved users."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stridecast import search_jobs
from stridecast.plans import search, search_sql as sql
from tests.oracle import assert_same

CASES = [
    ("product_documents", sql.PRODUCT_DOCUMENTS_SQL),
    ("index_summary", sql.INDEX_SUMMARY_SQL),
    ("nearest_products_by_vector", sql.NEAREST_PRODUCTS_BY_VECTOR_SQL),
    ("nearest_products_in_category_by_vector", sql.NEAREST_PRODUCTS_IN_CATEGORY_BY_VECTOR_SQL),
    ("unserved_users", sql.UNSERVED_USERS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, reference):
    assert_same(getattr(search_jobs, name)(spark, sf001), sf001, reference)


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, reference):
    assert_same(getattr(search_jobs, name)(spark, odd), odd, reference)


def test_many_equal_vectors(spark):
    """Of equal vectors, those with the smallest ids are the neighbours."""
    vecs = spark.range(3000).select(F.format_string("p%04d", "id").alias("productid"),
                                    F.array_repeat(F.when(F.col("id") % 3 == 0, 1.0).otherwise(2.0), 64).alias("embedding"))
    got = search.nearest_by_vector(vecs.withColumn("embedding", F.when(F.col("productid") < "p2000", F.col("embedding"))
                                                   .otherwise(F.transform("embedding", lambda x, i: x * (i + 1))))).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.productid, r.neighbor_rank)):
        found.setdefault(r.productid, []).append(r.similarity)
    assert len(found) == 3000 and all(one == [1.0] * 5 for one in found.values())


def test_approximate_recall(spark, sf001):
    """Clustered search over many small clusters keeps recall of the exact top 5 above 0.9."""
    vecs = spark.read.parquet(f"{sf001}/product_vectors.parquet")
    exact = search.nearest_by_vector(vecs).collect()
    approx = search.approx_nearest_by_vector(vecs, cluster_rows=25, probes=4).collect()
    truth, got = {}, {}
    for r in exact:
        truth.setdefault(r.productid, set()).add(r.neighbor_productid)
    for r in approx:
        got.setdefault(r.productid, set()).add(r.neighbor_productid)
    recall = sum(len(truth[p] & got.get(p, set())) / len(truth[p]) for p in truth) / len(truth)
    assert recall >= 0.9
    full = sum(1 for p in truth if len(got.get(p, ())) == min(5, len(truth[p])))
    assert full / len(truth) >= 0.99


def sampled_recall(spark, **settings):
    """Recall over 500 of 6,000 made-up vectors in 240 clusters."""
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(6_000, 12)) @ rng.normal(size=(12, 64)) + 0.3 * rng.normal(size=(6_000, 64))
    vecs = (vecs / np.linalg.norm(vecs, axis=1, keepdims=True)).astype(np.float32)
    table = spark.createDataFrame(pd.DataFrame({"productid": np.arange(len(vecs)).astype(str), "embedding": list(vecs)}),
                                  "productid string, embedding array<float>").repartition(8)
    found = search.approx_nearest_by_vector(table, cluster_rows=25, **settings).where("cast(productid as int) < 500").toPandas()
    sims = vecs[:500] @ vecs.T
    sims[np.arange(500), np.arange(500)] = -1
    exact = np.argpartition(-sims, 5, axis=1)[:, :5]
    pairs = set(zip(found.productid.astype(int), found.neighbor_productid.astype(int)))
    return np.mean([(i, j) in pairs for i in range(500) for j in exact[i]])


def test_default_recall_over_hundreds_of_clusters(spark):
    assert sampled_recall(spark) >= 0.9


def test_encoder_scores_shared_words_higher(spark):
    docs = spark.createDataFrame(
        [("a", "trail running shoe waterproof"), ("b", "leather football boot"), ("c", "road running flat")],
        "productid string, document string")
    idx = search.embed_text(docs, "document").withColumn("category", F.lit("x")) \
        .withColumn("name", F.col("productid")).withColumn("price_tier", F.lit("budget"))
    q = spark.createDataFrame([("q1", "waterproof trail shoe", "x")], "query_id string, query string, category string")
    hits = search.search(idx, q, 3).orderBy("rank").collect()
    assert [h.productid for h in hits][0] == "a"
    assert hits[0].similarity_score > hits[1].similarity_score
