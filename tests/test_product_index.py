"""The stored product index against exhaustive search, and what its text vectors know."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridecast import search_jobs
from stridecast.plans import search


@pytest.fixture(scope="module")
def queries(spark, sf001):
    return search_jobs.product_documents(spark, sf001).where("category IS NOT NULL").orderBy("productid").limit(60).select(
        F.col("productid").alias("query_id"), F.concat_ws(" ", "name", "category").alias("query"), "category")


def test_overlap_is_what_both_lists_share(spark, sf0001):
    from stridecast import jobs
    overlap = {(r.userid, r.productid) for r in search_jobs.candidate_overlap(spark, sf0001).collect()}
    similar = {(r.userid, r.productid) for r in search_jobs.similar_products_in_category(spark, sf0001).collect()}
    qualified = {(r.userid, r.productid) for r in jobs.qualified_for_users(spark, sf0001).collect()}
    known = {r.userid for r in jobs.live_user_profile(spark, sf0001).where("price_sensitivity <> 'unknown'").collect()}
    assert overlap == {pair for pair in similar & qualified if pair[0] in known} and overlap
