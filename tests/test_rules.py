"""Threshold, null and tie rules on small hand-built tables."""

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from stridecast import schemas
from stridecast.plans import catalog, orders
from stridecast.plans.search import embed_text
from stridecast.sources.replay import ordered_stream
from stridecast.streaming import profiles

PRODUCTS = [
    # id, category, price, sale_price, on_sale, stock, orders, rating
    ("a", "running", 100.0, 80.0, True, 19, 3, 4.5),
    ("b", "running", 120.0, None, False, 20, 5, 4.0),
    ("c", "running", 90.0, None, False, 50, 5, 4.8),
    ("d", "running", 79.99, None, False, 0, 1, None),
    ("e", "lifestyle", 130.0, 60.0, False, 49, 0, 4.2),
    ("f", "running", 150.0, None, True, None, 2, 4.1),
]


@pytest.fixture(scope="module")
def product_profiles(spark):
    rows = [(p, f"name {p}", "brand", c, price, sale, on, stock, n, n / 100.0,
             "low" if stock is not None and stock < 20 else "medium" if stock is not None and stock < 50 else "high",
             rating if rating is not None else 0.0, "now")
            for p, c, price, sale, on, stock, n, rating in PRODUCTS]
    return spark.createDataFrame(rows, schemas.PRODUCT_PROFILE)


@pytest.fixture(scope="module")
def cat(product_profiles):
    return catalog.product_catalog(product_profiles)


def _ids(df, rank):
    return [r.productid for r in df.orderBy(rank).collect()]


def test_effective_price_channel_and_labels(cat):
    got = {r.productid: (r.eff_price, r.stock_trend) for r in cat.collect()}
    assert got == {"a": (80.0, "low"), "b": (120.0, "medium"), "c": (90.0, "high"), "d": (79.99, "low"),
                   "e": (130.0, "medium"), "f": (150.0, "high")}


def test_listing_order(cat):
    assert _ids(catalog.catalog_listing(cat), "listing_rank") == ["e", "a", "f", "b", "c", "d"]


@pytest.mark.parametrize("sens,avg,category,want", [
    ("high", 85, "running", ["c", "a"]),
    ("medium", 100, "running", ["c", "b", "a"]),
    ("LOW", 140, "", ["f", "e", "b", "c", "a"]),
    ("unknown", 100, "running", []),
    ("medium", "not a number", "running", ["a", "c", "b"]),
])
def test_guardrail(cat, sens, avg, category, want):
    assert _ids(catalog.price_qualified_ranked(cat, sens, avg, category), "qualified_rank") == want


def test_promotion_order_and_channel(cat):
    got = catalog.promotion_candidates(cat, limit=6).orderBy("promotion_rank").collect()
    assert [r.productid for r in got] == ["a", "d", "b", "f", "c", "e"]
    assert [r.channel for r in got] == ["email", "push_notification", "homepage_banner", "email",
                                        "homepage_banner", "homepage_banner"]


def test_order_statistics(spark):
    rows = [(1, 1, "p", 70.0, "purchase", 0), (2, 1, "p", 90.0, "return", 0), (3, 2, "p", 120.0, "purchase", 0),
            (4, 3, "p", 79.99, "purchase", 0), (5, 4, "p", None, "purchase", 0), (6, 1, "q", 10.0, "cancel", 0)]
    cart = spark.createDataFrame([r + (0, i) for i, r in enumerate(rows)], schemas.CART_UPDATES)
    got = {r.userid: (r.total_orders, r.total_purchases, r.total_returns, r.avg_order_price, r.price_sensitivity)
           for r in orders.user_orders(cart).collect()}
    assert got[2] == (1, 1, 0, 120.0, "low")
    assert got[3] == (1, 1, 0, 79.99, "high")
    assert got[4] == (1, 1, 0, None, "low")
    assert got[1][:3] == (3, 1, 1) and got[1][4] == "high"


def test_every_pick_is_qualified(spark, sf001):
    from stridecast import jobs, search_jobs
    picks = search_jobs.recommend(spark, sf001)
    users = jobs.live_user_profile(spark, sf001)
    qualified = jobs.qualified_for_users(spark, sf001).select("userid", "productid")
    assert picks.join(qualified, ["userid", "productid"], "left_anti").count() == 0
    assert picks.groupBy("userid").count().where("count > 1").count() == 0
    assert picks.join(users.where("price_sensitivity = 'unknown'"), "userid", "left_semi").count() == 0
    reasons = {r.pick_reason for r in picks.select("pick_reason").distinct().collect()}
    assert reasons <= {"similar", "demand"} and "similar" in reasons


def test_late_click_misses_closed_windows(spark):
    """Five micro-batches; the fourth holds a click whose first windows already closed."""
    t = 1700000040000
    batches = [[(1, "b", t), (1, "a", t + 1000)], [(2, "a", t + 130_000)], [(2, "a", t + 131_000)],
               [(1, "b", t + 2000)], [(3, "a", t + 2_000_000)]]
    folder = tempfile.mkdtemp(prefix="late-clicks-")
    for i, batch in enumerate(batches):
        rows = [(f"e{i}{j}", u, "s", "product_view", "p", c, None, ts, 0, i * 10 + j)
                for j, (u, c, ts) in enumerate(batch)]
        spark.createDataFrame(rows, schemas.CLICKSTREAM).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        time.sleep(1.1)
    stream = ordered_stream(spark, f"{folder}/in", schemas.CLICKSTREAM)
    q = profiles.start_intent_windows(stream, f"{folder}/out")
    q.awaitTermination()
    got = {r.window_end: (r.recent_page_views, r.active_interest_category)
           for r in profiles.read_intent_windows(spark, f"{folder}/out").where("userid = 1").collect()}
    ends = sorted(got)
    assert [got[e] for e in ends[:2]] == [(2, "a"), (2, "a")]
    assert all(got[e] == (3, "b") for e in ends[2:]) and len(ends) == 15


def test_encoder_is_the_same_for_documents_and_queries(spark):
    df = spark.createDataFrame([("x", "Trail Runner, waterproof!"), ("y", "trail runner waterproof")],
                               "id string, text string")
    vecs = {r.id: r.embedding for r in embed_text(df, "text").collect()}
    assert vecs["x"] == vecs["y"]
    assert abs(sum(v * v for v in vecs["x"]) - 1.0) < 1e-5
