"""Catalog queries over live product profiles: listing, guardrails, promotion.

The effective price (sale price when on sale and present, else list price)
is the single price every comparison uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridecast.functions.labels import URGENT_STOCK, effective_price, price_band_ok, promotion_channel
from stridecast.operators.ranking import global_rank, top_k
from stridecast.session import materialize

CATALOG_COLUMNS = (
    "productid", "name", "brand", "category", "price", "sale_price", "on_sale", "eff_price",
    "stock", "stock_trend", "demand_score", "avg_rating",
)
SENSITIVITIES = ("high", "medium", "low")
# Pairs of a user and a product that one salt of a category may hold, so that a
# category of many users, many products or both is worked on by proportionally
# many tasks.
PAIRS_PER_SALT = 50_000_000
MOST_TASKS = 10_000
# Pairs that a task ranks before it hands them on.
ROWS_AT_ONCE = 50_000


def product_catalog(profiles: DataFrame) -> DataFrame:
    """Compact catalog rows with a rounded effective price; null price is 0, null sale flag false."""
    return profiles.select(
        "productid", "name", "brand", "category",
        F.coalesce("price", F.lit(0.0)).alias("price"),
        "sale_price",
        F.coalesce("on_sale", F.lit(False)).alias("on_sale"),
        F.round(effective_price(), 2).alias("eff_price"),
        "stock", "stock_trend", "demand_score", "avg_rating")


def catalog_listing(catalog: DataFrame) -> DataFrame:
    """Every product numbered by category (null as ''), sale first, demand, then id."""
    order = [F.coalesce(F.col("category"), F.lit("")).asc(), F.col("on_sale").desc(),
             F.col("demand_score").desc_nulls_last(), F.col("productid").asc()]
    return global_rank(catalog, order, "listing_rank").select(*CATALOG_COLUMNS, "listing_rank")


def in_stock(stock="stock"):
    """Anything but exactly 0 passes: null and negative stock included."""
    return ~F.col(stock).eqNullSafe(0)


def _parse_price(avg_order_price) -> float:
    try:
        value = float(avg_order_price)
    except (TypeError, ValueError):
        return 0.0
    return value if value == value else 0.0


def price_qualified(catalog: DataFrame, price_sensitivity: str, category: str = "") -> DataFrame:
    """Products a shopper of this sensitivity may be shown, optionally in one category."""
    rows = catalog.where(in_stock())
    if category:
        rows = rows.where(F.col("category") == F.lit(category))
    return rows.where(price_band_ok(F.lit(price_sensitivity), F.col("eff_price")))


def price_qualified_ranked(catalog: DataFrame, price_sensitivity: str = "medium",
                           avg_order_price=100.0, category: str = "running") -> DataFrame:
    """Qualified products numbered by closeness to the usual spend, then demand, then id."""
    avg = _parse_price(avg_order_price)
    rows = price_qualified(catalog, price_sensitivity, category)
    order = [F.abs(F.col("eff_price") - F.lit(avg)).asc(), F.col("demand_score").desc_nulls_last(),
             F.col("productid").asc()]
    return global_rank(rows, order, "qualified_rank").select(*CATALOG_COLUMNS, "qualified_rank")


def qualified_for_users(profiles: DataFrame, catalog: DataFrame, k: int | None = None,
                        pairs_per_salt: int = PAIRS_PER_SALT) -> DataFrame:
    """Every profiled user's qualifying products in their interest category, ranked.

    Users meet the products that their category and sensitivity admit in one group, which
    ranks them user by user and hands every list on at once: pairs are far more than users and
    products together, so they are never shuffled, sorted or held. Each category and sensitivity
    gets one salt per ``pairs_per_salt`` of its users times its products (counted by aggregates),
    but no more salts than users; users are dealt out among the salts, and products copied to
    each. ``k`` keeps the first k per user, ``None`` the whole list.
    """
    segment = ["category", "sensitivity"]
    users = (profiles.select("userid", F.col("active_interest_category").alias("category"),
                             F.lower("price_sensitivity").alias("sensitivity"),
                             F.coalesce("avg_order_price", F.lit(0.0)).alias("user_avg"))
             .where(F.col("sensitivity").isin(*SENSITIVITIES)))
    products = (catalog.where(in_stock()).select("productid", "category", "eff_price", "demand_score",
                                                 F.explode(F.array(*map(F.lit, SENSITIVITIES))).alias("sensitivity"))
                .where(price_band_ok(F.col("sensitivity"), F.col("eff_price"))))
    # Both are read twice (salt counts and the groups), so computed once.
    users, products = materialize(users), materialize(products)
    salts = materialize(
        users.groupBy(*segment).agg(F.count(F.lit(1)).alias("_users"))
        .join(products.groupBy(*segment).agg(F.count(F.lit(1)).alias("_products")), segment)
        .select(*segment, F.least("_users", F.ceil(F.col("_users") * F.col("_products") / F.lit(pairs_per_salt)))
                .cast("int").alias("_salts")))
    users = (users.join(salts, segment)
             .withColumn("_salt", F.pmod(F.xxhash64("userid"), F.col("_salts")).cast("int")))
    products = (products.join(salts, segment)
                .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))))
    both = users.withColumn("_user", F.lit(True)).unionByName(products.withColumn("_user", F.lit(False)), True)
    # Groups are small to move but large to work on, so there is about a task for each.
    groups = salts.agg(F.sum("_salts")).first()[0] or 1
    tasks = min(groups, MOST_TASKS)
    return (both.drop("_salts").repartition(tasks, *segment, "_salt").groupBy(*segment, "_salt")
            .applyInArrow(_ranked_lists(k), "userid long, productid string, eff_price double, demand_score double, qualified_rank int"))


def _ranked_lists(k: int | None):
    """Rank a group's products for each of its users: by closeness to the usual spend, then demand, then id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        users = rows.filter(rows["_user"])
        products = (rows.filter(pc.invert(rows["_user"])).select(["productid", "eff_price", "demand_score"]).combine_chunks()
                    .sort_by([("demand_score", "descending"), ("productid", "ascending")]))
        prices, spend = products["eff_price"].to_numpy(), users["user_avg"].to_numpy()
        size = len(prices) if k is None else min(k, len(prices))
        if not size:
            return
        ranks, at_once = np.arange(1, size + 1, dtype=np.int32), max(1, ROWS_AT_ONCE // len(prices))
        for start in range(0, len(spend), at_once):
            some = spend[start:start + at_once]
            # A stable sort leaves products of equal distance in the order they have.
            order = np.argsort(np.abs(prices - some[:, None]), axis=1, kind="stable")[:, :size]
            lists = products.take(pa.array(order.ravel())).combine_chunks().to_batches()[0]
            userids = users["userid"].take(pa.array(np.repeat(np.arange(start, start + len(some)), size))).combine_chunks()
            yield pa.record_batch([userids, *lists.columns, pa.array(np.tile(ranks, len(some)))],
                                  ["userid", *lists.schema.names, "qualified_rank"])
    return run


def promotion_candidates(catalog: DataFrame, limit: int = 3) -> DataFrame:
    """The products most urgent to promote, by the urgency tuple, with a channel.

    Each part compares descending: low stock level, stock at or below 20
    (null as 0), demand to four places, on sale, rating; then id ascending.
    """
    order = [
        F.when(F.col("stock_trend") == "low", 1).otherwise(0).desc(),
        F.when(F.coalesce(F.col("stock"), F.lit(0)) <= URGENT_STOCK, 1).otherwise(0).desc(),
        F.round(F.coalesce(F.col("demand_score"), F.lit(0.0)), 4).desc(),
        F.when(F.coalesce(F.col("on_sale"), F.lit(False)), 1).otherwise(0).desc(),
        F.coalesce(F.col("avg_rating"), F.lit(0.0)).desc(),
        F.col("productid").asc(),
    ]
    return top_k(catalog, order, limit, "promotion_rank").select(
        "promotion_rank", "productid", "name", "stock", "stock_trend", "demand_score", "on_sale",
        "sale_price", "avg_rating", promotion_channel().alias("channel"))


def top_product_prices(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k live products with the highest unrounded effective price."""
    rows = profiles.select("productid", "name", "category", effective_price().alias("effective_price"))
    order = [F.col("effective_price").desc(), F.col("productid").asc()]
    return top_k(rows, order, k, "price_rank").select(
        "price_rank", "productid", "name", "category", "effective_price")
