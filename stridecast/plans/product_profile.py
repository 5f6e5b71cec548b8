"""The live product profile: latest inventory snapshot, demand and rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.functions.labels import demand_score, stock_trend
from stridecast.functions.text import clock_text
from stridecast.operators.changelog import latest_per_key, of_requested
from stridecast.plans.orders import product_orders

PROFILE_COLUMNS = (
    "productid", "name", "brand", "category", "price", "sale_price", "on_sale", "stock",
    "total_orders", "demand_score", "stock_trend", "avg_rating", "updated_at",
)


def latest_inventory(inventory: DataFrame) -> DataFrame:
    """Compacted inventory log: the latest snapshot of every product, columns unchanged."""
    return latest_per_key(inventory, "productid")


def latest_metadata(metadata: DataFrame) -> DataFrame:
    """The latest metadata version of every product; rows without an id are unusable."""
    return latest_per_key(metadata, "productid")


def live_product_profile(inventory: DataFrame, cart: DataFrame, metadata: DataFrame,
                         clock: Column | None = None) -> DataFrame:
    """One row per product with an inventory snapshot.

    Snapshot fields are copied unchanged; demand is the lifetime count of cart
    events over 100; the rating is the latest metadata version's, 0.0 if none.
    Products seen only in carts or metadata get no row.
    """
    snap = latest_inventory(inventory).select(
        "productid", "name", "brand", "category", "price", "sale_price", "on_sale", "stock")
    rating = latest_metadata(metadata.select("productid", "avg_rating", "log_partition", "log_offset"))
    joined = (snap.join(product_orders(cart), "productid", "left")
                  .join(rating.select("productid", "avg_rating"), "productid", "left"))
    return joined.select(
        "productid", "name", "brand", "category", "price", "sale_price", "on_sale", "stock",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        demand_score("total_orders").alias("demand_score"),
        stock_trend("stock").alias("stock_trend"),
        F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
        clock_text(clock).alias("updated_at"),
    )


def lookup_product_profile(inventory: DataFrame, cart: DataFrame, metadata: DataFrame,
                           requests: DataFrame) -> DataFrame:
    """Profiles of the requested products (exact text ids), from their rows alone; misses give no row."""
    return live_product_profile(*[of_requested(log, requests, "productid") for log in (inventory, cart, metadata)])


def encode_messages(df: DataFrame, key: str) -> DataFrame:
    """Keyed messages: the key as text and a JSON object of every field, nulls kept."""
    return df.select(
        F.col(key).cast("string").alias("msg_key"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("msg_value"))
