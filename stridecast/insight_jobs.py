"""Batch jobs on offers, outcomes, stock and next picks over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridecast.plans import insights, next_products
from stridecast.sources.logs import read_table


def abandoned_cart_offers(spark: SparkSession, root: str) -> DataFrame:
    """Products left in carts that have become cheaper since, for reminder offers."""
    return insights.abandoned_cart_offers(*[read_table(spark, root, name)
                                            for name in ("clickstream", "cart_updates", "inventory_updates")])


def recommendation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What users did with the products recommended to them."""
    return insights.recommendation_outcomes(*[read_table(spark, root, name)
                                              for name in ("recommendation_log", "clickstream", "cart_updates")])


def stock_outlook(spark: SparkSession, root: str) -> DataFrame:
    """How fast each product sells and how many days its stock will last."""
    return insights.stock_outlook(read_table(spark, root, "inventory_updates"))


def next_product_picks(spark: SparkSession, root: str) -> DataFrame:
    """Ten products per user that they have not looked at and probably will."""
    return next_products.next_product_picks(read_table(spark, root, "clickstream"))
