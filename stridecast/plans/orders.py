"""Lifetime order statistics from the cart log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridecast.functions.labels import price_sensitivity


def user_orders(cart: DataFrame) -> DataFrame:
    """Per user: orders, purchases, returns, mean price and price sensitivity.

    Every cart row counts as an order, re-sent copies and unknown actions
    included; returns raise the count and enter the mean price.
    """
    action = F.col("action")
    return (cart.where(F.col("userid").isNotNull())
            .groupBy("userid")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(action == "purchase").alias("total_purchases"),
                 F.count_if(action == "return").alias("total_returns"),
                 F.avg("price").alias("avg_order_price"))
            .withColumn("price_sensitivity", price_sensitivity("avg_order_price")))


def product_orders(cart: DataFrame) -> DataFrame:
    """Per product: every cart event, the demand signal of product profiles."""
    return (cart.where(F.col("productid").isNotNull())
            .groupBy("productid")
            .agg(F.count(F.lit(1)).alias("total_orders")))
