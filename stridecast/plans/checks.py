"""Data checks over the landed logs and the profiles built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_FIELDS = ("userid", "recent_searches", "recent_cart_adds", "active_interest_category",
               "intent_window_minutes", "price_sensitivity", "total_orders")
PRODUCT_FIELDS = ("productid", "category", "stock_trend", "demand_score", "avg_rating")


def topic_volume(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log: records, distinct partitions, and whether it holds any record."""
    out = None
    for name, log in logs.items():
        row = log.agg(F.count(F.lit(1)).alias("records"),
                      F.count_distinct("log_partition").alias("partitions"))
        row = row.select(F.lit(name).alias("log"), "records", "partitions",
                         (F.col("records") > 0).alias("passes"))
        out = row if out is None else out.unionByName(row)
    return out


def _all_present(fields) -> F.Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def profile_shape_check(users: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of profiles and of those carrying every field the downstream tools read."""
    # One pass over both tables, tagged, so a single aggregate yields one row.
    tagged = (users.select(F.lit(True).alias("is_user"), _all_present(USER_FIELDS).alias("shaped"))
              .unionByName(products.select(F.lit(False).alias("is_user"),
                                           _all_present(PRODUCT_FIELDS).alias("shaped"))))
    both = tagged.agg(
        F.count_if(F.col("is_user")).alias("user_profiles"),
        F.count_if(F.col("is_user") & F.col("shaped")).alias("shaped_users"),
        F.count_if(~F.col("is_user")).alias("product_profiles"),
        F.count_if(~F.col("is_user") & F.col("shaped")).alias("shaped_products"))
    return both.withColumn(
        "passes",
        (F.col("user_profiles") > 0) & (F.col("shaped_users") > 0)
        & (F.col("product_profiles") > 0) & (F.col("shaped_products") > 0))
