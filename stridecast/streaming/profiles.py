"""Streaming maintenance of order statistics and user and product profiles.

Every query writes through ``foreachBatch`` into a keyed table (``sources/keyed.py``),
which merges small batches as they come and skips one that is replayed after a failure.
State lives in the query checkpoint, so a restart resumes without losing or double
counting events.

* Order statistics: an unwatermarked aggregation in update mode; every
  micro-batch emits the keys it changed with their new totals.
* Product profiles: the inventory, cart and metadata streams are tagged and
  unioned, and one aggregation per product keeps the latest snapshot (by log
  position), the cart count and the latest rating. A cart or metadata event
  re-emits the product; products without a snapshot are never emitted.
* User profiles: every micro-batch adds its click counts per user, minute and
  category; minutes that no later profile can need are dropped on the way. Readers derive
  each user's latest closed window, so the profile doesn't depend on how the clicks were
  split or ordered.
* Late clicks: clicks get a 5-second watermark and go through two chained
  append-mode aggregations — per (user, category, window), then per (user,
  window) with the top category — so each window is emitted once, when the
  watermark closes it, and clicks arriving after that are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridecast import schemas
from stridecast.functions.labels import demand_score, price_sensitivity, stock_trend
from stridecast.functions.text import clock_text
from stridecast.operators import hop
from stridecast.plans.user_profile import WATERMARK_DELAY_MS, profiles_from_slices
from stridecast.sources import keyed, sinks

WATERMARK = "5 seconds"
WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "1 minute"
LOG_ORDER = ("log_offset", "log_partition")

ORDER_STATS, PRODUCT_ORDERS, INTENT_WINDOW = schemas.ORDER_STATS, schemas.PRODUCT_ORDERS, schemas.INTENT_WINDOW
_LONG = schemas.T.LongType()
CLICK_MINUTES = schemas.struct_of(("userid", _LONG), ("minute", _LONG), ("category", schemas.T.StringType()),
                                  *[(name, _LONG) for name in hop.COUNT_COLUMNS])
NEWEST_CLICK = schemas.struct_of(("log", schemas.T.StringType()), ("ts", _LONG))


def _start(df: DataFrame, key: str, table: str, checkpoint: str, trigger: dict | None):
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda changed, batch_id: keyed.upsert(changed, table, key, batch_id)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- order statistics -------------------------------------------------------

def order_stats_updates(cart: DataFrame) -> DataFrame:
    """Running per-user order statistics; update mode emits the changed users."""
    action = F.col("action")
    agg = (cart.where(F.col("userid").isNotNull()).groupBy("userid")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.count_if(action == "purchase").alias("total_purchases"),
                F.count_if(action == "return").alias("total_returns"),
                F.avg("price").alias("avg_order_price")))
    return agg.withColumn("price_sensitivity", price_sensitivity("avg_order_price"))


def product_orders_updates(cart: DataFrame) -> DataFrame:
    return (cart.where(F.col("productid").isNotNull()).groupBy("productid")
            .agg(F.count(F.lit(1)).alias("total_orders")))


def start_order_stats(cart: DataFrame, folder: str, trigger: dict | None = None) -> list:
    """Start both order-statistics queries (users and products) over one cart stream."""
    return [
        _start(order_stats_updates(cart), "userid", f"{folder}/user_orders", f"{folder}/_ckpt/user_orders",
               trigger),
        _start(product_orders_updates(cart), "productid", f"{folder}/product_orders",
               f"{folder}/_ckpt/product_orders", trigger),
    ]


def read_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.read(spark, f"{folder}/user_orders", ORDER_STATS, "userid")


def read_product_orders(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.read(spark, f"{folder}/product_orders", PRODUCT_ORDERS, "productid")


# --- product profile --------------------------------------------------------

def product_profile_updates(inventory: DataFrame, cart: DataFrame, metadata: DataFrame,
                            clock: Column | None = None) -> DataFrame:
    """Running product profiles from three streams; update mode emits changed products."""
    pos = [F.col(c).alias(c) for c in LOG_ORDER]
    snap_fields = ["name", "brand", "category", "price", "sale_price", "on_sale", "stock"]
    inv = inventory.where(F.col("productid").isNotNull()).select(
        "productid", F.lit("inventory").alias("tag"),
        F.struct(*pos, F.struct(*snap_fields).alias("row")).alias("snap"),
        F.lit(None).cast("struct<log_offset:bigint,log_partition:int,rating:double>").alias("rating"))
    carts = cart.where(F.col("productid").isNotNull()).select(
        "productid", F.lit("cart").alias("tag"), F.lit(None).alias("snap"), F.lit(None).alias("rating"))
    meta = metadata.where(F.col("productid").isNotNull()).select(
        "productid", F.lit("metadata").alias("tag"), F.lit(None).alias("snap"),
        F.struct(*pos, F.col("avg_rating").alias("rating")).alias("rating"))
    carts = carts.select("productid", "tag", F.col("snap").cast(inv.schema["snap"].dataType),
                         F.col("rating").cast(inv.schema["rating"].dataType))
    meta = meta.select("productid", "tag", F.col("snap").cast(inv.schema["snap"].dataType), "rating")
    events = inv.unionByName(carts).unionByName(meta)
    agg = (events.groupBy("productid")
           .agg(F.max("snap").alias("snap"), F.count_if(F.col("tag") == "cart").alias("total_orders"),
                F.max("rating").alias("rating")))
    return (agg.where(F.col("snap").isNotNull())
            .select("productid", *[F.col(f"snap.row.{c}").alias(c) for c in snap_fields],
                    F.col("total_orders").cast("long").alias("total_orders"),
                    demand_score("total_orders").alias("demand_score"),
                    stock_trend(F.col("snap.row.stock")).alias("stock_trend"),
                    F.coalesce(F.col("rating.rating"), F.lit(0.0)).alias("avg_rating"),
                    clock_text(clock).alias("updated_at")))


def start_product_profile(inventory: DataFrame, cart: DataFrame, metadata: DataFrame, table: str,
                          checkpoint: str, trigger: dict | None = None):
    return _start(product_profile_updates(inventory, cart, metadata), "productid", table, checkpoint, trigger)


def read_product_profiles(spark: SparkSession, table: str) -> DataFrame:
    return keyed.read(spark, table, schemas.PRODUCT_PROFILE, "productid")


# --- user intent ------------------------------------------------------------

def with_event_time(clicks: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Clicks with a user and a time, an event-time column and the watermark."""
    return (clicks.where(F.col("userid").isNotNull() & F.col("ts").isNotNull())
            .withColumn("event_time", F.timestamp_millis("ts"))
            .withWatermark("event_time", delay))


def intent_window_updates(clicks: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                          delay: str = WATERMARK) -> DataFrame:
    """Closed sliding windows per user with counts and the top category (append mode)."""
    et = F.col("event_type")
    per_cat = (with_event_time(clicks, delay)
               .groupBy("userid", "category", F.window("event_time", size, slide))
               .agg(F.count(F.lit(1)).alias("n_all"),
                    F.count_if(et == "product_view").alias("n_view"),
                    F.count_if(et == "search").alias("n_search"),
                    F.count_if(et == "add_to_cart").alias("n_cart")))
    top = F.min(F.when(F.col("category").isNotNull(),
                       F.struct((-F.col("n_all")).alias("neg"), F.col("category").alias("cat"))))
    per_win = (per_cat.groupBy("userid", "window")
               .agg(F.sum("n_view").alias("recent_page_views"), F.sum("n_search").alias("recent_searches"),
                    F.sum("n_cart").alias("recent_cart_adds"), top.alias("_top")))
    return per_win.select(
        "userid", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "recent_page_views", "recent_searches", "recent_cart_adds",
        F.coalesce(F.col("_top.cat"), F.lit("unknown")).alias("active_interest_category"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("active_interest_events"))


def start_intent_windows(clicks: DataFrame, folder: str, trigger: dict | None = None):
    writer = (intent_window_updates(clicks).writeStream.outputMode("append").option("checkpointLocation", f"{folder}/_ckpt/intent")
              .foreachBatch(lambda closed, batch_id: sinks.write_batch(closed, f"{folder}/intent", batch_id)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_intent_windows(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_batches(spark, f"{folder}/intent", INTENT_WINDOW)


MINUTE = ("userid", "minute", "category")


def add_minutes(rows: DataFrame) -> DataFrame:
    """Add up click counts of several batches and drop minutes before each user's latest closed window.

    A minute is closed once a click two minutes later is known, and neither a user's last
    closed minute nor the newest minute of all ever moves back, so the window doesn't either.
    """
    added = rows.groupBy(*MINUTE).agg(*[F.sum(name).alias(name) for name in hop.COUNT_COLUMNS],
                                      F.max(keyed.BATCH).alias(keyed.BATCH))
    newest = rows.agg(F.max("minute")).first()[0]
    if newest is None:
        return added
    closed = added.where(F.col("minute") <= newest - 2).groupBy("userid").agg(
        (F.least(F.max("minute"), F.lit(newest - hop.WINDOW_MINUTES - 1))).alias("_from"))
    return added.join(closed, "userid", "left").where("_from IS NULL OR minute >= _from").drop("_from")


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("log").agg(F.max("ts").alias("ts"), F.max(keyed.BATCH).alias(keyed.BATCH))


def start_click_minutes(clicks: DataFrame, folder: str, trigger: dict | None = None):
    """Add every micro-batch's clicks as counts per user, minute and category."""
    def append(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(hop.click_slices(batch), f"{folder}/minutes", "userid", batch_id, add_minutes)
        keyed.upsert(batch.agg(F.lit("clicks").alias("log"), F.max("ts").alias("ts")), f"{folder}/newest", "log", batch_id, _newest)

    writer = clicks.writeStream.foreachBatch(append).option("checkpointLocation", f"{folder}/_ckpt/minutes")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def user_profiles_from_tables(spark: SparkSession, folder: str, clock: Column | None = None) -> DataFrame:
    """Current user profiles from the click minutes and order statistics tables."""
    newest = keyed.read(spark, f"{folder}/newest", NEWEST_CLICK, "log", _newest).agg(F.max("ts")).first()[0]
    if newest is None:
        return spark.createDataFrame([], schemas.USER_PROFILE)
    slices = keyed.read(spark, f"{folder}/minutes", CLICK_MINUTES, "userid", add_minutes)
    return profiles_from_slices(slices, read_order_stats(spark, folder), newest - WATERMARK_DELAY_MS, clock=clock)
