"""User intent windows and the live user profile the recommenders read.

The profile joins a user's click intent in the latest closed 15-minute window
with lifetime order statistics. Windows are closed relative to ``as_of``; by
default that is the newest click time minus the 5-second watermark delay, the
point a stream reading the same log would have reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.functions.text import clock_text
from stridecast.operators import hop
from stridecast.operators.changelog import of_requested
from stridecast.operators.ranking import running_maximum
from stridecast.plans.orders import user_orders

WATERMARK_DELAY_MS = 5_000
PROFILE_COLUMNS = (
    "userid", "window_end", "recent_page_views", "recent_searches", "recent_cart_adds",
    "active_interest_category", "active_interest_events", "intent_window_minutes",
    "total_orders", "total_purchases", "total_returns", "avg_order_price",
    "price_sensitivity", "updated_at",
)


def default_as_of(clicks: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> int | None:
    """Newest non-null click time minus the watermark delay (one scalar)."""
    newest = clicks.agg(F.max("ts")).first()[0]
    return None if newest is None else int(newest) - delay_ms


def _windows(clicks: DataFrame, size_minutes: int):
    return hop.intent_windows(hop.click_slices(clicks), size_minutes, tasks=hop.window_tasks(clicks))


def user_pageviews(clicks: DataFrame, size_minutes: int = hop.WINDOW_MINUTES) -> DataFrame:
    """Per user and window: product views, for windows holding at least one."""
    _, win = _windows(clicks, size_minutes)
    return (win.where(F.col("page_views") > 0)
            .select("userid", hop.minute_to_timestamp(F.col("window_end_min")).alias("window_end"),
                    F.col("page_views").alias("recent_page_views")))


def user_intent_totals(clicks: DataFrame, size_minutes: int = hop.WINDOW_MINUTES) -> DataFrame:
    """Per user and window with any click: searches and cart adds."""
    _, win = _windows(clicks, size_minutes)
    end = F.col("window_end_min")
    return win.select(
        "userid",
        hop.minute_to_timestamp(end - size_minutes).alias("window_start"),
        hop.minute_to_timestamp(end).alias("window_end"),
        F.col("searches").alias("recent_searches"),
        F.col("cart_adds").alias("recent_cart_adds"))


def user_category_interest(clicks: DataFrame, size_minutes: int = hop.WINDOW_MINUTES) -> DataFrame:
    """Per user, window and non-null category: clicks of every type."""
    cat_rows = hop.window_category_counts(hop.click_slices(clicks), size_minutes, tasks=hop.window_tasks(clicks))
    return (cat_rows.where(F.col("category").isNotNull())
            .select("userid", hop.minute_to_timestamp(F.col("window_end_min")).alias("window_end"),
                    "category", F.col("n_all").alias("active_interest_events")))


def top_user_category(clicks: DataFrame, size_minutes: int = hop.WINDOW_MINUTES) -> DataFrame:
    """Per user and window: the category with most clicks, ties to the smallest."""
    _, win = _windows(clicks, size_minutes)
    return (win.where(F.col("top_category").isNotNull())
            .select("userid", hop.minute_to_timestamp(F.col("window_end_min")).alias("window_end"),
                    F.col("top_category").alias("category"),
                    F.col("top_events").alias("active_interest_events")))


def timely_windows(clicks: DataFrame, size_minutes: int = hop.WINDOW_MINUTES) -> DataFrame:
    """Closed windows as a stream would have emitted them, each once: without clicks that came too late.

    Clicks arrive in log order. When one arrives, the windows are closed that end no later
    than the newest click before it minus the watermark delay, and it counts for the others.
    """
    timed = clicks.where("ts IS NOT NULL").select("userid", "event_type", "category", "ts", "log_offset", "log_partition")
    arrived = running_maximum(timed, [F.col("log_offset"), F.col("log_partition")], "ts", "newest")
    open_from = F.coalesce(hop.minute_of(F.col("newest") - WATERMARK_DELAY_MS) + 1, F.lit(0))
    slices = hop.click_slices(arrived.withColumn("open_from", open_from), "open_from")
    _, win = hop.intent_windows(slices, size_minutes, open_from="open_from", tasks=hop.window_tasks(clicks))
    end, cutoff = F.col("window_end_min"), (default_as_of(clicks) or 0) // hop.MINUTE_MS
    return win.where(end <= cutoff).select(
        "userid", hop.minute_to_timestamp(end - size_minutes).alias("window_start"), hop.minute_to_timestamp(end).alias("window_end"),
        F.col("page_views").alias("recent_page_views"), F.col("searches").alias("recent_searches"),
        F.col("cart_adds").alias("recent_cart_adds"), F.coalesce("top_category", F.lit("unknown")).alias("active_interest_category"),
        F.coalesce("top_events", F.lit(0)).cast("long").alias("active_interest_events"))


def _with_orders(windows: DataFrame, orders: DataFrame, size_minutes: int,
                 clock: Column | None) -> DataFrame:
    """Attach lifetime order statistics and defaults to window-level rows."""
    joined = windows.join(orders, "userid", "left")
    return joined.select(
        "userid",
        hop.minute_to_timestamp(F.col("window_end_min")).alias("window_end"),
        F.coalesce("page_views", F.lit(0)).cast("long").alias("recent_page_views"),
        F.coalesce("searches", F.lit(0)).cast("long").alias("recent_searches"),
        F.coalesce("cart_adds", F.lit(0)).cast("long").alias("recent_cart_adds"),
        F.coalesce("top_category", F.lit("unknown")).alias("active_interest_category"),
        F.coalesce("top_events", F.lit(0)).cast("long").alias("active_interest_events"),
        F.lit(size_minutes).cast("int").alias("intent_window_minutes"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("total_purchases", F.lit(0)).cast("long").alias("total_purchases"),
        F.coalesce("total_returns", F.lit(0)).cast("long").alias("total_returns"),
        F.coalesce("avg_order_price", F.lit(0.0)).alias("avg_order_price"),
        F.coalesce("price_sensitivity", F.lit("unknown")).alias("price_sensitivity"),
        clock_text(clock).alias("updated_at"),
    )


def _empty_profiles(clicks: DataFrame) -> DataFrame:
    from stridecast.schemas import USER_PROFILE
    return clicks.sparkSession.createDataFrame([], USER_PROFILE)


def live_user_profile(clicks: DataFrame, cart: DataFrame, as_of: int | None = None,
                      size_minutes: int = hop.WINDOW_MINUTES, clock: Column | None = None) -> DataFrame:
    """One row per user with a closed window: the latest window's intent and lifetime orders.

    Users with only cart rows have no window and so no profile.
    """
    if as_of is None:
        as_of = default_as_of(clicks)
        if as_of is None:
            return _empty_profiles(clicks)
    cutoff_ms = (as_of // hop.MINUTE_MS) * hop.MINUTE_MS
    slices = hop.click_slices(clicks.where(F.col("ts") < cutoff_ms))
    return profiles_from_slices(slices, user_orders(cart), as_of, size_minutes, clock)


def profiles_from_slices(slices: DataFrame, orders: DataFrame, as_of: int,
                         size_minutes: int = hop.WINDOW_MINUTES, clock: Column | None = None) -> DataFrame:
    """The live profile from click counts per user, minute and category, and order statistics."""
    return _with_orders(hop.latest_closed_window(slices, as_of, size_minutes), orders, size_minutes, clock)


def user_profile_history(clicks: DataFrame, cart: DataFrame, as_of: int | None = None,
                         size_minutes: int = hop.WINDOW_MINUTES, clock: Column | None = None) -> DataFrame:
    """Every closed window of every user, each as a full profile version."""
    if as_of is None:
        as_of = default_as_of(clicks)
        if as_of is None:
            return _empty_profiles(clicks)
    cutoff_min = as_of // hop.MINUTE_MS
    past = clicks.where(F.col("ts") < cutoff_min * hop.MINUTE_MS)
    tasks = hop.window_tasks(past)
    _, win = hop.intent_windows(hop.click_slices(past), size_minutes, tasks=tasks)
    # Both sides of the join with orders are dealt out alike, else it falls back to the number of tasks of the smaller one.
    win = win.where(F.col("window_end_min") <= cutoff_min).drop("blk").repartition(tasks, "userid")
    return _with_orders(win, user_orders(cart).repartition(tasks, "userid"), size_minutes, clock)


def active_users(profiles: DataFrame, limit: int = 10) -> DataFrame:
    """The first users by id who have ordered, with their profiles (without updated_at)."""
    cols = [c for c in PROFILE_COLUMNS if c != "updated_at"]
    return profiles.where(F.col("total_orders") > 0).orderBy("userid").limit(limit).select(*cols)


def valid_users(profiles: DataFrame) -> DataFrame:
    """Profiles with a known price sensitivity."""
    return profiles.where(F.col("price_sensitivity") != "unknown")


def lookup_user_profile(clicks: DataFrame, cart: DataFrame, requests: DataFrame) -> DataFrame:
    """Profiles of the requested users; misses give no row, repeats give one.

    Only their events are profiled, as of the newest click of anyone.
    """
    return live_user_profile(of_requested(clicks, requests, "userid"), of_requested(cart, requests, "userid"),
                             default_as_of(clicks))
