"""Sliding (hop) window counts over the click log, computed by slicing.

A 15-minute window that slides by one minute puts every click in 15 windows.
Spark's ``window(ts, size, slide)`` expands each raw row 15 times before
aggregating. In batch we aggregate once per (user, minute, category) slice —
map-side combined, so a crawler holding a large share of all clicks is reduced
to at most one row per minute and category before anything moves — and only
then spread slices over the windows they belong to.

Spreading is done per (user, time block): a slice is sent to the one or two
blocks of window ends it touches, rows are hash-partitioned by
``(userid, block)`` and every later aggregation runs inside that partitioning
without another exchange. A block holds at most ``block_minutes x categories``
slices of one user, however many raw clicks that user produced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_MS = 60_000
WINDOW_MINUTES = 15
BLOCK_MINUTES = 60
# A click becomes up to 15 window rows, which a task counts in memory.
CLICKS_PER_TASK = 200_000

COUNT_COLUMNS = ("n_all", "n_view", "n_search", "n_cart")


def minute_of(ts: Column) -> Column:
    """Whole UTC minute (floor) of an epoch-millisecond column, exact in integers."""
    return ((ts - F.pmod(ts, F.lit(MINUTE_MS))) / F.lit(MINUTE_MS)).cast("long")


def minute_to_timestamp(minute: Column) -> Column:
    return F.timestamp_seconds(minute * F.lit(60))


def click_slices(clicks: DataFrame, *further: str) -> DataFrame:
    """Per (userid, minute, category) and further columns: all clicks, product views, searches and cart adds.

    Clicks without a user or a time are left out; everything else counts,
    re-sent copies and late rows included. Event types match exactly.
    """
    et = F.col("event_type")
    return (clicks.where(F.col("userid").isNotNull() & F.col("ts").isNotNull())
            .select("userid", minute_of(F.col("ts")).alias("minute"), "category", "event_type", *further)
            .groupBy("userid", "minute", "category", *further)
            .agg(F.count(F.lit(1)).alias("n_all"),
                 F.count_if(et == "product_view").alias("n_view"),
                 F.count_if(et == "search").alias("n_search"),
                 F.count_if(et == "add_to_cart").alias("n_cart")))


def window_tasks(clicks: DataFrame) -> int:
    """Among how many tasks the windows of these clicks are to be dealt out, so that none holds more the more clicks there are."""
    return max(clicks.sparkSession.sparkContext.defaultParallelism, math.ceil(clicks.count() / CLICKS_PER_TASK))


def _sum_counts() -> list[Column]:
    return [F.sum(c).alias(c) for c in COUNT_COLUMNS]


def _window_level(category_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse category rows of a window into totals plus the top category.

    The top category has the most clicks; ties go to the smallest category in
    binary order; null categories count in the totals but never win.
    """
    top = F.min(F.when(F.col("category").isNotNull(),
                       F.struct((-F.col("n_all")).alias("neg"), F.col("category").alias("cat"))))
    return (category_rows.groupBy(*keys)
            .agg(F.sum("n_view").alias("page_views"),
                 F.sum("n_search").alias("searches"),
                 F.sum("n_cart").alias("cart_adds"),
                 top.alias("_top"))
            .select(*keys, "page_views", "searches", "cart_adds",
                    F.col("_top.cat").alias("top_category"),
                    (-F.col("_top.neg")).alias("top_events")))


def window_category_counts(slices: DataFrame, size_minutes: int = WINDOW_MINUTES,
                           block_minutes: int = BLOCK_MINUTES, open_from: str | None = None, *,
                           tasks: int) -> DataFrame:
    """Per (userid, block, window_end_min, category): summed slice counts.

    ``open_from`` names a column with the first window end that a slice still counts for;
    ``tasks`` comes from :func:`window_tasks`.

    ``window_end_min`` is the end of a window in whole minutes since the epoch;
    the window covers ``[end - size, end)``.
    """
    if block_minutes < size_minutes:
        raise ValueError("block_minutes must be at least the window size")
    m = F.col("minute")
    first_end, last_end = m + 1, m + size_minutes
    if open_from:
        first_end = F.greatest(first_end, F.col(open_from))
        slices = slices.where(first_end <= last_end)
    spread = (slices
              .withColumn("blk", F.explode(F.sequence(F.floor(first_end / block_minutes),
                                                      F.floor(last_end / block_minutes))))
              .repartition(tasks, "userid", "blk"))
    blk_start = F.col("blk") * block_minutes
    ends = F.sequence(F.greatest(first_end, blk_start),
                      F.least(last_end, blk_start + (block_minutes - 1)))
    return (spread.withColumn("window_end_min", F.explode(ends))
            .groupBy("userid", "blk", "window_end_min", "category")
            .agg(*_sum_counts()))


def intent_windows(slices: DataFrame, size_minutes: int = WINDOW_MINUTES,
                   block_minutes: int = BLOCK_MINUTES, open_from: str | None = None, *,
                   tasks: int) -> tuple[DataFrame, DataFrame]:
    """All windows of every user: (category-level rows, window-level rows)."""
    cat_rows = window_category_counts(slices, size_minutes, block_minutes, open_from, tasks=tasks)
    win_rows = _window_level(cat_rows, ["userid", "blk", "window_end_min"])
    return cat_rows, win_rows


def latest_closed_window(slices: DataFrame, as_of_ms: int,
                         size_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per user, the latest window whose end is at or before ``as_of_ms``.

    A click at minute m lies in the windows ending at m+1 .. m+size, so the
    latest non-empty window of a user ends at min(last click minute + size,
    floor(as_of)). Only slices of that window survive; no other window is
    ever built. Rows: (userid, window_end_min, page_views, searches,
    cart_adds, top_category, top_events).

    The last minute per user is an aggregate joined back rather than a window
    over all of a user's slices, so a user holding a large share of the clicks
    is combined map-side and its join partition can be split by adaptive skew
    handling instead of being sorted in one task.
    """
    cutoff = as_of_ms // MINUTE_MS
    closed = slices.where(F.col("minute") <= cutoff - 1)
    last = closed.groupBy("userid").agg(F.max("minute").alias("_last"))
    recent = (closed.join(last, "userid")
              .withColumn("window_end_min", F.least(F.col("_last") + size_minutes, F.lit(cutoff)))
              .where(F.col("minute") >= F.col("window_end_min") - size_minutes)
              .drop("_last"))
    cat_rows = recent.groupBy("userid", "window_end_min", "category").agg(*_sum_counts())
    return _window_level(cat_rows, ["userid", "window_end_min"])
