"""Reference SQL (DuckDB dialect) for the user-profile queries.

Written the slow, obvious way — every click copied into each of its 15
windows — so it can check the sliced Spark plans. Tables are read as views
named after the landed tables.
"""

# Clicks with a user and a time, their whole minute, and the 15 window ends
# (in minutes) that hold them.
_CLICK_WINDOWS = """
clicks AS (
  SELECT userid, category, event_type, floor(ts / 60000.0)::BIGINT AS minute
  FROM clickstream WHERE userid IS NOT NULL AND ts IS NOT NULL
),
click_windows AS (
  SELECT clicks.*, clicks.minute + k AS window_end_min FROM clicks, range(1, 16) AS r(k)
)"""

USER_ORDERS_SQL = """
SELECT userid,
       count(*)::BIGINT AS total_orders,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS total_purchases,
       count(*) FILTER (WHERE action = 'return')::BIGINT AS total_returns,
       avg(price) AS avg_order_price,
       CASE WHEN avg(price) < 80 THEN 'high' WHEN avg(price) < 120 THEN 'medium' ELSE 'low' END
         AS price_sensitivity
FROM cart_updates WHERE userid IS NOT NULL GROUP BY userid
"""

PRODUCT_ORDERS_SQL = """
SELECT productid, count(*)::BIGINT AS total_orders
FROM cart_updates WHERE productid IS NOT NULL GROUP BY productid
"""

USER_PAGEVIEWS_SQL = f"""
WITH {_CLICK_WINDOWS}
SELECT userid, make_timestamp(window_end_min * 60000000) AS window_end,
       count(*)::BIGINT AS recent_page_views
FROM click_windows WHERE event_type = 'product_view' GROUP BY userid, window_end_min
"""

USER_INTENT_TOTALS_SQL = f"""
WITH {_CLICK_WINDOWS}
SELECT userid, make_timestamp((window_end_min - 15) * 60000000) AS window_start,
       make_timestamp(window_end_min * 60000000) AS window_end,
       count(*) FILTER (WHERE event_type = 'search')::BIGINT AS recent_searches,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS recent_cart_adds
FROM click_windows GROUP BY userid, window_end_min
"""

USER_CATEGORY_INTEREST_SQL = f"""
WITH {_CLICK_WINDOWS}
SELECT userid, make_timestamp(window_end_min * 60000000) AS window_end, category,
       count(*)::BIGINT AS active_interest_events
FROM click_windows WHERE category IS NOT NULL GROUP BY userid, window_end_min, category
"""

TOP_USER_CATEGORY_SQL = f"""
WITH {_CLICK_WINDOWS},
interest AS (
  SELECT userid, window_end_min, category, count(*)::BIGINT AS n
  FROM click_windows WHERE category IS NOT NULL GROUP BY ALL
)
SELECT userid, make_timestamp(window_end_min * 60000000) AS window_end, category,
       n AS active_interest_events
FROM interest
QUALIFY row_number() OVER (PARTITION BY userid, window_end_min ORDER BY n DESC, category ASC) = 1
"""


def _profiles(latest_only: bool) -> str:
    pick = ("QUALIFY row_number() OVER (PARTITION BY userid ORDER BY window_end_min DESC) = 1"
            if latest_only else "")
    return f"""
WITH params AS (SELECT max(ts) - 5000 AS as_of FROM clickstream),
{_CLICK_WINDOWS.strip()},
closed AS (
  SELECT click_windows.* FROM click_windows, params WHERE window_end_min * 60000 <= params.as_of
),
totals AS (
  SELECT userid, window_end_min,
         count(*) FILTER (WHERE event_type = 'product_view')::BIGINT AS pv,
         count(*) FILTER (WHERE event_type = 'search')::BIGINT AS s,
         count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS ca
  FROM closed GROUP BY userid, window_end_min {pick}
),
interest AS (
  SELECT userid, window_end_min, category, count(*)::BIGINT AS n
  FROM closed WHERE category IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT * FROM interest
  QUALIFY row_number() OVER (PARTITION BY userid, window_end_min ORDER BY n DESC, category ASC) = 1
),
orders AS ({USER_ORDERS_SQL})
SELECT t.userid, make_timestamp(t.window_end_min * 60000000) AS window_end,
       t.pv AS recent_page_views, t.s AS recent_searches, t.ca AS recent_cart_adds,
       coalesce(top.category, 'unknown') AS active_interest_category,
       coalesce(top.n, 0)::BIGINT AS active_interest_events,
       15 AS intent_window_minutes,
       coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.total_purchases, 0)::BIGINT AS total_purchases,
       coalesce(o.total_returns, 0)::BIGINT AS total_returns,
       coalesce(o.avg_order_price, 0.0) AS avg_order_price,
       coalesce(o.price_sensitivity, 'unknown') AS price_sensitivity,
       strftime(now(), '%Y-%m-%d %H:%M:%S') AS updated_at
FROM totals t
LEFT JOIN top ON top.userid = t.userid AND top.window_end_min = t.window_end_min
LEFT JOIN orders o ON o.userid = t.userid
"""


LIVE_USER_PROFILE_SQL = _profiles(latest_only=True)
USER_PROFILE_HISTORY_SQL = _profiles(latest_only=False)

ACTIVE_USERS_SQL = f"""
SELECT * EXCLUDE (updated_at) FROM ({LIVE_USER_PROFILE_SQL})
WHERE total_orders > 0 ORDER BY userid LIMIT 10
"""

LOOKUP_USER_PROFILE_SQL = f"""
SELECT * FROM ({LIVE_USER_PROFILE_SQL}) p
WHERE p.userid IN (SELECT userid FROM recommendation_log WHERE userid IS NOT NULL)
"""
