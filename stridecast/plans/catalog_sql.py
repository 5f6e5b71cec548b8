"""Reference SQL (DuckDB dialect) for product profiles and catalog queries."""

from stridecast.plans.user_profile_sql import LIVE_USER_PROFILE_SQL, PRODUCT_ORDERS_SQL


def _latest(table: str) -> str:
    return f"""
SELECT * FROM {table} WHERE productid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY log_offset DESC, log_partition DESC) = 1
"""


COMPACT_INVENTORY_CHANGELOG_SQL = _latest("inventory_updates")
LATEST_PRODUCT_METADATA_SQL = _latest("product_metadata")

LIVE_PRODUCT_PROFILE_SQL = f"""
WITH inv AS ({COMPACT_INVENTORY_CHANGELOG_SQL}),
meta AS ({LATEST_PRODUCT_METADATA_SQL}),
orders AS ({PRODUCT_ORDERS_SQL})
SELECT inv.productid, inv.name, inv.brand, inv.category, inv.price, inv.sale_price, inv.on_sale,
       inv.stock,
       coalesce(orders.total_orders, 0)::BIGINT AS total_orders,
       coalesce(orders.total_orders, 0) / 100.0 AS demand_score,
       CASE WHEN inv.stock < 20 THEN 'low' WHEN inv.stock < 50 THEN 'medium' ELSE 'high' END
         AS stock_trend,
       coalesce(meta.avg_rating, 0.0) AS avg_rating,
       strftime(now(), '%Y-%m-%d %H:%M:%S') AS updated_at
FROM inv
LEFT JOIN orders ON orders.productid = inv.productid
LEFT JOIN meta ON meta.productid = inv.productid
"""

PRODUCT_CATALOG_SQL = f"""
SELECT productid, name, brand, category, coalesce(price, 0.0) AS price, sale_price,
       coalesce(on_sale, false) AS on_sale,
       round(CASE WHEN on_sale AND sale_price IS NOT NULL THEN sale_price
                  ELSE coalesce(price, 0.0) END, 2) AS eff_price,
       stock, stock_trend, demand_score, avg_rating
FROM ({LIVE_PRODUCT_PROFILE_SQL})
"""

CATALOG_LISTING_SQL = f"""
SELECT *, row_number() OVER (
         ORDER BY coalesce(category, '') ASC, on_sale DESC, demand_score DESC, productid ASC
       )::INTEGER AS listing_rank
FROM ({PRODUCT_CATALOG_SQL})
"""

PRICE_QUALIFIED_RANKED_SQL = f"""
SELECT *, row_number() OVER (
         ORDER BY abs(eff_price - 100.0) ASC, demand_score DESC, productid ASC
       )::INTEGER AS qualified_rank
FROM ({PRODUCT_CATALOG_SQL})
WHERE stock IS DISTINCT FROM 0 AND category = 'running' AND eff_price BETWEEN 80 AND 120
"""

QUALIFIED_FOR_USERS_SQL = f"""
WITH u AS ({LIVE_USER_PROFILE_SQL}),
c AS ({PRODUCT_CATALOG_SQL})
SELECT u.userid, c.productid, c.eff_price, c.demand_score,
       row_number() OVER (PARTITION BY u.userid
         ORDER BY abs(c.eff_price - u.avg_order_price) ASC, c.demand_score DESC, c.productid ASC
       )::INTEGER AS qualified_rank
FROM u JOIN c ON c.category = u.active_interest_category
WHERE c.stock IS DISTINCT FROM 0
  AND CASE lower(u.price_sensitivity)
        WHEN 'high' THEN c.eff_price <= 90
        WHEN 'medium' THEN c.eff_price BETWEEN 80 AND 120
        WHEN 'low' THEN true
        ELSE false END
"""

PROMOTION_CANDIDATES_SQL = f"""
SELECT row_number() OVER (ORDER BY
         (stock_trend = 'low')::INT DESC, (coalesce(stock, 0) <= 20)::INT DESC,
         round(coalesce(demand_score, 0), 4) DESC, on_sale::INT DESC,
         coalesce(avg_rating, 0) DESC, productid ASC)::INTEGER AS promotion_rank,
       productid, name, stock, stock_trend, demand_score, on_sale, sale_price, avg_rating,
       CASE WHEN on_sale THEN 'email' WHEN stock_trend = 'low' THEN 'push_notification'
            ELSE 'homepage_banner' END AS channel
FROM ({PRODUCT_CATALOG_SQL})
ORDER BY promotion_rank LIMIT 3
"""

TOP_PRODUCT_PRICES_SQL = f"""
WITH p AS (
  SELECT productid, name, category,
         CASE WHEN on_sale AND sale_price IS NOT NULL THEN sale_price ELSE coalesce(price, 0.0) END
           AS effective_price
  FROM ({LIVE_PRODUCT_PROFILE_SQL})
)
SELECT row_number() OVER (ORDER BY effective_price DESC, productid ASC)::INTEGER AS price_rank,
       productid, name, category, effective_price
FROM p ORDER BY price_rank LIMIT 10
"""

LOOKUP_PRODUCT_PROFILE_SQL = f"""
SELECT * FROM ({LIVE_PRODUCT_PROFILE_SQL}) p
WHERE p.productid IN (SELECT productid FROM cart_updates WHERE productid IS NOT NULL)
"""
