"""Reference SQL (DuckDB dialect) for monitoring gauges and data checks.

Money text rounds the decimal value half away from zero (67.615 -> 67.62),
so doubles pass through a wide decimal before formatting.
"""

from stridecast.plans.catalog_sql import LIVE_PRODUCT_PROFILE_SQL
from stridecast.plans.user_profile_sql import LIVE_USER_PROFILE_SQL

_EFF = "CASE WHEN on_sale AND sale_price IS NOT NULL THEN sale_price ELSE coalesce(price, 0.0) END"

USER_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS live_users,
       count(*) FILTER (WHERE price_sensitivity <> 'unknown')::BIGINT AS valid_users,
       coalesce(avg(avg_order_price) FILTER (
         WHERE price_sensitivity <> 'unknown' AND avg_order_price IS NOT NULL AND avg_order_price <> 0
       ), 0.0) AS avg_order_price_all
FROM ({LIVE_USER_PROFILE_SQL})
"""

PRODUCT_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS live_products,
       count(*) FILTER (WHERE stock_trend = 'low')::BIGINT AS low_stock_products,
       count(*) FILTER (WHERE on_sale)::BIGINT AS products_on_sale,
       coalesce(avg({_EFF}), 0.0) AS avg_effective_price
FROM ({LIVE_PRODUCT_PROFILE_SQL})
"""

USERS_BY_PRICE_SENSITIVITY_SQL = f"""
SELECT price_sensitivity, count(*)::BIGINT AS users FROM ({LIVE_USER_PROFILE_SQL}) GROUP BY 1
"""

USERS_BY_ACTIVE_CATEGORY_SQL = f"""
SELECT active_interest_category AS category, count(*)::BIGINT AS users
FROM ({LIVE_USER_PROFILE_SQL}) GROUP BY 1
"""

RECOMMENDATIONS_BY_AGENT_SQL = """
SELECT coalesce(agent_type, 'unknown') AS agent_type, count(*)::BIGINT AS recommendations
FROM recommendation_log GROUP BY 1
"""

RECOMMENDATIONS_TOTAL_SQL = "SELECT count(*)::BIGINT AS recommendations FROM recommendation_log"

_USER_FIELDS = """
SELECT userid::VARCHAR AS userid, active_interest_category AS category, price_sensitivity,
       coalesce(recent_searches, 0)::VARCHAR AS recent_searches,
       coalesce(recent_cart_adds, 0)::VARCHAR AS recent_cart_adds,
       coalesce(total_orders, 0)::VARCHAR AS total_orders,
       printf('%.2f', round(coalesce(avg_order_price, 0.0)::DECIMAL(38, 10), 2)) AS avg_order_price,
       userid AS _order
"""

USER_CONTEXT_TABLE_SQL = f"""
SELECT * EXCLUDE (_order) FROM (
  {_USER_FIELDS} FROM ({LIVE_USER_PROFILE_SQL}) WHERE price_sensitivity <> 'unknown'
) ORDER BY _order LIMIT 12
"""

_PRODUCT_FIELDS = f"""
SELECT productid, name, coalesce(category, '') AS category,
       printf('%.2f', round(coalesce(price, 0.0)::DECIMAL(38, 10), 2)) AS price,
       CASE WHEN sale_price IS NULL THEN '' ELSE printf('%.2f', round(sale_price::DECIMAL(38, 10), 2)) END AS sale_price,
       printf('%.2f', round(({_EFF})::DECIMAL(38, 10), 2)) AS effective_price,
       CASE WHEN on_sale THEN 'true' ELSE 'false' END AS on_sale,
       coalesce(stock, 0)::VARCHAR AS stock, stock_trend,
       printf('%.2f', round(coalesce(demand_score, 0.0)::DECIMAL(38, 10), 2)) AS demand_score
"""

PRODUCT_CONTEXT_TABLE_SQL = f"""
{_PRODUCT_FIELDS} FROM ({LIVE_PRODUCT_PROFILE_SQL}) ORDER BY productid LIMIT 12
"""

METRICS_SNAPSHOT_SQL = f"""
WITH u AS ({LIVE_USER_PROFILE_SQL}),
p AS ({LIVE_PRODUCT_PROFILE_SQL}),
uk AS ({USER_KPIS_SQL}),
pk AS ({PRODUCT_KPIS_SQL}),
pf AS ({_PRODUCT_FIELDS} FROM p),
uf AS ({_USER_FIELDS} FROM u WHERE price_sensitivity <> 'unknown')
SELECT 'live_users_total' AS metric, MAP {{}}::MAP(VARCHAR, VARCHAR) AS labels, live_users::DOUBLE AS value FROM uk
UNION ALL SELECT 'valid_user_profiles_total', MAP {{}}, valid_users::DOUBLE FROM uk
UNION ALL SELECT 'avg_order_price_all', MAP {{}}, avg_order_price_all FROM uk
UNION ALL SELECT 'live_products_total', MAP {{}}, live_products::DOUBLE FROM pk
UNION ALL SELECT 'low_stock_products_total', MAP {{}}, low_stock_products::DOUBLE FROM pk
UNION ALL SELECT 'products_on_sale_total', MAP {{}}, products_on_sale::DOUBLE FROM pk
UNION ALL SELECT 'avg_effective_product_price', MAP {{}}, avg_effective_price FROM pk
UNION ALL SELECT 'users_by_price_sensitivity', MAP {{'price_sensitivity': price_sensitivity}},
  count(*)::DOUBLE FROM u GROUP BY price_sensitivity
UNION ALL SELECT 'users_by_active_category', MAP {{'category': active_interest_category}},
  count(*)::DOUBLE FROM u GROUP BY active_interest_category
UNION ALL SELECT 'recommendations_total', MAP {{'agent_type': coalesce(agent_type, 'unknown')}},
  count(*)::DOUBLE FROM recommendation_log GROUP BY coalesce(agent_type, 'unknown')
UNION ALL SELECT 'product_stock', MAP {{'productid': productid, 'name': coalesce(name, '')}},
  coalesce(stock, 0)::DOUBLE FROM p
UNION ALL SELECT 'product_effective_price',
  MAP {{'productid': productid, 'name': coalesce(name, ''), 'category': coalesce(category, '')}},
  {_EFF} FROM p
UNION ALL SELECT 'product_profile_info',
  MAP {{'productid': productid, 'name': coalesce(name, ''), 'category': category, 'price': price,
       'sale_price': sale_price, 'effective_price': effective_price, 'on_sale': on_sale,
       'stock': stock, 'stock_trend': stock_trend, 'demand_score': demand_score}}, 1.0 FROM pf
UNION ALL SELECT 'user_profile_info',
  MAP {{'userid': userid, 'category': category, 'price_sensitivity': price_sensitivity,
       'recent_searches': recent_searches, 'recent_cart_adds': recent_cart_adds,
       'total_orders': total_orders, 'avg_order_price': avg_order_price}}, 1.0 FROM uf
"""

TOPIC_VOLUME_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS log, count(*)::BIGINT AS records, count(DISTINCT log_partition)::BIGINT AS partitions, "
    f"count(*) > 0 AS passes FROM {t}"
    for t in ("clickstream", "cart_updates", "inventory_updates", "product_metadata", "recommendation_log"))

PROFILE_SHAPE_CHECK_SQL = f"""
WITH u AS (
  SELECT count(*)::BIGINT AS user_profiles,
         count(*) FILTER (WHERE userid IS NOT NULL AND recent_searches IS NOT NULL
           AND recent_cart_adds IS NOT NULL AND active_interest_category IS NOT NULL
           AND intent_window_minutes IS NOT NULL AND price_sensitivity IS NOT NULL
           AND total_orders IS NOT NULL)::BIGINT AS shaped_users
  FROM ({LIVE_USER_PROFILE_SQL})
),
p AS (
  SELECT count(*)::BIGINT AS product_profiles,
         count(*) FILTER (WHERE productid IS NOT NULL AND category IS NOT NULL
           AND stock_trend IS NOT NULL AND demand_score IS NOT NULL AND avg_rating IS NOT NULL)::BIGINT
           AS shaped_products
  FROM ({LIVE_PRODUCT_PROFILE_SQL})
)
SELECT user_profiles, shaped_users, product_profiles, shaped_products,
       user_profiles > 0 AND shaped_users > 0 AND product_profiles > 0 AND shaped_products > 0 AS passes
FROM u, p
"""

TAIL_SCAN_CART_UPDATES_SQL = """
SELECT * FROM cart_updates
QUALIFY row_number() OVER (PARTITION BY log_partition ORDER BY log_offset DESC) <= 20000
"""
