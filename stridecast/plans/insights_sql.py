"""Reference SQL (DuckDB dialect) for offers, outcomes and stock outlook."""

from stridecast.plans.catalog_sql import COMPACT_INVENTORY_CHANGELOG_SQL

_PRICE = "CASE WHEN on_sale AND sale_price IS NOT NULL THEN sale_price ELSE coalesce(price, 0.0) END"

ABANDONED_CART_OFFERS_SQL = f"""
WITH adds AS (
  SELECT userid, productid, max(ts) AS added_ts FROM clickstream
  WHERE event_type = 'add_to_cart' AND userid IS NOT NULL AND productid IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL),
left_behind AS (
  SELECT * FROM adds a WHERE NOT EXISTS (
    SELECT 1 FROM cart_updates c
    WHERE c.userid = a.userid AND c.productid = a.productid AND c.action = 'purchase' AND c.ts >= a.added_ts)),
priced AS (
  SELECT a.*, (SELECT {_PRICE} FROM inventory_updates i
               WHERE i.productid = a.productid AND i.updated_at <= a.added_ts
               ORDER BY i.updated_at DESC, i.log_offset DESC, i.log_partition DESC LIMIT 1) AS price_then
  FROM left_behind a),
current_rows AS (SELECT productid, {_PRICE} AS price_now, stock FROM ({COMPACT_INVENTORY_CHANGELOG_SQL}))
SELECT userid, productid, added_ts, price_then, price_now, stock
FROM priced JOIN current_rows USING (productid)
WHERE price_now < price_then AND stock IS DISTINCT FROM 0
"""

RECOMMENDATION_OUTCOMES_SQL = r"""
WITH named AS (
  SELECT log_partition, log_offset, userid, agent_type,
         regexp_extract(split_part(recommendation, chr(10), 1), '^Product: .*\(([^()]+)\)$', 1) AS productid,
         epoch_ms(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) - 3600000 AS at
  FROM recommendation_log
  WHERE userid IS NOT NULL AND agent_type IS DISTINCT FROM 'merchandising')
SELECT n.log_partition, n.log_offset, n.userid, n.agent_type, n.productid,
       (SELECT count(*) FROM clickstream c WHERE c.userid = n.userid AND c.productid = n.productid
          AND c.ts >= n.at AND c.event_type = 'product_view') AS views,
       (SELECT count(*) FROM clickstream c WHERE c.userid = n.userid AND c.productid = n.productid
          AND c.ts >= n.at AND c.event_type = 'add_to_cart') AS cart_adds,
       (SELECT count(*) FROM cart_updates c WHERE c.userid = n.userid AND c.productid = n.productid
          AND c.ts >= n.at AND c.action = 'purchase') AS purchases
FROM named n WHERE n.productid <> '' AND n.at IS NOT NULL
"""

STOCK_OUTLOOK_SQL = """
WITH sent AS (
  SELECT * FROM inventory_updates WHERE productid IS NOT NULL AND stock IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY productid, name, brand, category, price, sale_price, on_sale, stock, sizes_available, updated_at
    ORDER BY log_offset, log_partition) = 1),
steps AS (
  SELECT *, stock - lag(stock) OVER (PARTITION BY productid ORDER BY log_offset, log_partition) AS change FROM sent),
totals AS (
  SELECT productid, count(*) AS snapshots, arg_max(stock, (log_offset, log_partition)) AS last_stock,
         coalesce(sum(-change) FILTER (change < 0), 0)::BIGINT AS units_sold,
         coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS units_restocked,
         (max(updated_at) - min(updated_at)) / 86400000.0 AS days_observed
  FROM steps GROUP BY productid)
SELECT *, CASE WHEN units_sold > 0 THEN greatest(last_stock, 0) * days_observed / units_sold END AS days_left FROM totals
"""
