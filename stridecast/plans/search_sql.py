"""Reference SQL (DuckDB dialect) for documents, index summary, neighbours and unserved users."""

from stridecast.plans.catalog_sql import COMPACT_INVENTORY_CHANGELOG_SQL, LATEST_PRODUCT_METADATA_SQL
from stridecast.plans.user_profile_sql import LIVE_USER_PROFILE_SQL


def _money(x: str) -> str:
    return f"printf('%.2f', round(({x})::DECIMAL(38, 10), 2))"


PRODUCT_DOCUMENTS_SQL = f"""
WITH m AS ({LATEST_PRODUCT_METADATA_SQL}),
i AS ({COMPACT_INVENTORY_CHANGELOG_SQL}),
d AS (
  SELECT m.productid, m.name, m.description, m.attributes, m.avg_rating,
         CASE WHEN i.productid IS NULL THEN 'lifestyle' ELSE i.category END AS category,
         coalesce(i.price, 0.0) AS price, coalesce(i.on_sale, false) AS on_sale, i.sale_price
  FROM m LEFT JOIN i ON i.productid = m.productid
),
t AS (
  SELECT *, CASE WHEN price < 80 THEN 'budget' WHEN price < 130 THEN 'mid-range' ELSE 'premium' END AS tier
  FROM d
)
SELECT productid, name, category, tier AS price_tier, coalesce(avg_rating, 0.0) AS avg_rating,
       coalesce(name, 'None') || ': ' || coalesce(description, 'None') || '. Category: '
       || coalesce(category, 'None') || '. Price tier: ' || tier || '. '
       || CASE WHEN on_sale AND sale_price IS NOT NULL AND sale_price <> 0
               THEN 'On sale at $' || {_money('sale_price')} || ' (from $' || {_money('price')} || ').'
               ELSE 'Priced at $' || {_money('price')} || '.' END
       || ' Attributes: ' || coalesce(array_to_string(attributes, ', '), '') || '.' AS document
FROM t
"""

INDEX_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS products_indexed,
       coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), [])
         AS categories
FROM ({PRODUCT_DOCUMENTS_SQL})
"""

_USABLE = """
SELECT productid, embedding::DOUBLE[] AS v FROM product_vectors
WHERE embedding IS NOT NULL AND len(embedding) = 64
  AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))
  AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
"""


def _nearest(grouped: bool) -> str:
    groups = f"""
, g AS (SELECT productid, category FROM ({PRODUCT_DOCUMENTS_SQL}) WHERE category IS NOT NULL)""" if grouped else ""
    src = "u JOIN g USING (productid)" if grouped else "u"
    cond = "AND a.category = b.category" if grouped else ""
    return f"""
WITH u AS ({_USABLE}){groups},
r AS (SELECT * FROM {src}),
pairs AS (
  SELECT a.productid, b.productid AS neighbor_productid,
         list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)) AS sim
  FROM r a JOIN r b ON a.productid <> b.productid {cond}
)
SELECT productid, neighbor_rank::INTEGER AS neighbor_rank, neighbor_productid, round(sim, 3) AS similarity
FROM (
  SELECT *, row_number() OVER (PARTITION BY productid ORDER BY sim DESC, neighbor_productid ASC)
    AS neighbor_rank
  FROM pairs
) WHERE neighbor_rank <= 5
"""


NEAREST_PRODUCTS_BY_VECTOR_SQL = _nearest(grouped=False)
NEAREST_PRODUCTS_IN_CATEGORY_BY_VECTOR_SQL = _nearest(grouped=True)

UNSERVED_USERS_SQL = f"""
SELECT userid, price_sensitivity, active_interest_category
FROM ({LIVE_USER_PROFILE_SQL}) p
WHERE price_sensitivity <> 'unknown'
  AND userid NOT IN (
    SELECT userid FROM recommendation_log
    WHERE userid IS NOT NULL AND (agent_type IS NULL OR agent_type <> 'merchandising'))
"""
