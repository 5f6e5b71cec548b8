"""Explicit schemas of every relation; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A schema of nullable fields."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_struct = struct_of


LOG_POSITION = (("log_partition", _I), ("log_offset", _L))

# Payload fields of each source topic, in declared order.
CLICKSTREAM_FIELDS = (
    ("event_id", _S), ("userid", _L), ("session_id", _S), ("event_type", _S),
    ("productid", _S), ("category", _S), ("query", _S), ("ts", _L),
)
CART_FIELDS = (
    ("order_id", _L), ("userid", _L), ("productid", _S), ("price", _D),
    ("action", _S), ("ts", _L),
)
INVENTORY_FIELDS = (
    ("productid", _S), ("name", _S), ("brand", _S), ("category", _S), ("price", _D),
    ("sale_price", _D), ("on_sale", _B), ("stock", _I),
    ("sizes_available", T.ArrayType(_I)), ("updated_at", _L),
)
METADATA_FIELDS = (
    ("productid", _S), ("name", _S), ("description", _S), ("attributes", T.ArrayType(_S)),
    ("avg_rating", _D), ("review_count", _I), ("gender", _S), ("weight_grams", _I),
    ("drop_mm", _I), ("similar_products", T.ArrayType(_S)), ("updated_at", _L),
)

CLICKSTREAM = _struct(*CLICKSTREAM_FIELDS, *LOG_POSITION)
CART_UPDATES = _struct(*CART_FIELDS, *LOG_POSITION)
INVENTORY_UPDATES = _struct(*INVENTORY_FIELDS, *LOG_POSITION)
PRODUCT_METADATA = _struct(*METADATA_FIELDS, *LOG_POSITION)
PRODUCT_VECTORS = _struct(("productid", _S), ("embedding", T.ArrayType(T.FloatType())),
                          ("embedded_at", _L))
RECOMMENDATION_LOG = _struct(
    ("run_id", _S), ("userid", _L), ("agent_type", _S), ("recommendation", _S),
    ("timestamp", _S), *LOG_POSITION,
)
INBOUND_MESSAGES = _struct(
    ("topic", _S), ("log_partition", _I), ("log_offset", _L), ("msg_key", _S),
    ("msg_value", _S), ("msg_time", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "clickstream": CLICKSTREAM,
    "cart_updates": CART_UPDATES,
    "inventory_updates": INVENTORY_UPDATES,
    "product_metadata": PRODUCT_METADATA,
    "product_vectors": PRODUCT_VECTORS,
    "recommendation_log": RECOMMENDATION_LOG,
    "inbound_messages": INBOUND_MESSAGES,
}

QUARANTINE = _struct(
    ("topic", _S), ("log_partition", _I), ("log_offset", _L), ("msg_key", _S), ("msg_value", _S),
    ("reason", _S),
)

LANDED_PLACES = _struct(("topic", _S), *LOG_POSITION)
LANDED_COUNTS = _struct(("topic", _S), ("messages", _L), ("decoded", _L), ("quarantined", _L), ("tombstones", _L))

ORDER_STATS = _struct(
    ("userid", _L), ("total_orders", _L), ("total_purchases", _L),
    ("total_returns", _L), ("avg_order_price", _D), ("price_sensitivity", _S))
PRODUCT_ORDERS = _struct(("productid", _S), ("total_orders", _L))
INTENT_WINDOW = _struct(
    ("userid", _L), ("window_start", T.TimestampType()),
    ("window_end", T.TimestampType()), ("recent_page_views", _L),
    ("recent_searches", _L), ("recent_cart_adds", _L),
    ("active_interest_category", _S), ("active_interest_events", _L))

# Source topic name -> (landed table, payload fields, key field that must be present).
TOPICS: dict[str, tuple[str, tuple, str | None]] = {
    "clickstream": ("clickstream", CLICKSTREAM_FIELDS, None),
    "cart-updates": ("cart_updates", CART_FIELDS, None),
    "inventory": ("inventory_updates", INVENTORY_FIELDS, "productid"),
    "product-metadata": ("product_metadata", METADATA_FIELDS, "productid"),
}

USER_PROFILE = _struct(
    ("userid", _L), ("window_end", T.TimestampType()), ("recent_page_views", _L),
    ("recent_searches", _L), ("recent_cart_adds", _L), ("active_interest_category", _S),
    ("active_interest_events", _L), ("intent_window_minutes", _I), ("total_orders", _L),
    ("total_purchases", _L), ("total_returns", _L), ("avg_order_price", _D),
    ("price_sensitivity", _S), ("updated_at", _S),
)
PRODUCT_PROFILE = _struct(
    ("productid", _S), ("name", _S), ("brand", _S), ("category", _S), ("price", _D),
    ("sale_price", _D), ("on_sale", _B), ("stock", _I), ("total_orders", _L),
    ("demand_score", _D), ("stock_trend", _S), ("avg_rating", _D), ("updated_at", _S),
)
RECOMMENDATION = _struct(
    ("run_id", _S), ("userid", _L), ("agent_type", _S), ("recommendation", _S),
    ("timestamp", _S),
)
SERVED = _struct(
    ("userid", _L), ("window_end", T.TimestampType()), ("price_sensitivity", _S),
    ("active_interest_category", _S), ("qualified_products", _L), ("published", _B), ("productid", _S),
)
