"""Column expressions for the labels and prices shared by several jobs.

Three different price scales are in use on purpose: shopper sensitivity
(80 / 120 on the average order price), the guardrail bands (90 and 80-120 on
the effective price) and the search price tier (80 / 130 on list price).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Average-order-price thresholds of the shopper price sensitivity label.
SENSITIVITY_HIGH_BELOW = 80
SENSITIVITY_MEDIUM_BELOW = 120
# Stock thresholds of the stock level label.
STOCK_LOW_BELOW = 20
STOCK_MEDIUM_BELOW = 50
# List-price thresholds of the search price tier.
TIER_BUDGET_BELOW = 80
TIER_MID_BELOW = 130
# Guardrail bands on the effective price, by lower-cased sensitivity.
HIGH_MAX_PRICE = 90
MEDIUM_MIN_PRICE = 80
MEDIUM_MAX_PRICE = 120
# Stock at or below which a product is urgent to promote.
URGENT_STOCK = 20


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_sensitivity(avg_price) -> Column:
    """'high' below 80, 'medium' below 120, else 'low' (a null mean is 'low')."""
    avg = _col(avg_price)
    return (F.when(avg < SENSITIVITY_HIGH_BELOW, "high")
             .when(avg < SENSITIVITY_MEDIUM_BELOW, "medium")
             .otherwise("low"))


def stock_trend(stock) -> Column:
    """'low' below 20, 'medium' below 50, else 'high' (null stock is 'high')."""
    s = _col(stock)
    return (F.when(s < STOCK_LOW_BELOW, "low")
             .when(s < STOCK_MEDIUM_BELOW, "medium")
             .otherwise("high"))


def price_tier(price) -> Column:
    """'budget' below 80, 'mid-range' below 130, else 'premium'."""
    p = _col(price)
    return (F.when(p < TIER_BUDGET_BELOW, "budget")
             .when(p < TIER_MID_BELOW, "mid-range")
             .otherwise("premium"))


def demand_score(total_orders) -> Column:
    """Lifetime cart events over 100, not capped."""
    return F.coalesce(_col(total_orders), F.lit(0)).cast("double") / F.lit(100.0)


def effective_price(price="price", sale_price="sale_price", on_sale="on_sale") -> Column:
    """Sale price when on sale and present, else the list price (null as 0); unrounded."""
    return (F.when(F.coalesce(_col(on_sale), F.lit(False)) & _col(sale_price).isNotNull(),
                   _col(sale_price))
             .otherwise(F.coalesce(_col(price), F.lit(0.0))))


def promotion_channel(on_sale="on_sale", trend="stock_trend") -> Column:
    """Sale items go by email, low stock by push notification, the rest to the banner."""
    return (F.when(F.coalesce(_col(on_sale), F.lit(False)), "email")
             .when(_col(trend) == "low", "push_notification")
             .otherwise("homepage_banner"))


def price_band_ok(sensitivity, eff_price) -> Column:
    """Guardrail band for a lower-cased sensitivity; unknown sensitivities keep nothing."""
    s = F.lower(_col(sensitivity))
    p = _col(eff_price)
    return (F.when(s == "high", p <= HIGH_MAX_PRICE)
             .when(s == "medium", p.between(MEDIUM_MIN_PRICE, MEDIUM_MAX_PRICE))
             .when(s == "low", F.lit(True))
             .otherwise(F.lit(False)))
