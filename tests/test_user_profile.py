"""User windows, order statistics and the live profile against reference SQL."""

import pytest

from stridecast import jobs
from stridecast.plans import user_profile_sql as sql
from tests.oracle import assert_same

CASES = [
    ("user_orders", sql.USER_ORDERS_SQL),
    ("product_orders", sql.PRODUCT_ORDERS_SQL),
    ("user_pageviews", sql.USER_PAGEVIEWS_SQL),
    ("user_intent_totals", sql.USER_INTENT_TOTALS_SQL),
    ("user_category_interest", sql.USER_CATEGORY_INTEREST_SQL),
    ("top_user_category", sql.TOP_USER_CATEGORY_SQL),
    ("live_user_profile", sql.LIVE_USER_PROFILE_SQL),
    ("user_profile_history", sql.USER_PROFILE_HISTORY_SQL),
    ("active_users", sql.ACTIVE_USERS_SQL),
    ("lookup_user_profile", sql.LOOKUP_USER_PROFILE_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, reference):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference)


@pytest.mark.parametrize("name,reference", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_odd_rows(spark, odd, name, reference):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference)
