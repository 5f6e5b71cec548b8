"""Product profiles and catalog queries against reference SQL."""

import pytest

from stridecast import jobs
from stridecast.plans import catalog_sql as sql
from tests.oracle import assert_same

CASES = [
    ("live_product_profile", sql.LIVE_PRODUCT_PROFILE_SQL),
    ("latest_product_metadata", sql.LATEST_PRODUCT_METADATA_SQL),
    ("product_catalog", sql.PRODUCT_CATALOG_SQL),
    ("catalog_listing", sql.CATALOG_LISTING_SQL),
    ("price_qualified_ranked", sql.PRICE_QUALIFIED_RANKED_SQL),
    ("qualified_for_users", sql.QUALIFIED_FOR_USERS_SQL),
    ("promotion_candidates", sql.PROMOTION_CANDIDATES_SQL),
    ("top_product_prices", sql.TOP_PRODUCT_PRICES_SQL),
    ("lookup_product_profile", sql.LOOKUP_PRODUCT_PROFILE_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, reference):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference)


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, reference):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference)


def test_guardrail_lists_do_not_depend_on_salting(spark, sf001):
    """One salt per few pairs splits every category many ways; the lists stay the same."""
    from stridecast.plans import catalog
    profiles = jobs.live_user_profile(spark, sf001)
    products = jobs.product_catalog(spark, sf001)
    whole = catalog.qualified_for_users(profiles, products, pairs_per_salt=10**12)
    split = catalog.qualified_for_users(profiles, products, pairs_per_salt=50)
    a, b = sorted(tuple(r) for r in whole.collect()), sorted(tuple(r) for r in split.collect())
    assert a == b and len(a) > 0


def test_guardrail_lists_are_not_sorted_as_pairs(spark, sf001):
    """Users and products are shuffled, pairs aren't: nothing follows the step that makes them."""
    plan = jobs.qualified_for_users(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.splitlines()[0].startswith("FlatMapGroupsInArrow") and "Window" not in plan


def test_first_products_of_a_guardrail_list(spark, sf001):
    """A bounded list is the beginning of the whole one."""
    from stridecast.plans import catalog
    profiles, products = jobs.live_user_profile(spark, sf001), jobs.product_catalog(spark, sf001)
    whole = catalog.qualified_for_users(profiles, products).where("qualified_rank <= 3")
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, catalog.qualified_for_users(profiles, products, k=3).collect()))
