"""Monitoring gauges and data checks against reference SQL."""

import pytest

from stridecast import jobs
from stridecast.plans import catalog_sql, metrics_sql as sql
from tests.oracle import assert_same

CASES = [
    ("user_kpis", sql.USER_KPIS_SQL),
    ("product_kpis", sql.PRODUCT_KPIS_SQL),
    ("users_by_price_sensitivity", sql.USERS_BY_PRICE_SENSITIVITY_SQL),
    ("users_by_active_category", sql.USERS_BY_ACTIVE_CATEGORY_SQL),
    ("recommendations_by_agent", sql.RECOMMENDATIONS_BY_AGENT_SQL),
    ("recommendations_total", sql.RECOMMENDATIONS_TOTAL_SQL),
    ("user_context_table", sql.USER_CONTEXT_TABLE_SQL),
    ("product_context_table", sql.PRODUCT_CONTEXT_TABLE_SQL),
    ("metrics_snapshot", sql.METRICS_SNAPSHOT_SQL),
    ("topic_volume", sql.TOPIC_VOLUME_SQL),
    ("profile_shape_check", sql.PROFILE_SHAPE_CHECK_SQL),
    ("tail_scan_cart_updates", sql.TAIL_SCAN_CART_UPDATES_SQL),
    ("compact_inventory_changelog", catalog_sql.COMPACT_INVENTORY_CHANGELOG_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, reference):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference)


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, reference):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference)


def test_tail_scan_keeps_only_the_newest(spark):
    from stridecast.sources.logs import tail_scan
    rows = [(p, o) for p in range(2) for o in range(0, 50, 3)]
    log = spark.createDataFrame(rows, "log_partition int, log_offset long")
    got = sorted(tuple(r) for r in tail_scan(log, 4).collect())
    assert got == [(0, 39), (0, 42), (0, 45), (0, 48), (1, 39), (1, 42), (1, 45), (1, 48)]


def test_compaction_twice_writes_one_snapshot(spark, sf0001):
    first = jobs.compact_inventory_changelog(spark, sf0001).count()
    again = jobs.compact_inventory_changelog(spark, sf0001).count()
    assert first == again > 0


@pytest.mark.parametrize("lookback,buckets", [(137, 4096), (500, 7), (1, 3)])
def test_tail_scan_counts_rows_not_offsets(spark, sf001, lookback, buckets):
    from stridecast.sources.logs import read_table, tail_scan
    got = tail_scan(read_table(spark, sf001, "clickstream"), lookback, buckets)
    assert_same(got, sf001, sql.TAIL_SCAN_CART_UPDATES_SQL.replace("cart_updates", "clickstream")
                .replace("<= 20000", f"<= {lookback}"))
