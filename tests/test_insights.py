"""Offers, outcomes, stock outlook and next picks against reference SQL and brute force."""

from collections import Counter, defaultdict

import pytest

from stridecast import insight_jobs
from stridecast.plans import insights_sql as sql
from stridecast.plans.insights import stock_outlook
from stridecast.plans.next_products import CURIOSITY, DAY_MS
from stridecast.sources.logs import read_table
from tests.oracle import assert_same

CASES = [("abandoned_cart_offers", sql.ABANDONED_CART_OFFERS_SQL),
         ("recommendation_outcomes", sql.RECOMMENDATION_OUTCOMES_SQL),
         ("stock_outlook", sql.STOCK_OUTLOOK_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, reference):
    root = request.getfixturevalue(folder)
    assert_same(getattr(insight_jobs, name)(spark, root), root, reference)


def test_stock_outlook_does_not_depend_on_blocks(spark, sf001):
    assert_same(stock_outlook(read_table(spark, sf001, "inventory_updates"), block_rows=50), sf001, sql.STOCK_OUTLOOK_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_picks_are_the_best_of_all_products(spark, request, folder):
    root = request.getfixturevalue(folder)
    clicks = [r for r in read_table(spark, root, "clickstream").select("userid", "productid", "category", "ts").collect()]
    cutoff = max(r.ts for r in clicks if r.ts is not None) - DAY_MS
    whole = [r for r in clicks if None not in (r.userid, r.productid, r.ts)]
    seen, viewers, categories = defaultdict(set), defaultdict(set), defaultdict(Counter)
    for r in whole:
        if r.ts < cutoff:
            seen[r.userid].add(r.productid)
            viewers[r.productid].add(r.userid)
            categories[r.productid][r.category or ""] += 1
    category = {p: max(c.items(), key=lambda item: (item[1], item[0]))[0] for p, c in categories.items()}
    wanted = {}
    for user, known in seen.items():
        share = Counter(category[p] for p in known)
        scores = [(-len(viewers[p]) * (share[category[p]] / len(known) + CURIOSITY), p) for p in viewers if p not in known]
        wanted[user] = [p for _, p in sorted(scores)[:10]]
    picked = defaultdict(list)
    for r in insight_jobs.next_product_picks(spark, root).orderBy("userid", "pick_rank").collect():
        picked[r.userid].append(r.productid)
        assert r.pick_rank == len(picked[r.userid])
    assert dict(picked) == {user: p for user, p in wanted.items() if p}
    if len(viewers) >= 200:
        popular = sorted(viewers, key=lambda p: (-len(viewers[p]), p))
        later = {(r.userid, r.productid) for r in whole if r.ts >= cutoff}
        usual = {user: [p for p in popular if p not in seen[user]][:len(p10)] for user, p10 in picked.items()}
        hits, plain = (sum((u, p) in later for u, ps in lists.items() for p in ps) for lists in (picked, usual))
        assert hits > 1.2 * plain


def test_picks_do_not_depend_on_the_number_of_tasks(spark, sf0001, monkeypatch):
    """What users have seen is dealt out among more tasks the more it is."""
    from stridecast.plans import next_products
    clicks = spark.read.parquet(f"{sf0001}/clickstream.parquet")
    few = sorted(map(tuple, next_products.next_product_picks(clicks).collect()))
    monkeypatch.setattr(next_products, "SEEN_PER_TASK", 20)
    picks = next_products.next_product_picks(clicks)
    assert picks.rdd.getNumPartitions() > 8 and sorted(map(tuple, picks.collect())) == few
