"""Wording of the merchandising report, encoded profiles and search results, with nulls."""

import json

from stridecast import jobs, search_jobs
from stridecast.plans.product_profile import encode_messages


def test_encoded_profiles_keep_every_field(spark, odd):
    profiles = jobs.live_product_profile(spark, odd).collect()
    encoded = encode_messages(spark.createDataFrame(profiles, jobs.live_product_profile(spark, odd).schema), "productid")
    decoded = {r.msg_key: json.loads(r.msg_value) for r in encoded.collect()}
    assert decoded == {p.productid: p.asDict() for p in profiles}


def test_similar_products_are_ranked_and_of_the_users_category(spark, sf0001):
    interest = {r.userid: r.active_interest_category for r in jobs.live_user_profile(spark, sf0001).collect()}
    for job, same in ((search_jobs.similar_products, False), (search_jobs.similar_products_in_category, True)):
        lists = {}
        for r in job(spark, sf0001).orderBy("userid", "rank").collect():
            assert not same or r.category == interest[r.userid]
            lists.setdefault(r.userid, []).append((r.rank, r.productid, r.similarity_score))
        assert lists
        for found in lists.values():
            ranks, products, scores = zip(*found)
            assert ranks == tuple(range(1, len(found) + 1)) and len(found) <= 5 and len(set(products)) == len(found)
            assert list(scores) == sorted(scores, reverse=True)
