"""From raw messages to profiles, recommendations and gauges, over two batches under one file name."""

import pytest
from pyspark.sql import functions as F

from stridecast import jobs, schemas


@pytest.fixture
def shop(spark, sf0001, sf001, tmp_path):
    """Landed tables, and a function that replaces the inbound messages by one of two halves."""
    for name in ("clickstream", "cart_updates", "inventory_updates", "product_metadata", "recommendation_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    messages = spark.read.parquet(f"{sf001}/inbound_messages.parquet")
    middle = messages.approxQuantile("log_offset", [0.5], 0.0)[0]

    def receive(half):
        part = messages.where(F.col("log_offset") > middle if half else F.col("log_offset") <= middle)
        part.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/inbound_messages.parquet")
        return part.where(F.col("topic").isin(*schemas.TOPICS)).count()
    return str(tmp_path), receive


def test_a_second_batch_under_the_same_name_lands(spark, shop):
    root, receive = shop
    total = 0
    for half in (0, 1):
        total += receive(half)
        for _ in range(2):
            report = jobs.land_inbound_batch(spark, root).collect()
            assert sum(r.messages for r in report) == total
            assert all(r.messages == r.decoded + r.quarantined + r.tombstones for r in report)
        assert jobs.ingest_clickstream(spark, root).count() == {r.topic: r.decoded for r in report}["clickstream"]
