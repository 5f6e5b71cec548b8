"""One recommendation log, triggers that set failing users aside, and messages in any order."""

import pytest
from pyspark.sql import functions as F

from stridecast import jobs, schemas
from stridecast.plans.user_profile import timely_windows


@pytest.fixture
def shop(spark, sf0001, tmp_path):
    for name in (*jobs.LOGS, "inbound_messages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_messages_land_whatever_order_their_files_come_in(spark, shop, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/inbound_messages.parquet")
    folder, count = f"{tmp_path}/shuffled", 0
    for part in (2, 0, 1):
        # Each file has places between those of the others; the last one comes twice.
        some = messages.where(F.pmod("log_offset", F.lit(3)) == part)
        some.write.mode("append").parquet(f"{folder}/inbound_messages.parquet")
        count += some.where(F.col("topic").isin(*schemas.TOPICS)).count()
        report = jobs.land_inbound_batch(spark, folder).collect()
        assert sum(r.messages for r in report) == count
        assert all(r.messages == r.decoded + r.quarantined + r.tombstones for r in report)
    some.write.mode("append").parquet(f"{folder}/inbound_messages.parquet")
    assert sorted(map(tuple, jobs.land_inbound_batch(spark, folder).collect())) == sorted(map(tuple, report))
    assert jobs.ingest_clickstream(spark, folder).exceptAll(jobs.ingest_clickstream(spark, sf0001)).isEmpty()


def test_late_clicks_are_those_of_a_click_by_click_stream(spark, sf0001):
    clicks = spark.read.parquet(f"{sf0001}/clickstream.parquet")
    expected, newest = {}, None
    for r in clicks.where("ts IS NOT NULL").orderBy("log_offset", "log_partition").collect():
        for end in range(r.ts // 60_000 + 1, r.ts // 60_000 + 16):
            if r.userid is not None and (newest is None or end * 60_000 > newest - 5_000):
                counts = expected.setdefault((r.userid, end), [0, 0])
                counts[0] += r.event_type == "search"
                counts[1] += r.event_type == "add_to_cart"
        newest = max(r.ts, newest or r.ts)
    expected = {key: tuple(counts) for key, counts in expected.items() if key[1] * 60_000 <= newest - 5_000}
    rows = timely_windows(clicks.repartition(7)).select("userid", (F.unix_seconds("window_end") / 60).cast("long").alias("end"),
                                                        "recent_searches", "recent_cart_adds").collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == expected and len(rows) == len(expected)
