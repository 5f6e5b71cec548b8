"""Streaming jobs end in the same state as the batch queries, and replays add nothing."""

import pytest
from pyspark.sql import functions as F

from stridecast import jobs, stream_jobs
from stridecast.plans import catalog_sql, user_profile_sql
from tests.oracle import assert_same

CASES = [
    ("stream_order_stats", user_profile_sql.USER_ORDERS_SQL),
    ("stream_product_profile", catalog_sql.LIVE_PRODUCT_PROFILE_SQL),
    ("upsert_product_profile", catalog_sql.LIVE_PRODUCT_PROFILE_SQL),
    ("upsert_user_profile", user_profile_sql.LIVE_USER_PROFILE_SQL),
    ("stream_user_profile", user_profile_sql.LIVE_USER_PROFILE_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch(spark, sf0001, name, reference):
    assert_same(getattr(stream_jobs, name)(spark, sf0001), sf0001, reference)


@pytest.mark.parametrize("name", ["upsert_user_profile", "upsert_product_profile", "stream_order_stats"])
def test_running_again_changes_nothing(spark, sf0001, name):
    first = sorted(tuple(r) for r in getattr(stream_jobs, name)(spark, sf0001).drop("updated_at").collect())
    again = sorted(tuple(r) for r in getattr(stream_jobs, name)(spark, sf0001).drop("updated_at").collect())
    assert first == again


def test_first_trigger_is_earliest_known_version(spark, sf0001):
    got = {r.userid: r.trigger_window_end for r in stream_jobs.first_eligible_trigger(spark, sf0001).collect()}
    history = jobs.user_profile_history(spark, sf0001).where(F.col("price_sensitivity") != "unknown")
    served = {r.userid for r in spark.read.parquet(f"{sf0001}/recommendation_log.parquet")
              .where(F.col("agent_type").isNull() | (F.col("agent_type") != "merchandising")).collect()}
    want = {r.userid: r.t for r in history.groupBy("userid").agg(F.min("window_end").alias("t")).collect()
            if r.userid not in served}
    assert got == want
    again = stream_jobs.first_eligible_trigger(spark, sf0001).count()
    assert again == len(want)


def test_serving_stream_publishes_each_triggered_users_pick_once(spark, sf0001):
    """Every user triggered by the serving stream gets exactly the batch pick's text, once."""
    from stridecast import search_jobs
    published = stream_jobs.personalize_new_users(spark, sf0001).collect()
    triggered = {r.userid for r in stream_jobs.first_eligible_trigger(spark, sf0001).collect()}
    picks = {r.userid: r.recommendation for r in search_jobs.recommendation_text(spark, sf0001).collect()}
    want = {u: t for u, t in picks.items() if u in triggered}
    got = {r.userid: r.recommendation for r in published}
    assert len(published) == len(got)
    assert got == want and len(got) > 0
    assert {r.agent_type for r in published} == {"personalization"}


def test_late_clicks_are_dropped_not_double_counted(spark, sf0001):
    """Replaying clicks in arrival order can only lose late clicks, never add any."""
    streamed = stream_jobs.late_click_windows(spark, sf0001)
    batch = jobs.user_intent_totals(spark, sf0001)
    s = {(r.userid, r.window_end): (r.recent_searches, r.recent_cart_adds) for r in streamed.collect()}
    b = {(r.userid, r.window_end): (r.recent_searches, r.recent_cart_adds) for r in batch.collect()}
    assert s and set(s) <= set(b)
    assert all(s[k][0] <= b[k][0] and s[k][1] <= b[k][1] for k in s)


RESTART_SCRIPT = """
import sys
from stridecast.session import build_session
from stridecast import stream_jobs
spark = build_session("local[2]", 4, extra={"spark.checkpoint.dir": sys.argv[2]})
print("ROWS", stream_jobs.stream_order_stats(spark, sys.argv[1]).count())
spark.stop()
"""


def test_restarted_application_resumes_stream_state(sf0001, tmp_path):
    """A second application with the same checkpoint folder finds the stream's offsets."""
    import glob
    import subprocess
    import sys
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    ckpt = str(tmp_path / "shared")
    runs = []
    for _ in range(2):
        out = subprocess.run([sys.executable, "-c", RESTART_SCRIPT, sf0001, ckpt], cwd=repo,
                             capture_output=True, text=True, timeout=600, check=True)
        runs.append([line for line in out.stdout.splitlines() if line.startswith("ROWS")])
        offsets = sorted(glob.glob(f"{ckpt}/order-stats-*/**/offsets/[0-9]*", recursive=True))
    assert runs[0] == runs[1] and runs[0]
    # One state folder directly under the configured folder, and the second
    # application planned no new micro-batch over the unchanged input.
    assert len(glob.glob(f"{ckpt}/order-stats-*")) == 1
    assert offsets and all(Path(p).name == "0" for p in offsets)
