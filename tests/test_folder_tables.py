"""Streams over table folders, element checks of decoded arrays, and interrupted snapshots."""

import json
import os
import uuid

from pyspark.sql import functions as F

from stridecast import jobs, search_jobs, stream_jobs
from stridecast.session import state_folder


def _as_folders(spark, source: str, target: str) -> str:
    for name in ("clickstream", "cart_updates", "inventory_updates", "product_metadata", "recommendation_log"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


def test_streams_read_folders_like_single_files(spark, sf0001, tmp_path):
    root = _as_folders(spark, sf0001, str(tmp_path))
    for job in (stream_jobs.stream_order_stats, stream_jobs.stream_product_profile):
        one, many = job(spark, sf0001), job(spark, root)
        # Sums of doubles depend on the order of rows in their last digits.
        columns = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in one.dtypes if c != "updated_at"]
        assert one.count() == many.count() > 0
        assert one.select(columns).exceptAll(many.select(columns)).isEmpty()


def test_an_interrupted_snapshot_is_written_anew(spark, sf0001, tmp_path):
    root = _as_folders(spark, sf0001, str(tmp_path))
    expected = jobs.compact_inventory_changelog(spark, root).count()
    folder = state_folder(spark, "inventory_snapshots")
    # Rows without a commit marker, as a run that was ended half-way leaves them.
    jobs.latest_product_metadata(spark, root).limit(1).write.parquet(os.path.join(folder, f"batch_id=1/attempt={uuid.uuid4().hex}"))
    assert jobs.compact_inventory_changelog(spark, root).count() == expected > 0


def test_one_run_has_one_run_id(spark, sf0001):
    run = search_jobs.full_recommendations(spark, sf0001)
    assert run.select("run_id").distinct().count() == 1
    assert not run.where(F.col("userid") == 0).isEmpty()
