"""Streaming jobs over a folder of landed tables.

Each job takes ``(spark, root)``, runs its streaming queries over the landed
tables as file streams until all available input is processed (the same
queries run continuously with a processing-time trigger in production), and
returns the resulting table. State, checkpoints and outputs live under the
session's checkpoint folder, in a subfolder derived from the input folder, so
calling a job again resumes from its checkpoint and adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridecast import jobs, schemas, search_jobs
from stridecast.functions.text import clock_text
from stridecast.plans import recommend as rec
from stridecast.plans.catalog import product_catalog, promotion_candidates
from stridecast.plans.merchandising import merchandising_report
from stridecast.plans.user_profile import timely_windows
from stridecast.session import materialize, state_folder
from stridecast.sources import keyed, sinks
from stridecast.sources.logs import LiveTables, read_table, stream_table, tables_id
from stridecast.streaming import feeds, gauges, profiles


def _folder(spark: SparkSession, root: str, job: str) -> str:
    return state_folder(spark, f"{job}-{tables_id(root)}")


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-user (and per-product) lifetime order statistics kept by a stream over the cart log."""
    folder = _folder(spark, root, "order-stats")
    _wait(profiles.start_order_stats(stream_table(spark, root, "cart_updates"), folder))
    return profiles.read_order_stats(spark, folder)


def _product_profile_table(spark: SparkSession, root: str) -> str:
    folder = _folder(spark, root, "product-profile")
    table = f"{folder}/table"
    _wait(profiles.start_product_profile(
        stream_table(spark, root, "inventory_updates"), stream_table(spark, root, "cart_updates"),
        stream_table(spark, root, "product_metadata"), table, f"{folder}/_ckpt"))
    return table


def stream_product_profile(spark: SparkSession, root: str) -> DataFrame:
    """Product profiles re-emitted on every inventory, cart or metadata change; latest per product."""
    return profiles.read_product_profiles(spark, _product_profile_table(spark, root))


def upsert_product_profile(spark: SparkSession, root: str) -> DataFrame:
    """The keyed product profile table after applying every change."""
    return profiles.read_product_profiles(spark, _product_profile_table(spark, root))


def _user_profile_folder(spark: SparkSession, root: str) -> str:
    folder = _folder(spark, root, "user-profile")
    _wait([profiles.start_click_minutes(stream_table(spark, root, "clickstream"), folder),
           *profiles.start_order_stats(stream_table(spark, root, "cart_updates"), folder)])
    return folder


def stream_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """User profiles from streamed click counts joined with streamed order statistics."""
    return profiles.user_profiles_from_tables(spark, _user_profile_folder(spark, root))


def _user_profile_table(spark: SparkSession, root: str) -> str:
    """Bring the keyed profile table up to date with the profiles that changed; returns its path."""
    folder = _user_profile_folder(spark, root)
    table = f"{folder}/profile_table"
    store_changes(profiles.user_profiles_from_tables(spark, folder), table, schemas.USER_PROFILE, "userid")
    return table


def store_changes(current: DataFrame, table: str, schema, key: str) -> None:
    """Upsert those of all current profiles that differ from the stored ones."""
    spark, content = current.sparkSession, [name for name in schema.fieldNames() if name != "updated_at"]
    stored = keyed.read(spark, table, schema, key).select(content)
    changed = materialize(current.select(content).subtract(stored).withColumn("updated_at", clock_text()))
    batch_id = keyed.last_batch(spark, table) + 1
    if batch_id == 0 or not changed.isEmpty():
        keyed.upsert(changed, table, key, batch_id)


def upsert_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """The keyed user profile table: one current row per user; only changes are written."""
    return keyed.read(spark, _user_profile_table(spark, root), schemas.USER_PROFILE, "userid")


def late_click_windows(spark: SparkSession, root: str) -> DataFrame:
    """Window counts emitted once per closed window; clicks that arrived after it closed are dropped.

    ``streaming.profiles.start_intent_windows`` does the same for a live stream, whose
    watermark moves between micro-batches.
    """
    return timely_windows(read_table(spark, root, "clickstream"))


def profile_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a user profile, once, followed as a stream; empty records are skipped."""
    table, folder = _user_profile_table(spark, root), _folder(spark, root, "change-feed")
    _wait(feeds.start_change_feed(spark, table, f"{folder}/feed", f"{folder}/_ckpt"))
    return sinks.read_batches(spark, f"{folder}/feed", schemas.USER_PROFILE).drop(sinks.BATCH_COLUMN)


def _trigger_new_users(spark: SparkSession, root: str, folder: str, on_trigger=None) -> None:
    """Trigger users who became eligible since the last run and aren't in the recommendation log."""
    users = feeds.eligibility(*[stream_table(spark, root, name) for name in ("clickstream", "cart_updates", "recommendation_log")])
    _wait(feeds.start_first_eligible_trigger(users, f"{folder}/triggers", f"{folder}/_ckpt", on_trigger))


def first_eligible_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Users triggered once, at their first profile version with a known sensitivity."""
    folder = _folder(spark, root, "first-trigger")
    _trigger_new_users(spark, root, folder)
    return feeds.read_triggers(spark, f"{folder}/triggers")


def personalize_new_users(spark: SparkSession, root: str) -> DataFrame:
    """Trigger newly eligible users once, pick, word and publish; users without a pick are retried.

    Returns what this job published so far.
    """
    folder, job = _folder(spark, root, "personalize"), "personalize_new_users"

    def publish(triggered: DataFrame, batch_id: int) -> DataFrame:
        served = rec.served_users(jobs.recommendation_log(spark, root, job))
        users = materialize(jobs.live_user_profile(spark, root).join(triggered, "userid", "left_semi")
                            .join(served, "userid", "left_anti"))
        picks = rec.recommend(users, materialize(jobs.product_catalog(spark, root)), search_jobs.stored_index(spark, root))
        return jobs.publish(spark, root, rec.as_recommendation_rows(
            rec.recommendation_text(picks), "personalization", run_key=F.lit(f"{folder}/{batch_id}")), job)

    _trigger_new_users(spark, root, folder, publish)
    triggered = feeds.read_triggers(spark, f"{folder}/triggers")
    return (jobs.recommendation_log(spark, root, job).where("agent_type = 'personalization'").join(triggered, "userid", "left_semi")
            .select(schemas.RECOMMENDATION.fieldNames()))


def periodic_merchandising(spark: SparkSession, root: str, every: str = "5 minutes") -> DataFrame:
    """The merchandising report over the live catalog, at most once per interval; see :func:`start_periodic`."""
    series = f"{_folder(spark, root, 'periodic-merch')}/reports"
    if feeds.is_due(spark, series, every):
        catalog = product_catalog(profiles.read_product_profiles(spark, _product_profile_table(spark, root)))
        report = jobs.publish(spark, root, merchandising_report(promotion_candidates(catalog)), "periodic_merchandising")
        sinks.write_batch(report.withColumn("as_of", F.current_timestamp()), series, sinks.next_batch(spark, series))
    schema = schemas.struct_of(*[(f.name, f.dataType) for f in schemas.RECOMMENDATION.fields],
                               ("as_of", schemas.T.TimestampType()))
    return sinks.read_batches(spark, series, schema).drop(sinks.BATCH_COLUMN)


def _profile_tables(spark: SparkSession, root: str | LiveTables) -> dict[str, str]:
    """Keyed tables of all current profiles, brought up to date."""
    if not isinstance(root, LiveTables):
        return {"users": _user_profile_table(spark, root), "products": _product_profile_table(spark, root)}
    tables = {kind: f"{_folder(spark, root, 'current-profiles')}/{kind}" for kind in gauges.PROFILES}
    for kind, current in (("users", jobs.live_user_profile), ("products", jobs.live_product_profile)):
        store_changes(current(spark, root), tables[kind], *gauges.PROFILES[kind])
    return tables


def periodic_metrics(spark: SparkSession, root: str | LiveTables, every: str = "15 seconds") -> DataFrame:
    """The monitoring gauges as a time series, refreshed at most once per interval; see :func:`start_periodic`.

    The first refresh appends the whole snapshot, later ones what ``streaming/gauges.py`` says.
    """
    folder = _folder(spark, root, "periodic-metrics")
    if feeds.is_due(spark, f"{folder}/series", every, folder):
        gauges.refresh(spark, _profile_tables(spark, root), read_table(spark, root, "recommendation_log"), folder)
    return gauges.read_series(spark, folder)


def start_periodic(spark: SparkSession, root: str | LiveTables, job: Callable[..., DataFrame], every: str):
    """Keep a periodic job going, whether or not anything changes; returns the streaming query."""
    return feeds.start_clock(spark, lambda s: job(s, root, every="0 seconds"), f"{_folder(spark, root, job.__name__)}/clock", every)
