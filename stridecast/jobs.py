"""Batch jobs over a folder of landed tables.

Every job takes ``(spark, root)``: ``root`` is the folder holding the landed
tables as ``<name>.parquet``. Each returns a DataFrame; jobs that also write
(profile tables, snapshots, the recommendation log) say so in their docstring
and write under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridecast import schemas
from stridecast.operators.ranking import global_rank
from stridecast.plans import catalog as cat
from stridecast.plans import checks
from stridecast.plans import merchandising as merch
from stridecast.plans import metrics as mx
from stridecast.plans import product_profile as pp
from stridecast.plans import user_profile as up
from stridecast.plans.orders import product_orders as _product_orders
from stridecast.plans.orders import user_orders as _user_orders
from stridecast.session import materialize, state_folder
from stridecast.sources import sinks
from stridecast.sources.logs import LiveTables, given_folder, read_table, table_path, tables_id, tail_scan
from stridecast.streaming import landing


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- user profile -----------------------------------------------------------

def user_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Product views per user and sliding 15-minute window."""
    return up.user_pageviews(_t(spark, root, "clickstream"))


def user_intent_totals(spark: SparkSession, root: str) -> DataFrame:
    """Searches and cart adds per user and sliding 15-minute window."""
    return up.user_intent_totals(_t(spark, root, "clickstream"))


def user_category_interest(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user, sliding window and category."""
    return up.user_category_interest(_t(spark, root, "clickstream"))


def top_user_category(spark: SparkSession, root: str) -> DataFrame:
    """The most-clicked category per user and sliding window."""
    return up.top_user_category(_t(spark, root, "clickstream"))


def user_orders(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime order statistics and price sensitivity per user."""
    return _user_orders(_t(spark, root, "cart_updates"))


def product_orders(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime cart events per product."""
    return _product_orders(_t(spark, root, "cart_updates"))


def live_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per user at the default as-of time."""
    return up.live_user_profile(_t(spark, root, "clickstream"), _t(spark, root, "cart_updates"))


def _stored(profiles: DataFrame, root: str, name: str, schema) -> DataFrame:
    """Write profiles as the newest version of their table and return what was written."""
    spark = profiles.sparkSession
    table = state_folder(spark, f"{name}-{tables_id(root)}")
    return spark.read.schema(schema).parquet(sinks.write_batch(profiles, table, sinks.next_batch(spark, table)))


def store_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per user, written as the new version of the profile table."""
    return _stored(live_user_profile(spark, root), root, "user_profiles", schemas.USER_PROFILE)


def store_product_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per product, written as the new version of the profile table."""
    return _stored(live_product_profile(spark, root), root, "product_profiles", schemas.PRODUCT_PROFILE)


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every closed-window profile version of every user."""
    return up.user_profile_history(_t(spark, root, "clickstream"), _t(spark, root, "cart_updates"))


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """First ten users by id who have ordered, with their profiles."""
    return up.active_users(live_user_profile(spark, root))


def lookup_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of every user named in the recommendation log."""
    return up.lookup_user_profile(_t(spark, root, "clickstream"), _t(spark, root, "cart_updates"),
                                  _t(spark, root, "recommendation_log"))


# --- product profile and catalog --------------------------------------------

def live_product_profile(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per product with an inventory snapshot."""
    return pp.live_product_profile(_t(spark, root, "inventory_updates"), _t(spark, root, "cart_updates"),
                                   _t(spark, root, "product_metadata"))


def latest_product_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Latest metadata version of every product."""
    return pp.latest_metadata(_t(spark, root, "product_metadata"))


def lookup_product_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of every product named in the cart log."""
    cart = _t(spark, root, "cart_updates")
    return pp.lookup_product_profile(_t(spark, root, "inventory_updates"), cart, _t(spark, root, "product_metadata"),
                                     cart.select("productid").distinct())


def encode_product_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Live product profiles as keyed JSON messages, nulls kept."""
    return pp.encode_messages(live_product_profile(spark, root), "productid")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Compact catalog with effective prices."""
    return cat.product_catalog(live_product_profile(spark, root))


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """The numbered catalog listing."""
    return cat.catalog_listing(product_catalog(spark, root))


def price_qualified_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Guardrail list for a medium-sensitivity running shopper who spends about 100."""
    return cat.price_qualified_ranked(product_catalog(spark, root))


def qualified_for_users(spark: SparkSession, root: str) -> DataFrame:
    """Guardrail lists of every profiled user."""
    return cat.qualified_for_users(live_user_profile(spark, root), product_catalog(spark, root))


def promotion_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The three products most urgent to promote."""
    return cat.promotion_candidates(product_catalog(spark, root))


def top_product_prices(spark: SparkSession, root: str) -> DataFrame:
    """The ten live products with the highest effective price."""
    return cat.top_product_prices(live_product_profile(spark, root))


# --- snapshots and publishing ----------------------------------------------

def compact_inventory_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Latest inventory snapshot per product, written as a new snapshot.

    The snapshot id is the input's offset fingerprint, so compacting the same
    log again reads the snapshot that is there. Only a committed one counts: what
    an interrupted run left behind is written anew.
    """
    log = _t(spark, root, "inventory_updates")
    marks = sinks.offsets_fingerprint(log).first()["fingerprint"]
    digest = hashlib.sha256(f"{tables_id(root)}|{marks}".encode()).hexdigest()
    snapshot, folder = int(digest[:15], 16), state_folder(spark, "inventory_snapshots")
    if not sinks.is_committed(spark, folder, snapshot):
        sinks.write_batch(pp.latest_inventory(log), folder, snapshot)
    written = sinks.read_batches(spark, folder, schemas.INVENTORY_UPDATES)
    return written.where(F.col(sinks.BATCH_COLUMN) == snapshot).drop(sinks.BATCH_COLUMN)


def merchandising_report(spark: SparkSession, root: str) -> DataFrame:
    """Render the promotion report and append it to the recommendation log."""
    report = merch.merchandising_report(cat.promotion_candidates(product_catalog(spark, root)))
    return publish(spark, root, report, "merchandising_report")


def published_log(spark: SparkSession, root: str | LiveTables, job: str) -> str:
    """Where a job publishes: live tables have one log, which all jobs read.

    Over a plain folder, whose log is given, each job has a log to itself, so its result
    depends on that folder alone.
    """
    return root.published if isinstance(root, LiveTables) else state_folder(spark, f"{job}-published-{tables_id(root)}")


def recommendation_log(spark: SparkSession, root: str | LiveTables, job: str) -> DataFrame:
    """The recommendation log as a publishing job has to see it: with all that it published itself."""
    log = read_table(spark, root, "recommendation_log")
    if isinstance(root, LiveTables):
        return log
    own = sinks.read_batches(spark, published_log(spark, root, job), schemas.RECOMMENDATION_LOG)
    return log.unionByName(own.drop(sinks.BATCH_COLUMN))


def publish(spark: SparkSession, root: str | LiveTables, recs: DataFrame, job: str) -> DataFrame:
    """Append recommendation rows to the log and return them.

    Rows whose run already published something to their user are in the log and aren't
    added again, so a run can be repeated. The rows are computed once, so the clock and run
    id written are the ones returned.
    """
    folder = published_log(spark, root, job)
    rows = materialize(recs.select(*schemas.RECOMMENDATION.fieldNames()))
    known = sinks.read_batches(spark, folder, schemas.RECOMMENDATION_LOG)
    new = materialize(rows.join(known.select("run_id", "userid"), ["run_id", "userid"], "left_anti"))
    if not new.isEmpty():
        given = read_table(spark, given_folder(root), "recommendation_log").where("log_partition = 0").select("log_offset")
        end = given.unionByName(known.select("log_offset")).agg(F.max("log_offset")).first()[0] or 0
        placed = global_rank(new, [F.col("run_id"), F.col("userid")], "place").select(
            *schemas.RECOMMENDATION.fieldNames(), F.lit(0).alias("log_partition"), (F.lit(end) + F.col("place")).alias("log_offset"))
        sinks.write_batch(placed, folder, sinks.next_batch(spark, folder))
    return rows


# --- monitoring -------------------------------------------------------------

def user_kpis(spark: SparkSession, root: str) -> DataFrame:
    return mx.user_kpis(live_user_profile(spark, root))


def product_kpis(spark: SparkSession, root: str) -> DataFrame:
    return mx.product_kpis(live_product_profile(spark, root))


def users_by_price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return mx.users_by_price_sensitivity(live_user_profile(spark, root))


def users_by_active_category(spark: SparkSession, root: str) -> DataFrame:
    return mx.users_by_active_category(live_user_profile(spark, root))


def recommendations_by_agent(spark: SparkSession, root: str) -> DataFrame:
    return mx.recommendations_by_agent(_t(spark, root, "recommendation_log"))


def recommendations_total(spark: SparkSession, root: str) -> DataFrame:
    return mx.recommendations_total(_t(spark, root, "recommendation_log"))


def user_context_table(spark: SparkSession, root: str) -> DataFrame:
    return mx.user_context_table(live_user_profile(spark, root))


def product_context_table(spark: SparkSession, root: str) -> DataFrame:
    return mx.product_context_table(live_product_profile(spark, root))


def metrics_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every gauge; both profiles feed many gauges, so each is computed once."""
    return mx.metrics_snapshot(materialize(live_user_profile(spark, root)),
                               materialize(live_product_profile(spark, root)),
                               _t(spark, root, "recommendation_log"))


# --- data checks ------------------------------------------------------------

LOGS = ("clickstream", "cart_updates", "inventory_updates", "product_metadata", "recommendation_log")


def topic_volume(spark: SparkSession, root: str) -> DataFrame:
    return checks.topic_volume({name: _t(spark, root, name) for name in LOGS})


def profile_shape_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.profile_shape_check(live_user_profile(spark, root), live_product_profile(spark, root))


def tail_scan_cart_updates(spark: SparkSession, root: str) -> DataFrame:
    """The 20,000 newest records of every cart log partition."""
    return tail_scan(_t(spark, root, "cart_updates"), 20000)


# --- landing raw messages ---------------------------------------------------

def land_inbound(spark: SparkSession, root: str) -> str:
    """Land the inbound messages under ``root`` that are new; returns the landing folder."""
    source = table_path(root, "inbound_messages")
    out = state_folder(spark, "inbound-" + hashlib.sha256(source.encode()).hexdigest()[:16])
    landing.land_new(_t(spark, given_folder(root), "inbound_messages"), out)
    return out


def land_inbound_batch(spark: SparkSession, root: str) -> DataFrame:
    """Decode, quarantine and land the inbound batch; per-topic counts."""
    return landing.landing_report(spark, land_inbound(spark, root))


def _ingest(spark: SparkSession, root: str, table: str) -> DataFrame:
    return landing.landed(spark, land_inbound(spark, root), table).drop(sinks.BATCH_COLUMN)


def ingest_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Decoded clickstream messages appended to the landed click log."""
    return _ingest(spark, root, "clickstream")


def ingest_cart_updates(spark: SparkSession, root: str) -> DataFrame:
    """Decoded cart messages appended to the landed cart log."""
    return _ingest(spark, root, "cart_updates")


def ingest_inventory_updates(spark: SparkSession, root: str) -> DataFrame:
    """Decoded inventory messages appended to the landed inventory log."""
    return _ingest(spark, root, "inventory_updates")


def ingest_product_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Decoded metadata messages appended to the landed metadata log."""
    return _ingest(spark, root, "product_metadata")


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every undecodable message of the inbound batch with its reason."""
    return landing.quarantined(spark, land_inbound(spark, root))
