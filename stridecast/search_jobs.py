"""Batch jobs for search, nearest neighbours and recommendations over landed tables.

Each job takes ``(spark, root)`` like those in :mod:`stridecast.jobs`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridecast import jobs, schemas
from stridecast.plans import merchandising as merch
from stridecast.plans import recommend as rec
from stridecast.plans import search
from stridecast.plans.catalog import promotion_candidates
from stridecast.plans.product_index import StoredIndex, read_index, search_index, write_index
from stridecast.plans.text_vectors import train_text_vectors
from stridecast.session import materialize, state_folder
from stridecast.sources import sinks
from stridecast.sources.logs import LiveTables, read_table, tables_id

INDEX_BUILD = schemas.struct_of(("folder", schemas.T.StringType()))


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def product_documents(spark: SparkSession, root: str) -> DataFrame:
    """One searchable text per product with metadata."""
    return search.product_documents(_t(spark, root, "product_metadata"), _t(spark, root, "inventory_updates"))


def stored_index(spark: SparkSession, root: str | LiveTables) -> StoredIndex:
    """The written search index over the current metadata and inventory; built first if these have changed."""
    marks = [sinks.offsets_fingerprint(_t(spark, root, name)).first()["fingerprint"] for name in ("product_metadata", "inventory_updates")]
    table, build = state_folder(spark, f"product_index-{tables_id(root)}"), int(hashlib.sha256("|".join(map(str, marks)).encode()).hexdigest()[:15], 16)
    builds = sinks.read_batches(spark, f"{table}/builds", INDEX_BUILD).where(F.col(sinks.BATCH_COLUMN) == build)
    done = builds.first()
    if done is None:
        folder = f"{table}/index-{sinks.new_attempt()}"
        documents = materialize(product_documents(spark, root))
        encoder = train_text_vectors(documents)
        write_index(search.embed_text(documents, "document", encoder=encoder), encoder, folder)
        # The new index counts once it is complete; who searches the old one isn't disturbed.
        sinks.write_batch(spark.createDataFrame([(folder,)], INDEX_BUILD), f"{table}/builds", build)
        return read_index(spark, folder)
    return read_index(spark, done["folder"])


def build_product_index(spark: SparkSession, root: str) -> DataFrame:
    """The search index of the latest rows, written as a table by cluster of its vectors."""
    return stored_index(spark, root).products.drop("cluster")


def index_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products indexed and their categories."""
    return search.index_summary(product_documents(spark, root))


def user_search_query(spark: SparkSession, root: str) -> DataFrame:
    """Per profiled user, the product search query built from spend, interest and behaviour."""
    return rec.user_search_query(jobs.live_user_profile(spark, root))


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    """Vectors for every product document and every user search query, from one encoder."""
    docs = product_documents(spark, root).select(F.lit("product").alias("kind"), F.col("productid").alias("id"),
                                                 F.col("document").alias("text"))
    queries = user_search_query(spark, root).select(F.lit("query").alias("kind"),
                                                    F.col("userid").cast("string").alias("id"),
                                                    F.col("search_query").alias("text"))
    return search.embed_text(docs.unionByName(queries), "text", encoder=stored_index(spark, root).encoder)


def _user_queries(spark: SparkSession, root: str, with_category: bool) -> tuple[DataFrame, DataFrame]:
    """(users with a query id, distinct queries). Identical queries are searched once."""
    profiles = jobs.live_user_profile(spark, root)
    users = profiles.select("userid", rec.search_query().alias("search_query"),
                            F.col("active_interest_category").alias("category"))
    parts = ["search_query", "category"] if with_category else ["search_query"]
    users = materialize(users.withColumn("query_id", F.sha2(F.concat_ws("\u0001", *parts), 256)))
    queries = (users.select("query_id", F.col("search_query").alias("query"), "category")
               .dropDuplicates(["query_id"]))
    return users, queries


def _per_user(users: DataFrame, hits: DataFrame) -> DataFrame:
    return (users.select("userid", "query_id").join(hits, "query_id")
            .select("userid", "rank", "productid", "name", "category", "price_tier", "similarity_score"))


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the five indexed products most similar to their search query."""
    users, queries = _user_queries(spark, root, with_category=False)
    return _per_user(users, search_index(stored_index(spark, root), queries))


def similar_products_in_category(spark: SparkSession, root: str, fallback: bool = False) -> DataFrame:
    """Per user, the five most similar products of their interest category.

    With ``fallback``, users whose category has no products get those of the whole catalog.
    """
    users, queries = _user_queries(spark, root, with_category=True)
    return _per_user(users, search_index(stored_index(spark, root), queries, in_category=True, fallback=fallback))


def nearest_products_by_vector(spark: SparkSession, root: str) -> DataFrame:
    """For every product, its five most similar other products by stored embedding."""
    return search.nearest_by_vector(_t(spark, root, "product_vectors"))


def nearest_products_in_category_by_vector(spark: SparkSession, root: str) -> DataFrame:
    """Five most similar products of the same catalog category, filtered before ranking."""
    groups = product_documents(spark, root).select("productid", F.col("category").alias("group"))
    return search.nearest_by_vector(_t(spark, root, "product_vectors"), groups=groups)


def approx_nearest_products(spark: SparkSession, root: str) -> DataFrame:
    """Approximate five nearest products, searching a few k-means clusters per product."""
    return search.approx_nearest_by_vector(_t(spark, root, "product_vectors"))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return jobs.product_catalog(spark, root)


def recommend(spark: SparkSession, root: str) -> DataFrame:
    """One product per eligible user."""
    return rec.recommend(jobs.live_user_profile(spark, root), _catalog(spark, root), stored_index(spark, root))


def candidate_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible user, products both similar and price-qualified."""
    return rec.candidate_overlap(jobs.live_user_profile(spark, root), _catalog(spark, root),
                                 stored_index(spark, root))


def recommendation_text(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible user's pick in five lines."""
    return rec.recommendation_text(recommend(spark, root))


def unserved_users(spark: SparkSession, root: str) -> DataFrame:
    """Eligible users not yet given a personal recommendation."""
    return rec.unserved_users(jobs.live_user_profile(spark, root), _t(spark, root, "recommendation_log"))


def full_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Personal picks and the merchandising report in one run, tagged full_crew, published."""
    now = F.current_timestamp()
    picks = rec.as_recommendation_rows(recommendation_text(spark, root), "full_crew", run_key=now, clock=now)
    report = merch.merchandising_report(promotion_candidates(_catalog(spark, root)), run_key=now, clock=now,
                                        agent_type="full_crew")
    return jobs.publish(spark, root, picks.unionByName(report), "full_recommendations")


def publish_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Publish a pick to every eligible user who wasn't served yet; returns all that was published for these tables."""
    job = "publish_recommendations"
    users = jobs.live_user_profile(spark, root)
    waiting = rec.unserved_users(users, jobs.recommendation_log(spark, root, job))
    picks = rec.recommend(materialize(users.join(waiting, "userid", "left_semi")), _catalog(spark, root), stored_index(spark, root))
    jobs.publish(spark, root, rec.as_recommendation_rows(rec.recommendation_text(picks), "personalization"), job)
    return sinks.read_batches(spark, jobs.published_log(spark, root, job), schemas.RECOMMENDATION_LOG).drop(sinks.BATCH_COLUMN)
