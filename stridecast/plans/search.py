"""Product search: documents, a text encoder, the index, and similarity queries.

The default encoder is feature hashing over word tokens: each token counts
in one of ``dim`` buckets chosen by a hash, and the vector is L2-normalised,
so cosine similarity rewards shared words. It runs as Spark ML transformers in
the JVM. A caller with a trained model can pass any encoder that adds a vector
column (for example through an iterator pandas UDF) instead; documents and
queries must always go through the same encoder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.functions.labels import price_tier
from stridecast.functions.text import money
from stridecast.operators import vectors
from stridecast.plans.product_profile import latest_inventory, latest_metadata

EMBED_DIM = 256
DEFAULT_CATEGORY = "lifestyle"
TOP_K = 5

# An encoder adds a vector column: (frame, text column, output column) -> frame.
Encoder = Callable[[DataFrame, str, str], DataFrame]


def _none(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def product_documents(metadata: DataFrame, inventory: DataFrame) -> DataFrame:
    """One searchable document per product with metadata, joined to its current inventory row."""
    meta = latest_metadata(metadata).select("productid", "name", "description", "attributes", "avg_rating")
    inv = latest_inventory(inventory).select(
        "productid", F.lit(True).alias("_has_inv"), F.col("category").alias("_inv_category"),
        F.col("price").alias("_inv_price"), F.col("sale_price").alias("_sale_price"),
        F.col("on_sale").alias("_on_sale"))
    rows = meta.join(inv, "productid", "left")
    category = F.when(F.col("_has_inv"), F.col("_inv_category")).otherwise(F.lit(DEFAULT_CATEGORY))
    price = F.coalesce(F.col("_inv_price"), F.lit(0.0))
    on_sale = F.coalesce(F.col("_on_sale"), F.lit(False))
    rows = rows.select("productid", "name", "description", "attributes", "avg_rating",
                       category.alias("category"), price.alias("_price"), on_sale.alias("_on_sale"),
                       "_sale_price")
    sale = (F.when(F.col("_on_sale") & F.col("_sale_price").isNotNull() & (F.col("_sale_price") != 0),
                   F.concat(F.lit("On sale at $"), money("_sale_price"), F.lit(" (from $"), money("_price"),
                            F.lit(").")))
             .otherwise(F.concat(F.lit("Priced at $"), money("_price"), F.lit("."))))
    tier = price_tier(F.col("_price"))
    document = F.concat(
        _none(F.col("name")), F.lit(": "), _none(F.col("description")), F.lit(". Category: "),
        _none(F.col("category")), F.lit(". Price tier: "), tier, F.lit(". "), sale,
        F.lit(" Attributes: "), F.coalesce(F.array_join("attributes", ", "), F.lit("")), F.lit("."))
    return rows.select("productid", "name", "category", tier.alias("price_tier"),
                       F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
                       document.alias("document"))


def hashing_encoder(dim: int = EMBED_DIM) -> Encoder:
    """Feature hashing of lower-cased word tokens with Spark ML transformers, L2-normalised.

    Tokenizing, hashing and normalising run in the JVM per row; the result is
    an ``array<float>`` column.
    """
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    def encode(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
        tmp_text, tmp_tok, tmp_tf, tmp_norm = "_enc_text", "_enc_tokens", "_enc_tf", "_enc_norm"
        staged = df.withColumn(tmp_text, F.coalesce(F.col(text_col), F.lit("")))
        staged = RegexTokenizer(inputCol=tmp_text, outputCol=tmp_tok, pattern=r"[^\p{L}\p{N}]+",
                                gaps=True, toLowercase=True, minTokenLength=1).transform(staged)
        staged = HashingTF(inputCol=tmp_tok, outputCol=tmp_tf, numFeatures=dim).transform(staged)
        staged = Normalizer(inputCol=tmp_tf, outputCol=tmp_norm, p=2.0).transform(staged)
        return (staged.withColumn(out_col, vector_to_array(F.col(tmp_norm), dtype="float32"))
                .drop(tmp_text, tmp_tok, tmp_tf, tmp_norm))
    return encode


def embed_text(df: DataFrame, text_col: str, out_col: str = "embedding",
               encoder: Encoder | None = None) -> DataFrame:
    """Add a vector column for ``text_col`` with the given (or default hashing) encoder."""
    enc = encoder or hashing_encoder()
    return enc(df, text_col, out_col)


def build_product_index(metadata: DataFrame, inventory: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """Documents with filterable fields and an embedding per product."""
    return embed_text(product_documents(metadata, inventory), "document", "embedding", encoder)


def index_summary(documents: DataFrame) -> DataFrame:
    """Products indexed and the sorted distinct non-null categories."""
    return documents.agg(F.count(F.lit(1)).alias("products_indexed"),
                         F.array_sort(F.collect_set("category")).alias("categories"))


def search(index: DataFrame, queries: DataFrame, k: int = TOP_K, *, in_category: bool = False,
           fallback: bool = False, encoder: Encoder | None = None) -> DataFrame:
    """Top-k indexed products per query by cosine.

    ``queries`` has ``query_id``, ``query`` and, for category search,
    ``category``. With ``in_category`` the index is filtered to the query's
    category before ranking; ``fallback`` answers queries whose category has no
    products from the whole index instead. Returns query_id, rank, productid,
    name, category, price_tier and similarity_score (rounded to 3 places).
    """
    q = embed_text(queries, "query", "_qvec", encoder)
    idx = vectors.usable(index, "embedding", None)
    if in_category:
        hits = vectors.top_k_cosine(q, idx, k, query_key="query_id", cand_key="productid",
                                    query_vec="_qvec", cand_vec="embedding", group="category")
        if fallback:
            missing = q.join(hits.select("query_id").distinct(), "query_id", "left_anti")
            extra = vectors.top_k_cosine(missing, idx, k, query_key="query_id", cand_key="productid",
                                         query_vec="_qvec", cand_vec="embedding")
            hits = hits.unionByName(extra)
    else:
        hits = vectors.top_k_cosine(q, idx, k, query_key="query_id", cand_key="productid",
                                    query_vec="_qvec", cand_vec="embedding")
    meta = index.select("productid", "name", "category", "price_tier")
    return (hits.join(meta, hits["neighbor"] == meta["productid"])
            .select("query_id", "rank", "productid", "name", "category", "price_tier",
                    F.round("similarity", 3).alias("similarity_score")))


def nearest_by_vector(vecs: DataFrame, k: int = TOP_K, groups: DataFrame | None = None) -> DataFrame:
    """Every usable product's k most similar other products, optionally within its group."""
    rows = vectors.usable(vecs, "embedding", 64)
    group = None
    if groups is not None:
        rows = rows.join(groups.where(F.col("group").isNotNull()), "productid")
        group = "group"
    hits = vectors.top_k_cosine(rows, rows, k, query_key="productid", cand_key="productid",
                                query_vec="embedding", cand_vec="embedding", group=group,
                                exclude_self=True)
    return hits.select("productid", F.col("rank").alias("neighbor_rank"),
                       F.col("neighbor").alias("neighbor_productid"),
                       F.round("similarity", 3).alias("similarity"))


def approx_nearest_by_vector(vecs: DataFrame, k: int = TOP_K, cluster_rows: int = 1024,
                             probes: int | None = None) -> DataFrame:
    rows = vectors.usable(vecs, "embedding", 64)
    hits = vectors.approx_top_k_cosine(rows, k, key="productid", vec="embedding",
                                       cluster_rows=cluster_rows, probes=probes)
    return hits.select("productid", F.col("rank").alias("neighbor_rank"),
                       F.col("neighbor").alias("neighbor_productid"),
                       F.round("similarity", 3).alias("similarity"))
