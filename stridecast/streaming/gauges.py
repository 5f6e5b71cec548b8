"""Monitoring gauges kept current from changed profiles alone.

Totals are sums, so a refresh takes off what the changed profiles counted for before and adds
what they count for now. The series gets every total at each refresh, but the gauges of single
users and products only when their profile changes; a gauge that no longer exists ends with a
null value. :func:`latest_snapshot` puts the whole snapshot together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridecast import schemas
from stridecast.functions.labels import effective_price
from stridecast.plans import metrics as mx
from stridecast.session import materialize
from stridecast.sources import keyed, sinks

# Sums of decimals come out the same after any adding and taking off.
AMOUNT = schemas.T.DecimalType(38, 10)
MEANS = ("avg_order_price_all", "avg_effective_product_price")
COUNTS = ("live_users_total", "valid_user_profiles_total", "live_products_total", "low_stock_products_total",
          "products_on_sale_total")
_S, _L = schemas.T.StringType(), schemas.T.LongType()
SUMS = schemas.struct_of(("metric", _S), ("label", _S), ("label_value", _S), ("amount", AMOUNT), ("weight", _L))
# With the last batch of either profile table that the totals include.
TOTALS = schemas.T.StructType([*SUMS.fields, *schemas.struct_of(("users", _L), ("products", _L)).fields])
SERIES = schemas.struct_of(("metric", _S), ("labels", schemas.T.MapType(_S, _S)), ("value", schemas.T.DoubleType()),
                           ("as_of", schemas.T.TimestampType()))
PROFILES = {"users": (schemas.USER_PROFILE, "userid"), "products": (schemas.PRODUCT_PROFILE, "productid")}


def _part(metric: str, amount: Column, weight: Column, label: str | None = None, value: Column | None = None) -> Column:
    return F.struct(F.lit(metric), F.lit(label).cast("string"), F.lit(value).cast("string"), amount.cast(AMOUNT),
                    weight.cast("long")).cast(SUMS)


def _count(metric: str, counts: Column | bool = True, label: str | None = None, value: str | None = None) -> Column:
    return _part(metric, F.when(F.lit(counts), 1).otherwise(0), F.lit(0), label, value and F.col(value))


def _mean(metric: str, price: Column) -> Column:
    price = price.try_cast(AMOUNT)
    return _part(metric, F.coalesce(price, F.lit(0)), F.when(price.isNotNull(), 1).otherwise(0))


def summands(users: DataFrame, products: DataFrame) -> DataFrame:
    """What each profile adds to the totals; prices that no decimal holds are left out of the means."""
    valid = F.col("price_sensitivity") != "unknown"
    of_users = [_count("live_users_total"), _count("valid_user_profiles_total", valid),
                _mean("avg_order_price_all", F.when(valid & (F.col("avg_order_price") != 0), F.col("avg_order_price"))),
                _count("users_by_price_sensitivity", label="price_sensitivity", value="price_sensitivity"),
                _count("users_by_active_category", label="category", value="active_interest_category")]
    of_products = [_count("live_products_total"), _count("low_stock_products_total", F.col("stock_trend") == "low"),
                   _count("products_on_sale_total", F.col("on_sale")), _mean("avg_effective_product_price", effective_price())]
    return users.select(F.inline(F.array(*of_users))).unionByName(products.select(F.inline(F.array(*of_products))))


def _as_gauges(totals: DataFrame) -> DataFrame:
    """Totals as (metric, labels, value); a label that nothing has any more gets a null value."""
    mean = F.when(F.col("weight") > 0, F.col("amount").cast("double") / F.col("weight")).otherwise(0.0)
    value = (F.when(F.col("metric").isin(*MEANS), mean)
             .when(F.col("label").isNull() | (F.col("amount") != 0), F.col("amount").cast("double")))
    labels = F.when(F.col("label").isNull(), F.create_map().cast("map<string,string>")).otherwise(F.create_map("label", "label_value"))
    return totals.select("metric", labels.alias("labels"), value.alias("value"))


def refresh(spark: SparkSession, tables: dict[str, str], recommendations: DataFrame, folder: str) -> None:
    """Append the gauges to the series in ``folder``.

    ``tables`` has the keyed profile tables of ``users`` and ``products``. Series and totals
    are committed together. The profiles that they count are brought up to date only by the
    next refresh, from the same changes, so one that was interrupted is simply run again.
    """
    batch = sinks.next_batch(spark, folder)
    totals = materialize(sinks.read_batches(spark, f"{folder}/totals", TOTALS, folder)
                         .where(F.col(sinks.BATCH_COLUMN) == batch - 1).select(TOTALS.fieldNames()))
    included = totals.first()
    before, now, newest = {}, {}, {}
    for kind, (schema, key) in PROFILES.items():
        table, counted = tables[kind], f"{folder}/counted/{kind}"
        mark, stored = included[kind] if included else -1, keyed.last_batch(spark, counted)
        if stored < mark:
            keyed.upsert(keyed.changed_rows(spark, table, schema, key, stored, mark), counted, key, mark)
        newest[kind] = keyed.last_batch(spark, table)
        now[kind] = materialize(keyed.changed_rows(spark, table, schema, key, mark, newest[kind]))
        before[kind] = materialize(keyed.read(spark, counted, schema, key, keys=now[kind]))
    off = summands(**before).withColumns({name: -F.col(name) for name in ("amount", "weight")})
    always = spark.range(1).select(F.inline(F.array(*[_part(name, F.lit(0), F.lit(0)) for name in COUNTS + MEANS])))
    summed = materialize(totals.select(SUMS.fieldNames()).unionByName(summands(**now)).unionByName(off).unionByName(always)
                         .groupBy("metric", "label", "label_value")
                         .agg(F.sum("amount").cast(AMOUNT).alias("amount"), F.sum("weight").alias("weight")))
    ended = mx.profile_gauges(**before).withColumn("value", F.lit(None).cast("double"))
    single = (mx.profile_gauges(**now).unionByName(ended).groupBy("metric", F.map_entries("labels").alias("labels"))
              .agg(F.max("value").alias("value")).withColumn("labels", F.map_from_entries("labels")))
    gauges = _as_gauges(summed).unionByName(single).unionByName(mx.recommendation_gauges(recommendations))
    kept = summed.where("label IS NULL OR amount <> 0").withColumns({kind: F.lit(newest[kind]).cast("long") for kind in PROFILES})
    sinks.write_together({"series": gauges.withColumn("as_of", F.current_timestamp()), "totals": kept}, folder, batch)


def read_series(spark: SparkSession, folder: str) -> DataFrame:
    """All that refreshes appended: metric, labels, value and as_of."""
    return sinks.read_batches(spark, f"{folder}/series", SERIES, folder).select(SERIES.fieldNames())


def latest_snapshot(series: DataFrame) -> DataFrame:
    """The newest value of every gauge that still exists; for an earlier time, filter the series by ``as_of`` first."""
    newest = series.groupBy("metric", F.map_entries("labels").alias("labels")).agg(F.max_by("value", "as_of").alias("value"))
    return newest.where("value IS NOT NULL").withColumn("labels", F.map_from_entries("labels"))
