"""Mixing sources to target weights by Pareto order sampling.

Every source gets a number of words to contribute. Whole copies that each of its
documents certainly gets are allocated first; the rest is a sample of a fixed
number of words, taken in the order of random odds divided by inclusion odds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridecast.llm.columns import attach, uniform_hash, word_count
from stridecast.session import materialize

# Slices of a source's sampling order whose words are summed before single
# documents of one slice are put in order.
SLICES = 4096


def source_targets(totals: DataFrame, weights: tuple[float, ...], most_copies: float) -> DataFrame:
    """Share all words among sources by weight, none above ``most_copies`` times its own.

    ``totals`` has one row per source (source, source_size). Sources take the weights
    in turn, in code-point order with null last. What a capped source can't take goes
    to the others by weight: each uncapped source gets the same words per weight, a
    level found from running sums over sources ordered by where they reach their cap.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level")))
                        .over(whole)["level"])
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("weight") * F.col("level")), "cap").alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, seed: str = "mix") -> DataFrame:
    """Number of copies the mix takes of each document.

    Returns one row per input row: doc_id, size (words), source_size, target (words
    its source should contribute), copies and taken (copies times size). The words
    taken from a source differ from its target by less than its documents can fill.
    Documents without words are never taken; a null source is a source of its own.
    The choice depends on ids and the seed alone, so reruns agree. An empty table
    gives an empty result. Other columns are not read.
    """
    sizes = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")))
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = source_targets(totals, weights, most_copies)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # Rounding must not turn a full number of copies into one less and a sample of all.
    certain = F.floor(copies + 1e-9)
    targets = targets.withColumn("certain", certain).withColumn("odds", F.greatest(copies - certain, F.lit(0.0)))

    draw = uniform_hash(F.col("doc_id"), seed)
    rank = draw / (1 - draw) * (1 - F.col("odds")) / F.col("odds")
    ranked = materialize(attach(sizes, targets, "source")
                         .withColumn("rank", F.when((F.col("odds") > 0) & (F.col("size") > 0), rank)))
    chosen = _fill(ranked.where("rank IS NOT NULL")
                   .select("source", "doc_id", "size", "rank", (F.col("odds") * F.col("source_size")).alias("wanted")))
    chosen = chosen.withColumnRenamed("source", "_source")
    picked = (F.col("rank") < F.col("until")) | F.coalesce(
        (F.col("rank") == F.col("closing.rank")) & (F.col("doc_id").eqNullSafe(F.col("closing.doc_id"))), F.lit(False))
    total = F.col("certain") + F.coalesce(picked, F.lit(False)).cast("int")
    return (ranked.join(materialize(chosen), F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("copies", total.cast("int"))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def _fill(ranked: DataFrame) -> DataFrame:
    """Where the sample of each source ends: ranks below ``until`` are in, and one closing document.

    Words are summed by slice of the order first, so only the documents of the slice
    in which the wanted number is reached are put in order one by one.
    """
    ranked = ranked.withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES))
    slices = ranked.groupBy("source", "wanted", "slice").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("slice")
    last = materialize(
        slices.withColumn("through", F.sum("words").over(upto))
        .withColumn("before", F.col("through") - F.col("words"))
        .where("before <= wanted AND through > wanted")
        .select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), "before"))
    inside = ranked.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
    one_by_one = Window.partitionBy("source").orderBy("rank", "doc_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    ends = (inside.withColumn("through", F.col("before") + F.sum("size").over(one_by_one))
            .groupBy("source", "wanted")
            .agg(F.min(F.when(F.col("through") > F.col("wanted"), F.col("rank"))).alias("until"),
                 F.coalesce(F.max(F.when(F.col("through") <= F.col("wanted"), F.col("through"))),
                            F.min("before")).alias("filled")))
    ends = materialize(ends.select(F.col("source").alias("_source"), "until",
                                   (F.col("wanted") - F.col("filled")).alias("missing")))
    # The document whose size comes closest to what is still missing closes the sample.
    off = F.abs(F.col("size") - F.col("missing"))
    closing = F.min(F.when(off < F.col("missing"), F.struct(off.alias("off"), "rank", "doc_id")))
    return (ranked.join(ends, F.col("source").eqNullSafe(F.col("_source")))
            .where("rank >= until").groupBy("source", "until").agg(closing.alias("closing")))


def take_copies(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    copies = (mix.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
              .withColumnRenamed("doc_id", "_mixed_id"))
    return (docs.join(copies, F.col(id_col).eqNullSafe(F.col("_mixed_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[docs[c] for c in docs.columns]))
