"""Readers for landed logs and snapshot tables.

Each log table is a topic landed row for row, carrying ``log_partition`` and
``log_offset``. Readers apply the declared schema so Parquet projection and
filter pushdown reach the scan.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridecast import schemas
from stridecast.session import materialize
from stridecast.sources import sinks


class LiveTables(NamedTuple):
    """A folder of landed tables, what has been landed since, and the log of everything published.

    Every batch job takes it in place of the folder and then sees all three.
    """

    root: str
    landed: str
    published: str


def given_folder(tables: str | LiveTables) -> str:
    """The folder of the given tables, without what was landed since."""
    return (tables.root if isinstance(tables, LiveTables) else tables).rstrip("/")


def tables_id(tables: str | LiveTables) -> str:
    """A short name for the folder of the tables; live tables have another one than their folder."""
    text = given_folder(tables) + (" live" if isinstance(tables, LiveTables) else "")
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def table_path(tables: str | LiveTables, name: str) -> str:
    return f"{given_folder(tables)}/{name}.parquet"


def read_table(spark: SparkSession, root: str | LiveTables, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    if isinstance(root, LiveTables):
        published = name == "recommendation_log"
        added = sinks.read_batches(spark, root.published if published else f"{root.landed}/{name}", schemas.TABLES[name],
                                   None if published else root.landed)
        return read_table(spark, root.root, name).unionByName(added.drop(sinks.BATCH_COLUMN))
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str | LiveTables, name: str, max_files: int | None = None) -> DataFrame:
    """The same table as a file stream: a single ``<name>*.parquet`` file, or the part
    files of a folder of that name.

    A micro-batch takes all new files, or at most ``max_files`` when given. Event-time
    windows close between micro-batches, so splitting a backlog makes rows late that
    are in time when it is read at once.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{given_folder(root)}/{name}*.parquet")


def tail_scan(log: DataFrame, lookback: int = 20000, buckets: int = 4096) -> DataFrame:
    """The ``lookback`` most recent records of every log partition, rows unchanged.

    Offsets have gaps, so the tail is counted in rows, exactly. Ranking a whole
    log partition in one task does not scale, so the cut-off is found with
    aggregates over the two position columns: offsets are bucketed into
    ``buckets`` equal ranges per log partition, bucket counts are summed from
    the top, and the bucket where the running count reaches ``lookback`` is
    the edge. That one-row-per-log-partition table becomes offset filters of the
    scan, which reads the full rows of the tail once; only these (at most
    ``lookback`` rows plus one bucket per log partition) are shuffled and ranked
    per bucket.
    """
    pos = log.select("log_partition", "log_offset")
    span = pos.groupBy("log_partition").agg(F.min("log_offset").alias("_lo"), F.max("log_offset").alias("_hi"))
    width = F.greatest(F.lit(1.0), (F.col("_hi") - F.col("_lo") + 1) / F.lit(float(buckets)))
    bucket = F.least(F.lit(buckets - 1), F.floor((F.col("log_offset") - F.col("_lo")) / width)).cast("int")
    counts = (pos.join(span, "log_partition").withColumn("_b", bucket)
              .groupBy("log_partition", "_b").agg(F.count(F.lit(1)).alias("_n")))
    from_top = Window.partitionBy("log_partition").orderBy(F.col("_b").desc())
    counts = counts.withColumn("_above", F.sum("_n").over(from_top) - F.col("_n"))
    # The lowest bucket still needed, and how many rows lie above it.
    edge = (counts.where(F.col("_above") < lookback).groupBy("log_partition")
            .agg(F.min(F.struct("_b", "_above")).alias("_e"))
            .select("log_partition", F.col("_e._b").alias("_edge"), F.col("_e._above").alias("_kept")))
    edge = materialize(edge.join(span, "log_partition"))
    # One literal bound per log partition lets Parquet skip older data; it may admit a little of the bucket below.
    bounds = edge.select("log_partition", F.floor(F.col("_lo") + F.col("_edge") * width - 1).alias("from")).collect()
    recent = reduce(or_, [(F.col("log_partition") == row["log_partition"]) & (F.col("log_offset") >= row["from"])
                          for row in bounds], F.lit(False))
    tail = log.where(recent).join(edge, "log_partition").withColumn("_b", bucket).where(F.col("_b") >= F.col("_edge"))
    order = Window.partitionBy("log_partition", "_b").orderBy(F.col("log_offset").desc())
    kept = (tail.withColumn("_r", F.row_number().over(order))
            .where((F.col("_b") > F.col("_edge")) | (F.col("_r") <= F.lit(lookback) - F.col("_kept"))))
    return kept.select(*log.columns)


def replay_scan(log: DataFrame, key: str = "productid") -> DataFrame:
    """The whole log from the start, without rows whose key is missing."""
    return log.where(F.col(key).isNotNull())
