"""Idempotent writers for append-only logs on plain Parquet.

Without a table format, idempotence comes from addressing. Every write of a
batch lands in a new ``batch_id=<id>/attempt=<time-id>`` folder and is then
committed by a small marker under ``_commits``; readers take, per batch, only
the newest committed attempt. A batch replayed after a failure therefore
supersedes its earlier attempt instead of adding rows twice, a half-written
attempt is never read, and nothing is ever deleted or overwritten. Keyed
tables are in ``sources/keyed.py``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMITS = "_commits"
_COMMIT_SCHEMA = "b string, a string"


def new_attempt() -> str:
    """A name that sorts after every earlier attempt: nanosecond clock plus a random tag."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, table_path: str, batch_id: int | str) -> str:
    """Write one attempt of a batch and commit it; returns the attempt folder."""
    base = table_path.rstrip("/")
    attempt = new_attempt()
    folder = f"{base}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}"
    df.write.mode("errorifexists").parquet(folder)
    marker = df.sparkSession.createDataFrame([(str(batch_id), attempt)], _COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{base}/{COMMITS}/{ATTEMPT_COLUMN}={attempt}")
    return folder


def write_together(tables: dict[str, DataFrame], folder: str, batch_id: int) -> None:
    """Write a batch of several tables under ``folder`` with one commit: all of them count, or none."""
    base, attempt = folder.rstrip("/"), new_attempt()
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{base}/{name}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
    marker = rows.sparkSession.createDataFrame([(str(batch_id), attempt)], _COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{base}/{COMMITS}/{ATTEMPT_COLUMN}={attempt}")


def _committed(spark: SparkSession, base: str) -> DataFrame:
    try:
        commits = spark.read.schema(f"{_COMMIT_SCHEMA}, {ATTEMPT_COLUMN} string").parquet(f"{base}/{COMMITS}")
    except AnalysisException:
        return spark.createDataFrame([], _COMMIT_SCHEMA)
    return commits.groupBy("b").agg(F.max("a").alias("a"))


def read_batches(spark: SparkSession, table_path: str, schema: T.StructType, commits: str | None = None) -> DataFrame:
    """All committed batches of a table with their ``batch_id``; empty before the first commit.

    ``commits`` names the folder of a table that was written together with others.
    """
    base = table_path.rstrip("/")
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True),
                                               T.StructField(ATTEMPT_COLUMN, T.StringType(), True)])
    try:
        rows = spark.read.schema(full).parquet(base)
    except AnalysisException:
        return spark.createDataFrame([], T.StructType(list(full.fields)[:-1]))
    latest = _committed(spark, (commits or base).rstrip("/"))
    kept = rows.join(latest, (rows[BATCH_COLUMN].cast("string") == latest["b"]) & (rows[ATTEMPT_COLUMN] == latest["a"]),
                     "left_semi")
    return kept.drop(ATTEMPT_COLUMN)


def next_batch(spark: SparkSession, table_path: str) -> int:
    """The id after the newest committed batch."""
    newest = _committed(spark, table_path.rstrip("/")).agg(F.max(F.col("b").cast("long"))).first()[0]
    return 0 if newest is None else newest + 1


def is_committed(spark: SparkSession, table_path: str, batch_id: int | str) -> bool:
    """Whether a complete attempt of the batch exists."""
    return not _committed(spark, table_path.rstrip("/")).where(F.col("b") == str(batch_id)).isEmpty()


def offsets_fingerprint(log: DataFrame) -> DataFrame:
    """One row identifying a log's content by its per-partition high-water marks.

    Used as the batch id of a recomputation: the same input gives the same id,
    so writing the result again replaces it.
    """
    marks = log.groupBy("log_partition").agg(F.max("log_offset").alias("hi"), F.count(F.lit(1)).alias("n"))
    return marks.agg(F.lower(F.hex(F.bit_xor(F.xxhash64("log_partition", "hi", "n")))).alias("fingerprint"))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet dataset exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
