"""Deliver history as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ordered_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The files of a folder as a stream of one file per micro-batch, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
