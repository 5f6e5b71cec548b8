"""Removal of passages that occur earlier in the corpus, by suffix arrays over shards.

A shard holds the segments of all documents whose windows share an anchor (see
``anchors``), so equal windows always meet in one shard. Segments whose anchor occurs
once can't repeat anything and are left out; equal segments are sorted once, for
their first occurrence. In each shard a suffix array with its common prefixes finds
the windows that also start earlier.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from stridecast.llm.anchors import RollingHash, segments
from stridecast.llm.columns import attach
from stridecast.llm.suffix_array import common_prefixes, suffix_array
from stridecast.session import materialize

ANCHOR = 40
# Segments sorted together; about 140 bytes each.
SHARD = 8000
# An anchor may fill half a shard. With more different segments than that, its windows
# are looked up one by one by their own hash.
CROWDED = SHARD // 2
SPANS = ArrayType(StructType().add("start", LongType()).add("end", LongType()))
CUT = StructType().add("spans", SPANS).add("kept", BinaryType())


def _segment_rows(docs: DataFrame, length: int) -> DataFrame:
    """One row per segment of every text."""
    def split(batches):
        for batch in batches:
            ids, parts = batch.column(0), [segments(text.as_py(), length, min(ANCHOR, length)) for text in batch.column(1)]
            sizes = np.array([len(part.start) for part in parts], np.int64)
            columns = [np.concatenate([getattr(part, name) for part in parts])
                       for name in ("anchor", "start", "windows", "content")]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), *map(pa.array, columns)],
                ["doc_id", "anchor", "start", "windows", "content"])
    return docs.mapInArrow(split, "doc_id long, anchor long, start long, windows long, content long")


def _sort_shard(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Byte ranges covered by windows that start earlier in the shard."""
    rows = rows.sort_values(["doc_id", "start"])
    texts = [np.frombuffer(data, np.uint8) for data in rows["bytes"]]
    sizes = np.array([len(text) for text in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    # Segments end in a 1, the whole in a 0; bytes are raised above both.
    text = np.ones(int(sizes.sum()) + len(sizes) + 1, np.int64)
    for begin, part in zip(begins, texts):
        text[begin:begin + len(part)] = part.astype(np.int64) + 2
    text[-1] = 0
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order)[order] < length) - 1
    first = np.minimum.reduceat(order, np.flatnonzero(np.diff(group, prepend=-1)))
    # Rows are in corpus order, so the earliest occurrence is the one that stands first in the shard's text.
    earlier = np.zeros(len(text), bool)
    earlier[order] = first[group] < order
    # A string that runs into the next segment isn't one of the corpus.
    for end in begins + sizes:
        earlier[end - length + 1:end + 1] = False
    edges = np.flatnonzero(np.diff(earlier.astype(np.int8), prepend=0, append=0))
    begin, end = edges[::2], edges[1::2]
    row = np.searchsorted(begins, begin, "right") - 1
    start = rows["start"].to_numpy()[row] + begin - begins[row]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row], "start": start,
                         "end": start + (end - begin) + length - 1})


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Byte ranges (doc_id, start, end) that together cover every window that also starts earlier.

    ``docs`` has doc_id and text (bytes).
    """
    anchors = _segment_rows(docs, length).groupBy("anchor").count().where("count > 1").select("anchor")
    shared = materialize(_segment_rows(docs, length).join(materialize(anchors), "anchor"))
    contents = materialize(shared.groupBy("anchor", "content", "windows").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")))

    key = F.struct("anchor", "content", "windows")
    copies = (attach(shared.withColumn("same", key), contents.where("n > 1").select(key.alias("same"), "first"), "same")
              .where("first IS NOT NULL AND (doc_id <> first.doc_id OR start <> first.start)")
              .select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")))

    rivals = materialize(contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("rivals")).where("rivals > 1"))
    wanted = materialize(contents.join(rivals, "anchor").select(
        "first.doc_id", F.struct("anchor", "first.start", "windows", "rivals").alias("segment")))
    shards = max(1, wanted.count() // SHARD)
    by_doc = wanted.groupBy("doc_id").agg(F.collect_list("segment").alias("segments"))
    pieces = materialize(docs.join(by_doc, "doc_id").select("doc_id", "text", F.explode("segments").alias("segment")).select(
        "doc_id", "segment.*", F.substring("text", F.col("segment.start").cast("int") + 1,
                                           (F.col("segment.windows") + length - 1).cast("int")).alias("bytes")))
    sorted_ = (pieces.where(F.col("rivals") <= CROWDED).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
               .select("shard", "doc_id", "start", "bytes").groupBy("shard")
               .applyInPandas(lambda rows: _sort_shard(rows, length), "doc_id long, start long, end long"))
    return copies.unionByName(sorted_).unionByName(_window_by_window(pieces.where(F.col("rivals") > CROWDED), length))


def _window_by_window(pieces: DataFrame, length: int) -> DataFrame:
    """The same for crowded anchors: each window is looked up by the hash of all its bytes."""
    @F.arrow_udf("array<long>")
    def window_hashes(texts: pa.Array) -> pa.Array:
        return pa.array([RollingHash(np.frombuffer(text.as_py(), np.uint8)).all(length).view(np.int64)
                         for text in texts], pa.list_(pa.int64()))

    windows = materialize(pieces.select("doc_id", "start", F.posexplode(window_hashes("bytes")).alias("at", "hash"))
                          .select("doc_id", (F.col("start") + F.col("at")).alias("start"), "hash"))
    first = windows.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    return (attach(windows, first.where("n > 1"), "hash")
            .where("first IS NOT NULL AND (doc_id <> first.doc_id OR start <> first.start)")
            .select("doc_id", "start", (F.col("start") + length).alias("end")))


@F.arrow_udf(CUT)
def _without(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Join ranges that touch to spans, and cut these out of each text."""
    spans, kept = [], []
    for text, start, end in zip(texts, starts, ends):
        data, own = text.as_py(), []
        if start.is_valid:
            start, end = start.values.to_numpy(), end.values.to_numpy()
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
            own = list(zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist()))
        edges = [0, *[x for span in own for x in span], len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        spans.append([{"start": a, "end": b} for a, b in own])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(spans, kind), pa.array(kept, pa.binary())], ["spans", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 100) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one.
    Strings are judged on the texts as given, never across documents. Returns one row
    per document: doc_id, n_bytes, spans (removed byte ranges) and kept (the bytes that
    are left, which may start or end inside a character). Null counts as empty; texts
    shorter than ``length`` stay whole. Ids must be unique and not null. An empty table
    gives an empty result. Other columns are not read.
    """
    # Each step's result is checkpointed, so its shuffle files may go as soon as it is done.
    docs.sparkSession.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    ranges = repeated_ranges(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return (texts.join(ranges, "doc_id", "left")
            .withColumn("cut", _without("text", F.col("ranges.start"), F.col("ranges.end")))
            .select("doc_id", F.length("text").cast("long").alias("n_bytes"), "cut.spans", "cut.kept"))
