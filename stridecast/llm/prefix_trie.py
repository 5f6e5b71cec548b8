"""The prefix trie of conversations: what training on shared beginnings once would save.

Conversations are sorted by their turns, so those with a common beginning are neighbours,
and each node of the trie is an interval of them. Tasks take blocks of the sorted rows.
In a block, a sparse table of range minima over the common prefix lengths of neighbours
lets every prefix find both ends of its interval by binary search, independent of others.
Intervals that reach beyond a block are few, one for each shared turn at its edges; their
parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridecast.llm.columns import attach
from stridecast.session import materialize

DIGEST_BYTES = 32
PARTS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, node binary, parent binary, ends string")


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the least of the 2^k values from i on."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def right_extents(levels: list[np.ndarray], start: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """For each prefix, the first row after ``start`` whose common length with the row before is under ``depth``."""
    end = start + 1
    for k in range(len(levels) - 1, -1, -1):
        inside = end + 2 ** k <= len(levels[0])
        inside[inside] = levels[k][end[inside]] >= depth[inside]
        end = end + inside * 2 ** k
    return end


def left_extents(levels: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """For each prefix, the first row of those up to ``row`` that share it."""
    start = row.copy()
    for k in range(len(levels) - 1, -1, -1):
        # The common lengths of rows start - 2^k + 1 to start lead 2^k rows back.
        inside = start - 2 ** k >= 0
        inside[inside] = levels[k][start[inside] - 2 ** k + 1] >= depth[inside]
        start = start - inside * 2 ** k
    return start


def range_least(levels: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least value of every interval from ``start`` up to before ``end``."""
    k = np.frexp(end - start)[1] - 1
    found = np.empty(len(start), levels[0].dtype)
    for level in np.unique(k):
        at = k == level
        found[at] = np.minimum(levels[level][start[at]], levels[level][end[at] - 2 ** level])
    return found


def common_lengths(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many turns each row shares with the row before it; the first row shares none.

    ``symbols`` holds the turns of all rows one after another, ``first`` where each row begins and the end.
    """
    size = np.diff(first)
    shared = np.zeros(len(size), np.int64)
    both = np.minimum(size[1:], size[:-1])
    turn = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    equal = symbols[np.repeat(first[:-2], both) + turn] == symbols[np.repeat(first[1:-1], both) + turn]
    shared[1:] = both
    pair = np.repeat(np.arange(len(both)), both)[~equal]
    np.minimum.at(shared[1:], pair, turn[~equal])
    return shared


def block_nodes(ids: np.ndarray, symbols: np.ndarray, tokens: np.ndarray, first: np.ndarray, before: int, after: int) -> pa.Table:
    """Nodes of the trie over the rows of one block, or the parts of them that lie in it.

    ``before`` and ``after`` are the turns shared with the rows around the block, -1 where there are none.
    """
    n, size = len(ids), np.diff(first)
    own = common_lengths(symbols, first)
    own[0] = -1
    shared = own.copy()
    shared[0] = before
    following = np.append(shared[1:], after)
    levels = range_minima(own)

    # A row is the first of the block with every prefix longer than what it shares with the row before.
    row = np.repeat(np.arange(n), size - own)
    offset = np.cumsum(size - own) - (size - own)
    depth = np.arange(len(row)) - offset[row] + own[row] + 1
    end = right_extents(levels, row, depth)

    reached = np.concatenate([[0], np.cumsum(tokens)])
    total = reached[first[1:]] - reached[first[:-1]]
    fresh = reached[first[1:]] - reached[first[:-1] + np.clip(shared, 0, None)]
    totals, fresh_totals = np.concatenate([[0], np.cumsum(total)]), np.concatenate([[0], np.cumsum(fresh)])
    above = np.clip(depth - 1, 0, None)
    skipped = reached[first[row] + above] - reached[first[row]]
    known = reached[first[row] + np.maximum(above, np.clip(shared[row], 0, None))]
    members = totals[end] - totals[row] - (end - row) * skipped
    distinct = fresh_totals[end] - fresh_totals[row + 1] + reached[first[row + 1]] - known

    leaf = np.concatenate([[0], np.cumsum(following < size)])
    # Where a row leaves the path of the row before it, the last common node gets a child.
    children = ((size[row] > depth) & (shared[row] <= depth)).astype(np.int64)
    forks = np.flatnonzero((size > own) & (np.arange(n) > 0))
    fork_at = left_extents(levels, forks, own[forks])
    np.add.at(children, offset[fork_at] + own[forks] - own[fork_at] - 1, 1)

    parent_row = np.where(depth - 1 > own[row], row, left_extents(levels, row, np.maximum(depth - 1, 0)))
    parent = np.where(depth == 0, -1, offset[parent_row] + depth - 1 - own[parent_row] - 1)
    least = range_least(range_minima(ids), row, end)
    is_open = (end == n) & (depth <= after) | (row == 0) & (depth <= before)

    # Equal rows follow each other, so those that end at a node are a run from its first row on.
    runs = np.flatnonzero(own < size)
    ends = np.full(len(row), "", object)
    for at, begin, stop in zip(offset[runs] + size[runs] - own[runs] - 1, runs, np.append(runs[1:], n)):
        ends[at] = ",".join(map(str, ids[begin:stop].tolist()))

    def digest(i: int) -> bytes:
        start = first[row[i]]
        return hashlib.sha256(symbols[start:start + depth[i]].tobytes()).digest()

    beside = (parent >= 0) & is_open[parent]
    digests = {i: digest(i) for i in np.union1d(np.flatnonzero(is_open), parent[beside]).tolist()}
    return pa.table({
        "conv_id": least, "depth": depth, "parent_conv_id": pa.array(least[parent], mask=(parent < 0) | beside),
        "n_convs": end - row, "n_children": children, "n_leaves": leaf[end] - leaf[row], "saved_tokens": members - distinct,
        "ends_sha256": pa.array([None if shut else hashlib.sha256(text.encode()).hexdigest()
                                 for text, shut in zip(ends, is_open)], pa.string()),
        "node": pa.array([digests[i] if shut else None for i, shut in enumerate(is_open.tolist())], pa.binary()),
        "parent": pa.array([digests[i] if near else None for i, near in zip(parent.tolist(), beside)], pa.binary()),
        "ends": pa.array([text if shut and text else None for text, shut in zip(ends, is_open)], pa.string())})


def _read_block(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.combine_chunks()
    keys = rows["key"].combine_chunks()
    texts = keys.to_pylist()
    first = np.concatenate([[0], np.cumsum([len(key) // DIGEST_BYTES for key in texts])]).astype(np.int64)
    symbols = np.frombuffer(b"".join(texts), np.dtype((np.void, DIGEST_BYTES)))
    tokens = np.asarray(rows["tokens"].combine_chunks().flatten(), np.int64)
    return rows["conv_id"].to_numpy(), symbols, tokens, first


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of every batch of a sorted partition; each waits for the first row of the next."""
    def shared(a: bytes, b: bytes) -> int:
        pair = np.frombuffer(a + b, np.dtype((np.void, DIGEST_BYTES)))
        return int(common_lengths(pair, np.array([0, len(a) // DIGEST_BYTES, len(pair)]))[1])

    held, before = None, 0
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if not len(rows):
            continue
        if held is None:
            before = rows["before"][0].as_py()
        else:
            after = shared(held["key"][-1].as_py(), rows["key"][0].as_py())
            yield from block_nodes(*_read_block(held), before, after).to_batches()
            before = after
        held = rows
    if held is not None:
        yield from block_nodes(*_read_block(held), before, held["after"][0].as_py()).to_batches()


def _digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids; they arrive in order and are read piece by piece."""
    node, total = None, None
    for batch in batches:
        for here, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if here == node:
                total.update(b",")
            else:
                if node is not None:
                    yield pa.record_batch({"node": [node], "ends_sha256": [total.hexdigest()]})
                node, total = here, hashlib.sha256()
            total.update(text.encode())
    if node is not None:
        yield pa.record_batch({"node": [node], "ends_sha256": [total.hexdigest()]})


def _sorted(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Conversations sorted by their turns' digests, with what each partition shares with its neighbours."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    symbol = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    listed = turns.select("conv_id", F.struct("turn", symbol.alias("symbol"), F.octet_length(text).cast("long").alias("tokens"))
                          .alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    keyed = conversations.select("conv_id").distinct().join(listed, "conv_id", "left").select(
        "conv_id", F.unhex(F.coalesce(F.array_join("turns.symbol", ""), F.lit(""))).alias("key"), F.coalesce("turns.tokens", F.array().cast("array<bigint>")).alias("tokens"))
    rows = materialize(keyed.orderBy("key", "conv_id").withColumn("place", F.monotonically_increasing_id()))
    # One row per partition: its first and last conversation.
    edges = (rows.groupBy(F.shiftrightunsigned("place", 33).alias("part"))
             .agg(F.min_by("key", "place").alias("first"), F.max_by("key", "place").alias("last")).orderBy("part").collect())
    limits, before = [], -1
    for here, following in zip(edges, [*edges[1:], None]):
        after = -1
        if following is not None:
            pair = np.frombuffer(bytes(here["last"] + following["first"]), np.dtype((np.void, DIGEST_BYTES)))
            after = int(common_lengths(pair, np.array([0, len(here["last"]) // DIGEST_BYTES, len(pair)]))[1])
        limits.append((here["part"], before, after))
        before = after
    table = rows.sparkSession.createDataFrame(limits, "part long, before long, after long")
    return rows.join(F.broadcast(table), F.shiftrightunsigned("place", 33) == F.col("part")).select(
        "conv_id", "key", "tokens", "before", "after")


def conversation_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, with who shares it and the bytes that reading it once saves.

    ``turns`` has conv_id, turn, role and text; the order within a conversation is that of
    ``turn``, and null roles and texts count as empty. ``conversations`` lists the ids,
    also of conversations without turns; repeated ones count once. Other columns are not read.

    Returns a row for each distinct sequence of the first ``depth`` turns, from the empty one
    on: conv_id (smallest member), depth, parent_conv_id (that of the node one turn shorter),
    n_convs, n_children, n_leaves (nodes without children in its subtree, itself included),
    saved_tokens (over its subtree, the bytes of each node's last text times its members but
    one) and ends_sha256 (digest of the ids of conversations that end here, in order, joined by
    commas). Without conversations there are no rows. The digests of one conversation's turns
    have to fit in a task, its texts don't.
    """
    if conversations.isEmpty():
        return conversations.sparkSession.createDataFrame([], PARTS).drop("node", "parent", "ends")
    parts = materialize(_sorted(conversations, turns).mapInArrow(_blocks, PARTS))
    shared = parts.where("node IS NOT NULL")
    pieces = (shared.where("ends IS NOT NULL").select("node", "ends", F.substring_index("ends", ",", 1).cast("long").alias("from"))
              .repartition("node").sortWithinPartitions("node", "from").select("node", "ends"))
    digests = pieces.mapInArrow(_digests_of_ends, "node binary, ends_sha256 string")
    whole = (shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        .join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
    whole = materialize(whole)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    closed = parts.where("node IS NULL")
    below = closed.where("parent IS NOT NULL").drop("parent_conv_id").unionByName(
        whole.select("*", F.lit(None).cast("string").alias("ends")))
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return closed.where("parent IS NULL").select(columns).unionByName(attach(below, parents, "parent").select(columns))
