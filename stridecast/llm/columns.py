"""Column expressions and small table helpers that several operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.session import materialize

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only and leave every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform_hash(key: Column, seed: str) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2 ** 53))


def hash_remainder(key: Column, modulus: int) -> Column:
    """CRC-32 of the key's decimal text, modulo ``modulus``: a stable split into folds."""
    return F.crc32(key.cast("string").cast("binary")) % modulus


def attach(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left-join one row per key to rows of which one key may hold a large share.

    The groups are computed first, so the join shuffles both sides by itself and
    adaptive execution can split a large key or broadcast a small table.
    """
    groups = materialize(groups).withColumnRenamed(key, "_group_key")
    return rows.join(groups, F.col(key).eqNullSafe(F.col("_group_key")), "left").drop("_group_key")


def text_slices(texts: list[str], most_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Runs of neighbouring texts that together stay under a size, so that long texts don't fill a task's memory.

    A text beyond that size makes a run of its own.
    """
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most_chars:
            yield texts[begin:i]
            begin, held = i, 0
        held += len(text) + 1
    if begin < len(texts):
        yield texts[begin:]
