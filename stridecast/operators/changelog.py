"""Latest-row-per-key reduction of append-only logs.

"Latest" is log order: the greatest ``log_offset``, ties to the greatest
``log_partition``; the sender's ``updated_at`` clock is never consulted.
The reduction is an aggregate, not a window, so Spark combines rows map-side
before the shuffle and a key holding a large share of the log never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ORDER = ("log_offset", "log_partition")


def of_requested(log: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """The log rows whose key is requested; repeated and null requests add nothing."""
    return log.join(requests.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def latest_per_key(log: DataFrame, key: str | Sequence[str],
                   order: Sequence[str] = DEFAULT_ORDER, drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row that comes last in ``order``, all columns unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in log.columns if c not in keys]
    if drop_null_keys:
        for k in keys:
            log = log.where(F.col(k).isNotNull())
    # max over (order..., row) picks the last row; rows equal in the order
    # columns are copies, so comparing the payload after them is harmless.
    latest = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            F.struct(*payload).alias("row"))).alias("_latest")
    reduced = log.groupBy(*keys).agg(latest)
    return reduced.select(*keys, *[F.col(f"_latest.row.{c}").alias(c) for c in payload]).select(*log.columns)


def skip_tombstones(log: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Drop records with a null value; they delete nothing downstream."""
    return log.where(F.col(value_col).isNotNull())
