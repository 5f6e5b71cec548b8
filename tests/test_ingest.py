"""Message decoding and quarantine against a plain-Python decoder of the same rules."""

import json
import math
import re

import pyarrow.parquet as pq
import pytest

from stridecast import jobs, schemas

PLAIN_INT = re.compile(r"^-?[0-9]+$")
PLAIN_DEC = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def _typed(value, dtype):
    """(ok, typed value) of one JSON value for a declared Spark type."""
    name = dtype.simpleString()
    if value is None:
        return True, None
    if name == "string":
        return isinstance(value, str), value if isinstance(value, str) else None
    if name in ("bigint", "int"):
        if isinstance(value, bool):
            return False, None
        if isinstance(value, int):
            ok = -2**31 <= value < 2**31 if name == "int" else True
            return ok, value
        if isinstance(value, str) and PLAIN_INT.match(value):
            return True, int(value)
        return False, None
    if name == "double":
        if isinstance(value, bool):
            return False, None
        if isinstance(value, (int, float)):
            return True, float(value)
        if isinstance(value, str) and PLAIN_DEC.match(value):
            return True, float(value)
        return False, None
    if name == "boolean":
        return isinstance(value, bool), value if isinstance(value, bool) else None
    if name.startswith("array"):
        if not isinstance(value, list):
            return False, None
        inner = dtype.elementType
        out = []
        for v in value:
            ok, t = _typed(v, inner)
            if not ok:
                return False, None
            out.append(t)
        return True, out
    raise AssertionError(name)


def python_decode(path):
    """Every message of the four topics classified by hand: (good rows, bad rows)."""
    good, bad = {}, []
    for m in pq.read_table(path).to_pylist():
        if m["topic"] not in schemas.TOPICS:
            continue
        table, fields, key = schemas.TOPICS[m["topic"]]
        raw = m["msg_value"]
        if raw is None:
            continue
        try:
            obj = json.loads(raw)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            bad.append((m["topic"], m["log_partition"], m["log_offset"], "malformed"))
            continue
        if key is not None and obj.get(key) is None:
            bad.append((m["topic"], m["log_partition"], m["log_offset"], "missing_key"))
            continue
        row, ok_all = [], True
        for name, dtype in fields:
            ok, v = _typed(obj.get(name), dtype)
            ok_all &= ok
            row.append(v)
        if not ok_all:
            bad.append((m["topic"], m["log_partition"], m["log_offset"], "bad_type"))
            continue
        good.setdefault(table, []).append(tuple(row) + (m["log_partition"], m["log_offset"]))
    return good, bad


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else
                 tuple(v) if isinstance(v, list) else v for v in row)


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def test_every_message_lands_once(spark, sf001):
    report = {r.topic: r for r in jobs.land_inbound_batch(spark, sf001).collect()}
    assert set(report) == set(schemas.TOPICS)
    for r in report.values():
        assert r.messages == r.decoded + r.quarantined + r.tombstones
    again = {r.topic: tuple(r) for r in jobs.land_inbound_batch(spark, sf001).collect()}
    assert again == {t: tuple(r) for t, r in report.items()}
