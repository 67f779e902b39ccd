"""Plain-Python statements of the service's rules, used as independent checks.

They run record by record on small tables, the way the original single-process
service did, and are compared with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math

import pyarrow.parquet as pq

MIN_TS, MAX_TS = 946684800.0, 4102444800.0
I64 = 2**63


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def epoch(ts: dt.datetime) -> float:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return delta.days * 86400 + delta.seconds + delta.microseconds / 1e6


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def _is_num(x) -> bool:
    return (isinstance(x, (int, float)) and not isinstance(x, bool))


def _loads(text):
    return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def decode_visit(value):
    """The decoded visit tuple, or None when the message is rejected."""
    if value is None:
        return None
    try:
        d = _loads(value)
    except Exception:
        return None
    if not isinstance(d, dict):
        return None
    i = d.get("id")
    if i is None or not (isinstance(i, str) or _is_num(i)):
        return None
    a = d.get("account_id")
    if not (_is_int(a) and -I64 <= a < I64):
        return None
    s = d.get("store_id")
    if s is not None and not isinstance(s, str):
        return None
    t = d.get("timestamp")
    if not _is_num(t) or not (MIN_TS <= float(t) < MAX_TS):
        return None
    return (i if isinstance(i, str) else json.dumps(i), a, s, float(t))


def decode_result(value):
    if value is None:
        return None
    try:
        d = _loads(value)
    except Exception:
        return None
    if not isinstance(d, dict):
        return None
    a = d.get("account_id")
    if not (_is_int(a) and -I64 <= a < I64):
        return None
    s = d.get("store_id")
    if s is not None and not isinstance(s, str):
        return None
    w = d.get("window")
    if not (isinstance(w, list) and len(w) == 2 and all(_is_num(x) for x in w)):
        return None
    n = d.get("count")
    if not _is_int(n):
        return None
    return (a, s, float(w[0]), float(w[1]), n)


def window_start(t: float, size: float = 60.0) -> float:
    return float(math.floor(t / size) * size)


def filter_of(value):
    """(kind, account) for a JSON filter value, by loose truth and equality."""
    if not value:
        return ("all", None)
    if value is True:
        return ("account", 1)
    if _is_int(value):
        return ("account", value) if -I64 <= value < I64 else ("none", None)
    if isinstance(value, float) and math.isfinite(value) and value == math.floor(value) and abs(value) < 2**63:
        return ("account", int(value))
    return ("none", None)


def classify(kind, payload):
    """(class, filter_kind, filter_account) of one socket message."""
    if kind == "open":
        return ("open", None, None)
    if kind == "disconnect":
        return ("close", None, None)
    if kind == "error":
        return ("error", None, None)
    if kind == "binary":
        return ("ignored", None, None)
    if payload == "close":
        return ("close", None, None)
    try:
        d = json.loads(payload, object_pairs_hook=lambda p: dict(p) if len({k for k, _ in p}) == len(p) else (_ for _ in ()).throw(ValueError()))
    except Exception:
        return ("malformed", None, None)
    if not isinstance(d, dict):
        return ("malformed", None, None)
    if d.get("type") != "setFilter" or not isinstance(d.get("type"), str):
        return ("ignored", None, None)
    f = d.get("filter")
    if not isinstance(f, dict) or "account" not in f:
        return ("malformed", None, None)
    return ("set_filter",) + filter_of(f["account"])


def sha1_bucket(key: str, n: int) -> str:
    return str(int(hashlib.sha1(key.encode("utf-8")).hexdigest(), 16) % n)


def wall_clock(seconds: float, tz=dt.timezone.utc) -> str:
    micros = round(seconds * 1e6)
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    local = t.astimezone(tz)
    text = local.strftime("%Y-%m-%d %H:%M:%S")
    return text + (f".{local.microsecond:06d}" if local.microsecond else "")
