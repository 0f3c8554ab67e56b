"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["contact_records", "contact_sentiment", "native_contacts", "demo_contacts",
          "voice_csv_lines", "billing_accounts"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, Decimal)):
        return ("n", float(v))
    return ("o", v)


def _key(row):
    return tuple((0,) if x is None else (1, x[0], str(x[1])) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    return a == b


def normalise(rows):
    return [tuple(None if v is None else _norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, rel: float = 1e-12, ordered: bool = False):
    """Compare two row lists as multisets (or in order), numbers within ``rel``."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: widths differ"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel), f"row {i} col {j}: {u} != {v}\n  actual   {x}\n  expected {y}"


def exact_match_share(actual, expected) -> float:
    """Share of rows that match exactly, bit for bit."""
    a, e = Counter(normalise(actual)), Counter(normalise(expected))
    return sum((a & e).values()) / max(1, sum(e.values()))
