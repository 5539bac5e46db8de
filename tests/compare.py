"""Compare a Spark result with a DuckDB reference query as multisets of rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable

TABLES = ["crop_yield_raw", "crop_feed_lines", "menu_items"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6) if math.isfinite(float(v)) else str(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(
    left: Iterable[tuple], right: Iterable[tuple], rel: float = 1e-9, abs_: float = 1e-9
) -> list[str]:
    """Differences between two multisets of rows (empty when they agree)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel, abs_) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) > 5:
                break
    return problems
