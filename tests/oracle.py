"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["loan_performance", "final_loan_status", "loan_originations", "origination_lines",
          "card_txns", "general_queries", "app_users", "entity_user_map", "entity_context_map",
          "context_navigation_map", "navigation_query_map", "analyses", "dashboards",
          "saved_queries", "query_results", "access_requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # Not UTC on purpose: the statements must name UTC wherever they take a calendar part.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 3):020.3f}"))
        else:
            out.append((0, repr(v)))
    return tuple(out)


def _decimals(x: float) -> int | None:
    for d in range(0, 5):
        if abs(round(x, d) - x) < 1e-9 * max(1.0, abs(x)):
            return d
    return None


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        a, b = float(a), float(b)
        if math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9):
            return True
        # Rounded values may differ by one unit in the last place at a rounding tie.
        da, db = _decimals(a), _decimals(b)
        if da is not None and db is not None and max(da, db) > 0:
            return abs(a - b) <= 10 ** -max(da, db) + 1e-9
        return False
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    """Rows of the Spark result equal the SQL result (as a multiset unless ``ordered``)."""
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    assert_same_rows(spark_df.collect(), rel.fetchall(), ordered=ordered)


def assert_same_rows(got, want, name: str = "", ordered: bool = False):
    """Two lists of rows hold the same values (as multisets unless ``ordered``)."""
    got, want = ([tuple(_norm(v) for v in r) for r in rows] for rows in (got, want))
    assert len(got) == len(want), f"{name} row count {len(got)} vs {len(want)}"
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(close(a, b) for a, b in zip(g, w)), f"{name} row differs:\n got {g}\n want {w}"
