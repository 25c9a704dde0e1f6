"""Order-insensitive comparison of a Spark result with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_tables(tables_dir: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    # Floats are left out of the sort key so a one-cent difference cannot
    # reorder rows; the remaining columns identify a row in every result here.
    return tuple((x is not None, str(x)) for x in row if not isinstance(x, float))


def normalised_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    return a == b


def assert_matches_sql(df, con, sql: str, tol: float = 0.0101) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows, with
    the same column names. Doubles may differ by ``tol``: a sum landing on an
    exact half cent may round either way depending on summation order.
    Returns the row count."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = normalised_rows(rel.fetchall())
    assert df.columns == names, (df.columns, names)
    actual = normalised_rows(df.collect())
    assert len(actual) == len(expected), (len(actual), len(expected))
    bad = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(_close(x, y, tol) for x, y in zip(a, e))
    ]
    assert not bad, bad[:3]
    return len(actual)
