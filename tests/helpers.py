"""Row-set comparison between Spark results and DuckDB or Python expectations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def _sort_key(row):
    """Order rows by their exact fields first and their floats last, so that
    rows which differ only by float rounding land side by side."""
    exact = tuple((0, "") if isinstance(v, float) or v is None else (1, repr(v)) for v in row)
    approx = tuple(v if isinstance(v, float) and not math.isnan(v) else 0.0 for v in row)
    return exact, approx


def assert_same_rows(actual, expected, digits: int = 9, show: int = 5) -> None:
    """Multisets of rows must match; floats agree to about ``digits`` significant digits.

    Rows are first compared as multisets after rounding floats; if that fails,
    both sides are sorted by their non-float fields and then their floats and
    compared pairwise with a relative tolerance, so summation order cannot flip
    a rounding boundary.
    """
    a, e = normalize(actual, digits), normalize(expected, digits)
    if a == e:
        return
    xa = sorted(a.elements(), key=_sort_key)
    xe = sorted(e.elements(), key=_sort_key)
    if len(xa) == len(xe) and all(
        len(r1) == len(r2) and all(_close(x, y, 10.0 ** (1 - digits)) for x, y in zip(r1, r2))
        for r1, r2 in zip(xa, xe)
    ):
        return
    extra = list((a - e).elements())[:show]
    missing = list((e - a).elements())[:show]
    raise AssertionError(
        f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected\n"
        f"unexpected: {extra}\nmissing: {missing}"
    )


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()
