"""A bounded look at a table without collecting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: list[Column | str] | None = None) -> DataFrame:
    """Up to ``n`` rows of ``df``.

    With ``order_by`` the rows are the first ``n`` in that order, with every
    column not named there appended ascending, NULLs first, so that ties are
    broken the same way on every run. Spark plans an ordered limit as a top-n
    per partition followed by a merge of at most ``n`` rows per partition: no
    full sort and no shuffle of the table. Without ``order_by`` any ``n``
    rows are returned.
    """
    if order_by is None:
        return df.limit(n)
    named = {c if isinstance(c, str) else None for c in order_by} - {None}
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    return df.orderBy(*cols, *rest).limit(n)


def latest_rows(df: DataFrame, n: int = 20, ts: str = "timestamp", tie_breaker: str = "functional_location") -> DataFrame:
    """The ``n`` rows with the latest ``ts``; ties by ``tie_breaker``, then the other columns in order.

    ``ts`` reappears among the appended columns, where it can no longer
    reorder anything.
    """
    return preview(df, n, [F.col(ts).desc_nulls_last(), tie_breaker])
