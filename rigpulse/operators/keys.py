"""Deterministic surrogate keys.

A key is a row's position (0, 1, 2, ...) in a total order over the given
columns. Rows that tie on every ordering column are interchangeable, so the
multiset of (key, row) pairs depends only on the input, never on how it is
partitioned.

The numbering is fully distributed: the frame is range-partitioned on the
ordering columns (a fixed partition count, which adaptive execution leaves
alone), sorted within partitions and tagged with Spark's per-partition row
ids; after a lineage cut (a Parquet table in the shared checkpoint
folder), the per-partition row counts (one small row per
partition) give each partition its offset. No step brings a key group, or
the whole frame, into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigpulse.session import materialize_table

# Rows sorted by one task, where the number of rows is known beforehand.
SORTED_ROWS = 1_000_000


def _partition_count(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def sequential_ids(df: DataFrame, name: str, order_by: list, num_partitions: int | None = None, rows: int = 0) -> DataFrame:
    """Add a 64-bit ``name`` column numbering rows 0..n-1 in the order of ``order_by``.

    ``order_by`` should cover enough columns to make ties interchangeable rows;
    NULLs sort first. The result is materialized in the checkpoint folder.
    With ``rows``, the number of rows of a large frame, there are enough
    partitions for each task to sort about ``SORTED_ROWS``.
    """
    n = num_partitions or max(_partition_count(df), -(-rows // SORTED_ROWS))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = cols + [F.col(c) for c in df.columns if c not in {str(x) for x in order_by}]
    tagged = (
        df.repartitionByRange(n, *[c.asc_nulls_first() for c in ordered])
        .sortWithinPartitions(*[c.asc_nulls_first() for c in ordered])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    tagged = materialize_table(tagged, "keys")
    # One row per partition: a bounded table, so a global window over it is cheap.
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return (
        tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("long"))
        .drop("_part", "_row", "_first", "_offset")
    )
