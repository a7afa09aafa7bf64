"""Interleaving documents of several sources by target weights.

Documents of a source form blocks. With weight w of all slots, a source's k-th block (from 0) is released at slot
floor(k / w) and due by slot ceil((k + 1) / w); giving each slot to the released block with the earliest deadline keeps
every source within less than one block of its share at any time. Weights are whole numbers, so this schedule repeats
after their sum: one period is worked out from the weights alone, and every block's slot follows from its number.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16
BLOCK_DOCUMENTS = 16


def schedule(weights: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """``(source, block, slot)`` over one period, whose length is the sum of the weights."""
    period = sum(weights.values())
    releases = sorted((k * period // w, -(-(k + 1) * period // w), s, k) for s, w in weights.items() for k in range(w))
    ready, out, at = [], [], 0
    for slot in range(period):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        _, source, block = heapq.heappop(ready)
        out.append((source, block, slot))
    return out


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, int],
    other_weight: int = 1,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Add ``mix_source, mix_slot, mix_position`` (replacing columns of those names) to every row; none is dropped.

    ``weights`` gives each named source its whole number of slots in a period; all other sources and NULL together
    are one source, ``None`` in ``mix_source``, with ``other_weight`` slots. Reading rows by ``mix_position`` mixes the
    sources to their weights, within less than one block, until a source ends; the others then go on in proportion.
    Within a source the order is that of hashed ids, so neighbours in a source don't stay together; rows that share an
    id follow one another in any order. Raises ValueError for weights below 1.
    """
    if min([*weights.values(), other_weight]) < 1:
        raise ValueError("weights must be whole numbers of at least 1")
    spark = docs.sparkSession
    other = "\0other"
    period = sum(weights.values()) + other_weight
    plan = F.broadcast(  # as long as one period
        spark.createDataFrame(schedule({**weights, other: other_weight}), "__source string, __block int, __slot int")
    )
    shares = F.broadcast(spark.createDataFrame([*weights.items(), (other, other_weight)], "__source string, __weight int"))
    named = F.when(F.col(source_col).isin(list(weights)), F.col(source_col)).otherwise(other)
    rows = docs.withColumns(
        {"__source": named, "__hash": F.xxhash64(F.col(id_col)), "__bucket": F.pmod(F.xxhash64(F.col(id_col)), F.lit(BUCKETS))}
    )
    # At most BUCKETS small rows for each source; the documents themselves are numbered bucket by bucket.
    sizes = rows.groupBy("__source", "__bucket").count()
    before = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__source", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__source", "__bucket").orderBy("__hash", F.col(id_col))
    numbered = (
        rows.withColumn("__row", F.row_number().over(within) - 1)
        .join(offsets, ["__source", "__bucket"])
        .join(shares, "__source")
        .withColumn("__number", F.col("__before") + F.col("__row"))
        .withColumn("__all", F.floor(F.col("__number") / block_documents))
        .withColumn("__block", (F.col("__all") % F.col("__weight")).cast("int"))
    )
    slot = F.floor(F.col("__all") / F.col("__weight")) * period + F.col("__slot")
    return (
        numbered.join(plan, ["__source", "__block"])
        .withColumns(
            {
                "mix_source": F.when(F.col("__source") != other, F.col("__source")),
                "mix_slot": slot,
                "mix_position": slot * block_documents + F.col("__number") % block_documents,
            }
        )
        .drop(*(c for c in numbered.columns if c.startswith("__")), "__slot")
    )
