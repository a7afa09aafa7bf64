"""Exact de-duplication with counting quotient filters.

Each input partition summarises the 64-bit fingerprints of its texts in a counting quotient filter: the high bits
of a fingerprint (the quotient) name a run, and the run keeps the remaining bits in ascending order, each with its
count. Filters merge without loss, run by run, by merging the sorted remainders and adding counts. Only texts whose
fingerprint counts more than one are compared byte by byte; all others are unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.llm.rows import documents_of
from rigpulse.session import materialize_table, small_side

WHITE_SPACE = b" \t\n\v\f\r"
REMAINDER_BITS = 48
_MASK = (1 << REMAINDER_BITS) - 1


def _squeezed(text: str) -> bytes:
    return text.encode().translate(None, WHITE_SPACE)


def _fingerprint(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big")


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = [_squeezed(t) for t in batch["text"].to_pylist()]
        digests = [hashlib.sha256(b).digest() for b in bodies]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": batch["n_chars"],
                "fingerprint": pa.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "body": pa.array(bodies, pa.large_binary()).cast(pa.binary()),
            }
        )


def _filter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counting quotient filter of one partition, a row for each run."""
    seen = [
        np.array([_fingerprint(hashlib.sha256(_squeezed(t)).digest()) for t in b["text"].to_pylist()], np.uint64)
        for b in batches
    ]
    prints, counts = np.unique(np.concatenate(seen) if seen else np.array([], np.uint64), return_counts=True)
    quotients = (prints >> np.uint64(REMAINDER_BITS)).astype(np.int32)
    remainders = (prints & np.uint64(_MASK)).astype(np.int64)
    first = np.flatnonzero(np.diff(quotients, prepend=-1))
    offsets = pa.array(np.append(first, len(prints)), pa.int32())
    yield pa.record_batch(
        {
            "quotient": pa.array(quotients[first]),
            "remainders": pa.ListArray.from_arrays(offsets, pa.array(remainders)),
            "counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64))),
        }
    )


def _merged_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of equal quotient, which follow one another, and return fingerprints counted more than once."""

    def repeats(quotient: int, runs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        remainders, place = np.unique(np.concatenate([r for r, _ in runs]), return_inverse=True)
        total = np.bincount(place, weights=np.concatenate([c for _, c in runs]))
        high = np.uint64(quotient) << np.uint64(REMAINDER_BITS)
        return (remainders[total > 1].astype(np.uint64) | high).view(np.int64)

    current, runs = None, []
    for batch in batches:
        found = []
        for q, r, c in zip(batch["quotient"].to_pylist(), batch["remainders"], batch["counts"], strict=True):
            if q != current and runs:
                found.append(repeats(current, runs))
                runs = []
            current = q
            runs.append((r.values.to_numpy(), c.values.to_numpy()))
        if found:
            yield pa.record_batch({"fingerprint": pa.array(np.concatenate(found))})
    if runs:
        yield pa.record_batch({"fingerprint": pa.array(repeats(current, runs))})


def repeated_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints that more than one row has, from the merged filters of all partitions."""
    runs = (
        documents_of(docs, id_col, text_col)
        .select("text")
        .mapInArrow(_filter_runs, "quotient int, remainders array<bigint>, counts array<bigint>")
    )
    return (
        runs.repartition("quotient")
        .sortWithinPartitions("quotient")
        .mapInArrow(_merged_repeats, "fingerprint bigint")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are equal but for ASCII white space; one result row for each input row.

    Of a group the row with the most code points in its original text stays, then the one with the smallest id.
    A NULL text counts as empty, and empty texts form a group. A NULL id ranks after all others. Exact repeats of a
    row all count in ``group_size`` and are marked alike, so the kept id may stand on several rows.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256`` (of the text without white space, lowercase hex).
    """
    rows = documents_of(docs, id_col, text_col).withColumn("n_chars", F.length("text").cast("long"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    keyed = rows.mapInArrow(
        _fingerprinted, f"doc_id {id_type}, n_chars bigint, fingerprint bigint, digest binary, body binary"
    )
    repeated = small_side(materialize_table(repeated_fingerprints(docs, id_col, text_col), "fingerprints"))
    # Grouping by the text itself compares whole byte strings; copies collapse before they are shuffled.
    verified = (
        keyed.join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "digest", "body")
        .agg(
            F.count("*").alias("group_size"),
            F.min_by("doc_id", F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")).alias("keep_id"),
            F.max("n_chars").alias("keep_chars"),
        )
        .drop("body", "fingerprint")
    )
    members, groups = keyed.drop("body", "fingerprint").alias("m"), verified.alias("g")
    alone = F.col("g.digest").isNull()
    return members.join(groups, F.col("m.digest") == F.col("g.digest"), "left").select(
        "m.doc_id",
        F.when(alone, F.col("m.doc_id")).otherwise(F.col("g.keep_id")).alias("keep_id"),
        F.coalesce("g.group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("m.doc_id").eqNullSafe(F.col("g.keep_id")) & (F.col("n_chars") == F.col("keep_chars")))).alias(
            "kept"
        ),
        F.lower(F.hex("m.digest")).alias("text_sha256"),
    )
