"""Removal of lines that many documents share.

Digests of line keys are dealt out by range and sorted by digest and document, largest id first, so that each
digest's first occurrence is the one that stays. One pass over a sorted partition then decides every later
occurrence with a few values of state. A digest with very many lines spreads over several partitions; what its
pieces can't decide alone, the first and last digest of each partition, is settled by a small second step. The
result is a compressed bitmap of kept lines for each document that loses any, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rigpulse.llm.rows import documents_of, same_row, with_row_key
from rigpulse.session import materialize_table

WHITE_SPACE = b" \t\n\v\f\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _line_keys(min_chars: int):
    def long_enough(key: bytes) -> bool:
        return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, positions, totals = [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                lines, own = text.encode().lower().split(b"\n"), {}
                for at, line in enumerate(lines):
                    if long_enough(key := line.strip(WHITE_SPACE)):
                        own.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(at)
                rows += [row] * len(own)
                totals += [len(lines)] * len(own)
                digests += own.keys()
                positions += own.values()
            at = pa.array(rows, pa.int64())
            yield pa.record_batch(
                {
                    "digest": pa.array(digests, pa.binary()),
                    "doc_id": batch["doc_id"].take(at),
                    "text_key": batch["text_key"].take(at),
                    "n_lines": pa.array(totals, pa.int32()),
                    "positions": pa.array(positions, pa.list_(pa.int32())),
                }
            )

    return keys


def _later_occurrences(min_documents: int, schema: pa.Schema):
    """Stream a sorted partition and return occurrences to drop, and what only the neighbours can decide.

    A row with a digest is undecided, or (without positions) tells of documents already counted for that digest.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []

        def row(r: dict, digest: bytes | None, counted: int = 0, positions: list | None = None) -> None:
            out.append(r | {"digest": digest, "counted": counted, "positions": positions})

        def all_rows():
            for b in batches:
                yield from b.to_pylist()

        runs = groupby(all_rows(), key=lambda r: r["digest"])
        held, keeper, counted = [], None, 0
        for number, (digest, run) in enumerate(runs):
            held, counted, last = [], 0, object()
            for r in run:
                if number == 0:  # may go on from the partition before
                    row(r, digest, 0, r["positions"])
                else:
                    if r["doc_id"] != last:
                        counted, last = counted + 1, r["doc_id"]
                    if counted == 1:
                        keeper = r
                    elif counted < min_documents:
                        held.append(r)
                    else:
                        for x in [*held, r]:
                            row(x, None, 0, x["positions"])
                        held = []
                if len(out) >= 20_000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out.clear()
        if counted:  # the last digest may go on in the next partition
            undecided = len({r["doc_id"] for r in held})
            row(keeper, keeper["digest"], counted - undecided)
            for r in held:
                row(r, r["digest"], 0, r["positions"])
        yield pa.RecordBatch.from_pylist(out, schema)

    return stream


@F.udf(BinaryType())
def _bitmap(dropped: list[int], n_lines: int) -> bytes:
    keep = np.ones(n_lines, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``doc_id, text_key, n_lines, n_dropped, keep`` for each document that loses lines.

    A line's key is the line without ASCII white space at its ends, A-Z lower-cased. Keys of at least ``min_chars``
    code points in at least ``min_documents`` documents lose all their lines but those in the document with the
    largest id. ``keep`` is a zlib-compressed bitmap, one bit a line, first line in the highest bit. Rows that
    share an id count as one document; a NULL id is the smallest.
    """
    rows = with_row_key(documents_of(docs, id_col, text_col))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    own = f"doc_id {id_type}, text_key bigint, n_lines int, positions array<int>"
    keys = rows.mapInArrow(_line_keys(min_chars), f"digest binary, {own}")
    order = ("digest", F.desc_nulls_last("doc_id"))
    arrow_id = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    schema = pa.schema(
        [
            ("digest", pa.binary()),
            ("doc_id", arrow_id),
            ("text_key", pa.int64()),
            ("n_lines", pa.int32()),
            ("positions", pa.list_(pa.int32())),
            ("counted", pa.int64()),
        ]
    )
    found = materialize_table(
        keys.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_later_occurrences(min_documents, schema), f"digest binary, {own}, counted bigint"),
        "line-dedup",
    )
    open_ = found.where("digest IS NOT NULL")
    # At most two digests for each partition, so the summary stays small however large the input is.
    summary = (
        open_.groupBy("digest")
        .agg(
            (F.sum("counted") + F.countDistinct(F.when(F.col("positions").isNotNull(), F.struct("doc_id")))).alias("n"),
            F.max("doc_id").alias("keeper"),
        )
        .where(F.col("n") >= min_documents)
    )
    settled = (
        open_.where("positions IS NOT NULL")
        .join(F.broadcast(summary), "digest")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    )
    columns = ["doc_id", "text_key", "n_lines", "positions"]
    dropped = found.where("digest IS NULL").select(columns).unionByName(settled.select(columns))
    return (
        dropped.groupBy("doc_id", "text_key")
        .agg(
            F.first("n_lines").alias("n_lines"),
            F.array_distinct(F.flatten(F.collect_list("positions"))).alias("dropped"),
        )
        .select(
            "doc_id", "text_key", "n_lines", F.size("dropped").alias("n_dropped"), _bitmap("dropped", "n_lines").alias("keep")
        )
    )


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, keep in zip(batch["text"].to_pylist(), batch["keep"].to_pylist(), strict=True):
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
                text = "\n".join(line for line, bit in zip(text.split("\n"), bits, strict=False) if bit)
            texts.append(text)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_lines": batch["n_lines"],
                "n_dropped": batch["n_dropped"],
                "text": pa.array(texts, pa.string()),
            }
        )


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row, the text without the lines :func:`keep_bitmaps` drops.

    A NULL or empty text is one empty line. A document may lose all its lines; its text is then empty.
    """
    rows = with_row_key(documents_of(docs, id_col, text_col))
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars, min_documents)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(bitmaps, same_row(rows, bitmaps), "left")
        .select(
            rows.doc_id,
            rows.text,
            (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
            F.coalesce(bitmaps.n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
            bitmaps.keep,
        )
        .mapInArrow(_kept_lines, f"doc_id {id_type}, n_lines bigint, n_dropped bigint, text string")
    )
