"""Files of token ids in Simple-8b words.

Texts are encoded with a given tokenizer, in the order of one column, and stored as a table of blocks. A block holds
the ids of some consecutive documents in 64-bit words: the top 4 bits (the selector) say how many ids the other 60
bits hold, 1 to 60 of equal width. Ids over 20 bits are escapes: a word holds 0 in their place, and the block lists
their places and values. A block also has each document's length, so that all its words decode at once with array
operations, and any block decodes alone.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigpulse.llm.rows import documents_of

# How many ids a word holds, by selector; each id then has 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE_BITS = 20
BLOCK_IDS = 1 << 18
# Words that an encoder remembers, about 150 bytes each; large collections have very many rare ones.
CACHED_WORDS = 1_000_000
LATIN_END = 0x250


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, escaped places, escaped values)`` of unsigned 32-bit ids; each word takes as many ids as fit."""
    places = np.flatnonzero(ids >= 1 << ESCAPE_BITS)
    values, n = ids[places], len(ids)
    small = np.zeros(n + COUNTS[-1], np.uint64)
    small[:n] = ids
    small[places] = 0
    selector = np.zeros(n, np.uint8)
    for s, count in enumerate(COUNTS):
        if 60 // count < ESCAPE_BITS or count == 3:
            wide = np.concatenate(([0], np.cumsum(small >> np.uint64(60 // count) != 0, dtype=np.int32)))
            selector[wide[count : count + n] == wide[:n]] = s
    if not n:
        return np.array([], np.uint64), places, values
    step, starts, at = COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    start = np.array(starts)
    chosen = selector[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        count, mine = int(COUNTS[s]), np.flatnonzero(chosen == s)
        for k in range(count):
            words[mine] |= small[start[mine] + k] << np.uint64(k * (60 // count))
    return words, places, values


def unpack(words: np.ndarray, places: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` stored."""
    chosen = (words >> np.uint64(60)).astype(np.intp)
    ends = np.cumsum(COUNTS[chosen])
    start = ends - COUNTS[chosen]
    ids = np.zeros(n + COUNTS[-1], np.uint32)
    for s in np.unique(chosen):
        count, mine = int(COUNTS[s]), np.flatnonzero(chosen == s)
        width = 60 // count
        for k in range(count):
            ids[start[mine] + k] = (words[mine] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    ids[places] = values
    return ids[:n]


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """The ids of every word looked up, encoded when it is first seen."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.encode(word.decode())
        return ids


class _Encoder:
    """Encodes texts word by word and remembers words.

    For tokenizers that drop white space and never join characters across it, so that a text's ids are those of
    its words one after another. Most words are Latin letters with a punctuation mark or none; where the tokenizer
    splits these apart and changes letters one by one, such letters go straight to its model.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known = _Words(self._word)
        self.parts: dict[str, bytes] = {}
        self.letters = {n: self._pieces(chr(n)) for n in range(LATIN_END) if chr(n).isalpha() and self._joins(chr(n))}
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+").fullmatch
        probe = "QuéßZażółć"
        self.splits = self._encoded(f"{probe},") == self._direct(probe.translate(self.letters)) + self._encoded(",")

    def _pieces(self, text: str) -> str:
        """What the tokenizer's model gets to see of a text."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        split = self.tokenizer.pre_tokenizer
        return "".join(p for p, _ in split.pre_tokenize_str(normal)) if split else normal

    def _joins(self, letter: str) -> bool:
        """Whether a letter stays in one piece with letters on both sides, and is then what it is alone."""
        split = self.tokenizer.pre_tokenizer
        normal = self.tokenizer.normalizer.normalize_str(f"a{letter}a") if self.tokenizer.normalizer else f"a{letter}a"
        whole = self._pieces(f"a{letter}a") == self._pieces("a") + self._pieces(letter) + self._pieces("a")
        return whole and (not split or len(split.pre_tokenize_str(normal)) == 1)

    def _encoded(self, text: str) -> bytes:
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _direct(self, pieces: str) -> bytes:
        return _bytes([t.id for t in self.tokenizer.model.tokenize(pieces)])

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(".,;:!?")
        if not (self.splits and self.plain(letters)):
            return self._encoded(word)
        mark = word[len(letters) :]
        letters = letters.translate(self.letters)
        if (ids := self.parts.get(letters)) is None:
            ids = self.parts[letters] = self._direct(letters)
        if mark and mark not in self.parts:
            self.parts[mark] = self._encoded(mark)
        return ids + self.parts[mark] if mark else ids

    def __call__(self, text: str) -> bytes:
        ids = b"".join(map(self.known.__getitem__, text.encode().split()))  # at ASCII white space
        for cache in (self.known, self.parts):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        return ids


# By definition; a Python worker serves many tasks.
_ENCODERS: dict[str, _Encoder] = {}


def _blocks(definition: str, end_id: int, block_ids: int):
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _ENCODERS:
            _ENCODERS[definition] = _Encoder(definition)
        encode = _ENCODERS[definition]
        shard, number = TaskContext.get().partitionId(), 0
        docs, encoded, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            words, places, values = pack(ids)
            row = {
                "shard": pa.array([shard], pa.int32()),
                "block": pa.array([number], pa.int32()),
                "n_ids": [len(ids)],
                "doc_ids": [docs],
                "lengths": [[len(x) // 4 for x in encoded]],
                "words": [words.astype("<u8").tobytes()],
                "escaped_places": [places],
                "escaped_values": [values.astype(np.int64)],
            }
            return pa.record_batch(row)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                docs.append(doc)
                encoded.append(encode(text) + end)
                size += len(encoded[-1]) // 4
                if size >= block_ids:
                    yield block()
                    docs, encoded, size, number = [], [], 0, number + 1
        if docs:
            yield block()

    return blocks


def write_token_file(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    order_by: Sequence[str] = ("doc_id",),
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write the ids of every text, each followed by ``end_id``, to a new folder ``path``, sorted by ``order_by``.

    ``tokenizer_file`` is a tokenizer of the ``tokenizers`` library that drops white space. A NULL text counts as
    empty. Rows that tie in ``order_by`` follow in the order of their texts' hashes; NULLs come first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    keys = {f"order_{n}": F.col(c) for n, c in enumerate(order_by)}
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *(c.alias(k) for k, c in keys.items())
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys, F.xxhash64("text"))
        .select("doc_id", "text")
        .mapInArrow(
            _blocks(definition, end_id, block_ids),
            f"shard int, block int, n_ids bigint, doc_ids array<{id_type}>, lengths array<bigint>, words binary, "
            "escaped_places array<bigint>, escaped_values array<bigint>",
        )
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(
                np.frombuffer(row["words"], "<u8"),
                np.array(row["escaped_places"], np.intp),
                np.array(row["escaped_values"], np.uint32),
                row["n_ids"],
            )
            lengths = np.array(row["lengths"])
            ends = np.cumsum(lengths)
            data = ids.astype("<u4").tobytes()
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    "start": row["start"] + ends - lengths,
                    "n_tokens": lengths,
                    "ids": pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths, strict=True)], pa.binary()),
                }
            )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the file.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One row for each task that wrote the file.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        blocks.groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    )
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("in_shard")).join(
        F.broadcast(shards), "shard"
    )
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return (
        blocks.join(starts, ["shard", "block"])
        .withColumn("start", F.col("in_shard") + F.col("shard_start"))
        .mapInArrow(_documents, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")
    )
