"""Removal of passages that repeat across documents.

Texts are cut into units: lines, the sentences within them, and pieces of long sentences. Where a long sentence is cut
depends only on the few words around, so that a passage has the same pieces wherever it starts and ends. Units are
normalised and hashed, once for each text, and the digests are dealt out by range and sorted by document. One pass over
a sorted partition then keeps the earliest occurrence of a digest and marks later ones, so that a unit with very many
occurrences spreads over several tasks. Neighbouring marks that together are long enough form the passages to remove,
with their places in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.llm.rows import documents_of, same_row, with_row_key
from rigpulse.session import materialize_table

# What a passage of over 50 words nearly always has in whole units, its cut ends left out.
MIN_WORDS = 20
SHORT_UNIT_WORDS = 5
# A long sentence is cut where a word pair has the highest hash of so many pairs on either side.
CUT_REACH = SHORT_UNIT_WORDS - 1
# Code points of text hashed at once; a longer text is hashed alone.
CHUNK_CHARS = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: the lower-case letter or digit (0 for all else), whether it is white space, whether it ends a sentence."""
    every = [chr(n) for n in range(0x110000)]
    lower = np.array([ord(c.lower()[0]) if c.isalnum() else 0 for c in every], np.uint32)
    space = np.array([c.isspace() for c in every])
    stop = np.zeros(len(every), bool)
    stop[[ord(c) for c in ".!?"]] = True
    return lower, space, stop


def _mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers spread evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sequence_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each group of consecutive values; ``starts`` are the groups' first places."""
    lengths = np.diff(starts, append=len(values))
    powers = np.full(lengths.max(initial=0), _MULTIPLIER)
    np.multiply.accumulate(powers, out=powers)
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    return _mixed(np.add.reduceat(values * powers[place], starts) + lengths.astype(np.uint64))


def units(texts: list[str]) -> dict[str, np.ndarray]:
    """``row, unit, digest, start, end, words`` of the units of all texts; digests ignore case, punctuation and spacing.

    A unit of a few words says little, so its digest also takes in the unit before it. Units without a letter or digit
    join the one before them.
    """
    lower, space, stop = _letters()
    chars = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    letters = lower[chars]
    inside = letters != 0
    edges = np.diff(inside, prepend=False, append=False).nonzero()[0]
    word_start, word_end = edges[::2], edges[1::2]
    if not len(word_start):
        return dict.fromkeys(("row", "unit", "digest", "start", "end", "words"), np.array([], np.int64))
    first_letter = np.cumsum(word_end - word_start) - (word_end - word_start)
    words = _sequence_hashes(_mixed(letters[inside].astype(np.uint64)), first_letter)

    # Sentences end at a line break, or after marks that white space follows.
    over = chars == 10
    over[:-1] |= stop[chars[:-1]] & space[chars[1:]]
    sentence_end = over.nonzero()[0] + 1
    sentence = np.searchsorted(sentence_end, word_start, side="right")
    begins = np.diff(sentence, prepend=-1) != 0

    pairs = words[:-1] ^ (words[1:] >> np.uint64(1))
    reach = CUT_REACH
    if len(pairs) > 2 * reach:
        centre = pairs[reach:-reach]
        highest = sentence[: len(centre)] == sentence[2 * reach + 1 :]
        for k in range(1, reach + 1):
            highest &= (pairs[reach - k : len(pairs) - reach - k] < centre) & (centre >= pairs[reach + k : len(pairs) - reach + k])
        cut = highest.nonzero()[0] + reach + 1
    else:
        cut = np.array([], np.int64)
    start = np.where(sentence > 0, np.concatenate(([0], sentence_end))[sentence], 0)
    start[cut] = word_end[cut - 1]
    begins[cut] = True

    first_word = begins.nonzero()[0]
    start = start[first_word]
    n_words = np.diff(first_word, append=len(words))
    row = np.searchsorted(text_starts, start, side="right") - 1
    plain = _sequence_hashes(words, first_word)
    new_text = np.diff(row, prepend=-1) != 0
    before = np.where(new_text, np.uint64(0), np.roll(plain, 1))
    digest = np.where(n_words < SHORT_UNIT_WORDS, _mixed(plain + before * _MULTIPLIER), plain)
    end = np.where(np.roll(new_text, -1), text_starts[row + 1] - 1, np.roll(start, -1))
    number = np.arange(len(row)) - np.maximum.accumulate(np.where(new_text, np.arange(len(row)), 0))
    return {
        "row": row,
        "unit": number,
        "digest": digest.view(np.int64),
        "start": start - text_starts[row],
        "end": end - text_starts[row],
        "words": n_words,
    }


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk = np.cumsum(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False)) // CHUNK_CHARS
        for part in np.split(np.arange(batch.num_rows), np.diff(chunk).nonzero()[0] + 1):
            if len(part):
                found = units(batch["text"].slice(part[0], len(part)).to_pylist())
                at = pa.array(found["row"] + part[0])
                numbers = {n: pa.array(found[n], pa.int32()) for n in ("unit", "start", "end", "words")}
                own = {n: batch[n].take(at) for n in ("doc_id", "text_key")}
                yield pa.record_batch({"digest": pa.array(found["digest"]), **own, **numbers})


def _same(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Whether values are equal, NULLs included."""
    equal = pc.or_kleene(pc.equal(left, right), pc.and_(pc.is_null(left), pc.is_null(right)))
    return equal.fill_null(False).to_numpy(zero_copy_only=False)


def _later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences in a sorted partition that have an earlier one, with the document of the first.

    The first digest of a partition may go on from the partition before, so its rows keep their ``digest``; so does the
    first row of the last digest, which may go on in the next.
    """
    first = None  # of the current digest, as a table of one row
    opening = None  # the partition's first digest
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if first is not None:
            table = pa.concat_tables([first, table])
        digest = table["digest"].to_numpy()
        opening = digest[0] if opening is None else opening
        starts = np.diff(digest, prepend=0) != 0
        starts[0] = True
        at = np.maximum.accumulate(np.where(starts, np.arange(len(digest)), 0))
        firsts = table.select(["doc_id", "text_key", "unit"]).take(pa.array(at)).combine_chunks()
        again = ~np.logical_and.reduce([_same(table[c].combine_chunks(), firsts[c].combine_chunks()) for c in firsts.column_names])
        known = digest != opening
        keep = (again & known) | ~known
        keep[0] &= first is None
        out = table.append_column("first_doc", firsts["doc_id"]).filter(pa.array(keep))
        is_open = ~known[keep]
        out = out.set_column(0, "digest", pc.if_else(pa.array(is_open), out["digest"], None))
        yield from out.combine_chunks().to_batches()
        first = table.slice(int(at[-1]), 1)
    if first is not None and first["digest"][0].as_py() != opening:
        yield from first.append_column("first_doc", first["doc_id"]).combine_chunks().to_batches()


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``doc_id, text_key, start, end, n_words, first_doc_ids`` of every passage to remove.

    The earliest occurrence of a unit is the one in the document with the smallest id (a NULL id ranks last), at the
    smallest offset. A passage is a run of neighbouring units that all occur earlier, with ``min_words`` words or more
    in total. ``start`` and ``end`` are code points in the original text, end exclusive; ``first_doc_ids`` names the
    documents that keep the passage's units. A passage's first and last words stay where they are only part of a unit,
    so a passage of few more than ``min_words`` words can be missed, as can one that repeats the same few words. NULL
    and empty texts have no units. Exact repeats of a row count once.
    """
    rows = with_row_key(documents_of(docs, id_col, text_col))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = f"digest bigint, doc_id {id_type}, text_key bigint, unit int, start int, end int, words int"
    found = materialize_table(rows.mapInArrow(_unit_rows, columns), "units")
    order = ["digest", F.asc_nulls_last("doc_id"), "text_key", "unit"]
    marked = materialize_table(
        found.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_later_occurrences, f"{columns}, first_doc {id_type}"),
        "repeats",
    )
    # Each partition leaves at most two digests open, so this stays small however large the input is.
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "unit")
    first = marked.where("digest IS NOT NULL").groupBy("digest").agg(F.min(rank).alias("first"))
    later = (
        marked.join(F.broadcast(first), "digest", "left")
        .where(F.col("first").isNull() | (rank != F.col("first")))
        .withColumn("first_doc", F.when(F.col("first").isNull(), F.col("first_doc")).otherwise(F.col("first.doc_id")))
    )
    unit = F.struct("unit", "start", "end", "words", "first_doc")
    runs = later.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(unit)).alias("units"))
    return runs.mapInPandas(
        _passages(min_words),
        f"doc_id {id_type}, text_key bigint, start int, end int, n_words int, first_doc_ids array<{id_type}>",
    )


def _passages(min_words: int):
    columns = ["doc_id", "text_key", "start", "end", "n_words", "first_doc_ids"]

    def passages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, key, found in zip(frame["doc_id"], frame["text_key"], frame["units"], strict=True):
                run = []
                for u in [*found, None]:
                    if run and (u is None or u["unit"] != run[-1]["unit"] + 1):
                        if (n := sum(x["words"] for x in run)) >= min_words:
                            firsts = sorted({x["first_doc"] for x in run if x["first_doc"] is not None})
                            out.append((doc, key, run[0]["start"], run[-1]["end"], n, firsts))
                        run = []
                    run.append(u)
            yield pd.DataFrame(out, columns=columns)

    return passages


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` of every row, without its passages from :func:`repeated_passages`."""
    rows = with_row_key(documents_of(docs, id_col, text_col))
    cuts = passages.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    end = F.struct(F.length("text").alias("start"), F.length("text").alias("end"))
    kept = F.aggregate(
        F.concat("cuts", F.array(end)),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda s, c: F.struct(
            c["end"].alias("at"),
            F.concat(s["text"], F.substr(F.col("text"), s["at"] + 1, c["start"] - s["at"])).alias("text"),
        ),
    )["text"]
    return rows.join(cuts, same_row(rows, cuts), "left").select(
        rows.doc_id, F.when(F.col("cuts").isNull(), F.col("text")).otherwise(kept).alias("text")
    )
