"""Bronze cleaning of the raw feed.

Cleaning runs five steps in a fixed order: parse the time columns, drop exact
repeats, drop incomplete rows, type the sensors, upper-case the labels. The
order matters: repeats are judged before upper-casing, so rows that differ
only in letter case both survive (and become identical), and a malformed
sensor value survives as NULL because typing happens after the null filter.

De-duplication exchanges a hash of every row, and whole rows only where a hash
occurs more than once (:func:`split_copies`). Those go through an aggregation
whose map-side part collapses even a very large group of copies first.
The whole cleaning hashes dates in place of times, so it parses times only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigpulse.functions.numbers import parse_measure
from rigpulse.functions.timeparse import is_bad_time_text, parse_feed_time
from rigpulse.schemas import FEED_COLUMNS, LABEL_COLUMNS, SENSORS, TIME_COLUMNS
from rigpulse.session import materialize, materialize_table

# Up to this many hashes are sent to every task, about 24 bytes each; beyond it, all rows are exchanged.
COPIED_HASH_LIMIT = 10_000_000


def parse_timestamps(df: DataFrame, cols=TIME_COLUMNS) -> DataFrame:
    """Parse feed time text in place; unparseable text becomes NULL."""
    return df.withColumns({c: parse_feed_time(c) for c in cols if c in df.columns})


def split_copies(df: DataFrame, cols: list[str | Column], hash_limit: int = COPIED_HASH_LIMIT) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that no other row equals in ``cols``, and the rest, which holds every copy.

    Rows are told apart by a hash. Two different rows may share one; both are
    then in the second part, whose rows the caller compares by their values.
    ``df`` is computed for the hashes and again for each part, so it must be a
    scan of stored files or a materialized frame, with no random values.
    """
    hashes = df.select(F.xxhash64(*cols).alias("_hash")).groupBy("_hash").agg(F.count("*").alias("rows"))
    return _split_at(df, hashes.where("rows > 1").select("_hash"), cols, hash_limit)


def split_named(df: DataFrame, keys: DataFrame, hash_limit: int = COPIED_HASH_LIMIT) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key is surely not in ``keys``, and the rest, which holds all whose key is.

    ``df`` is computed for each part, as in :func:`split_copies`.
    """
    return _split_at(df, keys.select(F.xxhash64(*keys.columns).alias("_hash")).distinct(), keys.columns, hash_limit)


def _split_at(df: DataFrame, hashes: DataFrame, cols: list[str | Column], hash_limit: int) -> tuple[DataFrame, DataFrame]:
    hashes = materialize(hashes)
    if hashes.count() > hash_limit:
        return df.where(F.lit(False)), df
    hashed, hashes = df.withColumn("_hash", F.xxhash64(*cols)), F.broadcast(hashes)
    return hashed.join(hashes, "_hash", "left_anti").drop("_hash"), hashed.join(hashes, "_hash", "left_semi").drop("_hash")


def dedup_rows(df: DataFrame, hash_limit: int = COPIED_HASH_LIMIT) -> DataFrame:
    """Keep one of each set of rows equal in every column (NULL equals NULL)."""
    single, copied = split_copies(df, df.columns, hash_limit)
    return copied.dropDuplicates().unionByName(single)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column or a NaN in any floating column.

    Empty strings are values, not NULLs, and stay.
    """
    return df.dropna(how="any")


def cast_measures(df: DataFrame, cols=SENSORS) -> DataFrame:
    """Type sensor text as double; white space ignored, bad text NULL, NaN kept."""
    return df.withColumns({c: parse_measure(c) for c in cols if c in df.columns})


def uppercase_labels(df: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """Upper-case label columns (full Unicode), without trimming."""
    return df.withColumns({c: F.upper(c) for c in cols if c in df.columns})


def _complete_rows(raw: DataFrame, hash_limit: int = COPIED_HASH_LIMIT) -> DataFrame:
    """The feed's complete rows with parsed times, each once.

    Equal times begin with the same date text, so rows that may have a copy
    are found before any time is parsed. Copies are complete or incomplete
    together, so incomplete rows may go first.
    """
    dates = [F.substring(c, 1, 10) if c in TIME_COLUMNS else F.col(c) for c in FEED_COLUMNS]
    single, copied = split_copies(raw.select(*FEED_COLUMNS), dates, hash_limit)
    copied = materialize_table(copied, "copied")
    single, copied = (part.transform(parse_timestamps).transform(drop_incomplete) for part in (single, copied))
    return copied.dropDuplicates().unionByName(single)


def bronze_clean(raw: DataFrame) -> DataFrame:
    """Clean the raw feed into bronze readings (21 columns, feed order)."""
    return _complete_rows(raw).transform(cast_measures).transform(uppercase_labels)


def bronze_clean_with_draw(raw: DataFrame, seed: int) -> DataFrame:
    """Bronze rows plus ``_draw``, a uniform number in [0, 1) fixed by row and seed.

    The draw hashes the row as it stands after de-duplication and before
    typing and upper-casing, where every row is distinct, so two output rows
    that end up identical still get independent draws. It depends only on
    row content, never on partitioning, which makes samples reproducible.
    """
    deduped = _complete_rows(raw)
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) for c in FEED_COLUMNS])
    draw = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))).alias("_draw")
    return deduped.withColumn("_draw", draw).transform(cast_measures).transform(uppercase_labels)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def bronze_quarantine(raw: DataFrame) -> DataFrame:
    """The feed rows that cleaning removes, each with its original values and a reason.

    Reasons, first match wins: ``duplicate`` for every copy but one of a row;
    ``bad_time`` when a time column holds text that does not parse; ``missing``
    when any column is NULL or NaN. Copies agree in every original value; in
    rows that could stay, times count as equal once parsed.
    Input rows equal the cleaned rows plus the quarantined rows as multisets.

    Rows without a copy need no exchange. Among the others,
    picking the copy that stays needs no group to meet in one task: each row
    is tagged with a unique id, the smallest id per distinct row is found by a
    partially aggregated ``groupBy``, and the rows are joined back on the row
    values, a join that adaptive execution splits when one row has many copies.
    The ids follow the input's partitioning and are computed in both uses,
    so ``raw`` must be a scan of stored files (as the feed is) or a
    materialized frame, never the output of a shuffle.
    """
    bad_time = _any([is_bad_time_text(c) for c in TIME_COLUMNS])
    missing = _any(
        [F.col(c).isNull() for c in FEED_COLUMNS]
        + [F.isnan(c) for c in ("efficiency", "anomaly_score")]
    )
    rejected = F.when(bad_time, "bad_time").when(missing, "missing")

    def value(c):
        return F.when(F.col("_rejected").isNull(), parse_feed_time(c)).alias(f"{c}_parsed") if c in TIME_COLUMNS else F.col(c)

    # One struct, in which NULLs are equal. A rejected row has its time texts in place of the parsed times.
    texts = [F.when(F.col("_rejected").isNotNull(), F.col(c)).alias(f"{c}_text") for c in TIME_COLUMNS]
    content = F.struct("_rejected", *[value(c) for c in FEED_COLUMNS], *texts)
    tagged = raw.select(*FEED_COLUMNS, rejected.alias("_rejected"), F.monotonically_increasing_id().alias("_row_id"))
    single, copied = split_copies(tagged, [content])
    copied = copied.withColumn("_content", content)
    firsts = copied.groupBy("_content").agg(F.min("_row_id").alias("_first_id"))
    reason = F.when(F.col("_row_id") != F.col("_first_id"), "duplicate").otherwise(F.col("_rejected"))
    found = single.select(*FEED_COLUMNS, F.col("_rejected").alias("reason")).unionByName(
        copied.join(firsts, "_content").select(*FEED_COLUMNS, reason.alias("reason"))
    )
    return found.where(F.col("reason").isNotNull())
