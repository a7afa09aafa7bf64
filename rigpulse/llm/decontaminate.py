"""Finding benchmark items inside training documents, also with some words replaced, dropped or inserted.

Spaced seeds are fixed masks over a window of words: the words a mask keeps are hashed together, the others may
differ. Documents and benchmark items that share a seed hash are aligned at that place, and the item counts as leaked
where enough of its words follow there in the same order, also with words dropped or inserted between them. Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigpulse.llm.rows import documents_of, same_row, with_row_key
from rigpulse.session import materialize_table, small_side

# Offsets of the words that count. Wherever one word in seven or fewer is replaced, some window still agrees; the last
# mask also agrees where every fourth word is.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7), (0, 1, 2, 4, 5, 6))
MIN_SHARE = 0.75
# Items with fewer words, such as "yes" or "all of them", stand in any text and tell nothing.
LEAST_WORDS = 3
# A seed at more places of the items, such as one from a common opening, no longer leads to all of them.
SEED_ITEMS = 16
# It then takes this many of an item's telling words to compare the item with a document.
TOLD_BY = 3
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0x2545F491, 0x1B873593, 0x2C1B3C6D)


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that case, punctuation and line breaks don't matter."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeded(rows: DataFrame, keys: Sequence[str], masks: Sequence[Sequence[int]]) -> DataFrame:
    """``keys, at, seed`` of every window and mask; ``at`` is the window's first word."""
    # 28 bits of each hash, so that a sum of products stays within 64 bits and no overflow is raised.
    hashed = rows.select(*keys, F.transform("words", lambda w: F.shiftrightunsigned(F.xxhash64(w), 36)).alias("h"))

    def seed(mask: Sequence[int]) -> Column:
        total = F.lit(sum(1 << offset for offset in mask)).cast("bigint")  # no two masks start alike
        for offset, factor in zip(mask, _FACTORS, strict=False):
            total = total + F.get("h", F.col("at") + offset) * F.lit(factor).cast("bigint")
        return total  # NULL where the mask reaches past the last word

    # Seeds are made after the words became rows, where Spark compiles the arithmetic.
    windows = hashed.select(*keys, "h", F.posexplode("h").alias("at", "first"))
    seeds = F.array(*(seed(mask) for mask in masks))
    return windows.select(*keys, "at", F.explode(seeds).alias("seed")).where(F.col("seed").isNotNull())


def _may_miss(n_words: Column, min_share: float) -> Column:
    """How many of an item's words a document may lack."""
    return F.floor(n_words * (1 - min_share) + 1e-9).cast("int")


def _telling_words(items: DataFrame, min_share: float) -> DataFrame:
    """``item_key, word_at, word, shift, needed``: the words of each item that fewest items have.

    They are ``TOLD_BY`` more than the ``shift`` words that a document may lack. So a document that holds the item has
    ``needed`` of them or more.
    """
    words = items.select("item_key", F.size("words").alias("n"), F.posexplode("words").alias("word_at", "word"))
    n_items = words.groupBy("word").agg(F.countDistinct("item_key").alias("n_items"))
    rarest = Window.partitionBy("item_key").orderBy("n_items", "word_at")
    ranked = words.join(n_items, "word").select("*", F.row_number().over(rarest).alias("rank"), _may_miss(F.col("n"), min_share).alias("shift"))
    n_telling = F.least("n", F.col("shift") + TOLD_BY)
    return ranked.where(F.col("rank") <= n_telling).select("item_key", "word_at", "word", "shift", (n_telling - F.col("shift")).alias("needed"))


def _openings(items: DataFrame, item_seeds: DataFrame, common: DataFrame, min_share: float) -> DataFrame:
    """``seed, item_key, item_at, opening, opening_at, behind, reach`` of the ``common`` seeds, which many items have.

    Seeds that the same items have at the same distances belong to one ``opening``, which thus has one place in a
    document however many seeds it has. It lies ``opening_at`` words before the seed and ``behind`` words after the
    item's start; ``reach`` words around it hold any of its items.
    """
    size = F.size("words")
    members = item_seeds.join(common, "seed").withColumn("behind", F.col("item_at") - F.col("opening_at"))
    members = members.join(items.select("item_key", (size + _may_miss(size, min_share)).alias("reach")), "item_key")
    alike = members.groupBy("seed").agg(F.bit_xor(F.xxhash64("item_key", "behind")).alias("opening"), F.max("reach").alias("reach"))
    return members.drop("reach").join(alike, "seed")


def _n_in_order(item: Column, window: Column, shift: Column) -> Column:
    """How many words of ``item`` stand in ``window`` in the same order, each up to ``2 * shift`` places late.

    For each place the state holds the most words found so far up to there; the places move on with the item's words.
    """

    def step(state: Column, at: Column) -> Column:
        def longest(best: Column, late: Column) -> Column:
            same = F.when(F.get(item, at) == F.get(window, at + late), 1).otherwise(0)
            here = F.greatest(F.get(state, late) + same, F.get(state, late + 1), F.element_at(best, -1))
            return F.concat(best, F.array(here))

        first = F.array(F.lit(0))
        return F.slice(F.aggregate(F.sequence(F.lit(0), 2 * shift), first, longest), F.lit(2), 2 * shift + 1)

    none = F.array_repeat(F.lit(0), 2 * shift + 1)
    return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), none, step, lambda state: F.element_at(state, -1))


def _told_apart(hits: DataFrame, texts: DataFrame, items: DataFrame, openings: DataFrame, min_share: float) -> DataFrame:
    """``doc_id, text_key, item_key, first_word`` of items of which a document has an opening and enough telling words.

    ``hits`` are the places of openings. A word may stand as many places off as words may be missing.
    """
    members = openings.select("opening", "item_key", "behind").distinct()
    telling = materialize_table(members.join(_telling_words(items, min_share), "item_key"), "telling-words")
    start = F.greatest(F.col("first_word") - F.col("reach"), F.lit(0))
    near = F.slice("words", start + 1, F.col("first_word") - start + F.col("reach"))
    around = hits.join(texts, same_row(hits, texts)).select(
        hits.doc_id, hits.text_key, "opening", "first_word", start.alias("start"), F.posexplode(near).alias("n", "word")
    )
    first = F.col("first_word") - F.col("behind")
    return (
        around.join(small_side(telling), ["opening", "word"])
        .where(F.abs(F.col("start") + F.col("n") - first - F.col("word_at")) <= F.col("shift"))
        .groupBy("doc_id", "text_key", "item_key", first.alias("first_word"), "needed")
        .agg(F.countDistinct("word_at").alias("n_told"))
        .where(F.col("n_told") >= F.col("needed"))
        .select("doc_id", "text_key", "item_key", "first_word")
    )


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    masks: Sequence[Sequence[int]] = MASKS,
    min_share: float = MIN_SHARE,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """``doc_id, text_key, item_id, first_word, n_words, n_equal`` for each document and benchmark item it holds.

    An item counts where at least ``min_share`` of its ``n_words`` words stand in the document in the same order, from
    about word ``first_word`` on (of several places the best, then the first). Dropped and inserted words may shift
    them by as many places as words may be missing. Only items that share the words of a mask with the document are
    compared: with more than one word in seven replaced, an unlucky spread of the replaced words can hide an item.
    Items with fewer words than a mask spans count where all their words follow each other, those with fewer than
    ``least_words`` never. NULL and empty texts hold nothing. Repeats of a row or an item give one result row.

    Where many items share a seed, a document with that seed is compared only with those of which it also has some
    telling words in the right places, so a common opening doesn't pair every item with every document.
    """
    span = min(max(mask) for mask in masks) + 1
    named = materialize_table(
        benchmark.select(F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("words"))
        .where(F.size("words") >= least_words)
        .distinct()
        .withColumn("item_key", F.xxhash64("words")),
        "benchmark",
    )
    items = materialize_table(named.select("item_key", "words").distinct(), "benchmark-texts")
    # The lengths of short items; each is searched for with a mask that keeps all words.
    short = items.where(F.size("words") < span).agg(F.array_sort(F.collect_set(F.size("words")))).first()[0]
    item_seeds = _seeded(items.where(F.size("words") >= span), ["item_key"], masks)
    for n in short:
        item_seeds = item_seeds.unionByName(_seeded(items.where(F.size("words") == n), ["item_key"], [range(n)]))
    item_seeds = materialize_table(item_seeds.withColumnRenamed("at", "item_at"), "benchmark-seeds")

    common = item_seeds.groupBy("seed").agg(F.count("*").alias("n"), F.min("item_at").alias("opening_at"))
    common = materialize_table(common.where(F.col("n") > SEED_ITEMS).drop("n"), "common-seeds")
    openings = None if common.isEmpty() else materialize_table(_openings(items, item_seeds, common, min_share), "openings")
    no_opening = [F.lit(None).cast("bigint").alias("opening"), F.lit(None).cast("int").alias("reach")]
    marks = item_seeds.select("seed", "item_key", "item_at", *no_opening)
    if openings is not None:
        # These seeds lead to their opening and not to an item.
        to_opening = openings.select("seed", F.lit(None).cast("bigint").alias("item_key"), F.col("opening_at").alias("item_at"), "opening", "reach")
        marks = materialize_table(marks.join(common, "seed", "left_anti").unionByName(to_opening.distinct()), "seed-marks")

    rows = with_row_key(documents_of(docs, id_col, text_col))
    words = rows.select("doc_id", "text_key", words_of(F.col("text")).alias("words"))
    hits = materialize_table(
        _seeded(words, ["doc_id", "text_key"], [*masks, *map(range, short)])
        .join(small_side(marks), "seed")
        .select(
            "doc_id",
            "text_key",
            "item_key",
            (F.col("at") - F.col("item_at")).alias("first_word"),
            "opening",
            "reach",
        )
        .distinct(),
        "seed-hits",
    )
    hit = small_side(hits.select("doc_id", "text_key").distinct())
    texts = rows.join(hit, same_row(rows, hit), "left_semi").distinct()
    texts = texts.select("doc_id", "text_key", words_of(F.col("text")).alias("words"))
    places = hits.where("opening IS NULL").select("doc_id", "text_key", "item_key", "first_word")
    if openings is not None:
        told = _told_apart(hits.where("opening IS NOT NULL"), texts, items, openings, min_share)
        places = materialize_table(places.unionByName(told).distinct(), "item-places")
    found = places.join(small_side(items.withColumnRenamed("words", "item_words")), "item_key")
    size, first = F.size("item_words"), F.col("first_word")
    shift = _may_miss(size, min_share)
    # The item's place in the document with ``shift`` words more on either side.
    window = F.concat(
        F.array_repeat(F.lit(""), F.greatest(shift - first, F.lit(0))),
        F.slice("words", F.greatest(first - shift, F.lit(0)) + 1, size + 2 * shift),
    )
    near = found.join(texts, same_row(found, texts)).select(
        found.doc_id, found.text_key, "item_key", "first_word", "item_words", shift.alias("shift"), window.alias("window")
    )
    in_place = F.zip_with("item_words", F.slice("window", F.col("shift") + 1, size), lambda a, b: a.eqNullSafe(b))
    aligned = near.select(
        "doc_id",
        "text_key",
        "item_key",
        "first_word",
        size.alias("n_words"),
        _n_in_order(F.col("item_words"), F.col("window"), F.col("shift")).alias("n_equal"),
        F.size(F.filter(in_place, lambda same: same)).alias("n_in_place"),
    )
    enough = F.col("n_equal") >= min_share * F.col("n_words")
    best = F.max_by(
        F.struct("first_word", "n_words", "n_equal", enough.alias("enough")),
        F.struct(enough, "n_equal", "n_in_place", -F.col("first_word")),
    )
    return (
        aligned.groupBy("doc_id", "text_key", "item_key")
        .agg(best.alias("best"))
        .where("best.enough")
        .join(small_side(named.select("item_key", "item_id")), "item_key")
        .select("doc_id", "text_key", "item_id", "best.first_word", "best.n_words", "best.n_equal")
    )
