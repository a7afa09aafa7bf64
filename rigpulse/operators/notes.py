"""Search in the notes of past work orders.

The index lists, for every word, the notes that have it. It is stored in
buckets by word, so that a search reads only the buckets of its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigpulse.session import small_side
from rigpulse.sources.lake import write_partitioned

BUCKETS = 64


def words(text: Column) -> Column:
    """Runs of letters and digits of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def build_note_index(current: DataFrame, path: str) -> None:
    """Store the notes of closed orders and their word index at ``path``, replacing what is there."""
    spark = current.sparkSession
    notes = current.where("status = 'CLOSED'").select("order_id", "notes", words(F.col("notes")).alias("_words"))
    notes.where(F.size("_words") > 0).select("order_id", "notes", F.size("_words").alias("n_words"), "_words").write.mode(
        "overwrite"
    ).parquet(f"{path}/notes")
    stored = spark.read.parquet(f"{path}/notes")
    postings = stored.select("order_id", "n_words", F.explode("_words").alias("word")).groupBy("word", "order_id", "n_words").count()
    write_partitioned(postings.withColumn("bucket", _bucket("word")), f"{path}/words", "bucket")


def search_notes(spark: SparkSession, path: str, problems: list[str], k: int = 10) -> DataFrame:
    """The ``k`` notes that match each problem best: ``problem, rank, order_id, score, notes``.

    Notes score by BM25 (k1 = 1.2, b = 0.75): rare words count more, and
    repeated words and long notes less. Ties go to the smaller order number.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(problems)], "problem string")
    asked = asked.select("problem", F.explode(F.array_distinct(words(F.col("problem")))).alias("word"))
    buckets = [r[0] for r in asked.select(_bucket("word")).distinct().collect()]
    notes = spark.read.parquet(f"{path}/notes")
    n_notes, mean_words = notes.agg(F.count("*"), F.avg("n_words")).first()
    if not n_notes:
        return spark.createDataFrame([], "problem string, rank int, order_id bigint, score double, notes string")
    # The asked words are as many as the caller wrote.
    postings = spark.read.parquet(f"{path}/words").where(F.col("bucket").isin(buckets)).join(F.broadcast(asked), "word")
    holders = postings.groupBy("problem", "word").agg(F.count("*").alias("n"))
    weight = F.log(1 + (n_notes - F.col("n") + 0.5) / (F.col("n") + 0.5))
    often = F.col("count") * 2.2 / (F.col("count") + 0.3 + 0.9 * F.col("n_words") / mean_words)
    scored = (
        postings.join(F.broadcast(holders), ["problem", "word"])
        .groupBy("problem", "order_id")
        .agg(F.round(F.sum(weight * often), 6).alias("score"))
        .where("score > 0")
    )
    best = Window.partitionBy("problem").orderBy(F.desc("score"), "order_id")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return notes.join(small_side(top), "order_id").select("problem", "rank", "order_id", "score", "notes")
