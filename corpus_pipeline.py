"""From raw documents to token files: the stages that prepare a corpus for training, one after another.

Each stage takes ``(spark, docs, data_dir)``. All but the last return documents with the columns they came with; the
mixing stage adds ``mix_position``, the training order, which the token file follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigpulse.llm.decontaminate import leaked_items
from rigpulse.llm.language_id import UNKNOWN, NoLabelledTextError, language, learn_profiles
from rigpulse.llm.mixing import mix_sources
from rigpulse.llm.ngram_join import similar_documents
from rigpulse.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from rigpulse.llm.token_files import read_token_file, write_token_file
from rigpulse.session import materialize_table, work_root


def _matching(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Documents that ``listed(doc_id, text_key)`` has (left_semi) or hasn't (left_anti)."""
    keyed = docs.withColumn("__text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    same = keyed["doc_id"].eqNullSafe(listed["doc_id"]) & (keyed["__text_key"] == listed["text_key"])
    return keyed.join(listed, same, how).drop("__text_key")


# A text of some length that agrees less than this with every language is in none of them.
JUDGED_CHARS = 200
LEAST_AGREEMENT = 0.3


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str, wanted: tuple[str, ...] | None = None) -> DataFrame:
    """Keep documents in one of the ``wanted`` languages, or in any that some documents are labelled with.

    Documents without a label get the language found. Those without a letter go, as do long texts that are in no known
    language. Without labelled documents to learn from, all with a letter stay.
    """
    try:
        profiles = learn_profiles(docs)
    except NoLabelledTextError:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found, agreement = F.col("__found.lang"), F.col("__found.score")
    known = (found != UNKNOWN) & ((F.length("text") < JUDGED_CHARS) | (agreement >= LEAST_AGREEMENT))
    kept = docs.withColumn("__found", language(F.col("text"), profiles)).where(known if wanted is None else known & found.isin(*wanted))
    return kept.withColumn("lang", F.coalesce("lang", found)).drop("__found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = similar_documents(docs, words=5, percent=80)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_key")
    return _matching(docs, first, "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    leaks = leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _matching(docs, leaks.select("doc_id", "text_key"), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in the training order."""
    return mix_sources(docs, SOURCE_WEIGHTS).drop("mix_source", "mix_slot")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids in training order and return what the file holds of each document."""
    path = f"{work_root(spark, 'tokens')}/ids"
    write_token_file(docs, path, tokenizer_file(), order_by=["mix_position"])
    return read_token_file(spark, path)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
