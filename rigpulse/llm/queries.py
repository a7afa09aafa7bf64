"""Each operator applied to a folder of tables, with the parameters used in production.

Every function takes ``(spark, data_dir)``, reads whole tables from ``data_dir`` and returns the operator's result for
all their rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigpulse.llm import personal_data
from rigpulse.llm.decontaminate import leaked_items
from rigpulse.llm.exact_dedup import exact_duplicates
from rigpulse.llm.hard_negatives import hard_negatives
from rigpulse.llm.language_id import UNKNOWN, NoLabelledTextError, language, learn_profiles
from rigpulse.llm.line_dedup import drop_shared_lines
from rigpulse.llm.mixing import mix_sources
from rigpulse.llm.ngram_join import similar_documents
from rigpulse.llm.passage_dedup import repeated_passages
from rigpulse.llm.periodic_runs import collapse_runs
from rigpulse.llm.token_files import read_token_file, write_token_file
from rigpulse.llm.url_filter import judge_urls, pattern_rule, site_rule
from rigpulse.llm.web_archives import convert_archives, read_warc
from rigpulse.session import materialize_table, work_root

# Slots in a period: one large general source and smaller ones with equal shares.
SOURCE_WEIGHTS = {"src0": 20} | {f"src{n}": 5 for n in range(1, 17)}

URL_RULES = (
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
)
# These judge URLs that no site rule covers.
URL_PATTERNS = (
    pattern_rule(r"/wp-login\.php$", "block", ["wp", "login", "php"]),
    pattern_rule(r"/cgi-bin/", "block", ["cgi", "bin"]),
    pattern_rule(r"^(?:[^/]*\.)?(?:ads?|adserver)\.[^/]*/.*\bbanner\b", "block", ["banner"]),
    pattern_rule(r"(?i)^[^/]*\bcasino\b", "block", ["casino"]),
)
HELD_OUT_FOLDS = 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The default tokenizer, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when lines shared by three or more documents stay only in the newest."""
    kept = drop_shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the training order that mixes sources to their weights."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, SOURCE_WEIGHTS).select("doc_id", "source", "mix_slot", "mix_position")


def ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similar_documents(_table(spark, data_dir, "documents")).drop("text_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL may be used, and by which site rule."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, [*URL_RULES, *URL_PATTERNS])
    site = F.col("rule").isin([r.name for r in URL_RULES])
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(site, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~site, F.col("rule")).alias("pattern"),
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document already has, with their places."""
    return repeated_passages(_table(spark, data_dir, "documents")).drop("text_key")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts by kind and in total, all places, and how sure each one is."""
    text = F.col("text")
    kinds = personal_data.BASE_KINDS
    found = _table(spark, data_dir, "documents").select(
        "doc_id",
        *(personal_data.base_spans(text, k).alias(k.name) for k in kinds),
        F.concat(*(personal_data.added_spans(text, k) for k in personal_data.ADDED_KINDS)).alias("added"),
    )

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.concat(*(F.col(k.name) for k in kinds))
    every = F.concat(base, "added")
    return found.select(
        "doc_id",
        *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in kinds),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(every).alias("spans"),
        F.size(every).cast("long").alias("n_found"),
        F.array_join(F.transform(every, lambda s: F.round(s["score"], 2).cast("string")), ",").alias("scores"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a file of token ids, read it back and return each document's place and checksum."""
    path = f"{work_root(spark, 'tokens')}/ids"
    write_token_file(_table(spark, data_dir, "documents"), path, tokenizer_file())
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold.

    Without a labelled text to learn from, every language is unknown.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0
    try:
        found = language(F.col("text"), learn_profiles(docs.where(~held_out)))
    except NoLabelledTextError:
        found = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of them agrees."""
    return leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("text_key")


def run_digests(docs: DataFrame) -> DataFrame:
    """Count, longest member and digest of every document's periodic runs, and a digest of its collapsed text.

    Of equally long runs the first one counts as longest, then the one with the smaller period.
    """
    longest = F.expr(
        "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    )
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def converted_captures(spark: SparkSession, arc_path: str, id_header: str) -> DataFrame:
    """Convert ARC files to WARC, read these back, and tell of every HTTP capture how its payload was stored.

    ``capture_id, payload_bytes, payload_digest, record_type, refers_to``; the id is a number that the HTTP header
    ``id_header`` of each capture holds. Of equal payloads the capture with the largest id is the response.
    """
    capture_id = F.regexp_extract("http_header", rf"(?im)^{id_header}: *(-?\d+)", 1).cast("long")
    path = f"{work_root(spark, 'archives')}/warc"
    convert_archives(spark, arc_path, path, keep=capture_id)
    captures = materialize_table(
        read_warc(spark, path)
        .where(F.col("record_type").isin("response", "revisit"))
        .select(
            capture_id.alias("capture_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            "record_id",
            F.col("refers_to").alias("first_id"),
        ),
        "captures",
    )
    first = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("first_id"), F.col("capture_id").alias("refers_to"), F.col("payload_bytes").alias("first_bytes")
    )
    return captures.join(first, "first_id", "left").select(
        "capture_id", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its nearest rows of the same label."""
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
