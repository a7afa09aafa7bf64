"""The pipeline's stages one after another over made-up rows, NULLs and repeats included."""

from __future__ import annotations

import pytest

import corpus_pipeline
from rigpulse.session import materialize_table
from tests.conftest import data_dir
from tests.llm import corpus


def test_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    rows = [*corpus.rows(4, 15), (900, f"Some words first. {item} And some after.", "yy", "s1", None, None)]
    docs = corpus.frame(spark, rows)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = materialize_table(stage(spark, before, folder), "stage")
        assert set(before.columns) <= set(docs.columns)
        kept.append({r["text"] for r in docs.select("text").collect()})
    known, single, clean, mixed = kept
    assert known == {r[1] for r in rows if any(c.isalpha() for c in r[1] or "")}
    assert single <= known
    assert single - clean == {rows[-1][1]}
    assert mixed == clean
    count = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == count


def test_language_stage_acts_on_what_it_finds(spark):
    """Long made-up texts of two languages, one of neither, and a short one that says too little to be dropped."""
    one, two, other = ("kalo mire tusa neko " * 20, "wyzz gruft stronk pflumpf " * 20, "äöäö üßüß " * 40)
    texts = [(one, "aa"), (two, "bb"), (one[20:], None), (two[9:], None), (other, None), ("üß", None), ("12", None)]
    docs = corpus.frame(spark, [(n, t, lang, None, None, None) for n, (t, lang) in enumerate(texts)])
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert {k: v for k, v in found.items() if k != 5} == {0: "aa", 1: "bb", 2: "aa", 3: "bb"}
    assert 5 in found
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "", wanted=("bb",)).collect()} - {5} == {1, 3}


def test_near_duplicates_share_four_fifths_of_their_five_word_runs(spark):
    """Made-up texts: two changed words of 100 leave 81% of the runs in common, three leave 74%."""
    words = [f"w{n}" for n in range(100)]

    def changed(*places):
        return " ".join("other" if n in places else w for n, w in enumerate(words))

    docs = corpus.frame(spark, [(n, t, None, None, None, None) for n, t in enumerate((changed(), changed(30, 60), changed(20, 45, 80)))])
    assert {r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {0, 2}


@pytest.mark.parametrize("texts", [[], ["some words", "1 2 3", None]])
def test_documents_without_languages(spark, tmp_path, texts):
    rows = [(n, t, None, "s1", None, None) for n, t in enumerate(texts)]
    corpus.frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [0][: len(texts)]
