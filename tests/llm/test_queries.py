"""Every column of the queries against a plain computation, over a stored table with odd rows added."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rigpulse.llm import queries
from tests.conftest import data_dir
from tests.llm import corpus
from tests.llm.test_texts import PATTERNS

SPACE = "\x20\x09-\x0d"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Stored documents, and made-up ones with copies, odd letters and personal data that belongs to nobody."""
    path = str(tmp_path_factory.mktemp("tables"))
    odd = [r[:6] for r in corpus.rows(7, 12) if r[0] is not None]
    odd += [(900, "İstanbul büyük, a.b@c.de +1 (555) 010-2030", "xx", None, None, None), (901, "10.0.0.1 4111 1111 1111 1111", None, None, None, None)]
    rows = [*corpus.stored(spark), *{r[0]: (100_000 + r[0], *r[1:]) for r in odd}.values()]
    corpus.frame(spark, rows).withColumn("digest", F.lit("clash")).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _same(found, columns: list[str], expected: list[tuple]) -> None:
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == sorted(expected)


def test_line_dedup(spark, folder, texts):
    holders = defaultdict(set)
    lines = {d: [(x, x.strip(" \t\n\v\f\r").translate(LOWER)) for x in t.split("\n")] for d, t in texts.items()}
    for doc, own in lines.items():
        for _, key in own:
            holders[key].add(doc)
    expected = []
    for doc, own in lines.items():
        kept = [x for x, key in own if len(key) < 20 or len(holders[key]) < 3 or doc == max(holders[key])]
        expected.append((doc, len(own), len(own) - len(kept), _sha("\n".join(kept))))
    _same(queries.line_dedup(spark, folder), ["doc_id", "n_lines", "n_dropped", "kept_sha256"], expected)


def test_ngram_join(spark, folder, texts):
    sets, holders = {}, defaultdict(list)
    for doc, text in sorted(texts.items()):
        words = re.findall(f"[^{SPACE}]+", text.translate(LOWER))
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    component = {d: d for d in texts}

    def top(d):
        while component[d] != d:
            d = component[d]
        return d

    for pair in {(a, b) for own in holders.values() for a in own for b in own if a < b}:
        a, b = (sets[x] for x in pair)
        if 100 * len(a & b) >= 85 * len(a | b):
            x, y = sorted(map(top, pair))
            component[y] = x
    _same(queries.ngram_join(spark, folder), ["doc_id", "n_shingles", "component_id"], [(d, len(sets[d]), top(d)) for d in texts])


def test_exact_dedup(spark, folder, texts):
    groups = defaultdict(list)
    plain = {d: re.sub(f"[{SPACE}]", "", t) for d, t in texts.items()}
    for doc in texts:
        groups[plain[doc]].append((-len(texts[doc]), doc))
    expected = [(d, min(g := groups[plain[d]])[1], len(g), d == min(g)[1], _sha(plain[d])) for d in texts]
    _same(queries.exact_dedup(spark, folder), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"], expected)


def test_personal_spans(spark, folder, texts):
    expected = []
    for doc, text in texts.items():
        spans = {k: [m.span() for m in re.finditer(p, text) if good(m[0])] for k, (p, good) in PATTERNS.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, own in spans.items() for a, b in own)
        expected.append((doc, *map(len, spans.values()), _sha(listed)))
    found = queries.personal_spans(spark, folder)
    _same(found, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"], expected)
    for r in found.collect():
        spans = [x for x in r["spans"].split(",") if x]
        assert sum(r[f"n_{k}"] for k in PATTERNS) <= r["n_found"] == len(spans)
        assert [0.5 <= float(x) <= 1 for x in r["scores"].split(",") if x] == [True] * len(spans)


def test_token_output(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0, []
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 1]
        expected.append((doc, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    _same(queries.token_output(spark, folder), ["doc_id", "start", "n_tokens", "ids_crc32"], expected)


def test_language_id(spark, folder, texts):
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = {r["doc_id"]: r for r in queries.language_id(spark, folder).collect()}
    assert found.keys() == texts.keys()
    right = []
    for doc, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(doc).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[doc]))
        assert r["lang_pred"] == "und" or r["lang_pred"] in langs.values()
        if r["held_out"] and langs[doc] not in (None, "xx"):
            right.append(r["lang_pred"] == langs[doc])
    assert sum(right) > 0.9 * len(right) > 0


@pytest.mark.parametrize("rows", [[], [(1, "no language", None), (2, "7", None)]])
def test_language_without_labels(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.language_id(spark, str(tmp_path)).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * len(rows)


def test_url_verdicts(spark, tmp_path):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    urls = [r["url"] for r in spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").collect()]
    urls += [None, "", "x.com/a", "http://COM", "http://a.net/es/?q", "ftp://Www.Example.com/en/x#y", "http://notexample.com/en/", "http://b.net?/fr/", "a://b.net/fr/://c.com/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    for page, url in enumerate(urls):
        _, cut, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.translate(LOWER)
        fits = [r for r in rules if f".{host}".endswith(f".{r.partition('/')[0]}") and path.startswith("/" + r.partition("/")[2])]
        best = max(fits, key=len, default=None)
        r = found[page]
        assert (r["host"], r["path"], r["rule"]) == (host, path, best)
        assert r["verdict"] == rules[best] if best else r["verdict"] in ("allow", "block")


def test_source_mix(spark, folder, texts):
    found = queries.source_mix(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    assert len({r["mix_position"] for r in found}) == len(texts)
