"""Language, personal data, URLs, benchmark leaks, mixing and token files."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rigpulse.llm import decontaminate, personal_data
from rigpulse.llm.decontaminate import leaked_items
from rigpulse.llm.language_id import language, learn_profiles
from rigpulse.llm.mixing import mix_sources, schedule
from rigpulse.llm.queries import URL_RULES
from rigpulse.llm.token_files import _Encoder, pack, read_token_file, unpack, write_token_file
from rigpulse.llm.url_filter import judge_urls, pattern_rule, rarest_token_index
from rigpulse.session import work_root
from tests.llm import corpus


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
}


def _personal_texts() -> list[str | None]:
    """Made-up addresses and numbers, whole, broken and run together."""
    r = random.Random(8)
    parts = ["a.b@c.de", "x@y", "@", ".", " ", "é", "𝄞", "+1 (555) 010-2030", "+", "4111 1111 1111 1111", "4111-1111-1111-1112"]
    parts += ["10.0.0.256", "192.168.000.1", "1.2.3.4.5.6.7.8", "_", "-", "5", "77", "a@b.c_d@e.f", "\n", "4000000000000000006"]
    return [None, "", "9" * 30_000, "a" * 30_000, "1 " * 9_000, "4" + " 1" * 15] + ["".join(r.choices(parts, k=12)) for _ in range(400)]


def test_personal_data(spark):
    texts = _personal_texts() + [r[1] for r in corpus.stored(spark)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kinds = personal_data.BASE_KINDS
    found = docs.select("doc_id", *(personal_data.base_spans(F.col("text"), k).alias(k.name) for k in kinds)).collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        for name, (pattern, confirmed) in PATTERNS.items():
            expected = [m.span() for m in re.finditer(pattern, text) if confirmed(m[0])]
            assert [(s["start"], s["end"]) for s in row[name]] == expected, (name, text[:200])


def test_added_personal_data_needs_checks_or_context(spark):
    """The account numbers are published examples; the telephone number is made up."""
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 33", "call 555-010-2030", "x 555-010-2030"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = F.concat(*(personal_data.added_spans(F.col("text"), k) for k in personal_data.ADDED_KINDS))
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["s"]] for r in docs.select("doc_id", spans.alias("s")).collect()}
    assert found == {0: [("iban", 7, 34)], 1: [("iban", 0, 22)], 2: [], 3: [("national_phone", 5, 17)], 4: []}


def test_secrets_need_context_and_randomness(spark):
    """Keys made up for this test; none of them opens anything."""
    key = "f33e61083db5dbdf4bd2369d2f80176e57f7fda2"
    texts = [f'token = "{key}"', f"commit {key}", "api key: AbCdEfGhIjKlMnOpQrStUv", "secret 1234567890123456789012", f"Bearer x9-{key[:14]}_q", "token a1a1a1a1a1a1a1a1a1a1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kind = next(k for k in personal_data.ADDED_KINDS if k.name == "secret")
    found = {r["doc_id"]: [(s["start"], s["end"], s["score"]) for s in r["s"]] for r in docs.select("doc_id", personal_data.added_spans(F.col("text"), kind).alias("s")).collect()}
    assert found == {0: [(9, 49, 0.6)], 1: [], 2: [], 3: [], 4: [(7, 26, 0.6)], 5: []}


def test_language_of_held_out_texts(spark):
    rows = [r for r in corpus.stored(spark) if r[1] and r[2]]
    docs = corpus.frame(spark, [*rows, *corpus.rows()[:12], (None, None, None, None, None, None)])
    profiles = learn_profiles(docs.where("doc_id % 5 != 0 AND lang != 'xx'"))
    assert set(profiles.languages) == {r[2] for r in rows}
    guessed = docs.select("doc_id", "text", "lang", language(F.col("text"), profiles).alias("l")).collect()
    for r in guessed:
        assert 0 <= r["l"]["score"] <= 1
        assert (r["l"]["lang"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))
    held = [r for r in guessed if r["doc_id"] is not None and r["doc_id"] % 5 == 0 and r["lang"] in profiles.languages]
    assert np.mean([r["l"]["lang"] == r["lang"] for r in held]) > 0.95
    with pytest.raises(ValueError, match="no labelled text"):
        learn_profiles(docs.where("false"))


def test_url_verdicts(spark):
    urls = [None, "", "no url", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?y#z", "ftp://a.www.example.com/en/"]
    urls += ["http://wwwexample.com/en/1", "http://example.com/en", "http://x.example.com/en/", "http://x.net/es/", "http://net/fr/a"]
    urls += ["http://com.net/de/", "a?u=b://x.net/es/1", "http://x.org/\n", "http://x.com?/en/", "http://example.com/en/?q", "http://x.org/ad-zone/1"]
    site = re.compile("^.*?://([^/?#]*)([^?#]*)", re.S)
    expected = {}
    for n, url in enumerate(urls):
        m = site.match(url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = []
        for rule in URL_RULES:
            h, p = rule.name.split("/", 1)
            if (host == h or host.endswith(f".{h}")) and path.startswith(f"/{p}"):
                fits.append(rule)
        best = max(fits, key=lambda r: len(r.name), default=None)
        verdict = best.verdict if best else "block" if "/ad-zone/" in path else "allow"
        expected[n] = (host, path, best.name if best else "/ad-zone/" if "/ad-zone/" in path else None, verdict)
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(urls)], "page_id int, url string, host string")
    judged = judge_urls(pages, [*URL_RULES, pattern_rule("/ad-zone/", "block", ["ad", "zone"])])
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()} == expected
    assert judge_urls(pages.where("false"), URL_RULES).count() == 0
    index = rarest_token_index(URL_RULES, {"com": 9, "example": 5, "www": 2, "en": 7, "net": 3, "es": 1, "fr": 4})
    assert {t: [r.name for r in rules] for t, rules in index.items()} == {
        "com": ["com/"], "example": ["example.com/en/"], "www": ["www.example.com/en/"], "es": ["net/es/"], "net": ["net/fr/"],
    }


def test_leaked_items(spark):
    """Made-up items stand in documents whole, with every eighth word replaced, and only in part."""
    r = random.Random(2)
    items = [(i, " ".join(corpus.word(r).replace("ß", "s") + "x" for _ in range(30))) for i in range(6)] + [(8, None), (9, "too short"), (0, None)]
    plain = [corpus.prose(r, 80) for _ in range(20)]

    def replaced(text):
        return " ".join("other" if n % 8 == 3 else w for n, w in enumerate(text.split()))

    rows = [(n, t) for n, t in enumerate(plain)] + [
        (100, f"{plain[0]} {items[0][1].upper()}! {plain[1]}"),
        (101, f"{plain[2]} {replaced(items[1][1])} {plain[3]}"),
        (102, f"{plain[4]} {' '.join(items[2][1].split()[:12])} {plain[5]}"),
        (103, items[3][1].replace(" ", ",\n") + " " + items[4][1]),
        (103, items[3][1].replace(" ", ",\n") + " " + items[4][1]),
        (None, items[5][1]),
        (104, None),
        (105, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(x["doc_id"], x["item_id"]): (x["n_words"], x["n_equal"]) for x in leaked_items(docs, benchmark).collect()}
    assert found.pop((101, 1))[1] >= 26
    assert found == {(100, 0): (30, 30), (103, 3): (30, 30), (103, 4): (30, 30), (None, 5): (30, 30)}
    assert leaked_items(docs.where("false"), benchmark).count() == leaked_items(docs, benchmark.where("false")).count() == 0


def test_account_numbers_before_capitals_and_digits(spark):
    """Published example numbers in made-up sentences."""
    number = "DE89370400440532013000"
    texts = [f"{number} Please", f"{number} BIC COBADEFF", f"{number} 12 times", f"{number} GB82 WEST 1234 5698 7654 32 NO93 8601 1117 947 A", f"{number}0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    iban = next(k for k in personal_data.ADDED_KINDS if k.name == "iban")
    found = docs.select("doc_id", personal_data.added_spans(F.col("text"), iban).alias("s")).collect()
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["s"]] for r in found}
    assert spans == {0: [(0, 22)], 1: [(0, 22)], 2: [(0, 22)], 3: [(0, 22), (23, 50), (51, 69)], 4: []}


@pytest.mark.parametrize("n_words", [16, 30])
def test_leaked_items_with_a_word_dropped_or_inserted(spark, n_words):
    """Made-up items, copied with one word too few or too many at every place."""
    r = random.Random(7)
    item = [f"{corpus.word(r)}x{n}".replace("ß", "s") for n in range(n_words)]
    before, after = corpus.prose(r, 40), corpus.prose(r, 40)
    copies = [item[:n] + item[n + 1 :] for n in range(n_words)] + [[*item[:n], "other", *item[n:]] for n in range(n_words)]
    half = " ".join(item[: n_words // 2])
    rows = [(n, f"{before} {' '.join(c)} {after}") for n, c in enumerate(copies)] + [(999, f"{half} {before} {half}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = leaked_items(docs, spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")).collect()
    assert {x["doc_id"]: x["n_equal"] for x in found} == {n: n_words - (n < n_words) for n in range(2 * n_words)}


def test_leaked_items_with_every_fourth_word_replaced(spark):
    """Made-up items; in the second only three words of sixteen differ."""
    items = [[f"w{i}x{n}" for n in range(n_words)] for i, n_words in enumerate((32, 16))]
    copies = [" ".join("other" if n % 4 == 3 and n < 31 - 16 * i else w for n, w in enumerate(x)) for i, x in enumerate(items)]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")
    found = {(x["doc_id"], x["item_id"], x["n_equal"]) for x in leaked_items(docs, benchmark).collect()}
    assert found == {(0, 0, 25), (1, 1, 13)}


def test_leaked_items_that_are_short(spark):
    """Made-up items of one to seven words; short ones count only as a whole."""
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(1, 8)] + [(9, "w3x0 w3x1 w3x2"), (10, "w4x0 w4x1")]
    texts = [f"before {text}, after" for _, text in items[:7]] + ["w5x0 w5x1 other w5x3 w5x4", "w6x0 w6x1 w6x2 w6x3 w6x4", "w3x0 w3x1"]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id int, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(x["doc_id"], x["item_id"], x["first_word"]) for x in found} == {(n, n, 1) for n in range(3, 8)} | {(3, 9, 1)}
    assert len(found) == 6 and all(x["n_equal"] == x["n_words"] for x in found)


@pytest.mark.parametrize("n_opening", [8, 11])
def test_leaked_items_with_a_common_opening(spark, monkeypatch, n_opening):
    """Made-up items that begin alike are found as they are where every seed leads to all its items."""
    r = random.Random(3)
    opening = [f"o{n}" for n in range(n_opening)]
    own = [[f"v{r.randrange(60)}" for _ in range(16 - n_opening)] for _ in range(60)]
    items = [(n, " ".join(opening + words)) for n, words in enumerate(own)]
    texts = [" ".join(opening), f"{corpus.prose(r, 30)} {' '.join(opening)} {corpus.prose(r, 30)}"]
    for _, text in items:
        words = text.split()
        for n in r.sample(range(16), r.randrange(5)):
            words[n] = r.choice(["other", f"other {words[n]}", words[n], ""])
        texts.append(f"{corpus.prose(r, r.randrange(1, 20))} {' '.join(words)} {corpus.prose(r, 5)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = sorted(leaked_items(docs, benchmark).collect())
    monkeypatch.setattr(decontaminate, "SEED_ITEMS", 1000)
    assert found == sorted(leaked_items(docs, benchmark).collect())
    assert len(found) >= 50 and not {x["doc_id"] for x in found} & {0, 1}


@given(st.dictionaries(st.text("abcdef", min_size=1, max_size=3), st.integers(1, 40), min_size=1, max_size=8))
@settings(max_examples=60, deadline=None)
def test_schedule_stays_within_one_block(weights):
    period, served = sum(weights.values()), Counter()
    for source, block, slot in schedule(weights):
        assert served[source] == block
        served[source] += 1
        assert all(abs(served[s] - w * (slot + 1) / period) < 1 for s, w in weights.items())
    assert served == Counter(weights)


def test_mixing_keeps_all_rows_and_shares(spark):
    rows = [(i, "a" if i % 3 else "b" if i % 2 else None, "clash") for i in range(3000)] + [(7, "a", None), (None, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, mix_position string")
    mixed = mix_sources(docs, {"a": 2, "b": 5}, other_weight=3, block_documents=4).collect()
    assert Counter(r["doc_id"] for r in mixed) == Counter(r[0] for r in rows)
    assert len({r["mix_position"] for r in mixed}) == len(rows)
    order = [r["mix_source"] for r in sorted(mixed, key=lambda r: r["mix_position"])]
    for n in range(4, 800, 4):  # no source ends this early
        served = Counter(order[:n])
        assert all(abs(served[s] - n * w / 10) < 4 for s, w in (("a", 2), ("b", 5), (None, 3)))
    assert mix_sources(docs.where("false"), {"a": 1}).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        mix_sources(docs, {"a": 0})


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, (1 << 32) - 1)), max_size=300))
@settings(max_examples=150, deadline=None)
def test_packed_ids_round_trip(ids):
    words, places, values = pack(np.array(ids, np.uint32))
    assert unpack(words, places, values, len(ids)).tolist() == ids


def test_token_file_holds_whole_texts(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = [*corpus.rows(3, 20), *((1000 + r[0], *r[1:]) for r in corpus.stored(spark)), (5000, "a<|endoftext|>b 'LL\u00a0I\u0307 \u0301x", *[None] * 4)]
    path = f"{work_root(spark, 'tokens')}/ids"
    write_token_file(corpus.frame(spark, rows), path, file, block_ids=700)
    found = sorted(read_token_file(spark, path).collect(), key=lambda r: r["start"])
    expected = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows]
    expected.sort(key=lambda x: -1 if x[0] is None else x[0])
    start = 0
    assert len(found) == len(expected)
    for r, (doc, ids) in zip(found, expected, strict=True):
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc, start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert zlib.crc32(found[0]["ids"]) == read_token_file(spark, path).orderBy("start").select(F.crc32("ids")).first()[0]


def test_ids_of_single_letters():
    """Letters alone, inside words, doubled, and before a mark."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, encode = Tokenizer.from_str(definition), _Encoder(definition)
    for letter in map(chr, range(33, 0x250)):
        for word in (letter, f"a{letter}b", f"{letter}{letter}c", f"B{letter},"):
            assert np.frombuffer(encode(word), "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_encoder_remembers_a_large_vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encode = _Encoder(f.read())
    words = [f"w{n}" for n in range(400_000)]
    first = encode(" ".join(words))
    assert len(encode.known) == len(words)
    assert encode(" ".join(words)) == first


def test_empty_token_file(spark):
    path = f"{work_root(spark, 'tokens')}/ids"
    write_token_file(corpus.frame(spark, []), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert read_token_file(spark, path).count() == 0
