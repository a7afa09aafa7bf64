"""Duplicate operators against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigpulse.llm import line_dedup, ngram_join
from rigpulse.llm.components import components
from rigpulse.llm.exact_dedup import exact_duplicates, repeated_fingerprints
from rigpulse.llm.passage_dedup import remove_passages, repeated_passages
from tests.llm import corpus

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["made", "made again", "stored", "empty"])
def rows(request, spark):
    found = {"made": lambda: corpus.rows(1), "made again": lambda: corpus.rows(2), "stored": lambda: corpus.stored(spark)}
    return found.get(request.param, list)()


def _counter(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_exact_duplicates(spark, rows):
    def squeezed(text):
        return re.sub("[\x20\x09-\x0d]", "", text or "")

    groups = defaultdict(list)
    for r in rows:
        groups[squeezed(r[1])].append((-len(r[1] or ""), r[0] is None, r[0] or 0, r[0]))
    expected = Counter()
    for r in rows:
        own = groups[squeezed(r[1])]
        best = min(own, key=lambda x: x[:3])
        kept = r[0] == best[3] and len(r[1] or "") == -best[0]
        expected[(r[0], best[3], len(own), kept, hashlib.sha256(squeezed(r[1]).encode()).hexdigest())] += 1
    assert _counter(exact_duplicates(corpus.frame(spark, rows))) == expected
    repeated = repeated_fingerprints(corpus.frame(spark, rows)).collect()
    assert len(repeated) == len(set(repeated)) == sum(len(g) > 1 for g in groups.values())


def _line_expectation(rows, least=20):
    holders = defaultdict(set)
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    for r in rows:
        for line in (r[1] or "").split("\n"):
            if len(key(line)) >= least:
                holders[key(line)].add(-1 if r[0] is None else r[0])
    out = Counter()
    for r in rows:
        lines = (r[1] or "").split("\n")
        own = -1 if r[0] is None else r[0]
        kept = [x for x in lines if len(holders[key(x)]) < 3 or own == max(holders[key(x)])]
        out[(r[0], len(lines), len(lines) - len(kept), "\n".join(kept))] += 1
    return out


@pytest.mark.parametrize("partitions", [2, 40])
def test_shared_lines(spark, rows, partitions):
    """Also with so many partitions that a line's occurrences spread over several."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _counter(line_dedup.drop_shared_lines(corpus.frame(spark, rows))) == _line_expectation(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_line_in_every_document(spark):
    rows = [(i, "The very same line of text\nown", None, None, None, None) for i in range(300)]
    kept = line_dedup.drop_shared_lines(corpus.frame(spark, rows)).where("n_dropped = 0").collect()
    assert [(r["doc_id"], r["text"]) for r in kept] == [(299, "The very same line of text\nown")]
    bitmap = line_dedup.keep_bitmaps(corpus.frame(spark, rows)).first()
    assert list(np.unpackbits(np.frombuffer(zlib.decompress(bitmap["keep"]), np.uint8))[:2]) == [0, 1]


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_similar_documents(spark, rows):
    sets = [_shingles(r[1]) for r in rows]
    parent, links = list(range(len(rows))), [0] * len(rows)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x in range(len(rows)):
        for y in range(x):
            if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= 85 * len(sets[x] | sets[y]):
                links[x], links[y] = links[x] + 1, links[y] + 1
                parent[root(x)] = root(y)
    least = {}
    for x, r in enumerate(rows):
        if r[0] is not None:
            least[root(x)] = min(r[0], least.get(root(x), r[0]))
    expected = Counter((r[0], len(sets[x]), least.get(root(x)), links[x]) for x, r in enumerate(rows))
    assert _counter(ngram_join.similar_documents(corpus.frame(spark, rows)).drop("text_key")) == expected


def test_large_clusters_meet_in_parts(spark, monkeypatch):
    rows = corpus.rows(5, 25)
    whole = _counter(ngram_join.similar_documents(corpus.frame(spark, rows)))
    monkeypatch.setattr(ngram_join, "PART_SHINGLES", 100)
    assert _counter(ngram_join.similar_documents(corpus.frame(spark, rows))) == whole


def test_overlaps_derived_from_similar_sets():
    r = np.random.default_rng(3)
    base = r.integers(0, 1 << 62, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate((r.permutation(base)[:270], r.integers(0, 500, 20).astype(np.uint64)))) for _ in range(40)]
    seen = set()
    for x, others, common in ngram_join.ShingleIndex(sets, 85).overlaps():
        seen.add(x)
        assert common.tolist() == [len(np.intersect1d(sets[x], sets[y])) for y in others]
        assert len(others) == len(sets)
    assert len(seen) == 40


def test_components(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, 101), (103, 102), (102, 101), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 104)}
    assert len(found) == 45
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_repeated_passages(spark):
    """A made-up passage stands in the middle of lines of several documents; only its first place stays."""
    r = random.Random(4)
    passage = "Start here. " + " ".join(corpus.prose(r, 8).replace("\n", " ") + "end." for _ in range(8))
    own = [corpus.prose(r, 40) for _ in range(12)]
    rows = [(i, f"{t} tail {passage} {t[::-1]}" if i % 3 == 1 else t, None, None, None, None) for i, t in enumerate(own)]
    rows += [(None, None, None, None, None, None), (50, "", None, None, None, None), (51, "Yes. No. Yes.", None, None, None, None)]
    docs = corpus.frame(spark, rows)
    found = repeated_passages(docs)
    by_doc = {p["doc_id"]: p for p in found.collect()}
    assert set(by_doc) == {4, 7, 10}
    texts = {x[0]: x[1] for x in rows}
    for doc, p in by_doc.items():
        assert p["first_doc_ids"] == [1]
        assert texts[doc][p["start"] : p["end"]].strip() in passage
        assert p["end"] - p["start"] > 0.8 * len(passage)
    cleaned = {x["doc_id"]: x["text"] for x in remove_passages(docs, found).collect()}
    assert len(cleaned) == len(rows)
    for doc, text in cleaned.items():
        p = by_doc.get(doc)
        assert text == (texts[doc][: p["start"]] + texts[doc][p["end"] :] if p else texts[doc] or "")


def test_repeated_passages_inside_long_sentences(spark):
    """Made-up texts without sentence marks share 55 words that stand in the middle."""
    r = random.Random(6)

    def plain(n_words):
        return " ".join(corpus.word(r) + corpus.word(r) for _ in range(n_words))

    shared = [plain(55) for _ in range(20)]
    rows = [(n, f"{plain(30)} {shared[n % 20]} {plain(30)}", None, None, None, None) for n in range(40)]
    found = {p["doc_id"]: p for p in repeated_passages(corpus.frame(spark, rows)).collect()}
    assert set(found) == set(range(20, 40))
    for doc, p in found.items():
        assert p["first_doc_ids"] == [doc - 20]
        assert rows[doc][1][p["start"] : p["end"]].strip() in shared[doc - 20]


def _plain_units(text: str) -> list[tuple[str, int, int]]:
    """What identifies each unit of a text without long sentences, its start and its number of words."""
    out, last = [], ""
    for m in re.finditer(r"[^\n]*?(?:[.!?]+(?=\s)|\n|$)", text):
        words = re.sub(r"[\W_]+", " ", m[0]).lower().split()
        if words:
            plain = " ".join(words)
            out.append((plain if len(words) >= 5 else f"{last}|{plain}", m.start(), len(words)))
            last = plain
    return out


@pytest.fixture
def spread_out(spark):
    """Small shuffle partitions stay apart, so that frequent values lie in several of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_passages_match_comparison_of_all_units(spark, spread_out):
    """Made-up texts of a few short sentences in random order, some rows repeated, ids tied or NULL, one text very long.

    One sentence makes up a third of all.
    """
    r = random.Random(9)
    pool = [" ".join(corpus.word(r) + "é" for _ in range(r.randint(1, 9))) + r.choice(". |! |\n|.\n|?\n\n- \n".split("|")) for _ in range(90)]
    pool[0], often = "this sentence is in very many places. ", [45] + [1] * 89
    made = [(r.choice([None, *range(40)]), "".join(r.choices(pool, often, k=r.choice([1, 4, 15, 40])))) for _ in range(120)]
    made += [*made[:9], (3, None), (4, ""), (5, " \n ."), (70, "".join(r.choices(pool, often, k=9000)))]
    docs = corpus.frame(spark, [(*row, None, None, None, "clash") for row in made])
    keys = {(x["text"], x["k"]) for x in docs.select("text", F.xxhash64("text").alias("k")).collect() if x["text"]}
    keys = dict(keys)
    texts = sorted({(d is None, d or 0, keys[t], t) for d, t in made if t})
    first, expected = {}, set()
    for no_id, doc, key, text in texts:
        found, run = _plain_units(text), []
        for n, (unit, start, words) in enumerate([*found, (None, len(text), 0)]):
            if unit is not None and first.setdefault(unit, (no_id, doc, key, n)) != (no_id, doc, key, n):
                run.append((start, words))
            elif run:
                if sum(w for _, w in run) >= 20:
                    expected.add((None if no_id else doc, key, run[0][0], start, sum(w for _, w in run)))
                run = []
    got = [tuple(x)[:5] for x in repeated_passages(docs).collect()]
    assert len(expected) > 100
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_no_passages_in_unrelated_texts(spark):
    rows = [(i, corpus.prose(random.Random(i), 300), None, None, None, None) for i in range(30)]
    assert repeated_passages(corpus.frame(spark, rows)).count() == 0
    assert repeated_passages(corpus.frame(spark, [])).agg(F.count("*")).first()[0] == 0


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_links_within_a_cluster(percent):
    """Made-up sets that differ a little from each other, and sets from one template that share many shingles unlinked."""
    r = random.Random(percent)
    base, slots = range(60), [[1000 + 50 * s + v for v in range(9)] for s in range(14)]
    sets = [{*base, *(r.randrange(100, 140) for _ in range(r.randrange(9)))} - set(r.sample(base, r.randrange(9))) for _ in range(150)]
    sets += [{*range(200, 230), *(r.choice(s) for s in slots), *(r.getrandbits(60) for _ in range(r.randrange(4)))} for _ in range(250)]
    rows = [{"hashes": np.sort(np.array(list(s), np.uint64)).tobytes(), "copies": 1 + n % 2, "part": 0, "set_id": n} for n, s in enumerate(sets)]
    linked = {x: [y for y, b in enumerate(sets) if x != y and 100 * len(a & b) >= percent * len(a | b)] for x, a in enumerate(sets)}
    found = {row["set_id"]: row for row in ngram_join._linked(rows, percent, False).to_pylist()}
    assert {x: row["n_links"] for x, row in found.items()} == {x: sum(1 + y % 2 for y in own) for x, own in linked.items() if own}
    for x, own in linked.items():
        assert all(found[x]["root"] == found[y]["root"] for y in own)
