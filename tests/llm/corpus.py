"""Small document tables for tests: generated texts with copies, near copies and odd rows, all made up here."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession

from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_lines string"
SYLLABLES = "ka lo mi re tu sa ne vo pi du Ga é ñu ßa".split()


def word(r: random.Random) -> str:
    return "".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 4)))


def prose(r: random.Random, n_words: int) -> str:
    out = []
    for _ in range(n_words):
        out += [word(r), r.choices([" ", ". ", "\n", ", ", "  "], [12, 2, 1, 1, 1])[0]]
    return "".join(out)


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Unrelated texts, exact copies, copies with some words changed, shared lines, and empty, blank and long texts."""
    r = random.Random(seed)
    line = prose(r, 9).replace("\n", " ")
    out: list[str | None] = [None, None, "", " \n\t ", "\n", "one", "One ", "one two three", "Straße", "\x1cx\x85y z"]
    for _ in range(n):
        text = prose(r, r.choice([3, 5, 12, 60, 200]))
        kind = r.random()
        if kind < 0.3:
            out += [text] * r.randint(2, 4)
        elif kind < 0.7:
            for _ in range(r.randint(2, 8)):
                words = text.split(" ")
                for _ in range(r.randint(0, 3)):
                    words[r.randrange(len(words))] = word(r)
                out.append(" ".join(words))
        elif kind < 0.85:
            out.append(f"{text}\n  {line.upper() if r.random() < 0.5 else line}\t\n{text}")
        else:
            out.append(text)
    out.append(prose(r, 9000))
    return out


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Rows for SCHEMA; one id is NULL, and the last row comes twice. One column bears the name of a result."""
    found = texts(seed, n)
    random.Random(seed).shuffle(found)
    out = [(i, t, "xx" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", None, "clash") for i, t in enumerate(found)]
    return [*out, (None, "a text without an id, of a good many words", None, None, None, None), out[-1]]


def frame(spark: SparkSession, data: list[tuple]):
    return spark.createDataFrame(data, SCHEMA).repartition(5)


def stored(spark: SparkSession) -> list[tuple]:
    """The smallest stored table of documents."""
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    return [(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], None) for r in docs.collect()]
