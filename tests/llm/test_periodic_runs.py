"""Periodic runs against comparison at every distance, over short random sequences of few different words."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rigpulse.llm.periodic_runs import collapse_runs, text_runs
from tests.llm import corpus


def plain_runs(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                run, length = words[start : i + period], i + period - start
                shorter = any(run[p:] == run[:-p] for p in range(1, period))
                if length >= max(least, 2 * period) and not shorter:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


@st.composite
def sequences(draw):
    """Words of a small alphabet, some of them looping from one place on."""
    words = draw(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=50))
    at, period = draw(st.integers(0, 50)), draw(st.integers(1, 9))
    loop = words[at : at + period]
    return words[:at] + [loop[i % len(loop)] for i in range(draw(st.integers(0, 40)))] if loop else words


@settings(max_examples=400, deadline=None)
@given(sequences(), st.sampled_from([2, 5, 12]))
def test_runs_match_comparison_at_every_distance(words, least):
    assert text_runs(words, least) == plain_runs(words, least)


def test_long_loops():
    assert text_runs([b"x"] * 50_000) == [(0, 50_000, 1)]
    assert text_runs([b"%d" % (i % 9_000) for i in range(30_000)]) == [(0, 30_000, 9_000)]


def test_collapsed_texts(spark):
    texts = [None, "", " \n", "one two", "go " * 11, "go " * 12, "a b\t" * 8 + "a end", "say it again and again now\n" * 3 + "x"]
    rows = [(i, t, None, None, None, "clash") for i, t in enumerate(texts)] + [(None, "ha " * 20, None, None, None, None)] * 2
    found = collapse_runs(corpus.frame(spark, rows)).collect()
    got = sorted((r["doc_id"] is None, r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in found)
    assert got == [
        (False, 0, 0, [], ""),
        (False, 1, 0, [], ""),
        (False, 2, 0, [], ""),
        (False, 3, 2, [], "one two"),
        (False, 4, 11, [], " ".join(["go"] * 11)),
        (False, 5, 12, [(0, 12, 1)], "go"),
        (False, 6, 18, [(0, 17, 2)], "a b end"),
        (False, 7, 19, [(0, 18, 6)], "say it again and again now x"),
        (True, None, 20, [(0, 20, 1)], "ha"),
        (True, None, 20, [(0, 20, 1)], "ha"),
    ]
    assert collapse_runs(corpus.frame(spark, [])).count() == 0
