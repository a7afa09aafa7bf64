"""Runs of words that repeat with a period, such as a looping generator or a pasted template leaves in a text.

A run is a stretch of words in which words a fixed distance apart are equal, at least twice as long as that distance
and not extensible on either side. Runs are found with a suffix automaton, whose states hold all repeated word
sequences and form a tree by their suffix links. Each appended word accesses the path from its state to the root and
recolours it with its own place, as a link-cut tree does. A segment of the path that had one colour before tells where
its sequences last ended: if that is no further back than the sequences are long, the text repeats there.

The automaton of a stretch is complete before the first access, so its tree never changes. Its paths are therefore
split into heavy paths once, each of which keeps its coloured segments as a stack, in place of trees that rotate.
Only stretches whose short word windows occur more than once in their text go through the automaton; no run can lie
outside them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rigpulse.llm.rows import documents_of

MIN_WORDS = 12
_MIX = 0x9E3779B97F4A7C15


def _automaton(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """Longest sequence and suffix link of every state (0 is the root), and the state of every prefix."""
    length, link, step, prefixes = [0], [-1], [{}], []
    last = 0
    for n, word in enumerate(words, 1):
        state = len(length)
        length.append(n)
        link.append(0)
        step.append({})
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = state
            at = link[at]
        if at >= 0:
            old = step[at][word]
            if length[old] != length[at] + 1:
                part = len(length)
                length.append(length[at] + 1)
                link.append(link[old])
                step.append(step[old].copy())
                link[old] = part
                while at >= 0 and step[at].get(word) == old:
                    step[at][word] = part
                    at = link[at]
                old = part
            link[state] = old
        prefixes.append(state)
        last = state
    return length, link, prefixes


def _heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The state nearest the root on the heavy path of every state."""
    downwards = np.argsort(length, kind="stable").tolist()[1:]
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(downwards):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(length)))
    for state in downwards:
        if heavy[link[state]] == state and link[state]:
            top[state] = top[link[state]]
    return top


def runs_of(words: Sequence) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of hashable items, each with its smallest period."""
    length, link, prefixes = _automaton(words)
    top = _heavy_paths(length, link)
    segments: dict[int, list[tuple[int, int]]] = {}
    runs, known_to = [], {}
    for end, at in enumerate(prefixes):
        while at:
            path, reach = segments.setdefault(top[at], []), length[at]
            passed = []
            while path and path[-1][0] <= reach:  # the segment nearest the root is on top
                passed.append(path.pop())
            if path and (not passed or passed[-1][0] < reach):  # part of the next one
                passed.append((reach, path[-1][1]))
            path.append((reach, end))
            for longest, before in passed:
                period = end - before
                if period <= longest and known_to.get(period, -1) < end:
                    stop = end + 1
                    while stop < len(words) and words[stop] == words[stop - period]:
                        stop += 1
                    known_to[period] = stop - 1
                    start = before - longest + 1
                    runs.append((start, stop - start, period))
            at = link[top[at]]
    return runs


def _repeated_stretches(words: list[bytes], window: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the stretches covered by windows of so many words that the text has more than once."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - window + 1
    prints = hashes[:n].copy()
    for k in range(1, window):
        prints *= np.uint64(_MIX)
        prints += hashes[k : n + k]
    ordered = np.sort(prints)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return []
    change = np.zeros(len(words) + 1, np.int64)
    found = np.isin(prints, repeated)
    change[:n] += found
    change[window:] -= found
    covered = np.concatenate(([0], np.cumsum(change) > 0)).astype(np.int8)
    edges = np.flatnonzero(np.diff(covered))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def text_runs(words: list[bytes], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of at least ``min_words`` words, by start and period.

    In such a run each word lies in a window of half that length that the run holds twice.
    """
    if len(words) < max(min_words, 2):
        return []
    out = []
    for start, end in _repeated_stretches(words, max(1, (min_words + 1) // 2)):
        if end - start >= min_words:
            out += [(start + s, n, p) for s, n, p in runs_of(words[start:end]) if n >= min_words]
    return sorted(out, key=lambda r: (r[0], r[2]))


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapsed(min_words: int):
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch["text"].to_pylist():
                words = text.encode().split()  # at ASCII white space
                runs = text_runs(words, min_words)
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
                texts.append(b" ".join(_without_repeats(words, runs) if runs else words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(counts, pa.int64()),
                    "runs": pa.array(found, pa.list_(_RUN)),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                }
            )

    return collapsed


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``doc_id, n_words, runs, text`` for every row: its periodic runs, and its words with each run's repeats dropped.

    Words are separated by ASCII white space and counted from 0. ``runs`` lists ``start, length, period`` by start,
    then period, for runs of at least ``min_words`` words and two periods; runs may overlap. ``text`` keeps the words
    that no run holds after its first period, joined by one space. A NULL, empty or blank text has no words and no
    runs. Rows are judged one by one, so repeated rows and ids give repeated results. The automaton takes about a
    kilobyte for each word of a stretch that repeats.
    """
    rows = documents_of(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        _collapsed(min_words),
        f"doc_id {id_type}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string",
    )
