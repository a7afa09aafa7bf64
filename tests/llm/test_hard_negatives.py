"""Threshold joins and mined negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigpulse.llm.hard_negatives import RowIndex, best_in_windows, hard_negatives, labelled_vectors
from rigpulse.session import materialize_table

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


@pytest.mark.parametrize("threshold", [-1e9, -50, 0, 40, 500, 1e9])
@pytest.mark.parametrize("spread", [1, 12])
def test_threshold_join_finds_all_pairs(threshold, spread):
    r = np.random.default_rng(3)
    weight = np.exp(-np.arange(21) / spread)
    anchors, rows = (np.rint(r.normal(size=(n, 21)) * 20 * weight) for n in (30, 200))
    rows[5] = 0
    thresholds = threshold * r.uniform(0.5, 1, 30)
    anchor, row, score = RowIndex(rows).pairs(anchors, thresholds)
    scores = anchors @ rows.T
    assert set(zip(anchor, row, score, strict=True)) == {
        (a, b, scores[a, b]) for a, b in np.argwhere(scores >= thresholds[:, None])
    }


def made_up(n: int) -> list[tuple]:
    """Vectors of four groups, many of them equal, some shorter than the others."""
    r = np.random.default_rng(4)
    centres = r.normal(size=(4, 9))
    out = []
    for i in range(n):
        group = int(r.integers(4))
        vector = centres[group] + (r.normal(size=9) * 0.4 if i % 3 else 0)
        out.append((i, vector[: 9 - i % 2].astype(np.float32).tolist(), group if r.random() < 0.8 else int(r.integers(4)), "x"))
    return out


def test_negatives_match_scoring_every_pair(spark):
    rows = made_up(1500)
    odd = [(None, [1.0], 1, None), (5000, None, 1, None), (5001, [1.0, None], 1, None), (5002, [float("inf")], 1, None), (5003, [], 1, None), (5004, [1.0], None, None)]
    docs = spark.createDataFrame([*rows, *rows[:40], *odd], SCHEMA).repartition(3)
    found = hard_negatives(docs, F.col("vec_id") % 97 == 0, positives=3, negatives=4, least_percent=50, most_percent=80)
    matrix = np.zeros((len(rows) + 1, 9), np.int64)
    for i, (_, vector, _, _) in enumerate(rows):
        matrix[i, : len(vector)] = np.floor(256 * np.array(vector, np.float64))
    ids, labels = [*range(1500), 5003], np.array([*(r[2] for r in rows), 1])
    expected = []
    for a in range(0, 1500, 97):
        scores = matrix @ matrix[a]
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:3]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 80 * scores[p]]
            expected += [(a, ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(near[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_windows_without_enough_rows(spark):
    rows = spark.createDataFrame([(n, [float(n)], n % 2, None) for n in range(1, 7)], SCHEMA)
    vectors = materialize_table(labelled_vectors(rows, "vec_id", "embedding", "label"))
    window = "array(named_struct('id', 1L, 'floor', 0L, 'cap', 200000L), named_struct('id', 2L, 'floor', 9L, 'cap', 0L))"
    found = best_in_windows(vectors.where("id = 1").withColumn("windows", F.expr(window)), vectors, False, 5)
    assert sorted((r["window"], r["rank"], r["row_id"], r["score"]) for r in found.collect()) == [(1, 1, 2, 131072)]


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
