"""Hard negatives for training an embedding model: rows that score close to a positive, but bear another label.

Scores are inner products of whole-number vectors. For each anchor the join finds the best rows within score windows.
It looks for scores above a threshold only: dimensions are indexed from the one with most weight on, and a row's last
dimensions stay out of the index where the norms of both sides' remainders show that they can't decide. Partial scores
over the index are completed only for pairs that the remaining norms let reach the threshold. Where a window is still
not full, the threshold is lowered and the search repeated, down to the window's floor.

Anchors and rows are dealt out in blocks of bounded size, and each pair of blocks is one unit of work. A block fills its
windows by itself, and the best of all blocks' rows are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigpulse.session import materialize_table

NO_FLOOR, NO_CAP = -(1 << 60), 1 << 60
SCALE = 256
# Larger components count as this, which keeps scores of up to 8,192 dimensions exact in double arithmetic.
LARGEST = 1 << 20
ANCHOR_BLOCK = 8_192
ROW_BLOCK = 65_536
LEAST_ROWS = 512
# Anchors that a task scores against its rows at once.
TILE = 128
# Dimensions are indexed in groups of so many; each group lists the rows that are indexed that far.
GROUP = 8
LOWERED = 4


def labelled_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` of the rows that can take part, each component x as floor(256 * x).

    Left out are rows without an id, a label or a vector, and those with a component that is NULL or not finite. Of
    rows that share an id, the one with the smallest label and vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(SCALE * x))).cast("int"))
    return (
        rows.select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
        .select("id", F.struct("label", whole.alias("vector")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.label", "row.vector")
    )


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; short ones are filled with zeros."""
    vectors = vectors.combine_chunks()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < vectors.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = vectors.flatten().to_numpy()
    return out


def _rests(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from every group of dimensions on; 0 at the end."""
    return np.stack([np.linalg.norm(vectors[:, d:], axis=1) for d in range(0, vectors.shape[1] + GROUP, GROUP)], axis=1)


class RowIndex:
    """The rows of a block, searched for scores of at least a threshold."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.rests = vectors, _rests(vectors)

    def pairs(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(anchor, row, score)`` of all pairs that score at least the anchor's threshold."""
        rests = _rests(anchors)
        least = thresholds.min()
        # From this group on, no anchor gains more with the row than a quarter of the lowest threshold.
        depth = (self.rests * rests.max(axis=0) > max(least / 4, 0)).sum(axis=1)
        depth[self.rests[:, 0] * rests[:, 0].max() < least] = 0
        order = np.argsort(-depth, kind="stable")
        rows, depth = self.vectors[order], depth[order]
        partial = np.zeros((len(anchors), len(rows)))
        for group in range(depth.max(initial=0)):
            listed = np.count_nonzero(depth > group)  # these come first
            dims = slice(group * GROUP, (group + 1) * GROUP)
            partial[:, :listed] += anchors[:, dims] @ rows[:listed, dims].T
        reach = partial + rests[:, depth] * self.rests[order, depth]
        anchor, row = np.nonzero(reach * (1 + 1e-9 * np.sign(reach)) + 1 >= thresholds[:, None])
        score = partial[anchor, row]
        for d in np.unique(depth[row]):
            mine = np.flatnonzero(depth[row] == d)
            for part in np.array_split(mine, 1 + len(mine) // 100_000):
                score[part] += np.einsum("ij,ij->i", anchors[anchor[part], d * GROUP :], rows[row[part], d * GROUP :])
        enough = score >= thresholds[anchor]
        return anchor[enough], order[row[enough]], score[enough]


def _fill(index: RowIndex, ids: np.ndarray, anchors: np.ndarray, allowed, floors: np.ndarray, caps: np.ndarray, k: int):
    """``(anchor, window, row, score)`` of the first ``k`` allowed rows in every window of every anchor.

    ``floors`` and ``caps`` have a row for each anchor and a column for each of its windows; unused windows have a
    floor above their cap. ``allowed(anchor, row)`` judges pairs.
    """
    limit = np.linalg.norm(anchors, axis=1) * index.rests[:, 0].max(initial=0) + 1
    used = floors <= caps
    lowest = np.where(used, np.maximum(floors, -limit[:, None]), np.inf).min(axis=1)
    highest = np.where(used, np.minimum(caps, limit[:, None]), -np.inf).max(axis=1)
    left, out = np.flatnonzero(lowest <= highest), []
    for step in range(1, LOWERED + 1):
        if not len(left):
            break
        part = 0 if step == LOWERED else 0.5**step
        thresholds = lowest[left] + part * (highest[left] - lowest[left])
        anchor, row, score = index.pairs(anchors[left], thresholds)
        good = allowed(left[anchor], row)
        anchor, row, score = anchor[good], row[good], score[good]
        order = np.lexsort((ids[row], -score, anchor))
        anchor, row, score = anchor[order], row[order], score[order]
        full, found = np.ones(len(left), bool), []
        for window in range(floors.shape[1]):
            inside = np.flatnonzero((score >= floors[left[anchor], window]) & (score <= caps[left[anchor], window]))
            counts = np.bincount(anchor[inside], minlength=len(left))
            place = np.arange(len(inside)) - np.repeat(np.cumsum(counts) - counts, counts)
            found.append((window, inside[place < k]))
            full &= (counts >= k) | (thresholds <= np.maximum(floors[left, window], lowest[left])) | ~used[left, window]
        for window, best in found:
            best = best[full[anchor[best]]]
            out.append((left[anchor[best]], np.full(len(best), window), row[best], score[best]))
        left = left[~full]
    return [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.array([], np.int64)] * 4


def _search(same_label: bool, k: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "window": [], "row_id": [], "score": []}
        if len(anchors) and len(rows):
            width = max(max(len(v) for v in t["vector"]) for t in (anchors, rows))
            matrix, queries = _matrix(rows["vector"], width), _matrix(anchors["vector"], width)
            heaviest_first = np.argsort(-np.square(matrix).sum(axis=0), kind="stable")
            index, queries = RowIndex(matrix[:, heaviest_first]), queries[:, heaviest_first]
            ids, anchor_ids = rows["id"].to_numpy(), anchors["id"].to_numpy()
            labels = np.unique(np.concatenate([anchors["label"].to_numpy(), rows["label"].to_numpy()]), return_inverse=True)[1]
            own, others = labels[: len(anchors)], labels[len(anchors) :]
            windows = anchors["windows"].to_pylist()
            most = max(map(len, windows))
            floors, caps = np.ones((len(anchors), most)), np.zeros((len(anchors), most))
            for n, listed in enumerate(windows):
                for w, window in enumerate(listed):
                    floors[n, w], caps[n, w] = window["floor"], window["cap"]
            for start in range(0, len(anchors), TILE):
                tile = slice(start, start + TILE)

                def allowed(anchor: np.ndarray, row: np.ndarray, start: int = start) -> np.ndarray:
                    same = own[start + anchor] == others[row]
                    return same & (anchor_ids[start + anchor] != ids[row]) if same_label else ~same

                anchor, window, row, score = _fill(index, ids, queries[tile], allowed, floors[tile], caps[tile], k)
                found["anchor_id"].append(anchor_ids[start + anchor])
                found["window"].append([windows[start + a][w]["id"] for a, w in zip(anchor, window, strict=True)])
                found["row_id"].append(ids[row])
                found["score"].append(score)
        return pa.table({n: pa.array(np.concatenate([[], *c]).astype(np.int64)) for n, c in found.items()})

    return search


def best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, window, rank, row_id, score``: the first ``k`` rows in every score window of every anchor.

    Both tables have ``id, label, vector`` of :func:`labelled_vectors`; anchors also have ``windows``, a list of
    ``id, floor, cap``. Only rows with the anchor's label count, itself left out, or only those with another label.
    Higher scores come first, then smaller ids.
    """
    spark = rows.sparkSession
    n_anchors, n_rows = anchors.count(), rows.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    anchor_blocks = -(-n_anchors // ANCHOR_BLOCK) or 1
    row_blocks = max(-(-n_rows // ROW_BLOCK), min(tasks, n_rows // LEAST_ROWS), 1)

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        renewed = table.select(*(F.col(c).alias(c) for c in table.columns))  # both sides may come from one table
        return renewed.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(other, every).groupBy("a", "r")

    found = (
        dealt(anchors, "a", anchor_blocks, "r", row_blocks)
        .cogroup(dealt(rows, "r", row_blocks, "a", anchor_blocks))
        .applyInArrow(_search(same_label, k), "anchor_id bigint, window bigint, row_id bigint, score bigint")
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``is_anchor`` picks.

    An anchor's positives are the ``positives`` rows of its label that score highest with it. The negatives of each
    are the first ``negatives`` rows of other labels that score between ``least_percent`` and ``most_percent`` of the
    positive; a positive without any has no result row. Ties go to the smaller id. Ids are whole numbers.
    :func:`labelled_vectors` says which rows take part; of vectors of unequal length, the shorter counts as ending in
    zeros. An empty table gives an empty result.
    """
    vectors = materialize_table(labelled_vectors(rows, id_col, vector_col, label_col), "vectors")
    anchors = vectors.join(rows.where(is_anchor).select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    window = "struct<id:bigint,floor:bigint,cap:bigint>"
    everything = F.array(F.struct(F.lit(0), F.lit(NO_FLOOR), F.lit(NO_CAP)).cast(window))
    near = materialize_table(best_in_windows(anchors.withColumn("windows", everything), vectors, True, positives), "positives")
    score = F.col("score")
    bounds = F.struct("row_id", F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100)).cast(window)
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(bounds).alias("windows"))
    far = best_in_windows(anchors.join(wanted, "id"), vectors, False, negatives)
    positive = near.select("anchor_id", F.col("row_id").alias("window"), F.col("score").alias("positive_score"))
    return far.join(positive, ["anchor_id", "window"]).select(
        "anchor_id",
        F.col("window").alias("positive_id"),
        "rank",
        F.col("row_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
