"""Exact similarity join of documents by the Jaccard similarity of their word shingles, and its groups.

1. A document that has more shingles of its own than a partner may lack can't be linked. A fixed range of the hash
   space shows this for nearly all documents, so only that part of each set is matched over the corpus.
2. Whatever is left is cut into clusters: two linked sets share one of their rarest shingles, so sets that share none,
   not even through others, needn't meet.
3. Within a cluster, an index lists for each shingle the sets that hold it, in blocks by position. Blocks too far back
   to reach the similarity are skipped. Once a set's overlaps with all others are known, those of highly similar sets
   follow from them by looking only at the shingles in which the two differ.

Equal sets are one node throughout, so copies cost nothing. Links themselves are never listed, only counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.llm.components import components
from rigpulse.llm.rows import documents_of, same_row, with_row_key
from rigpulse.llm.shingles import set_id, shingle_sets
from rigpulse.session import materialize_table, small_side

WORDS = 4
PERCENT = 85

# Larger sets are clustered by a part of the hash space: the share a linked set may lack, and this much more. Of 400
# shingles it holds 160, and fewer than the 61 needed come up less often than two 64-bit hashes agree.
SAMPLED_FROM = 400
SAMPLED_SHARE = 0.25

# More candidates than this are first judged by so many more shingles. Comparing two sets takes so many times as long,
# for each shingle, as counting lists.
FEW, MORE, COMPARING = 30, 4, 8

# Shingles of the sets in one part of a large cluster; two parts meet in one task.
PART_SHINGLES = 4_000_000


def _missing(n: int, percent: int) -> int:
    """How many of a set's n shingles a linked set may lack at most."""
    return n - -(-percent * n // 100)


def _range_share(n: float, percent: int) -> float:
    """Share of the hash space in which a set of n shingles is judged; it falls as n grows."""
    return min(1.0, 1.1 - percent / 100 + 1 / max(1.0, n) ** 0.5)


def _below(hashes: np.ndarray, share: float) -> int:
    return len(hashes) if share >= 1 else int(np.searchsorted(hashes, np.uint64(int(share * 2**64))))


def _set_rows(words: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, needed = [], [], []
            for hashes in shingle_sets(batch["text"], words):
                n = len(hashes)
                ids.append(set_id(hashes) if n else None)
                sizes.append(n)
                needed.append(_below(hashes, _range_share(n, percent)) - _missing(n, percent))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "set_id": pa.array(ids, pa.int64()),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "needed": pa.array(needed, pa.int64()),
                }
            )

    return rows


# Meaning of `kind` in the rows that look for shared shingles. Lower values tell how many more a set has.
_OPEN, _OPEN_COUNTED, _SHARED, _COUNTED_BASE = 0, 1, -1, -2


def _shingle_rows(words: int, percent: int):
    """Rows ``(place, set_id, kind)`` that meet at each shingle.

    Shingles that several sets of a batch have are settled at once; others learn of them from one row a batch, so that
    no shingle gathers more rows than there are batches.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, counted = [], [], []
            seen = set()
            for hashes in shingle_sets(batch["text"], words):
                if len(hashes) and (own := set_id(hashes)) not in seen:
                    seen.add(own)
                    # A partner may be smaller, and then looks at a somewhat wider range.
                    wide = _below(hashes, _range_share(len(hashes) * percent / 100, percent))
                    ids.append(own)
                    parts.append(hashes[:wide].copy())
                    counted.append(_below(hashes, _range_share(len(hashes), percent)))
            if not ids:
                continue
            sizes = np.array([len(p) for p in parts])
            tokens = np.concatenate(parts).view(np.int64)
            owner = np.repeat(np.arange(len(ids)), sizes)
            counts = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(counted, sizes)
            order = np.argsort(tokens, kind="stable")
            tokens, owner, counts = tokens[order], owner[order], counts[order]
            new = np.append(True, tokens[1:] != tokens[:-1])
            single = new & np.append(new[1:], True)
            shared = new & ~single
            ids = np.array(ids)
            more = np.bincount(owner[~single & counts], minlength=len(ids))
            known = more > 0
            yield pa.record_batch(
                {
                    "place": np.concatenate((tokens[single], tokens[shared], ids[known])),
                    "set_id": np.concatenate((ids[owner[single]], np.zeros(shared.sum(), np.int64), ids[known])),
                    "kind": np.concatenate(
                        (counts[single].astype(np.int32), np.full(shared.sum(), _SHARED), _COUNTED_BASE - more[known])
                    ).astype(np.int32),
                }
            )

    return rows


def _shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by place: ``(set_id, n)``, of how many more of its shingles a set isn't the only owner."""

    def settled(place: np.ndarray, ids: np.ndarray, kind: np.ndarray) -> pa.RecordBatch:
        known = kind <= _COUNTED_BASE
        out_ids, out_n = [ids[known]], [_COUNTED_BASE - kind[known]]
        place, ids, kind = place[~known], ids[~known], kind[~known]
        if len(place):
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            open_ = kind != _SHARED
            low = np.minimum.reduceat(np.where(open_, ids, np.iinfo(np.int64).max), first)
            high = np.maximum.reduceat(np.where(open_, ids, np.iinfo(np.int64).min), first)
            shared = (low < high) | np.logical_or.reduceat(~open_, first)
            mine = np.repeat(shared, np.diff(np.append(first, len(place)))) & (kind == _OPEN_COUNTED)
            out_ids.append(ids[mine])
            out_n.append(np.ones(mine.sum(), np.int32))
        return pa.record_batch({"set_id": np.concatenate(out_ids), "n": np.concatenate(out_n).astype(np.int64)})

    rest = [np.array([], np.int64), np.array([], np.int64), np.array([], np.int32)]
    for batch in batches:
        rows = [np.concatenate((r, batch[c].to_numpy())) for r, c in zip(rest, ("place", "set_id", "kind"), strict=True)]
        if not len(rows[0]):
            continue
        last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last place may go on in the next batch
        rest = [r[last:] for r in rows]
        if last:
            yield settled(*(r[:last] for r in rows))
    if len(rest[0]):
        yield settled(*rest)


def _set_contents(words: int):
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"], words)]
            yield pa.record_batch(
                {
                    "set_id": batch["set_id"],
                    "n_shingles": batch["n_shingles"],
                    "copies": batch["copies"],
                    "hashes": pa.array(sets, pa.binary()),
                }
            )

    return contents


def _cluster_tokens(percent: int):
    """Rows ``(set_id, family, n, may_lack, token)``: shingles by which sets of like size can find each other."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], [], []]
            for own, data in zip(batch["set_id"].to_pylist(), batch["hashes"].to_pylist(), strict=True):
                hashes = np.frombuffer(data, np.uint64)
                n = len(hashes)
                families = []
                if n * percent < SAMPLED_FROM * 100:
                    families.append((0, hashes))
                if n >= SAMPLED_FROM:
                    families.append((1, hashes[: _below(hashes, 1 - percent / 100 + SAMPLED_SHARE)]))
                for family, part in families:
                    for column, value in zip(columns, (own, family, len(part), _missing(n, percent)), strict=False):
                        column.append(np.full(len(part), value))
                    columns[4].append(part.view(np.int64) ^ family)
            if columns[0]:
                own, family, n, lack, token = map(np.concatenate, columns)
                yield pa.record_batch(
                    {
                        "set_id": own.astype(np.int64),
                        "family": family.astype(np.int32),
                        "n": n.astype(np.int32),
                        "may_lack": lack.astype(np.int32),
                        "token": token,
                    }
                )

    return rows


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, cluster``: linked sets are always in one cluster; sets that can't be linked are left out."""
    tokens = sets.select("set_id", "hashes").mapInArrow(
        _cluster_tokens(percent), "set_id bigint, family int, n int, may_lack int, token bigint"
    )
    held = tokens.groupBy("token").agg(F.count("*").alias("held_by")).where("held_by > 1")
    # Rarest first; shingles that no other set has come before all these and are only counted.
    rare = (
        tokens.join(held, "token")
        .groupBy("set_id", "family")
        .agg(
            F.sort_array(F.collect_list(F.struct("held_by", "token"))).alias("shared"),
            F.first("n").alias("n"),
            F.first("may_lack").alias("may_lack"),
        )
        .withColumn("open", F.col("may_lack") + 1 - (F.col("n") - F.size("shared")))
        .where("open > 0")
        .select("set_id", F.explode(F.slice("shared", 1, F.col("open"))).alias("s"))
        .select("set_id", "s.token")
    )
    rare = materialize_table(rare, "rare-shingles")
    hubs = rare.groupBy("token").agg(F.min("set_id").alias("hub"), F.count("*").alias("k")).where("k > 1")
    edges = rare.join(hubs, "token").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    return components(edges).select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from first[i] up to last[i], one range after another."""
    sizes = np.maximum(last - first, 0)
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class ShingleIndex:
    """Which of some sets hold each shingle, and at which position when a set's rarest shingles come first."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(held), np.int64)
        rank[np.lexsort((np.arange(len(held)), held))] = np.arange(len(held))
        code = rank[code]
        order = np.lexsort((code, owner))
        self.codes = code[order]  # of one set after another, rarest first
        position = np.arange(len(code)) - np.repeat(self.ends - self.sizes, self.sizes)
        self.stride = int(self.sizes.max()) + 1
        by_place = np.argsort(self.codes * self.stride + position, kind="stable")
        self.places = (self.codes * self.stride + position)[by_place]
        self.holders = owner[by_place]
        self.lists = np.searchsorted(self.places, np.arange(len(held) + 1) * self.stride)

    def shingles(self, x: int) -> np.ndarray:
        return self.codes[self.ends[x] - self.sizes[x] : self.ends[x]]

    def candidates(self, x: int) -> np.ndarray:
        """The other sets that may be linked, judged by where each first shares a shingle with this one.

        Sets of n and m shingles that first meet at positions i and j have min(n - i, m - j) in common at most. For each
        position i this bounds m and with it j, so later blocks of a shingle's list are skipped whole.
        """
        n, both = int(self.sizes[x]), 100 + self.percent
        early = self.shingles(x)[: _missing(n, self.percent) + 1]
        left = n - np.arange(len(early))
        largest = left * both // self.percent - n
        limit = largest - -(-self.percent * (n + largest) // both)
        last = np.searchsorted(self.places, early * self.stride + np.minimum(limit, self.stride - 1), "right")
        first = self.lists[early]
        found = _ranges(first, last)
        other = self.holders[found]
        most = np.minimum(np.repeat(left, np.maximum(last - first, 0)), self.sizes[other] - self.places[found] % self.stride)
        near = (most * both >= self.percent * (n + self.sizes[other])) & (other != x)
        others = np.unique(other[near])
        if len(others) > FEW:  # of a few more shingles, a linked set lacks no more than of all
            more = self.shingles(x)[: len(early) + MORE]
            others = others[self.counted(more)[others] >= len(more) - _missing(n, self.percent)]
        return others

    def common(self, x: int, others: np.ndarray) -> np.ndarray:
        """How many shingles a set has in common with each of some others."""
        held = _ranges(self.ends[others] - self.sizes[others], self.ends[others])
        own = self.shingles(x)
        at = np.minimum(np.searchsorted(own, self.codes[held]), len(own) - 1)
        return np.add.reduceat(own[at] == self.codes[held], np.cumsum(self.sizes[others]) - self.sizes[others], dtype=np.int64)

    def counted(self, shingles: np.ndarray) -> np.ndarray:
        """How many of these shingles each set holds."""
        return np.bincount(
            self.holders[_ranges(self.lists[shingles], self.lists[shingles + 1])], minlength=len(self.sizes)
        )

    def overlaps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each set that may be linked: itself, others, and the number of shingles it has in common with each.

        Few candidates are compared one by one. Where there are many, whole lists are counted, and highly similar
        sets get their answers from those of the first.
        """
        done, every = np.zeros(len(self.sizes), bool), np.arange(len(self.sizes))
        for x in range(len(self.sizes)):
            if done[x]:
                continue
            done[x] = True
            others, own = self.candidates(x), self.shingles(x)
            if not len(others):
                continue
            if COMPARING * self.sizes[others].sum() < (self.lists[own + 1] - self.lists[own]).sum():
                yield x, others, self.common(x, others)
                continue
            known = self.counted(own)
            yield x, every, known
            for y in np.flatnonzero(~done & (10 * known >= 7 * np.maximum(self.sizes, self.sizes[x]))):
                done[y] = True
                gone = np.setdiff1d(self.shingles(x), self.shingles(y), assume_unique=True)
                new = np.setdiff1d(self.shingles(y), self.shingles(x), assume_unique=True)
                yield int(y), every, known - self.counted(gone) + self.counted(new)


def _root(parent: np.ndarray, x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _linked(rows: list[dict], percent: int, two_parts: bool) -> pa.RecordBatch:
    """``set_id, root, n_links`` of the sets of one task that have links.

    Where two parts of a cluster meet, only links between them count; each part has a task of its own.
    """
    index = ShingleIndex([np.frombuffer(r["hashes"], np.uint64) for r in rows], percent)
    copies, part = np.array([r["copies"] for r in rows]), np.array([r["part"] for r in rows])
    parent, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for x, others, common in index.overlaps():
        near = (100 * common >= percent * (index.sizes[others] + index.sizes[x] - common)) & (others != x)
        if two_parts:
            near &= part[others] != part[x]
        linked = others[near]
        links[x] = copies[linked].sum()
        for y in linked:
            a, b = _root(parent, x), _root(parent, int(y))
            parent[max(a, b)] = min(a, b)
    ids = np.array([r["set_id"] for r in rows])
    mine = np.flatnonzero(links)
    return pa.record_batch(
        {
            "set_id": ids[mine],
            "root": ids[np.array([_root(parent, int(x)) for x in mine], np.int64)],
            "n_links": links[mine],
        }
    )


def _cluster_links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in b.to_pylist())
        for (_, low, high), own in groupby(rows, key=lambda r: (r["cluster"], r["low"], r["high"])):
            own = list(own)
            if len(own) > 1:
                yield _linked(own, percent, low != high)

    return links


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, root, n_links`` of all linked sets; a set may come up several times, with further links each time."""
    clusters = materialize_table(_clusters(sets, percent), "clusters")
    sized = sets.select("set_id", "n_shingles").join(clusters, "set_id")
    parts = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    met = (
        sets.join(clusters.join(parts, "cluster"), "set_id")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "cluster",
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
            "part",
            "set_id",
            "copies",
            "hashes",
        )
    )
    return (
        met.repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high")
        .mapInArrow(_cluster_links(percent), "set_id bigint, root bigint, n_links bigint")
    )


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, n_links`` for every row.

    Two documents are linked where their sets of distinct shingles of ``words`` words have a Jaccard similarity of at
    least ``percent`` / 100. ``component_id`` is the smallest id reachable over links, the document's own included, and
    ``n_links`` the number of documents linked to it. A text with fewer words is one shingle as a whole. NULL, empty
    and blank texts have no shingle and no link. Repeats of a row are linked like any equal texts. A NULL id is never a
    ``component_id`` unless no linked document has another.
    """
    rows = with_row_key(documents_of(docs, id_col, text_col))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    slim = materialize_table(
        rows.mapInArrow(
            _set_rows(words, percent), f"doc_id {id_type}, text_key bigint, set_id bigint, n_shingles bigint, needed bigint"
        ),
        "shingle-sets",
    )
    shared = (
        rows.select("text")
        .mapInArrow(_shingle_rows(words, percent), "place bigint, set_id bigint, kind int")
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInArrow(_shared_counts, "set_id bigint, n bigint")
        .groupBy("set_id")
        .agg(F.sum("n").alias("n_shared"))
    )
    kinds = (
        slim.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("needed").alias("needed"),
            F.min("doc_id").alias("least_id"),
            F.min(F.struct("doc_id", "text_key")).alias("one"),
        )
    )
    possible = materialize_table(
        kinds.join(shared, "set_id", "left")
        .where(F.coalesce("n_shared", F.lit(0)) >= F.col("needed"))
        .select("set_id", "n_shingles", "copies", "one.*"),
        "possible-links",
    )
    chosen = small_side(possible)
    sets = materialize_table(
        rows.join(chosen, same_row(rows, chosen))
        .select("set_id", "n_shingles", "copies", rows.text)
        .dropDuplicates(["set_id"])
        .mapInArrow(_set_contents(words), "set_id bigint, n_shingles bigint, copies bigint, hashes binary"),
        "possible-sets",
    )
    links = materialize_table(_links(sets, percent), "links")
    roots = components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("set_id").agg(F.sum("n_links").alias("other_links"))
    known = kinds.select("set_id", "copies", "least_id")
    least = known.join(roots, F.col("set_id") == F.col("node")).groupBy("root").agg(F.min("least_id").alias("component"))
    linked = roots.join(least, "root").select(F.col("node").alias("set_id"), "component")
    by_set = (
        known.join(linked, "set_id", "left")
        .join(counts, "set_id", "left")
        .select(
            "set_id",
            F.coalesce("component", "least_id").alias("component"),
            (F.coalesce("other_links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return slim.join(by_set, "set_id", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )
