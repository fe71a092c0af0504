"""Hard negatives by exact search in an inverted multi-index.

Each half of a vector has its own small codebook, and a pair of codes names a cell.
A score cannot exceed what the two codes and the distances of their members allow, and
this bound is a sum of one part for each half. A heap over both halves' sorted parts visits
cells from the highest bound down, and the search ends once no window can gain from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookline.llm.texts import bounded_sample
from rookline.operators import top_k_per_group
from rookline.sources import stored

#: Codes of each half; cells are their pairs.
CODES = 16
#: Vectors that the codebooks are fitted to (about). All vectors are indexed.
SAMPLE_ROWS = 10_000
ROUNDS = 8
#: Anchors that one pass over the index serves, which bounds what is broadcast.
ANCHORS_AT_ONCE = 50_000
#: Anchors that visit cells together, and rows that they are compared with at once.
GROUP, RUN = 64, 4096

FOUND = "anchor long, slot int, key long, score double"


def fit_codebook(half: np.ndarray, codes: int = CODES, seed: int = 5) -> np.ndarray:
    """Centres of k-means over the rows of ``half``."""
    draw = np.random.default_rng(seed)
    centres = half[draw.choice(len(half), min(codes, len(half)), replace=False)]
    for _ in range(ROUNDS):
        of = nearest(half, centres)
        centres = np.array([half[of == c].mean(axis=0) if (of == c).any() else centres[c] for c in range(len(centres))])
    return centres


def nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * half @ centres.T).argmin(axis=1)


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors of an Arrow list column, one a row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


@dataclass
class Anchors:
    """Vectors to search for. ``low`` and ``high`` hold the windows of scores of each, one a column."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Cells:
    """A batch of indexed rows as cells, with the bounds of their half scores."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        order = np.lexsort((codes[:, 1], codes[:, 0]))
        self.keys, self.labels, self.vectors, codes = keys[order], labels[order], vectors[order], codes[order]
        self.cut = books[0].shape[1]
        self.centres, self.radii, places = [], [], []
        for book, half, code in zip(books, np.split(self.vectors, [self.cut], axis=1), codes.T):
            present, place = np.unique(code, return_inverse=True)
            away = np.sqrt(((half - book[code]) ** 2).sum(axis=1))
            radii = np.zeros(len(present))
            np.maximum.at(radii, place, away)
            self.centres.append(book[present])
            self.radii.append(radii * (1 + 1e-9))
            places.append(place)
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(codes, axis=0) != 0).any(axis=1)]))
        ends = np.append(starts[1:], len(codes))
        self.ranges = {(places[0][a], places[1][a]): (a, b) for a, b in zip(starts.tolist(), ends.tolist())}

    def visits(self, vectors: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """Highest and lowest possible score and the range of rows of each cell, from the highest bound down."""
        tops, lows = [], []
        for half, centres, radii in zip(np.split(vectors, [self.cut], axis=1), self.centres, self.radii):
            scores, slack = half @ centres.T, np.linalg.norm(half, axis=1)[:, None] * radii + 1e-6
            tops.append((scores + slack).max(axis=0))
            lows.append((scores - slack).min(axis=0))
        first, second = (np.argsort(-t).tolist() for t in tops)
        heap, seen = [(-(tops[0][first[0]] + tops[1][second[0]]), 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heappop(heap)
            cell = first[i], second[j]
            if cell in self.ranges:
                yield -bound, lows[0][cell[0]] + lows[1][cell[1]], *self.ranges[cell]
            for i, j in ((i + 1, j), (i, j + 1)):
                if i < len(first) and j < len(second) and (i, j) not in seen:
                    seen.add((i, j))
                    heappush(heap, (-(tops[0][first[i]] + tops[1][second[j]]), i, j))


class Search:
    """The ``most`` best rows of every window, over all cells that it is shown."""

    def __init__(self, anchors: Anchors, same_label: bool, most: int):
        self.anchors, self.same, self.most = anchors, same_label, most
        shape = (*anchors.low.shape, most)
        self.scores, self.keys = np.full(shape, -np.inf), np.zeros(shape, np.int64)

    def look(self, cells: Cells) -> None:
        for at in range(0, len(self.anchors.keys), GROUP):
            group, rows, waiting = slice(at, at + GROUP), [], 0
            highest = self.anchors.high[group].max()
            for top, bottom, start, end in cells.visits(self.anchors.vectors[group]):
                if top < self.needed(group).min():
                    break  # certified: no row from here on can enter a window
                if bottom > highest:
                    continue
                rows.append(np.arange(start, end))
                waiting += end - start
                if waiting >= RUN:
                    self.compare(group, cells, np.concatenate(rows))
                    rows, waiting = [], 0
            if rows:
                self.compare(group, cells, np.concatenate(rows))

    def needed(self, group: slice) -> np.ndarray:
        """The least score with which a row can still enter each window."""
        return np.maximum(self.anchors.low[group], self.scores[group, :, -1])

    def compare(self, group: slice, cells: Cells, rows: np.ndarray) -> None:
        a, keys = self.anchors, cells.keys[rows]
        scores = a.vectors[group] @ cells.vectors[rows].T
        allowed = (a.labels[group, None] == cells.labels[rows]) == self.same
        allowed &= a.keys[group, None] != keys
        needed = self.needed(group)
        for w in range(needed.shape[1]):
            of, row = np.nonzero(allowed & (scores >= needed[:, w, None]) & (scores <= a.high[group, w, None]))
            if not len(of):
                continue
            hit = np.unique(of)
            of = np.concatenate([of, np.repeat(hit, self.most)])
            old = group.start + hit
            new_scores = np.concatenate([scores[of[: len(row)], row], self.scores[old, w].ravel()])
            new_keys = np.concatenate([keys[row], self.keys[old, w].ravel()])
            order = np.lexsort((new_keys, -new_scores, of))
            firsts = np.searchsorted(of[order], hit)
            best = order[firsts[:, None] + np.arange(self.most)]
            self.scores[old, w], self.keys[old, w] = new_scores[best], new_keys[best]

    def found(self) -> pa.RecordBatch:
        i, w, k = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.anchors.keys[i]), pa.array(w.astype(np.int32)), pa.array(self.keys[i, w, k]), pa.array(self.scores[i, w, k])],
            names=["anchor", "slot", "key", "score"],
        )


def build_index(vectors: DataFrame, books: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``vectors`` (key, label, vector) with both codes, stored in the order of cells.

    Cells are cut by key as well, so one that holds very many rows is spread over tasks.
    """
    cut, size = books[0].shape[1], books[0].shape[1] + books[1].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = np.split(matrix(batch.column("vector"), size), [cut], axis=1)
            codes = [pa.array(nearest(h, b).astype(np.int32)) for h, b in zip(halves, books)]
            yield pa.RecordBatch.from_arrays(batch.columns + codes, names=["key", "label", "vector", "first", "second"])

    coded = vectors.mapInArrow(run, "key long, label long, vector array<double>, first int, second int")
    return stored(coded.repartitionByRange("first", "second", "key").sortWithinPartitions("first", "second"), "multi-index")


def search_index(index: DataFrame, books: tuple[np.ndarray, np.ndarray], anchors: Anchors, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows for every window of every anchor: ``anchor``, ``slot`` (the window), ``key``, ``score``, ``rank``."""
    size = anchors.vectors.shape[1]
    shared = index.sparkSession.sparkContext.broadcast((anchors, books))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, books = shared.value
        search = Search(anchors, same_label, most)
        for batch in batches:
            if len(batch):
                codes = np.stack([batch.column(c).to_numpy() for c in ("first", "second")], axis=1)
                search.look(Cells(batch.column("key").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector"), size), codes, books))
        yield search.found()

    return top_k_per_group(index.mapInArrow(run, FOUND), ["anchor", "slot"], [F.col("score").desc(), F.col("key")], most)


def usable_vectors(vectors: DataFrame, key: str, vector: str, label: str, *more: Column) -> DataFrame:
    """Rows (key, label, vector) with a label and finite components, of the most common length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), *more)
    rows = rows.where(F.col("key").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 1) & finite)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low: float = 50,
    high: float = 95,
) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    Scores are inner products. An anchor's positives are the ``positives`` best other rows
    of its label; for each, the best ``negatives`` rows of another label are returned whose
    score is ``low`` to ``high`` percent of the positive's. Ties go to the smaller key. The
    result is exact, not approximate. Columns: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null key or label, or a vector that is null, not finite or of another
    length than most, take no part. Rows that repeat a key are candidates each on
    their own, but never for an anchor of that key, which is taken once.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors, key, vector, label, is_anchor.alias("anchor")), "usable-vectors")
    sample = bounded_sample(rows, "key", SAMPLE_ROWS).select("vector").toArrow().column(0)
    if not len(sample):
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    size = len(sample[0])
    books = tuple(fit_codebook(h) for h in np.split(matrix(sample, size), [size // 2], axis=1))
    index = build_index(rows.drop("anchor"), books)
    chosen = stored(rows.where("anchor").dropDuplicates(["key"]), "anchors")
    blocks = max(1, -(-chosen.count() // ANCHORS_AT_ONCE))
    found = None
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64(F.lit("block"), F.col("key")), F.lit(blocks)) == block).toArrow()
        if not len(part):
            continue
        x = matrix(part.column("vector"), size)
        order = np.lexsort([nearest(h, b) for h, b in zip(np.split(x, [size // 2], axis=1), books)])  # neighbours visit the same cells
        keys, labels, x = part.column("key").to_numpy()[order], part.column("label").to_numpy()[order], x[order]
        anywhere = np.full((len(keys), 1), np.inf)
        best = stored(search_index(index, books, Anchors(keys, labels, x, -anywhere, anywhere), True, positives), "positives")
        pairs = best.select("anchor", "rank", "score").toArrow()
        scores = np.full((len(keys), positives), np.nan)
        by_key = np.argsort(keys)
        at = by_key[np.searchsorted(keys, pairs.column("anchor").to_numpy(), sorter=by_key)]
        scores[at, pairs.column("rank").to_numpy() - 1] = pairs.column("score").to_numpy()
        # Percent times score on both sides, so that whole numbers are compared exactly; a missing positive has an empty window.
        windows = np.nan_to_num(low * scores, nan=np.inf), np.nan_to_num(high * scores, nan=-np.inf)
        near = search_index(index, books, Anchors(keys, labels, 100 * x, *windows), False, negatives)
        pair = best.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
        mined = stored(
            near.join(pair, ["anchor", "slot"]).select(
                F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", (F.col("score") / 100).alias("negative_score")
            ),
            "hard-negatives",
        )
        found = mined if found is None else found.union(mined)
    return found if found is not None else spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
