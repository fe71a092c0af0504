"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookline.llm.hard_negatives import Anchors, Cells, Search, fit_codebook, mine_hard_negatives, nearest

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows, anchors):
    """For every anchor: 5 positives, and for each of these 3 negatives within 50 to 95 percent."""
    out = []
    for a, x, label in rows:
        if a not in anchors:
            continue
        scored = sorted((-float(np.dot(x, y)), k, m) for k, y, m in rows if k != a)
        for s, p, _ in [t for t in scored if t[2] == label][:5]:
            near = [t for t in scored if t[2] != label and 50 * -s <= 100 * -t[0] <= 95 * -s][:3]
            out += [(a, p, i + 1, n, -s, -t) for i, (t, n, _) in enumerate(near)]
    return sorted(out)


def vectors(n, size, labels, seed):
    draw = np.random.default_rng(seed)
    centres = draw.integers(-9, 10, (6, size))
    return [(i, (centres[i % 6] + draw.integers(-3, 4, size)).astype(float).tolist(), int(draw.integers(labels))) for i in range(n)]


@pytest.mark.parametrize("size, labels", [(8, 3), (5, 2), (2, 9)])
def test_equals_all_pairs(spark, size, labels):
    rows = vectors(300, size, labels, size)  # few distinct scores, so there are many ties
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, set(range(0, 300, 10)))


def test_odd_rows_take_no_part(spark):
    rows = vectors(120, 6, 2, 1)
    odd = [(None, rows[0][1], 1), (500, None, 1), (501, rows[0][1], None), (502, [1.0, None, 2.0, 3.0, 4.0, 5.0], 1), (503, [float("nan")] * 6, 0)]
    odd += [(504, [float("inf")] * 6, 0), (505, [], 0), (506, [1.0, 2.0], 0)]
    table = spark.createDataFrame([(*r, "x", 0.5) for r in rows + odd], SCHEMA + ", anchor string, score double")
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, set(range(0, 120, 20)))


def test_tables_without_vectors_or_anchors(spark):
    empty = mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0)
    nobody = mine_hard_negatives(spark.createDataFrame(vectors(20, 4, 2, 1), SCHEMA), F.lit(False))
    assert empty.columns == nobody.columns and empty.count() == nobody.count() == 0


def test_cells_are_left_out_only_where_certified():
    # Tight clusters far apart: most cells need no visit, and results stay exact.
    draw = np.random.default_rng(2)
    x = np.repeat(draw.normal(size=(40, 8)) * 100, 100, axis=0) + draw.normal(size=(4_000, 8)) * 0.1
    books = tuple(fit_codebook(h) for h in np.split(x, [4], axis=1))
    codes = np.stack([nearest(h, b) for h, b in zip(np.split(x, [4], axis=1), books)], axis=1)
    cells = Cells(np.arange(4_000), np.zeros(4_000, int), x, codes, books)
    anywhere = np.full((1, 1), np.inf)
    search = Search(Anchors(np.array([-1]), np.zeros(1, int), x[:1], -anywhere, anywhere), True, 5)
    visited = list(cells.visits(x[:1]))
    assert [v[0] for v in visited] == sorted((v[0] for v in visited), reverse=True)
    search.scores[:] = np.sort(x @ x[0])[-5:][::-1]  # as if the best were known: at most a few cells can hold as good a row
    possible = [v for v in visited if v[0] >= search.needed(slice(0, 1)).min()]
    assert len(possible) < len(visited) / 4
    search.scores[:] = -np.inf
    search.look(cells)
    assert np.allclose(search.scores[0, 0], np.sort(x @ x[0])[-5:][::-1])
