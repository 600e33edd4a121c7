"""Near-duplicate vectors against all pairs in double precision."""

import numpy as np
import pytest

from panelcast.llm import embeddings

SCHEMA = "vec_id long, label int, embedding array<float>, key string, root string"


def plain_links(vectors, weights, threshold):
    units = embeddings.unit_rows(vectors)
    near = np.array([[float((a * b).sum()) >= threshold for b in units] for a in units])
    np.fill_diagonal(near, False)
    return near


def clustered(draw, n, width, spread):
    centres = draw.normal(size=(6, width))
    return (centres[draw.integers(0, 6, n)] + spread * draw.normal(size=(n, width))).astype(np.float32).astype(float)


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_bounds_hold(width):
    draw = np.random.default_rng(width)
    units = embeddings.unit_rows(clustered(draw, 200, width, 0.2))
    rounded = embeddings.Rounded(units)
    every = slice(0, 200)
    product, bound = rounded.products(every, rounded, every)
    assert (np.abs(units @ units.T - product) <= bound).all() and bound.max() < 0.1


@pytest.mark.parametrize("left", [0, 37])
def test_tiles_find_every_link(monkeypatch, left):
    monkeypatch.setattr(embeddings, "TILE", 16)
    draw = np.random.default_rng(5)
    vectors, weights = clustered(draw, 90, 8, 0.25), draw.integers(1, 5, 90)
    near = plain_links(vectors, weights, 0.93)
    if left:
        near[:left, :left] = near[left:, left:] = False
    count, root = embeddings.link_tiles(vectors, weights, left, 0.93)
    assert (count == near @ weights).all()
    reach = np.linalg.matrix_power((near | np.eye(90, dtype=bool)).astype(float), 16) > 0
    assert ((root[:, None] == root) == reach).all()


@pytest.mark.parametrize("block", [embeddings.BLOCK, 160])
def test_groups_equal_brute_force(spark, block):
    draw = np.random.default_rng(9)
    vectors = [v.tolist() for v in clustered(draw, 120, 8, 0.25)]
    rows = [(k, k % 2, v, "x", "y") for k, v in enumerate(vectors)] + [(200 + k, 0, vectors[0], "x", "y") for k in range(40)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    rows += [(300 + k, 0, v, None, None) for k, v in enumerate(odd)] + [(400 + k, None, vectors[0], None, None) for k in range(2)]
    rows += [(0, 0, vectors[0], "x", "y"), (None, 0, [-5.0] * 8, "x", "y"), (None, 0, [-5.0] * 8, "x", "y")]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block=block).collect()

    valid = [k for k, r in enumerate(rows) if r[1] is not None and r[2] and len(r[2]) == 8 and r not in rows[160:167]]
    near = plain_links(np.array([rows[k][2] for k in valid]), None, 0.93)
    labels = np.array([rows[k][1] for k in valid])
    near &= labels[:, None] == labels
    reach = np.linalg.matrix_power((near | np.eye(len(valid), dtype=bool)).astype(float), 60) > 0
    want = [(r[0], 0, r[0]) for k, r in enumerate(rows) if k not in valid]
    for i, k in enumerate(valid):
        ids = [rows[valid[j]][0] for j in np.flatnonzero(reach[i]) if rows[valid[j]][0] is not None]
        want.append((rows[k][0], int(near[i].sum()), min(ids, default=None)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
