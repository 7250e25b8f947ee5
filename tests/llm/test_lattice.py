"""Lattice hashing: decoding, links against all cosines, and odd vectors."""

from __future__ import annotations

import numpy as np

from courierlens.llm import lattice


def test_decode_finds_the_nearest_point():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((200, 8)) * 2
    near = lattice.decode(x)
    steps = lattice.roots()
    assert steps.shape == (240, 8) and np.allclose((steps**2).sum(1), 2)
    own = ((x - near) ** 2).sum(1)
    assert (own[:, None] <= ((x[:, None] - near[:, None] - steps) ** 2).sum(2) + 1e-9).all() and own.max() <= 1 + 1e-9


def made_up():
    rng = np.random.default_rng(4)
    rows = []
    for size in (1, 2, 5, 40):
        for _ in range(6):
            centre = rng.standard_normal(32)
            rows += [(centre + rng.standard_normal(32) * rng.choice([0.05, 0.2, 0.33])) * rng.uniform(0.1, 9) for _ in range(size)]
    rows += [rows[3]] * 5 + [rows[3] * 2]
    return [(int(i), [float(v) for v in rows[j]]) for i, j in enumerate(rng.permutation(len(rows)))]


def brute(rows):
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    return (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)


def check(spark, rows):
    found = {r.vec_id: r for r in lattice.link_similar(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    near = brute(rows)
    links = np.array([found[i].n_links for i, _ in rows])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.99 * near.sum()
    for i, j in zip(*np.nonzero(near), strict=True):
        assert found[i].component_id == found[j].component_id


def test_links_match_all_cosines(spark):
    check(spark, made_up())


def test_cells_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK_VECTORS", 7)
    check(spark, made_up())


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 2.0]), (8, [2.0, 4.0]), (9, [1.0, 2.0, 0.0]), (7, [1.0, 2.0]), (None, [9.0, 9.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = sorted(map(tuple, lattice.link_similar(frame).where("vec_id IS NOT NULL").collect()))
    assert found == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 2, 7), (7, 2, 7), (8, 2, 7), (9, 0, 9)]
    assert lattice.link_similar(frame.where("false")).collect() == []


def test_unrelated_vectors_seldom_meet_in_any_number_of_dimensions():
    rng = np.random.default_rng(1)
    for size in (64, 384, 768):
        one, other, side = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((3, 1500, size)))
        side -= (side * one).sum(axis=1, keepdims=True) * one
        near = 0.9 * one + np.sqrt(0.19) * side / np.linalg.norm(side, axis=1, keepdims=True)
        meet = lambda a, b: (lattice.cells(a)[:, :, None] == lattice.cells(b)[:, None, :]).any(axis=(1, 2)).mean()
        assert meet(one, other) < 0.01 and meet(one, near) > 0.98


def test_vectors_that_share_an_id_stay_apart(spark):
    # Made-up vectors: id 1 stands for two of them, each with a neighbour of its own; the other columns have names used inside.
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (1, [0.0, 0.0, 1.0]), (3, [0.0, 0.1, 1.0])]
    frame = spark.createDataFrame([(*r, 5, [1], "x") for r in rows], "vec_id bigint, embedding array<double>, id int, cells array<int>, first string")
    found = lattice.link_similar(frame).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]
