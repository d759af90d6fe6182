"""Links and components of vectors against the cosines of all pairs."""

import numpy as np

from susceptra.llm import near_vectors


def brute_force(rows):
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= near_vectors.THRESHOLD
    np.fill_diagonal(linked, False)
    low = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.minimum(low, np.where(linked, low, len(rows)).min(1))
        if (new == low).all():
            break
        low = new
    return linked.sum(1), low


def test_links_and_components(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 150)
    draw = np.random.default_rng(4)
    base = draw.normal(size=(1200, 32))
    hot = base[0] + draw.normal(size=(500, 32)) * 0.15 * np.linalg.norm(base[0]) / 32**0.5
    near = base[:300] + draw.normal(size=(300, 32)) * draw.uniform(0.05, 0.35, (300, 1))
    rows = np.concatenate([base, hot, near, base[5:6].repeat(40, 0), 3 * base[7:8]])
    draw.shuffle(rows)
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [], [float("inf")] * 32]
    made = [(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(len(rows) + i, v, "x") for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(made, "vec_id long, embedding array<double>, id string")).collect()}
    assert len(found) == len(made)
    links, low = brute_force(rows)
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum()
    assert np.mean([found[i].component_id == low[i] for i in range(len(rows))]) >= 0.97
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert all(found[len(rows) + i].n_links == 0 and found[len(rows) + i].kept for i in range(len(odd)))


def test_no_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_vectors.near_duplicates(rows).orderBy("vec_id").collect()] == [(1, 0, 1, True), (2, 0, 2, True)]
    assert near_vectors.near_duplicates(rows.where("vec_id < 0")).count() == 0


def test_each_length_and_each_row_counts(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [1.0, 2.0, 0.0]), (4, [1.0, 2.0, 0.001]), (5, [0.0, 0.0, 1.0]), (5, [0.0, 0.0, 1.0]), (6, [3.0]), (None, [3.0])]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found) == [(0, 0, 0), (1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 1, 5), (5, 1, 5), (6, 0, 6)]
