"""Near-duplicate vectors against the cosines of all pairs."""

import numpy as np
import pandas as pd
import pytest

from facturo.llm import embedding_links

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def brute_force(rows):
    usable = {i: np.array(v, float) for i, v, label, _ in rows if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    label = {i: k for i, _, k, _ in rows}
    links = [
        (a, b) for a in usable for b in usable if a < b and label[a] == label[b] and len(usable[a]) == len(usable[b])
        and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.98
    ]
    group = {i: i for i, *_ in rows}
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    count = {i: sum(i in pair for pair in links) for i in group}
    return {(i, count[i], group[i], group[i] == i) for i in group}


@pytest.mark.parametrize("cell_rows", [20_000, 7])
def test_links_of_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(embedding_links, "CELL_ROWS", cell_rows)  # small: so that cells are split here too
    rng = np.random.default_rng(cell_rows)
    base = rng.normal(size=(90, 16))
    near = np.repeat(base[:30], 5, axis=0) + rng.normal(size=(150, 16)) * 0.1
    vectors = [*base, *near, *base[:12], *(3 * base[:6])]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1.0], [5.0]]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "x"), (2001, rows[0][1], None, "x")]
    got = embedding_links.linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    expected = brute_force(rows)
    assert len({tuple(r) for r in got} & expected) >= 0.98 * len(expected)


def test_no_vectors(spark):
    assert embedding_links.linked_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    unusable = embedding_links.linked_vectors(spark.createDataFrame([(3, None, 1, "x")], SCHEMA)).collect()
    assert [tuple(r) for r in unusable] == [(3, 0, 3, True)]


def test_cells_are_visited_from_the_nearest_on():
    rng = np.random.default_rng(3)
    vectors = embedding_links.unit(rng.normal(size=(300, 16)))
    index = embedding_links.fit_index(vectors, 0.98, 8)
    rows = pd.DataFrame({"vec_id": range(300), "copies": 1, "label": 0, "vector": list(vectors)})
    visits = embedding_links.visits(rows, index)
    for vec_id, far in enumerate(index.detours(vectors)):
        mine = visits[visits["vec_id"] == vec_id]
        assert (np.diff(far[mine["cell"]]) >= 0).all()
        assert sorted(mine["cell"]) == np.flatnonzero(far <= index.reach).tolist()
        assert (mine["home"] == far.argmin()).all()


@pytest.mark.parametrize("size", [2, 6, 12, 24])
def test_small_tables_lose_no_link(spark, size):
    rng = np.random.default_rng(size)
    base = embedding_links.unit(rng.normal(size=(size // 2, 64)))
    near = embedding_links.unit(base + rng.normal(size=base.shape) * 0.02)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate([*base, *near])]
    got = {tuple(r) for r in embedding_links.linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = brute_force(rows)
    assert got == expected and all(links for _, links, _, _ in expected)


def test_the_grid_follows_the_table():
    assert [embedding_links.codebook_size(n, min(n, 5000)) for n in (1, 500, 50_000, 10**9)] == [1, 1, 12, 156]


def test_repeated_rows_link(spark):
    rows = [(1, [1.0, 0.0], 1, "x")] * 2 + [(2, [0.0, 1.0], 1, "x")]
    got = sorted(tuple(r) for r in embedding_links.linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]
