import numpy as np
import pytest

from llm import blocks
from llm.components import components
from llm.vectors import link_vectors, nearest_point, steps


def test_lattice():
    assert len(steps()) == (240 + 2160) // 2
    x = np.random.default_rng(1).normal(size=(500, 8)) * 2
    point = nearest_point(x)
    apart = ((x - point) ** 2).sum(axis=1)
    assert apart.max() <= 1 + 1e-9  # the covering radius
    for step in steps():
        assert (((x - point - step) ** 2).sum(axis=1) >= apart - 1e-9).all()
        assert (((x - point + step) ** 2).sum(axis=1) >= apart - 1e-9).all()


def by_brute_force(rows, least):
    ids = [r[0] for r in rows]
    ok = [r[2] is not None and r[1] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) for r in rows]
    unit = [np.asarray(r[1], float) / np.linalg.norm(r[1]) if o else None for r, o in zip(rows, ok)]
    near = {i: set() for i in range(len(rows))}
    for i in range(len(rows)):
        for j in range(i):
            if ok[i] and ok[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least:
                near[i].add(j)
                near[j].add(i)
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[ids[i]] = (len(near[i]), min(ids[k] for k in seen))
    return out


@pytest.mark.parametrize("chunk", [512, 20])
def test_links_against_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(blocks, "CHUNK", chunk)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 64))
    rows = []
    for i in range(400):
        vector = centres[i % 12 if i % 3 else 0] + rng.normal(size=64) * (0.08 + 0.1 * (i % 4))
        rows.append((1000 - i, vector.tolist(), i % 2 if i % 3 else 0))
    rows += [(2000 + i, rows[5][1], rows[5][2]) for i in range(4)] + [(3000, (np.array(rows[5][1]) * 3).tolist(), rows[5][2])]
    rows += [(4000, None, 1), (4001, [0.0] * 64, 1), (4002, [1.0, None], 1), (4003, [float("nan")] * 64, 1)]
    rows += [(4004, [1.0, 2.0], 1), (4005, [1.0, 2.0], 1), (4006, [1.0, 2.0], None), (4007, [1.0, 2.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, links string")
    got = {r.vec_id: r for r in link_vectors(table).collect()}
    expected = by_brute_force(rows, 0.98)
    assert {k: (v.n_links, v.component_id) for k, v in got.items()} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_no_rows(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)] + [(3, 230), (3, 3), (5, 5)]
    got = dict(components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, 7, *range(200, 260)]}
