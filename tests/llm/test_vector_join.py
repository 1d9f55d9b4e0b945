"""The cosine join against brute force over vectors made up for the test."""

import numpy as np
import pytest

from retailflow.llm.vector_join import _search_plan, audited_recall, cosine_join


def brute(rows, threshold=0.93):
    ok = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[2] and np.isfinite(r[2]).all() and np.any(r[2])]
    x = np.array([r[2] for r in ok], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[1] for r in ok])
    linked = (x @ x.T >= threshold) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in ok])
    low = ids.copy()
    for _ in ok:
        low = np.minimum(low, np.where(linked, low, low.max() + 1).min(axis=1))
    return {r[0]: (r[0], 0) for r in rows} | {int(i): (int(c), int(n)) for i, c, n in zip(ids, low, linked.sum(axis=1))}


@pytest.mark.parametrize("part", [1024, 16])
def test_links_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr("retailflow.llm.vector_join.PART_VECTORS", part)
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(150):
        centre = rng.standard_normal(32)
        for _ in range(int(rng.choice([1, 1, 2, 5, 40], p=[.5, .2, .2, .08, .02]))):
            rows.append([len(rows), int(rng.integers(2)), (centre + rng.normal(0, rng.choice([0.0, 0.1, 0.2]), 32)).tolist()])
    n = len(rows)
    odd = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [[n + k, 0, v] for k, v in enumerate(odd)] + [[n + 10, None, rows[0][2]], [n + 11, rows[0][1], [3 * v for v in rows[0][2]]]]
    got = cosine_join(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert {r.vec_id: (r.class_id, r.n_links) for r in got} == brute(rows)


def test_no_rows(spark):
    assert cosine_join(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).collect() == []


def close_to(centre, cosine, rng):
    """A unit vector at the given cosine to a unit vector."""
    side = rng.standard_normal(len(centre))
    side -= side @ centre * centre
    return cosine * centre + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side)


def test_large_bunches_that_are_linked_are_one_class(spark):
    rng = np.random.default_rng(3)
    first = rng.standard_normal(32)
    first /= np.linalg.norm(first)
    centres = [first, close_to(first, 0.945, rng)]
    rows = [[k, 0, close_to(centres[k % 2], 0.9995, rng).tolist()] for k in range(800)]
    got = cosine_join(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert {r.vec_id: (r.class_id, r.n_links) for r in got} == brute(rows)


def found_pairs(spark, rng, n, others):
    """The share of 300 lone pairs just above the threshold that is found among n vectors of one label."""
    x = rng.standard_normal((n, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for k in range(300):
        x[2 * k + 1] = close_to(x[2 * k], 0.932, rng)
    rows = [(k, 0, v) for k, v in enumerate(x.tolist())] + [(n + k, k + 1, x[k].tolist()) for k in range(others)]
    got = cosine_join(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).filter("n_links > 0").collect()
    return sum(r.vec_id < 600 for r in got) / 600


def test_lone_pairs_are_found_among_many_vectors(spark):
    assert found_pairs(spark, np.random.default_rng(5), 40_000, 0) >= 0.97


def test_lone_pairs_are_found_in_a_label_far_larger_than_the_others(spark):
    assert found_pairs(spark, np.random.default_rng(6), 20_000, 2000) >= 0.97


def test_each_label_gets_a_search_by_its_own_size(spark):
    rng = np.random.default_rng(7)
    rows = [(k, 0 if k < 20_000 else k, rng.standard_normal(16).tobytes()) for k in range(20_500)]
    plan = _search_plan(spark.createDataFrame(rows, "node long, group long, unit binary"), 0.93, 0.99).collect()
    assert [r.group for r in plan] == [0] and plan[0].bits >= 4


def test_audit_weighs_each_vector_alike(spark):
    # A bunch of 50 whose links are all joined, and ten lone pairs of which none is.
    rng = np.random.default_rng(8)
    centre = np.eye(24)[0]
    x = [close_to(centre, 0.9999, rng) for _ in range(50)]
    for k in range(1, 11):
        x += [np.eye(24)[k], close_to(np.eye(24)[k], 0.95, rng)]
    rows = [(0, k, 0 if k < 50 else k, v.tobytes()) for k, v in enumerate(x)]
    placed = spark.createDataFrame(rows, "group long, node long, component long, unit binary")
    assert audited_recall(placed, 0.93) == pytest.approx(50 / 70)
    assert audited_recall(placed.filter("node % 2 = 0 and node >= 50"), 0.93) == 1


def test_a_search_that_misses_its_target_is_an_error(spark, monkeypatch):
    monkeypatch.setattr("retailflow.llm.vector_join.MOST_STARTS", 1)
    monkeypatch.setattr("retailflow.llm.vector_join.audited_recall", lambda *_: 0.5)
    with pytest.raises(RuntimeError, match="0.500 of the links"):
        cosine_join(spark.createDataFrame([(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.1])], "vec_id long, label int, embedding array<double>"))
