"""Exact k-NN against brute force on built rows, including the hard cases: one coordinate
shared by a third of the rows, distance ties broken by id, far outliers, fewer rows than k,
equal-key and different-key restrictions, and more dimensions than sort axes."""

import random

import numpy as np
import pytest

from tablelearn.operators.knn import cells_of, cuts, majority_vote, nearest_neighbours


def _brute(queries, train, k, same=None, differ=None):
    out = {}
    for qid, qx, qs, qd in queries:
        cands = []
        for tid, tx, label, ts, td in train:
            if same is not None and ts != qs:
                continue
            if differ is not None and td == qd:
                continue
            d2 = 0.0
            for a, b in zip(qx, tx):
                d2 += (a - b) * (a - b)
            cands.append((d2, tid, label))
        out[qid] = [(tid, label) for _, tid, label in sorted(cands)[:k]]
    return out


def _frames(spark, queries, train):
    qdf = spark.createDataFrame(queries, "qid long, x array<double>, s int, d int")
    tdf = spark.createDataFrame(train, "tid long, x array<double>, label double, s int, d int")
    return qdf, tdf


def _run(spark, queries, train, k, dims, same=(), differ=None):
    qdf, tdf = _frames(spark, queries, train)
    got = nearest_neighbours(qdf, tdf, k, dims, query_id="qid", train_id="tid", features="x",
                             same=[c for c in same], differ=differ)
    rows = got.collect()
    res = {}
    for r in sorted(rows, key=lambda r: (r["qid"], r["rank"])):
        res.setdefault(r["qid"], []).append((r["tid"], r["label"]))
    return res, got


def _data(seed, n_train, n_query, dims, hot_share=0.0, scale=1.0):
    rng = random.Random(seed)

    def point():
        return [round(rng.gauss(0, scale), 1) for _ in range(dims)]

    hot = point()
    train = []
    for i in range(n_train):
        x = list(hot) if rng.random() < hot_share else point()
        train.append((1000 + i, x, float(rng.randint(0, 2)), rng.randint(0, 2), rng.randint(0, 4)))
    queries = [(i, point(), rng.randint(0, 2), rng.randint(0, 4)) for i in range(n_query)]
    # Far from all training rows.
    queries.append((n_query, [25.0] * dims, 0, 0))
    queries.append((n_query + 1, [-40.0] + [0.0] * (dims - 1), 1, 1))
    return queries, train


@pytest.mark.parametrize("k", [1, 5, 10])
def test_matches_brute_force_with_hot_coordinate(spark, k):
    queries, train = _data(1, 600, 150, 4, hot_share=0.33)
    got, _ = _run(spark, queries, train, k, 4)
    assert got == _brute(queries, train, k)


def test_same_key_restriction(spark):
    queries, train = _data(2, 500, 120, 4)
    got, _ = _run(spark, queries, train, 5, 4, same=["s"])
    assert got == _brute(queries, train, 5, same=True)


def test_different_key_exclusion(spark):
    queries, train = _data(3, 500, 120, 4, hot_share=0.2)
    got, _ = _run(spark, queries, train, 5, 4, differ="d")
    assert got == _brute(queries, train, 5, differ=True)


def test_fewer_training_rows_than_k(spark):
    queries, train = _data(4, 3, 20, 4)
    got, _ = _run(spark, queries, train, 5, 4)
    assert got == _brute(queries, train, 5)
    assert all(len(v) == 3 for v in got.values())


def test_more_dimensions_than_sort_axes(spark):
    queries, train = _data(5, 400, 80, 6)
    got, _ = _run(spark, queries, train, 5, 6)
    assert got == _brute(queries, train, 5)


@pytest.mark.parametrize("restriction", [{}, {"same": ["s"]}, {"differ": "d"}])
def test_far_outliers_on_both_sides(spark, restriction):
    queries, train = _data(7, 3000, 200, 4, hot_share=0.1)
    queries += [(900, [1e6, 0.0, 0.0, 0.0], 0, 0), (901, [-1e6] * 4, 1, 1)]
    train += [(9000, [0.0, 1e6, 0.0, 0.0], 1.0, 0, 0), (9001, [1e5] * 4, 2.0, 1, 2)]
    got, _ = _run(spark, queries, train, 5, 4, **restriction)
    assert got == _brute(queries, train, 5, *[True if name in restriction else None
                                              for name in ("same", "differ")])


def test_repeated_query_coordinates_and_no_training_rows(spark):
    queries, train = _data(8, 300, 5, 4)
    queries = [(i, queries[i % 3][1], 0, 0) for i in range(60)]
    got, _ = _run(spark, queries, train, 5, 4)
    assert got == _brute(queries, train, 5)
    assert _run(spark, queries, [], 5, 4)[0] == {}


def test_vote_ties_go_to_smaller_label(spark):
    rows = [(1, 10, 2.0, 1.0, 1), (1, 11, 1.0, 2.0, 2), (1, 12, 2.0, 3.0, 3),
            (1, 13, 1.0, 4.0, 4), (2, 20, 0.0, 1.0, 1)]
    df = spark.createDataFrame(rows, "qid long, tid long, label double, d2 double, rank int")
    votes = {r["qid"]: (r["prediction"], r["votes"]) for r in majority_vote(df).collect()}
    assert votes == {1: (1.0, 2), 2: (0.0, 1)}
    swept = {(r["qid"], r["k"]): r["prediction"] for r in majority_vote(df, [1, 3]).collect()}
    assert swept[(1, 1)] == 2.0 and swept[(1, 3)] == 2.0


def test_independent_of_partitioning(spark):
    queries, train = _data(6, 400, 100, 4, hot_share=0.1)
    qdf, tdf = _frames(spark, queries, train)
    kwargs = dict(query_id="qid", train_id="tid", features="x")
    a = nearest_neighbours(qdf, tdf, 5, 4, **kwargs)
    b = nearest_neighbours(qdf.repartition(7), tdf.repartition(3, "tid"), 5, 4, **kwargs)
    assert sorted(a.collect()) == sorted(b.collect())


def test_rows_without_a_distance_hide_no_others(spark):
    queries, train = _data(9, 200, 40, 4)
    want = _brute(queries, train, 5)
    nowhere = [(5000 + i, [float("nan"), 0.0, 0.0, 0.0], 1.0, 0, 0) for i in range(9)]
    assert _run(spark, queries, train + nowhere, 5, 4)[0] == want


def test_cells_are_even_with_outliers_and_mostly_equal_axes():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40_000, 4))
    points[:, 0] = np.where(rng.random(40_000) < 0.95, 0.0, points[:, 0])
    points[:, 1] = np.round(points[:, 1], 1)
    points[:5, 2] = 1e9
    sizes = np.bincount(cells_of(points, *cuts(points[::12], 8)))[256:]
    assert len(sizes) == 256 and sizes.sum() == 40_000 and sizes.max() < 3 * 40_000 / 256
