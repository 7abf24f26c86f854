"""Components, near duplicates and similar vectors against brute force."""

import math
import random
import re

import numpy as np

from tablelearn.llm.components import connected_components
from tablelearn.llm.near_duplicates import near_duplicates
from tablelearn.llm.similar_vectors import similar_vectors


def smallest_reachable(nodes, links):
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_random_graph_and_long_path(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(k, k + 1) for k in range(1000, 1060)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [(a, b) for a, b in links if a != b]
    assert {r.id: r.component for r in got} == smallest_reachable(
        {node for link in real for node in link}, real)


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, documents, odd_rows):
    rng = random.Random(2)
    rows = list(odd_rows)
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 120]))]
        for copy in range(6):
            own = list(base)
            for _ in range(copy // 2):
                own[rng.randrange(len(own))] = f"x{rng.randrange(9)}"
            rows.append((100 + family * 10 + copy, " ".join(own).upper() if copy == 1 else
                         "\n".join(own)))
    got = near_duplicates(documents(rows), percent=80).collect()
    assert len(got) == len(rows)

    sets = {doc_id: shingle_set(text) for doc_id, text in rows if doc_id is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got if r.doc_id is not None} == {
        doc_id: (want[doc_id], len(own)) for doc_id, own in sets.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_chains_of_versions_stay_whole(documents):
    """Each version is close only to its neighbours, so no centre of a bucket links them all."""
    rows = []
    for chain in (1, 3, 4, 11):
        rng = random.Random(chain)
        own = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for version in range(200):
            rows.append((1000 * chain + version, " ".join(own)))
            own[rng.randrange(60)] = f"w{rng.randrange(10**6)}"
    got = near_duplicates(documents(rows), percent=80).collect()
    assert {r.doc_id: r.component_id for r in got} == {
        doc_id: doc_id // 1000 * 1000 for doc_id, _ in rows}


def test_near_duplicates_of_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    vectors = [(k, (centres[k % 20] + 0.25 * rng.normal(size=8)).tolist()) for k in range(300)]
    vectors += [(400 + k, vectors[0][1]) for k in range(5)]
    broken = [(500, None), (501, [0.0] * 8), (502, [math.nan] + [1.0] * 7), (503, [1.0] * 3),
              (504, [math.inf] + [1.0] * 7), (505, [None] + [1.0] * 7), (506, []), (None, [1.0] * 8)]
    # Equal vectors of another size, very small values, and a missing component beside the rest.
    others = [(600, [1.0, 2.0]), (601, [1.0, 2.0]), (602, [2e-30, 4e-30]), (603, [2.0, -1.0])]
    broken += [(504 + 100 * k, [None] + vectors[0][1]) for k in (2, 3)]
    pairs = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(
        vectors[:50] + others, "vec_id long, embedding array<float>")).collect()}
    assert [pairs[k] for k, _ in others] == [(2, 600)] * 3 + [(0, 603)]
    got = similar_vectors(spark.createDataFrame(
        vectors + broken, "vec_id long, embedding array<float>")).collect()
    assert len(got) == len(vectors) + len(broken)

    unit = np.array([v for _, v in vectors], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    ids = [k for k, _ in vectors]
    want = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    for k, row in zip(ids, near):
        assert found[k] == (row.sum(), want[k])
    for k, _ in broken:
        assert found[k] == (0, k)


def test_blocks_and_intervals_of_many_vectors(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(700, 6))
    vectors = np.repeat(centres, 8, axis=0) + 0.1 * rng.normal(size=(5600, 6))
    got = similar_vectors(spark.createDataFrame(
        [(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [r.n_links for r in got.orderBy("vec_id").collect()] == want.tolist()


def test_similar_vectors_of_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert similar_vectors(empty).collect() == []
