"""Vector codes and centroid clustering against plain versions of both methods."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tracewise.llm import centroids, vector_codes
from tracewise.llm.vector_blocks import whole_numbers


def whole(rows, scale):
    return [(i, [math.floor(scale * x) for x in v]) for i, v in rows]


def apart(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(point, places):
    distances = [apart(point, place) for place in places]
    return distances.index(min(distances)), min(distances)


def means(points, chosen, places):
    result = []
    for number, place in enumerate(places):
        own = [p for p, c in zip(points, chosen) if c == number]
        result.append([sum(column) // len(own) for column in zip(*own)] if own else place)
    return result


def plain_clusters(rows, clusters, rounds, scale):
    rows = whole(rows, scale)
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    places, points = [v for _, v in order[:clusters]], [v for _, v in rows]
    for _ in range(rounds):
        places = means(points, [nearest(p, places)[0] for p in points], places)
    return sorted((i, *nearest(v, places)) for i, v in rows), places


def plain_codes(rows, parts, entries, rounds, scale):
    rows = sorted(whole(rows, scale))
    width = len(rows[0][1]) // parts
    found = [["", 0] for _ in rows]
    for part in range(parts):
        points = [v[part * width:(part + 1) * width] for _, v in rows]
        places = points[:entries]
        for _ in range(rounds):
            places = means(points, [nearest(p, places)[0] for p in points], places)
        for row, point in zip(found, points):
            code, error = nearest(point, places)
            row[0] += f"{code:02x}"
            row[1] += error
    return sorted((i, code, error) for (i, _), (code, error) in zip(rows, found))


@pytest.fixture
def vectors(spark):
    """Build a table of vectors; ``label`` and ``cluster`` are columns of its own."""
    def build(rows):
        return spark.createDataFrame([(i, v, None if i % 3 else i % 2, "own") for i, v in rows],
                                     "vec_id long, embedding array<float>, label int, cluster string")
    return build


def made_up(count, size, seed=0):
    """Vectors around a few centres, on a coarse grid so that distances often tie, some of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (5, size))
    rows = np.round((centres[rng.integers(0, 5, count)] + rng.normal(0, .6, (count, size))) * 4) / 4
    rows[1::9] = rows[0]
    return [(i, row.tolist()) for i, row in enumerate(rows)]


ODD = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [math.nan, 0.0, 0.0, 0.0]), (903, [math.inf, 0.0, 0.0, 0.0]),
       (904, []), (905, [1.0, 2.0])]


def test_clusters_match_a_plain_version(vectors):
    rows = made_up(600, 4)
    found, places = centroids.cluster_vectors(vectors(rows + ODD), clusters=8, rounds=10, size=4, scale=64)
    want, centres = plain_clusters(rows, 8, 10, 64)
    assert sorted(map(tuple, found.collect())) == want
    assert places.tolist() == centres


def test_codes_match_a_plain_version(vectors):
    rows = made_up(500, 4, seed=1)
    found, _ = vector_codes.encode_vectors(vectors(rows + ODD), parts=2, entries=16, rounds=3, scale=64)
    assert sorted(map(tuple, found.collect())) == plain_codes(rows, 2, 16, 3, 64)


def test_few_and_no_vectors(vectors):
    for rows in ([], [(7, [1.0, 2.0, 3.0, 4.0])], [(7, [1.0, 2.0, 3.0, 4.0])] * 3):
        found, places = centroids.cluster_vectors(vectors(rows + ODD), size=4)
        assert [tuple(r) for r in found.collect()] == [(7, 0, 0)] * len(rows)
        assert len(places) == min(len(rows), 8)
    assert vector_codes.encode_vectors(vectors([]))[0].count() == 0
    found, _ = vector_codes.encode_vectors(vectors([(7, [1.0, 2.0])] * 2), keep=("label",), parts=2)
    assert [tuple(r) for r in found.collect()] == [(7, None, "0000", 0)] * 2


def test_large_components_stay_exact(vectors):
    rows = [(i, [1e4 * (i % 7) + i / 8, -3e4 + i]) for i in range(60)]
    found, _ = centroids.cluster_vectors(vectors(rows), clusters=5, rounds=3, size=2)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 5, 3, 1024)[0]
    with pytest.raises(OverflowError):
        whole_numbers([[1e30]], 1024)


def test_loosening_is_safe_and_below_the_distance_moved():
    rng = np.random.default_rng(3)
    less = []
    for _ in range(200):
        old = rng.normal(0, 5, (4, 3))
        new = old + rng.normal(0, 1, old.shape)
        radius = rng.uniform(0, 4, 4)
        bound = centroids.loosening(old, new, radius)
        points = rng.normal(0, 1, (4, 300, 3))
        points = old[:, None] + points / np.linalg.norm(points, axis=2, keepdims=True) * radius[:, None, None]
        for own in range(4):
            for other in set(range(4)) - {own}:
                nearer = (np.linalg.norm(points[own] - old[other], axis=1)
                          - np.linalg.norm(points[own] - new[other], axis=1))
                assert nearer.max() <= bound[own] + 1e-9
            less.append(bound[own] < np.delete(np.linalg.norm(new - old, axis=1), own).max() * 0.999)
    assert np.mean(less) > 0.5


def test_settled_vectors_are_not_compared():
    """Well apart clusters: after a small move no vector is compared with the centroids again."""
    rng = np.random.default_rng(4)
    old = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    points = old[rng.integers(0, 3, 300)] + rng.integers(-100, 100, (300, 2))
    near, upper, lower = centroids.scanned(points, old)
    moved = old + 50
    found, _, _, compared = centroids.reassigned(points, near, upper, lower, old, moved)
    assert len(compared) == 0 and (found == centroids.scanned(points, moved)[0]).all()


def test_only_active_entries_are_followed():
    """Moved entries are compared with all parts; ties go to the lower entry in both directions."""
    rng = np.random.default_rng(5)
    cut = rng.integers(-6, 6, (3, 400, 2))
    old = rng.integers(-6, 6, (3, 12, 2))
    codes, away = vector_codes.nearest_entries(cut, old)
    moved = rng.random((3, 12)) < [[0.0], [0.3], [1.0]]
    new = np.where(moved[..., None], old + rng.integers(-2, 3, old.shape), old)
    got = vector_codes.followed(cut, codes, away, moved, new)
    want = vector_codes.nearest_entries(cut, new)
    assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


def test_results_need_no_shuffle_of_the_vectors(vectors, spark):
    """The stored blocks keep their buckets; only what a pass remembers is moved."""
    from tracewise.llm.vector_blocks import scratch_tables, store_blocks
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with scratch_tables(spark, "plan_test") as tables:
            table = vectors(made_up(100, 4)).select("vec_id", "embedding")
            blocks = store_blocks(table, "embedding", 4, 64, 100, f"{tables}.vectors")
            state = spark.range(5).selectExpr("id AS block", "id AS value")
            plan = blocks.join(state, "block")._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 1
        assert not spark.catalog.databaseExists(tables)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
