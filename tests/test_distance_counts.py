from collections import Counter

import numpy as np

from sparkstat.operators.distance import _distances, _pair_counts, hamming_distance_counts


def test_pairs_are_counted_as_often_as_their_strings_occur():
    draw = np.random.default_rng(4)
    strings = ["".join(draw.choice(list("ACGT"), size=draw.integers(0, 9))) for _ in range(300)]
    right = np.arange(300) >= 120
    distances = _distances(strings, right)
    one_by_one = [[sum(a != b for a, b in zip(s, t)) for t in strings[120:]] for s in strings[:120]]
    assert np.array_equal(distances, one_by_one)
    left, other = np.sort(draw.integers(1, 5, 120)), np.sort(draw.integers(1, 30, 180))
    expected = np.bincount(distances.ravel(), np.outer(left, other).ravel())
    assert np.array_equal(_pair_counts(distances, left, other), expected)
    assert _pair_counts(distances[:0], left[:0], other).sum() == 0


def test_tiles_meet_once(spark):
    draw = np.random.default_rng(5)
    rows = [(p, "".join(draw.choice(list("AC"), size=5))) for p in "xxxy" for _ in range(40)]
    items = spark.createDataFrame(rows, "panel string, value string")
    expected = Counter((p, sum(a != b for a, b in zip(s, t))) for p, s in rows for q, t in rows if p == q)
    for tile in (4, 1024):
        found = {(r["panel"], r["distance"]): r["pairs"] for r in hamming_distance_counts(items, tile=tile).collect()}
        assert found == expected
