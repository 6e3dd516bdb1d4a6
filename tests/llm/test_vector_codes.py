"""Vector codes against plain nearest-entry search, on small made-up vectors."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from adpulse.llm.vector_codes import build_tree, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, own_label int"


def expected(rows, parts, entries, rounds, scale):
    rows = [(i, [math.floor(float(np.float32(x)) * scale) for x in v], label) for i, v, label, *_ in rows if usable(v)]
    rows.sort(key=lambda r: r[:2])
    cut = [[v[p * len(v) // parts : (p + 1) * len(v) // parts] for p in range(parts)] for _, v, _ in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        moved = [list(b) for b in books]
        for p in range(parts):
            codes = [nearest(p, v[p])[1] for v in cut]
            for k in range(len(books[p])):
                own = [v[p] for v, code in zip(cut, codes, strict=True) if code == k]
                if own:
                    moved[p][k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
        books = moved
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [[nearest(p, v[p]) for p in range(parts)] for v in cut]
    errors = [sum(f[0] for f in own) for own in found]
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors, strict=True):
        by_label[label] += error
    return sorted(
        (i, "".join(f"{k:02x}" for _, k in own), error, by_label[label], digest)
        for (i, _, label), own, error in zip(rows, found, errors, strict=True)
    )


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    # Few distinct values, so that many distances are equal.
    rows = [(k, [rng.choice([-1.5, -0.1, 0.0, 0.1, 0.7]) for _ in range(8)], rng.choice([0, 0, 0, 1, None])) for k in range(300)]
    bad = [None, [None] + [0.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7]
    rows += [(900 + k, v, 0) for k, v in enumerate(bad)] + rows[20:30]
    rng.shuffle(rows)
    return [(*r, "x", 1) for r in rows]


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 16, 6), (2, 40, 2), (8, 1, 1)])
def test_codes_match_plain_search(spark, rows, parts, entries, rounds):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = compress_vectors(vectors, parts, entries, rounds, scale=10)
    assert sorted(map(tuple, found.collect())) == expected(rows, parts, entries, rounds, 10)


def test_tree_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(1)
    entries = rng.integers(-4, 5, (120, 3))
    values = rng.integers(-6, 7, (2000, 3))
    squares = ((values[:, None] - entries) ** 2).sum(axis=2)
    code, best = nearest_entries(values, entries, build_tree(entries))
    assert (code == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def test_vectors_that_do_not_fit_get_no_code(spark):
    rows = [(1, [], None), (2, [0.5, 1.0], None), (3, [1.0], None), (4, [1e30, 0.0], 2), (None, [0.5, 1.0], 2)]
    vectors = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = {r.vec_id: (r.code, r.error, r.label_error) for r in compress_vectors(vectors, parts=2).collect()}
    none = (None, None, 0)
    assert found == {1: none, 2: ("0000", 0, 0), 3: none, 4: none, None: ("0000", 0, 0)}


def test_no_vectors_give_no_rows(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert compress_vectors(spark.createDataFrame([(1, None, 1, None, None)], SCHEMA)).count() == 0
