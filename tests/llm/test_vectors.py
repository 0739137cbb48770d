import numpy as np
import pytest
from pyspark.sql import functions as F

from dtslens.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, rank int"


def table(spark, vectors, labels):
    return spark.createDataFrame([(i, v, k, None, "x", 1) for i, (v, k) in enumerate(zip(vectors, labels))], SCHEMA)


@pytest.fixture(scope="module")
def rows(spark):
    """Vectors made up for the test, with ties, repeats and unusable ones."""
    random = np.random.default_rng(0)
    vectors = (random.normal(size=(160, 12)) + 0.5).round(1).tolist()
    vectors[20:30] = [vectors[20]] * 10
    vectors += [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 12, [1.0] * 3]
    labels = [int(k) for k in random.integers(0, 4, 164)] + [None, 2]
    return table(spark, vectors, labels)


def usable(rows, scale, offset=0, labelled=False):
    return {r.vec_id: (r.label, [int(np.floor(scale * x)) + offset for x in (r.embedding + [0.0] * 12)[:12]]) for r in rows.collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and (r.label is not None or not labelled)}


def mined(known, anchors, shares=(50, 95)):
    for a in anchors:
        score = {i: int(np.dot(known[a][1], v)) for i, (_, v) in known.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if known[i][0] == known[a][0] and i != a][:5]:
            fitting = [i for i in order if known[i][0] != known[a][0] and shares[0] * score[p] <= 100 * score[i] <= shares[1] * score[p]]
            for rank, n in enumerate(fitting[:3]):
                yield a, p, rank + 1, n, score[p], score[n]


@pytest.mark.parametrize("portion_bytes", [hard_negatives.PORTION_BYTES, 1000])
def test_hard_negatives_equal_a_plain_search(rows, monkeypatch, portion_bytes):
    monkeypatch.setattr(hard_negatives, "PORTION_BYTES", portion_bytes)
    monkeypatch.setattr(hard_negatives, "TILE", 3)
    known = usable(rows, 256, labelled=True)
    got = hard_negatives.hard_negatives(rows.union(rows.filter("vec_id % 3 = 0")), F.col("vec_id") % 10 == 0, F.col("label"))
    want = sorted(mined(known, [i for i in known if i % 10 == 0]))
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_hard_negatives_without_rows(spark, rows):
    for some in (rows.limit(0), rows.filter("vec_id < 2"), rows.filter("vec_id >= 160 AND vec_id < 164")):
        assert hard_negatives.hard_negatives(some, F.col("vec_id") == 0, F.col("label")).count() == 0


@pytest.mark.parametrize("greatest", [100, 30_000, 1 << 27])
def test_products_from_residues_are_exact(greatest):
    random = np.random.default_rng(greatest)
    a, b = (random.integers(-greatest, greatest + 1, (n, 300)) for n in (7, 9))
    primes = hard_negatives.primes_beyond(300 * greatest ** 2)
    assert (hard_negatives.inner_products(*(hard_negatives.residues(m, primes) for m in (a, b)), primes) == a @ b.T).all()


def test_whitening_equals_eigenvectors_of_the_covariance(rows):
    known = usable(rows, 64, 1_000_000)
    x = np.array([v for _, v in known.values()])
    n, apart = len(x), x - x.mean(0)
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    want = apart @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = whitening.whiten(rows, components=5, offset=1_000_000).collect()
    assert len(got) == 5 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    found, place = np.zeros((n, 5)), {i: k for k, i in enumerate(known)}
    for r in got:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert r.deviation == int(((n * x[place[r.vec_id]] - x.sum(0)) ** 2).sum())
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9
    assert np.abs(found * np.sign((found * want[:, :5]).sum(0)) - want[:, :5]).max() < 1e-8


def test_whitening_of_alike_flat_and_missing_rows(spark, rows):
    assert whitening.whiten(rows.limit(0)).count() == 0
    assert whitening.whiten(rows.filter("vec_id BETWEEN 20 AND 29")).count() == 0
    flat = table(spark, [[float(i), 2.0 * i, 1.0] for i in range(9)], [0] * 9)
    assert {r.component for r in whitening.whiten(flat).collect()} == {1}
    wide = table(spark, [[1e5 * i, 3.0] for i in range(-9, 10)] * 60, [0] * 1140)
    assert {r.deviation for r in whitening.whiten(wide).filter("vec_id = 0").collect()} == {None}


@pytest.mark.parametrize("steepness", [0, 5])
def test_bidiagonalisation_is_accurate(steepness):
    x = np.random.default_rng(1).normal(size=(900, 40)) * np.logspace(0, -steepness, 40)
    squares, right = whitening.singular_vectors(lambda w: (x.T @ (x @ w), (x @ w).T @ (x @ w)), 40)
    _, lengths, directions = np.linalg.svd(x)
    assert np.allclose(squares, lengths ** 2, rtol=1e-10)
    assert np.allclose(np.abs((right.T * directions).sum(1)), 1, atol=1e-10)
