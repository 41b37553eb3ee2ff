import numpy as np
import pytest

from noema.llm.feast import count_above, largest_eigenpairs, tridiagonal
from noema.llm.vectors import whole_vectors
from noema.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, id string, x string, n string"


def spectra():
    rng = np.random.default_rng(5)
    yield np.zeros(4)
    yield np.full(9, 3.0)
    yield np.r_[1e6, 1e3, [10.0] * 20, np.linspace(1, 1.0001, 18)]
    for size in (1, 2, 3, 17, 40):
        for _ in range(6):
            yield rng.choice([0.0, 1.0, 1 + 1e-9, 2.0, *rng.random(size) * 10], size)


@pytest.mark.parametrize("values", list(spectra()))
def test_finds_every_large_eigenvalue(values):
    """Repeated, close and vanishing eigenvalues included."""
    mixed, _ = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))
    a = mixed * values @ mixed.T
    a = (a + a.T) / 2
    for count in (1, 16):
        got, vectors = largest_eigenpairs(a, count)
        assert np.allclose(got, np.sort(values)[::-1][:count], atol=1e-12 * max(1, values.max()) * len(values))
        assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-9)
        assert np.allclose(a @ vectors, vectors * got, atol=1e-10 * max(1, values.max()))
    assert count_above(*tridiagonal(a), 1.5) == (values > 1.5).sum()


def test_agrees_with_the_definition(spark):
    rng = np.random.default_rng(2)
    mixing = rng.standard_normal((6, 6)) / 4
    rows = [(i, (rng.standard_normal(6) @ mixing).tolist(), "a", "b", "c") for i in range(300)]
    rows += [(i + 1000, rows[3][1], None, None, None) for i in range(100)] + [rows[5]]
    odd = [(2000, None, None, None, None), (2001, [None] * 6, None, None, None), (2002, [0.1] * 5, None, None, None),
           (2003, [float("nan")] * 6, None, None, None), (None, [0.5] * 6, None, None, None)]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, SCHEMA), "vec_id", "embedding", 64, 1_000_000)
    got = whiten(vectors, 4).collect()
    assert len(got) == 4 * len(rows)

    x = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) + 1_000_000 for i, v, *_ in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    centred = fit - fit.mean(axis=0)
    spread = centred.T @ centred / len(fit)
    values, axes = np.linalg.eigh(spread)
    for r in got:
        assert r.n == len(fit) and r.deviation == ((len(fit) * x[r.id] - fit.sum(axis=0)) ** 2).sum()
        expected = (x[r.id] - fit.mean(axis=0)) @ axes[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-8
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    once = {(r.id, r.component): r.whitened for r in got}
    distinct = {tuple(v): i for i, v in x.items()}.values()
    table = np.array([[once[i, c] for c in range(1, 5)] for i in distinct])
    assert np.allclose(table.T @ table / len(table), np.eye(4), atol=1e-9)


def test_without_variance(spark):
    def rows(*vectors):
        return whole_vectors(spark.createDataFrame([(i, v, "", "", "") for i, v in enumerate(vectors)], SCHEMA), "vec_id", "embedding", 64)

    assert whiten(rows(), 16).count() == whiten(rows([]), 16).count() == whiten(rows([1.0, 2.0], [1.0, 2.0]), 16).count() == 0
    two = whiten(rows([1.0, 2.0], [3.0, 2.0]), 16).collect()
    assert [(r.component, round(abs(r.whitened), 9), r.explained) for r in two] == [(1, 1.0, 1.0)] * 2
