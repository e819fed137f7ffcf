"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest

from ledgerlake.llm.whitening import leading_directions, whiten


def whitened_by_hand(vectors, components=8):
    x = np.floor(np.array(vectors, float) * 1024) + 100_000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    found = min(components, int((values > 1e-12 * values[0]).sum()))
    exact = x.astype(int).astype(object)
    deviation = ((len(x) * exact - exact.sum(0)) ** 2).sum(1)
    return centred @ directions[:, :found] / np.sqrt(values[:found]), values[:found] / values.sum(), deviation


@pytest.mark.parametrize("rows, size", [(400, 64), (300, 5), (6, 20)])
def test_components_equal_the_full_decomposition(spark, rows, size):
    rng = np.random.default_rng(rows)
    vectors = rng.normal(size=(rows, size)).astype(np.float32) * 0.2
    bad = [None, [], [float("nan")] * size, [float("inf"), *[0.0] * (size - 1)], [None, *[0.0] * (size - 1)], [1.0]]
    table = [(i, v.tolist(), "made up") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(bad)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, whitened string").repartition(4)
    got = whiten(df).toPandas().sort_values(["component", "vec_id"])
    white, explained, deviation = whitened_by_hand(vectors)
    assert len(got) == white.size and set(got["n"]) == {rows}
    for k in range(white.shape[1]):
        own = got[got["component"] == k + 1]
        assert own["vec_id"].tolist() == list(range(rows)) and own["deviation"].tolist() == deviation.tolist()
        sign = np.sign(own["whitened"].to_numpy() @ white[:, k])
        assert np.allclose(sign * own["whitened"], white[:, k], atol=1e-7)
        assert np.allclose(own["explained"], explained[k], rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-9


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(300, 300)))[0]
    values = 1 - np.arange(300) * 1e-3
    found, directions = leading_directions(lambda block: turn @ (values[:, None] * (turn.T @ block)), 300, 8)
    assert np.allclose(found, values[:8], atol=1e-13)
    assert np.allclose(np.abs((directions * turn[:, :8]).sum(0)), 1, atol=1e-12)


def test_tables_without_variance_have_no_components(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, None)], "vec_id long, embedding array<double>")
    assert whiten(one).count() == 0
    assert whiten(one.limit(0)).count() == 0
