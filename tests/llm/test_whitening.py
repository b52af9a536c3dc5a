"""Whitening, against numpy's own eigenvectors."""

import numpy as np
import pytest

from marquee.llm import whitening


@pytest.mark.parametrize("size, wanted", [(3, 5), (40, 8), (700, 12)])
def test_eigenvectors_reach_double_precision(size, wanted):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = np.sort(rng.uniform(1, 2, size))[::-1] * np.where(np.arange(size) < wanted, np.linspace(9, 3, size), 1)
    values = np.sort(values)[::-1]
    matrix, columns = basis * values @ basis.T, []

    def product(some):
        columns.append(some.shape[1])
        return matrix @ some

    found, vectors = whitening.eigenvectors(product, size, wanted)
    assert found == pytest.approx(values[:wanted], rel=1e-12)
    assert np.abs(np.abs((vectors * basis[:, : len(found)]).sum(axis=0)) - 1).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]
    assert len(columns) < 120


def made_up_vectors():
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50 + 1_000_000).astype("int64")
    # One constant entry, and one row that occurs often.
    return np.vstack([np.hstack([rows, np.full((300, 1), 12)]), np.repeat([[*rows[0], 12]], 100, axis=0)])


def test_whitened_components(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame([(i % 350, r.tolist(), "clash") for i, r in enumerate(rows)], "vec_id bigint, vector array<bigint>, component string")
    found = whitening.whitened_components(table.repartition(3), components=10).toPandas()
    n, sums = len(rows), rows.sum(axis=0)
    centred = (n * rows - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:6], vectors[:, ::-1][:, :6]
    assert len(found) == 6 * n and set(found.component) == set(range(1, 7)) and set(found.n) == {n}
    assert found.identity_error.iloc[0] < 1e-9
    for place in range(6):
        own = found[found.component == place + 1]
        white = centred @ vectors[:, place] / np.sqrt(values[place])
        ids = np.arange(n) % 350
        wanted = sorted(zip(ids.tolist(), ((n * rows - sums) ** 2).sum(axis=1).tolist(), np.abs(white).tolist()))
        got = sorted(zip(own.vec_id, own.deviation, own.whitened.abs()))
        assert [r[:2] for r in got] == [r[:2] for r in wanted]
        assert [r[2] for r in got] == pytest.approx([r[2] for r in wanted], abs=1e-9)
        assert own.explained.iloc[0] == pytest.approx(values[place] / np.trace(centred.T @ centred / n))


def test_nothing_to_whiten(spark):
    schema = "vec_id bigint, vector array<bigint>"
    for rows in ([], [(1, [5, 6]), (2, [5, 6])]):
        assert whitening.whitened_components(spark.createDataFrame(rows, schema)).count() == 0
    with pytest.raises(ValueError, match="from 1 to 2"):
        whitening.whitened_components(spark.createDataFrame([(1, [5, 6]), (2, [5])], schema))


def test_deviations_beyond_64_bits_are_exact(spark):
    table = spark.createDataFrame([(i, [3_000_000_000 * (i % 2), i]) for i in range(50)], "vec_id bigint, vector array<bigint>")
    found = {r.vec_id: int(r.deviation) for r in whitening.whitened_components(table).collect()}
    assert found == {i: (50 * 3_000_000_000 * (i % 2) - 75_000_000_000) ** 2 + (50 * i - 1225) ** 2 for i in range(50)}


def test_sums_of_many_tasks_are_merged_in_groups(spark):
    table = spark.range(1000).repartition(9).selectExpr("array(id, id * id) as vector", "spark_partition_id() * 1L as task")
    total = whitening._added_up(table, 9, lambda rows: rows.sum(axis=0), (2,), fan_in=2)
    assert total.tolist() == [499500, 332833500]
