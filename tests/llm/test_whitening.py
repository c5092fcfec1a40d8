import numpy as np
import pytest
from pyspark.sql import functions as F

from kandela.llm.jobs import whitened_embeddings
from kandela.llm.whitening import EPSILON, fit_whitening, fixed_point, largest_eigenpairs, whitened_rows

SCHEMA = "vec_id long, embedding array<float>, whitened string, vector string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, vector array<long>")


@pytest.mark.parametrize("size", [10, 64, 300])
def test_eigenpairs_equal_a_dense_solver(size):
    random = np.random.default_rng(size)
    sample = random.standard_normal((4 * size, size))
    matrix = sample.T @ sample / len(sample)
    values, vectors = largest_eigenpairs(lambda some: matrix @ some, size, 32, size * EPSILON)
    dense_values, dense = np.linalg.eigh(matrix)
    assert len(values) == min(32, size)
    assert np.allclose(values, dense_values[::-1][:32], rtol=1e-12)
    assert np.allclose(np.abs((vectors * dense[:, ::-1][:, :32]).sum(0)), 1, atol=1e-11)


def test_equal_eigenvalues_are_all_found():
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.standard_normal((80, 80)))[0]
    matrix = turn @ np.diag([5.0] * 10 + [3.0] * 40 + [0.0] * 30) @ turn.T
    values, vectors = largest_eigenpairs(lambda some: matrix @ some, 80, 32, 80 * EPSILON)
    assert np.allclose(values, [5.0] * 10 + [3.0] * 22)
    assert np.allclose(vectors.T @ vectors, np.eye(32), atol=1e-12)


def test_whitened_rows_have_unit_covariance_despite_a_large_offset(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((400, 12)) * np.arange(1, 13) * 20).astype(int) + 10**9
    rows = rows_of(spark, vectors.tolist() + vectors[:50].tolist()).repartition(7)
    fitted = fit_whitening(rows, 5)
    assert fitted.count == 450 and fitted.identity_error < 1e-12
    assert fitted.sums.tolist() == (vectors.sum(0) + vectors[:50].sum(0)).tolist()
    found = np.array([r.whitened for r in whitened_rows(rows, fitted).orderBy("id").collect()])
    assert np.allclose(np.cov(found.T, bias=True), np.eye(5), atol=1e-10)
    assert np.allclose(fitted.total, (np.vstack([vectors, vectors[:50]]) - 10**9).var(0).sum())


def test_equal_vectors_have_no_components(spark):
    fitted = fit_whitening(rows_of(spark, [[5, 6, 7]] * 4))
    assert fitted.count == 4 and len(fitted.variances) == 0


def test_vectors_of_another_length_and_nulls_are_left_out(spark):
    rows = rows_of(spark, [[1, 2], [3, 1], [4, 4], [9, 9, 9], None, []])
    fitted = fit_whitening(rows)
    assert fitted.count == 3
    assert [r.id for r in whitened_rows(rows, fitted).orderBy("id").collect()] == [0, 1, 2]


def test_unusable_entries_make_a_vector_null(spark):
    vectors = [[0.5, -0.01], [float("nan"), 1.0], [1.0, float("-inf")], [None, 1.0], [], None, [1e30, 0.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, v array<double>")
    found = [r.x for r in rows.select("id", fixed_point(F.col("v")).alias("x")).orderBy("id").collect()]
    assert found == [[1_000_032, 999_999], None, None, None, None, None, None]


def test_job_keeps_every_usable_row_and_ignores_extra_columns(spark, tmp_path):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.standard_normal(6)], "x", "y") for i in range(40)]
    rows += [(7, rows[7][1], "again", None), (90, None, None, None), (91, [float("nan")] * 6, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 41 * 6 and set(found["vec_id"]) == set(range(40))
    entries = np.floor(64 * np.array([r[1] for r in rows[:41]], np.float32).astype(float)).astype(int)
    deviation = ((41 * entries - entries.sum(0)) ** 2).sum(1)
    assert dict(zip(found["vec_id"], found["deviation"])) == dict(zip(range(40), deviation.tolist()))
    shares = found.drop_duplicates("component").sort_values("component")["explained"]
    assert shares.is_monotonic_decreasing and abs(shares.sum() - 1) < 1e-12


def test_job_over_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
