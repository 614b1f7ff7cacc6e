"""Tests comparing whitening against a direct SVD. All vectors are synthetic."""

import math
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from longshot.llm import whitening
from tests.llm.support import create_df, records, with_conflicting_columns

SPECTRA = {
    "clustered": 1 + np.linspace(0.1, 0, 64),
    "clustered beside nothing": np.append(1 + np.linspace(0.1, 0, 60), np.zeros(4)),
    "steep": 0.7 ** np.arange(200),
    "repeated": np.repeat(0.9 ** np.arange(40), 3),
    "all alike": np.ones(40),
    "low rank": np.append([3.0, 2, 2], np.zeros(47)),
    "nothing": np.zeros(5),
}


def create_embeddings_df(spark, rows):
    return create_df(spark, rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("name", SPECTRA)
def test_truncated_svd_is_accurate_to_double_precision(name):
    expected = SPECTRA[name] / (np.linalg.norm(SPECTRA[name]) or 1)
    rng = np.random.default_rng(0)
    dim = len(expected)
    left, right = (np.linalg.qr(rng.normal(size=(n, dim)))[0] for n in (300, dim))
    matrix, products = left * expected @ right.T, []

    def multiply(weights):
        products.append(matrix @ weights)
        return np.append(products[-1] @ matrix, products[-1] @ products[-1])

    singular_values, vectors = whitening.truncated_svd(multiply, dim, 16)
    assert singular_values == pytest.approx(expected[expected > 0][:16], rel=1e-11)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(singular_values)), abs=1e-13)
    assert vectors @ matrix.T @ matrix == pytest.approx(
        singular_values[:, None] ** 2 * vectors, abs=1e-12
    )
    assert len(products) <= (50 if name == "steep" else 2 * dim)


def test_whitening_matches_direct_svd_with_large_offset(spark):
    rng = np.random.default_rng(1)
    unshifted = np.floor(20 * rng.normal(size=(9000, 6)) @ rng.normal(size=(6, 6)))
    unshifted[::3] = unshifted[0]
    embeddings_df = create_embeddings_df(
        spark, list(enumerate((unshifted + 1e12).tolist()))
    ).repartition(3)
    model = whitening.fit(embeddings_df, 4)
    whitened_df = whitening.whiten(embeddings_df, model)

    left, singular_values, _ = np.linalg.svd(
        unshifted - unshifted.mean(axis=0), full_matrices=False
    )
    whitened = np.array(whitened_df.toArrow().sort_by("vec_id")["whitened"].to_pylist())
    expected = left[:, :4] * math.sqrt(9000) * np.sign(left[0, :4] * whitened[0])
    assert np.abs(whitened - expected).max() < 1e-10
    assert model.deviations == pytest.approx(
        singular_values[:4] / math.sqrt(9000), rel=1e-12
    )
    assert model.explained == pytest.approx(
        singular_values[:4] ** 2 / (singular_values**2).sum(), rel=1e-12
    )
    assert whitening.identity_error(whitened_df) < 1e-12
    scaled_df = whitened_df.select(
        F.transform("whitened", lambda x: 2 * x + 5).alias("whitened")
    )
    assert whitening.identity_error(scaled_df) == pytest.approx(3)


def test_fit_with_tree_aggregation_matches_direct_svd(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(50, 2)) * [3, 1]
    embeddings_df = create_embeddings_df(
        spark, list(enumerate(vectors.tolist()))
    ).repartition(5)
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    monkeypatch.setattr(whitening, "_PARTITION_BYTES", 100)
    model = whitening.fit(embeddings_df)
    singular_values = np.linalg.svd(vectors - vectors.mean(axis=0), compute_uv=False)
    assert model.origin + model.shift == pytest.approx(vectors.mean(axis=0), abs=1e-15)
    assert model.deviations == pytest.approx(singular_values / math.sqrt(50), rel=1e-12)


def test_fit_scans_source_once_and_caches_without_precision_loss(spark):
    # The first half is exactly representable in float32. The second half adds perturbations
    # that require float64.
    vectors = np.random.default_rng(3).integers(-99, 99, size=(40, 2)) + [0, 2.0**20]
    vectors[20:] += np.linspace(1e-9, 1e-7, 40).reshape(20, 2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = list(enumerate(vectors.tolist()))
    single_precision_df = create_embeddings_df(spark, rows[:20])
    double_precision_df = create_embeddings_df(spark, rows[20:])
    model = whitening.fit(
        single_precision_df.union(double_precision_df).mapInArrow(
            count_rows, single_precision_df.schema
        )
    )
    unshifted = vectors - [0, 2.0**20]
    singular_values = np.linalg.svd(
        unshifted - unshifted.mean(axis=0), compute_uv=False
    )
    assert rows_read.value == 40
    assert model.origin - [0, 2.0**20] + model.shift == pytest.approx(
        unshifted.mean(axis=0), abs=1e-13
    )
    assert model.deviations == pytest.approx(singular_values / math.sqrt(40), rel=1e-13)


@pytest.mark.parametrize("n_vectors", [0, 1, 9])
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, n_vectors):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(12, 2)).tolist()))
    model = whitening.fit(create_embeddings_df(spark, rows[:n_vectors]))
    model_path = str(tmp_path / "model")
    model.save(spark, model_path)
    loaded_model = whitening.Whitening.load(spark, model_path)
    holdout_df = create_embeddings_df(spark, rows[9:])
    assert all(map(np.array_equal, astuple(loaded_model), astuple(model)))
    assert records(whitening.whiten(holdout_df, loaded_model)) == records(
        whitening.whiten(holdout_df, model)
    )
    with pytest.raises(AnalysisException, match="exists"):
        model.save(spark, model_path)


def test_drops_invalid_embeddings_and_handles_extreme_values(spark):
    valid_rows = [
        (None, [1e200, 7.0]),
        (1, [-1e200, 7.0]),
        (1, [-1e200, 7.0]),
        (2, [1e200, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        *[[1.0]] * 4,
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(
            spark, valid_rows + [(9, vector) for vector in invalid_vectors]
        )
    )
    embeddings_df = embeddings_df.withColumn("whitened", F.lit("mine"))
    model = whitening.fit(embeddings_df)
    actual = records(whitening.whiten(embeddings_df, model))
    assert model.n == 4 and [row["vec_id"] for row in actual] == [None, 1, 1, 2]
    assert [x for row in actual for x in row["whitened"]] == pytest.approx(
        [1, -1, -1, 1]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.1, 0.0])] * 3], ids=["empty", "all alike"]
)
def test_empty_or_zero_variance_input_yields_no_components(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    whitened_df = whitening.whiten(embeddings_df, whitening.fit(embeddings_df))
    assert [row["whitened"] for row in records(whitened_df)] == [[]] * len(rows)
    assert whitening.identity_error(whitened_df) == 0
