import numpy as np
import pytest

from spotwatt.errors import DataError, SettingsError
from spotwatt.llm import contour
from spotwatt.llm.whitening import (
    Moments,
    Whitening,
    fit_from_moments,
    fit_whitening,
    identity_error,
    compute_moments,
    merge_moments,
    unwhiten,
    whiten,
)
from spotwatt.runtime import create_local_df
from tests.llm.documents import with_conflicting_columns
from tests.support import INF, NAN

SPECTRA = {
    "flat": np.linspace(1, 1.2, 60),
    "steep": 0.6 ** np.arange(40),
    "tied": np.repeat([5.0, 2.0, 2.0 + 1e-12, 1.0], [3, 20, 4, 10]),
    "singular": np.repeat([3.0, 1.0, 0.0], [1, 2, 30]),
    "single": np.array([4.0]),
}


def make_matrix_with_spectrum(eigenvalues):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    return (rotation * eigenvalues / np.linalg.norm(eigenvalues)) @ rotation.T


def embeddings(spark, vectors):
    return create_local_df(
        spark, "vec_id bigint, embedding array<double>", list(enumerate(vectors))
    ).repartition(3)


def whitened(df, model):
    return [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]


@pytest.mark.parametrize("name", SPECTRA)
def test_contour_eigenpairs_match_dense_solver(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    intervals = contour.plan_intervals(matrix, len(matrix), subspace=8)
    eigenpairs = sorted(
        (
            pair
            for interval in intervals
            for pair in contour.compute_eigenpairs(matrix, interval)
        ),
        reverse=True,
    )
    eigenvalues = np.array([value for value, _ in eigenpairs])
    eigenvectors = np.array([vector for _, vector in eigenpairs])
    expected = np.linalg.eigvalsh(matrix)[::-1][: np.count_nonzero(SPECTRA[name])]
    assert eigenvalues == pytest.approx(expected, abs=1e-14) and len(
        eigenvalues
    ) == sum(interval.n_inside for interval in intervals)
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < 1e-14
    )
    assert np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-8


def test_plan_intervals_uses_small_subspaces_around_requested_eigenvalues():
    intervals = contour.plan_intervals(
        make_matrix_with_spectrum(SPECTRA["flat"]), 5, subspace=8
    )
    assert (
        max(interval.n_near for interval in intervals) <= 8
        and 5 <= sum(interval.n_inside for interval in intervals) < 13
    )


@pytest.mark.parametrize(
    "matrix",
    [make_matrix_with_spectrum(SPECTRA["tied"]), np.diag([0.5, 0.25, 0.25, 0.0])],
)
def test_inertia_counts_eigenvalues_above_shift(matrix):
    shifts = np.linspace(-0.25, 1, 41)
    assert (
        contour.InertiaCounter(matrix).above(shifts)
        == (np.linalg.eigvalsh(matrix) > shifts[:, None]).sum(axis=1)
    ).all()


def test_fit_with_large_mean_matches_numpy_after_save_and_load(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = 1e7 + rng.normal(size=(400, 30)) @ rng.normal(size=(30, 30))
    vectors[:130] = vectors[0]
    df = embeddings(spark, vectors.tolist())
    centred = vectors - vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / 400)
    fit_whitening(df, 6).save(spark, str(tmp_path / "fit.json"))
    model = Whitening.load(spark, str(tmp_path / "fit.json"))
    assert model.n_rows == 400 and model.explained == pytest.approx(
        eigenvalues[:-7:-1] / eigenvalues.sum(), rel=1e-9
    )
    expected = centred @ eigenvectors[:, :-7:-1] / np.sqrt(eigenvalues[:-7:-1])
    actual = np.array(whitened(df, model))
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-7
    )
    assert (
        identity_error(whiten(df, model), model)
        < 1e-9
        < 0.1
        < identity_error(whiten(df.limit(50), model), model)
    )


def test_fit_excludes_invalid_vectors_and_zero_variance_directions(spark):
    coplanar_vectors = [
        [1.0, 0.0, 7.0],
        [-1.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [NAN, 1.0, 2.0],
        [1.0, -INF, 2.0],
        [1.0, 2.0],
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*coplanar_vectors, *invalid_vectors])
    )
    model = fit_whitening(df)
    actual = whitened(df, model)
    assert (model.n_rows, model.variances.tolist()) == (4, pytest.approx([0.5, 0.5]))
    assert (
        np.cov(actual[:4], rowvar=False, bias=True) == pytest.approx(np.eye(2))
        and actual[4:] == [None] * 6
    )
    assert whiten(df, model).first()["vector"] == "theirs"


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[0.1, 0.7]] * 7, [[]] * 7)]
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = embeddings(spark, vectors)
    model = fit_whitening(df, 8)
    assert (
        whitened(df, model) == expected
        and identity_error(whiten(df, model), model) == 0
    )


def test_fit_raises_on_invalid_arguments_and_missed_eigenvalues(spark, monkeypatch):
    df = embeddings(spark, np.random.default_rng(3).normal(size=(90, 40)).tolist())
    with pytest.raises(SettingsError):
        fit_whitening(df, 0)
    monkeypatch.setattr(contour, "MOST_ITERATIONS", 1)
    with pytest.raises(DataError, match="inertia"):
        fit_whitening(df, 8)


def test_merging_saved_batch_moments_matches_full_dataset_fit(spark, tmp_path):
    rng = np.random.default_rng(7)
    batches = [
        rng.normal(1e8 + shift, [1, 2, 3, 4], (n, 4))
        for shift, n in [(0, 0), (0, 90), (7, 1), (3, 40)]
    ]
    for batch_id, batch in enumerate(batches):
        compute_moments(embeddings(spark, [*batch.tolist(), None, [NAN] * 4])).save(
            spark, f"{tmp_path}/{batch_id}.json"
        )
    merged = merge_moments(
        Moments.load(spark, f"{tmp_path}/{batch_id}.json")
        for batch_id in range(len(batches))
    )
    centred = np.concatenate(batches) - 1e8
    assert merged.n_rows == 131 and merged.mean - 1e8 == pytest.approx(
        centred.mean(axis=0), abs=1e-6
    )
    assert merged.covariance == pytest.approx(np.cov(centred.T, bias=True), abs=1e-6)
    assert fit_from_moments(spark, merged, 2).variances == pytest.approx(
        np.linalg.eigvalsh(merged.covariance)[:1:-1]
    )
    assert (
        len(
            fit_from_moments(spark, Moments.load(spark, f"{tmp_path}/0.json")).variances
        )
        == 0
    )
    with pytest.raises(DataError, match="no common moments"):
        merge_moments([merged, Moments(1, np.zeros(1), np.zeros((1, 1)))])


def test_unwhiten_reconstruction_error_equals_discarded_variance(spark):
    vectors = np.random.default_rng(8).normal(50, [5, 3, 2, 1], (80, 4))
    df = with_conflicting_columns(
        embeddings(spark, [*vectors.tolist(), None, [INF] * 4, [1.0]])
    )
    moments = compute_moments(df)
    for n_components in (4, 2):
        model = fit_from_moments(spark, moments, n_components)
        restored = [
            row.restored
            for row in unwhiten(whiten(df, model), model).orderBy("vec_id").collect()
        ]
        reconstruction_error = (
            ((np.array(restored[:80]) - vectors) ** 2).sum(axis=1).mean()
        )
        assert restored[80:] == [None] * 3 and reconstruction_error == pytest.approx(
            model.total_variance - sum(model.variances), abs=1e-9
        )
