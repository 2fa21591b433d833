"""PCA whitening of embeddings, which stops a few high-variance directions from dominating distances.

The mean and covariance are computed in two passes. Each task centres its rows, to avoid precision loss from a large
mean, and computes a partial Gram matrix. These are summed in a shuffle, so the driver collects only one matrix,
whose size is independent of the row count. The driver splits the spectrum into intervals, tasks compute each
interval's eigenvectors by contour integration, and the eigenvalue count is validated.

Moments of separate parts of a corpus can be merged, so a growing corpus can be refitted incrementally without
rescanning earlier vectors.

A vector is valid if it is non-empty and all entries are finite. Invalid vectors are ignored in fitting and whiten to null.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.errors import DataError
from spotwatt.llm import contour
from spotwatt.llm.batches import map_rows
from spotwatt.llm.frames import AliasedFrame
from spotwatt.settings import require_at_least
from spotwatt.storage.files import HadoopFiles

_NON_FINITE_VALUES = [float("nan"), float("inf"), float("-inf")]


class _JsonSerializable:
    """Mixin that saves and loads a dataclass of numbers and arrays as JSON, without loss of precision."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance from a JSON file."""
        fields = json.loads(HadoopFiles(spark, path).read_text(path))
        return cls(
            **fields
            | {
                name: np.array(value, float)
                for name, value in fields.items()
                if type(value) is list
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this instance to a new JSON file."""
        HadoopFiles(spark, path).write_text(
            path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )


@dataclass(frozen=True)
class Moments(_JsonSerializable):
    """Sufficient statistics for fitting a model to ``n_rows`` vectors. ``covariance`` is the population covariance."""

    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening(_JsonSerializable):
    """A whitening model fitted to ``n_rows`` vectors. ``components`` are unit row vectors, by descending ``variances``."""

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite entries."""
    return F.arrays_overlap(
        vector.cast("array<double>"), F.lit(_NON_FINITE_VALUES)
    ).eqNullSafe(False) & (F.size(vector) > 0)


def fit_whitening(
    df: DataFrame,
    n_components: int | None = None,
    *,
    column: str = "embedding",
    subspace: int = 16,
) -> Whitening:
    """Fit the top ``n_components`` components (all by default) to the valid vectors, without deduplicating rows.

    Zero-variance directions can't be whitened, so there may be fewer components than requested, and none if the
    input is empty or constant. Tied variances get an arbitrary orthonormal basis of their eigenspace. If dimensions
    differ, the most common is used, with ties going to the larger. ``subspace`` is the number of vectors each task
    iterates on and doesn't affect the result.
    """
    _validate_sizes(n_components, subspace)
    return fit_from_moments(
        df.sparkSession,
        compute_moments(df, column=column),
        n_components,
        subspace=subspace,
    )


def fit_from_moments(
    spark: SparkSession,
    moments: Moments,
    n_components: int | None = None,
    *,
    subspace: int = 16,
) -> Whitening:
    """Fit the same model as ``fit_whitening`` from precomputed moments, without reading the vectors."""
    _validate_sizes(n_components, subspace)
    dim = len(moments.mean)
    covariance = moments.covariance.reshape(dim, dim)
    variances, components = _compute_leading_eigenpairs(
        spark, covariance, n_components or dim, subspace
    )
    return Whitening(
        moments.n_rows, moments.mean, components, variances, float(np.trace(covariance))
    )


def compute_moments(df: DataFrame, *, column: str = "embedding") -> Moments:
    """Compute the moments of the valid vectors of the most common dimension, or empty moments if there are none."""
    aliased = AliasedFrame(df)
    vectors_df = aliased.rows.select(
        aliased.column(column).cast("array<double>").alias("vector")
    )
    n_rows, mean = _compute_count_and_mean(
        vectors_df.filter(is_valid_vector(F.col("vector")))
    )
    return Moments(n_rows, mean, compute_covariance(vectors_df, "vector", around=mean))


def merge_moments(parts: Iterable[Moments]) -> Moments:
    """Merge partial moments using the algorithm of Chan, Golub and LeVeque (1979). Empty parts are skipped.

    Only differences of means are multiplied, so a large mean loses no precision. Mismatched dimensions raise ``DataError``.
    """
    merged = Moments(0, np.zeros(0), np.zeros((0, 0)))
    for part in filter(lambda part: part.n_rows, parts):
        merged = _merge_moment_pair(merged, part) if merged.n_rows else part
    return merged


def whiten(df: DataFrame, model: Whitening, *, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component and scaled to unit variance.

    The result is null if the vector is invalid or doesn't match the model's dimension. No shuffle is required.
    """
    aliased = AliasedFrame(df)
    mean = model.mean
    matrix = _get_basis_matrix(model) / np.sqrt(model.variances)
    whitened = _transform_vectors(
        aliased.column(column), len(mean), lambda vectors: (vectors - mean) @ matrix
    )
    return aliased.restore(aliased.rows, whitened=whitened)


def unwhiten(df: DataFrame, model: Whitening, *, column: str = "whitened") -> DataFrame:
    """Add ``restored``: a whitened vector or centroid mapped back to the original embedding space.

    Information outside the fitted components is lost. The result is null unless the vector is valid and has one
    entry per component. No shuffle is required.
    """
    aliased = AliasedFrame(df)
    mean = model.mean
    matrix = _get_basis_matrix(model) * np.sqrt(model.variances)
    restored = _transform_vectors(
        aliased.column(column),
        len(model.variances),
        lambda vectors: vectors @ matrix.T + mean,
    )
    return aliased.restore(aliased.rows, restored=restored)


def compute_covariance(df: DataFrame, column: str, around: np.ndarray) -> np.ndarray:
    """Compute the population covariance of the valid vectors with the same dimension as ``around``, in one pass.

    ``around`` should be at or near their mean. Returns a zero matrix if there are no such vectors.
    """
    dim = len(around)

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Append a column of ones so that the same product also yields the sums and the row count.
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            centred = np.ones((batch.num_rows, dim + 1))
            centred[:, :dim] = (
                batch.column(0).flatten().to_numpy().reshape(batch.num_rows, dim)
                - around
            )
            gram += centred.T @ centred
        if gram[dim, dim]:
            upper_triangle = gram[np.triu_indices(dim + 1)]
            yield pa.record_batch(
                [np.arange(len(upper_triangle)), upper_triangle], ["cell", "product"]
            )

    valid_df = df.select(F.col(column).cast("array<double>")).filter(
        _is_valid_with_size(F.col(column), dim)
    )
    cell_sums = (
        valid_df.mapInArrow(compute_partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    if not cell_sums.num_rows:
        return np.zeros((dim, dim))
    moments = np.zeros((dim + 1, dim + 1))
    moments[np.triu_indices(dim + 1)] = cell_sums.sort_by("cell").column(1).to_numpy()
    moments = (moments + np.triu(moments, 1).T) / moments[dim, dim]
    return moments[:dim, :dim] - np.outer(moments[dim, :dim], moments[dim, :dim])


def identity_error(whitened_df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity. It grows with data drift."""
    dim = len(model.variances)
    return float(
        np.abs(
            compute_covariance(whitened_df, "whitened", np.zeros(dim)) - np.eye(dim)
        ).max(initial=0.0)
    )


def _validate_sizes(n_components: int | None, subspace: int) -> None:
    require_at_least(
        "n_components and subspace",
        1,
        1 if n_components is None else n_components,
        subspace,
    )


def _merge_moment_pair(first: Moments, second: Moments) -> Moments:
    if len(first.mean) != len(second.mean):
        raise DataError(
            f"vectors of {len(first.mean)} and of {len(second.mean)} entries have no common moments"
        )
    n_rows = first.n_rows + second.n_rows
    weight = second.n_rows / n_rows
    delta = second.mean - first.mean
    covariance = (
        first.n_rows / n_rows * (first.covariance + weight * np.outer(delta, delta))
        + weight * second.covariance
    )
    return Moments(n_rows, first.mean + weight * delta, covariance)


def _get_basis_matrix(model: Whitening) -> np.ndarray:
    """Return the components as matrix columns, with the correct shape even if there are none."""
    return model.components.reshape(len(model.variances), len(model.mean)).T


def _transform_vectors(
    column: Column, dim: int, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply ``transform`` to the valid vectors of dimension ``dim``, batched as matrix rows. Others become null."""

    def transform_batch(vectors: pa.Array) -> pa.Array:
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        results = transform(vectors.flatten().to_numpy().reshape(valid_mask.sum(), dim))
        offsets = results.shape[1] * np.concatenate([[0], np.cumsum(valid_mask)])
        return pa.ListArray.from_arrays(
            offsets, results.ravel(), mask=vectors.is_null()
        )

    vector = column.cast("array<double>")
    return F.arrow_udf(transform_batch, "array<double>")(
        F.when(_is_valid_with_size(vector, dim), vector)
    )


def _is_valid_with_size(vector: Column, size: int) -> Column:
    return is_valid_vector(vector) & (F.size(vector) == size)


def _compute_count_and_mean(vectors_df: DataFrame) -> tuple[int, np.ndarray]:
    entries_df = vectors_df.selectExpr(
        "size(vector) as length", "posexplode(vector) as (place, entry)"
    )
    means_df = entries_df.groupBy("length", "place").agg(
        F.expr("count(*) as n_rows"), F.expr("avg(entry) as mean")
    )
    mean_vector = F.expr("sort_array(collect_list(struct(place, mean))).mean as mean")
    most_common = (
        means_df.groupBy("n_rows", "length")
        .agg(mean_vector)
        .orderBy(F.desc("n_rows"), F.desc("length"))
        .first()
    )
    return (
        (most_common.n_rows, np.array(most_common.mean))
        if most_common
        else (0, np.zeros(0))
    )


def _compute_leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, n_components: int, subspace: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and their eigenvectors (largest-magnitude entry positive), using one task per interval."""
    norm = np.linalg.norm(covariance)
    if not np.isfinite(norm):
        raise DataError(
            "the vectors are too large for their covariance to be represented"
        )
    scaled = covariance / (norm or 1.0)
    intervals = contour.plan_intervals(scaled, n_components, subspace)
    if not intervals:
        return np.zeros(0), np.zeros((0, len(covariance)))

    def solve_intervals(
        interval_ids: Iterator[tuple[int]],
    ) -> Iterator[tuple[float, list[float]]]:
        for (interval_id,) in interval_ids:
            yield from contour.compute_eigenpairs(scaled, intervals[interval_id])

    interval_ids_df = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs_df = map_rows(
        interval_ids_df, solve_intervals, "value double, vector array<double>"
    )
    pairs = eigenpairs_df.toArrow().sort_by([("value", "descending")])
    n_expected = sum(interval.n_inside for interval in intervals)
    if pairs.num_rows != n_expected:
        raise DataError(
            f"the contours gave {pairs.num_rows} of the {n_expected} eigenvalues that inertia counts"
        )
    vectors = np.stack(pairs["vector"][:n_components].to_numpy())
    signs = np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])
    return norm * pairs["value"][:n_components].to_numpy(), vectors * signs[:, None]
