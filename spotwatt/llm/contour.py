"""Eigenpairs of a symmetric matrix by contour integration, based on Polizzi's FEAST (Physical Review B 79, 2009).

The integral of the resolvent around an interval projects onto the eigenvectors whose eigenvalues lie in it. A few
quadrature nodes, each a linear solve with a complex shift, approximate that projection well enough for subspace
iteration to converge in three or four steps. Intervals are independent, so tasks solve them in parallel.

Sylvester's law of inertia gives the number of eigenvalues in an interval in advance. This count sizes the
subspace, distinguishes genuine Ritz pairs from spurious ones, and verifies that none was missed.
"""

from typing import NamedTuple

import numpy as np

QUADRATURE_NODES = 8
MOST_ITERATIONS = 30
# These three are relative to the matrix's Frobenius norm: the maximum residual of a converged pair, the width below
# which eigenvalues are treated as one cluster, and the magnitude below which they are treated as rounding noise.
TOLERANCE = 1e-14
CLUSTER_WIDTH = 1e-6
NOISE = 1e-10


class Interval(NamedTuple):
    """A spectral interval with ``n_inside`` eigenvalues. ``n_near`` also counts those within one radius of its ends."""

    low: float
    high: float
    n_inside: int
    n_near: int


class InertiaCounter:
    """Counts the eigenvalues above a shift by counting the positive pivots of the shifted matrix.

    A one-time reduction to tridiagonal form makes each count linear in the matrix size and stable without pivoting.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = np.array(matrix, float)
        diagonal = []
        off_diagonal_squares = [0.0]
        while len(submatrix):
            diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            off_diagonal_squares.append(reflector @ reflector)
            if off_diagonal_squares[-1] > 0:
                reflector[0] += np.copysign(
                    np.sqrt(off_diagonal_squares[-1]), reflector[0]
                )
                reflector /= np.linalg.norm(reflector)
                update = 2 * (submatrix @ reflector)
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )
        self._rows = list(zip(diagonal, off_diagonal_squares))

    def above(self, shifts: np.ndarray | list[float]) -> np.ndarray:
        """Count the eigenvalues greater than each shift."""
        shifts = np.asarray(shifts, float)
        pivots = np.ones_like(shifts)
        counts = np.zeros(len(shifts), int)
        min_pivot = np.sqrt(np.finfo(float).tiny)
        for diagonal_entry, off_diagonal_square in self._rows:
            pivots = diagonal_entry - shifts - off_diagonal_square / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots > 0
        return counts

    def gap_between(self, low: float, high: float) -> float:
        """Find a point near the midpoint that is separated from all eigenvalues.

        The range is split into more bins than it has eigenvalues, so at least one bin is empty.
        """
        n_above_low, n_above_high = self.above([low, high])
        edges = np.linspace(low, high, n_above_low - n_above_high + 2)
        centres = ((edges[:-1] + edges[1:]) / 2)[np.diff(self.above(edges)) == 0]
        return float(centres[np.argmin(np.abs(centres - (low + high) / 2))])


def plan_intervals(
    matrix: np.ndarray, n_eigenvalues: int, subspace: int
) -> list[Interval]:
    """Return intervals covering the largest eigenvalues of a unit-norm matrix, ignoring those below the noise floor.

    Each interval is bisected until at most ``subspace`` eigenvalues lie in or near it, unless it is a cluster.
    """
    inertia, intervals = InertiaCounter(matrix), []
    pending = [(inertia.gap_between(NOISE, 2 * NOISE), 2.0)]
    while pending:
        low, high = pending.pop()
        radius = (high - low) / 2
        n_above_low_margin, n_above_low, n_above_high, n_above_high_margin = (
            inertia.above([low - radius, low, high, high + radius]).tolist()
        )
        if n_above_low == n_above_high or n_above_high >= n_eigenvalues:
            continue
        if (
            n_above_low_margin - n_above_high_margin <= subspace
            or high - low < CLUSTER_WIDTH
        ):
            intervals.append(
                Interval(
                    low,
                    high,
                    n_above_low - n_above_high,
                    n_above_low_margin - n_above_high_margin,
                )
            )
        else:
            split_point = inertia.gap_between(low + radius / 2, high - radius / 2)
            pending += [(low, split_point), (split_point, high)]
    return intervals


def compute_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> list[tuple[float, list[float]]]:
    """Return the converged eigenvalues in an interval with their unit eigenvectors.

    The result is complete unless the iteration limit is reached. The contour is the circle with the interval as
    its diameter. The matrix is real, so by conjugate symmetry only the upper half needs to be integrated.
    """
    centre = (interval.low + interval.high) / 2
    radius = (interval.high - interval.low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    offsets = radius * np.exp(0.5j * np.pi * (1 + nodes))
    identity = np.eye(len(matrix))
    basis = np.random.default_rng(0).normal(size=(len(matrix), interval.n_near))
    for _ in range(MOST_ITERATIONS):
        projected = sum(
            (
                weight
                / 2
                * offset
                * np.linalg.solve((centre + offset) * identity - matrix, basis)
            ).real
            for offset, weight in zip(offsets, weights, strict=True)
        )
        orthonormal_basis, _ = np.linalg.qr(projected)
        eigenvalues, rotation = np.linalg.eigh(
            orthonormal_basis.T @ matrix @ orthonormal_basis
        )
        basis = orthonormal_basis @ rotation
        residuals = np.linalg.norm(matrix @ basis - basis * eigenvalues, axis=0)
        converged = (np.abs(eigenvalues - centre) < radius) & (residuals <= TOLERANCE)
        if converged.sum() == interval.n_inside:
            break
    return list(
        zip(eigenvalues[converged].tolist(), basis.T[converged].tolist(), strict=True)
    )
