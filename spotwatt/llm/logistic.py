"""Sparse logistic regression with non-negative weights, for fitting classifiers on bounded samples.

Class 0 is the default. The others are scored one-vs-rest, so an example may belong to several. Features can only
raise a class's score, so unrelated text never cancels out a term or notice, and most weights converge to 0.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

_STEPS, _FIRST_RATE = 200, 0.5


class SparseRows:
    """A sparse matrix with one row per example, each given as a mapping from feature index to value."""

    def __init__(self, examples: Sequence[Mapping[int, float]], n_features: int):
        self._shape = len(examples), n_features
        self._rows = np.repeat(
            np.arange(len(examples)), [len(example) for example in examples] or 0
        )
        self._columns = np.array(
            [feature for example in examples for feature in example], int
        )
        self._values = np.array(
            [value for example in examples for value in example.values()], float
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by each class's weight vector, returning shape ``(n_classes, n_examples)``."""
        return np.array(
            [
                np.bincount(
                    self._rows, self._values * row[self._columns], self._shape[0]
                )
                for row in weights
            ]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        """Multiply the transpose by each class's error vector, returning shape ``(n_classes, n_features)``."""
        return np.array(
            [
                np.bincount(
                    self._columns, self._values * row[self._rows], self._shape[1]
                )
                for row in errors
            ]
        )


class LinearModel(NamedTuple):
    """A row of ``weights`` and a ``bias`` for each non-default class."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, examples: SparseRows) -> np.ndarray:
        """Return predicted probabilities with one row per non-default class and one column per example."""
        return (
            1 + np.tanh((examples.times(self.weights) + self.bias[:, None]) / 2)
        ) / 2


def fit_logistic(
    examples: SparseRows, labels: Sequence[int], prior: LinearModel, penalty: float
) -> LinearModel:
    """Minimise the log-loss plus ``penalty`` times half the squared distance from a prior, using projected Adam.

    A negative prior weight acts as an L1 penalty. With no examples, the result is the prior with weights clipped at 0.
    """
    prior_params = np.column_stack(prior).astype(float)
    lower_bounds = np.append(np.zeros(prior_params.shape[1] - 1), -np.inf)
    targets = np.arange(1, len(prior_params) + 1)[:, None] == np.array(labels, int)
    params = np.maximum(prior_params, lower_bounds)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        errors = (
            LinearModel(params[:, :-1], params[:, -1]).probabilities(examples) - targets
        )
        gradient = np.column_stack(
            [examples.transposed_times(errors), errors.sum(axis=1)]
        ) + penalty * (params - prior_params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = first_moment / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        params = np.maximum(
            params - _FIRST_RATE * (1 - step / _STEPS) * direction, lower_bounds
        )
    return LinearModel(params[:, :-1], params[:, -1])
