"""A second-order factorisation machine for sparse rows.

Rendle, "Factorization Machines" (2010). The interaction weight of two features is the dot product of their
factors. Summed over all pairs, that is half of (the square of the sum minus the sum of the squares) of
the weighted factors, so the cost per row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from logwright.llm.batches import lengths_to_offsets, concat_ranges, segment_sums

_BATCH_SIZE = 64
_LEARNING_RATE = 0.1
_INIT_STDDEV = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``r`` holds the ``features`` and ``values`` from ``offsets[r]`` up to ``offsets[r + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. ``parameters`` has one row per feature: its linear weight, then its latent factors."""

    bias: float
    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of each row's log loss with respect to the parameters of each of its entries."""
        probabilities, terms, sums = self._forward(rows)
        lengths = np.diff(rows.offsets)
        partials = np.repeat(sums, lengths, axis=0) - terms
        partials[:, 0] = 1
        return (
            partials
            * (np.repeat(probabilities - labels, lengths) * rows.values)[:, None]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = segment_sums(terms, rows.offsets)
        squares = segment_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
        )
        margins = (
            self.bias + sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2
        )
        return (1 + np.tanh(margins / 2)) / 2, terms, sums


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    steps: int,
    seed: int,
) -> FactorisationMachine:
    """Minimise the log loss with mini-batch AdaGrad. With empty input, every probability is 0.5.

    ``penalties`` holds each feature's L2 penalty, applied once per row containing that feature.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = FactorisationMachine(bias, np.zeros((len(penalties), 1 + rank)))
    if not len(labels):
        return model
    rng = np.random.default_rng(seed)
    is_seen = np.zeros(len(penalties), bool)
    is_seen[rows.features] = True
    model.parameters[is_seen, 1:] = rng.normal(0, _INIT_STDDEV, (is_seen.sum(), rank))
    squared_grad_sum = np.ones_like(model.parameters)
    for batch_indices in rng.integers(
        len(labels), size=(steps, min(_BATCH_SIZE, len(labels)))
    ):
        batch = rows.take(batch_indices)
        feature_ids, inverse, counts = np.unique(
            batch.features, return_inverse=True, return_counts=True
        )
        entry_gradients = model.gradient(batch, labels[batch_indices])
        gradient = np.column_stack(
            [np.bincount(inverse, column) for column in entry_gradients.T]
        )
        gradient += (penalties[feature_ids] * counts)[:, None] * model.parameters[
            feature_ids
        ]
        squared_grad_sum[feature_ids] += np.square(gradient)
        model.parameters[feature_ids] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[feature_ids])
        )
    return model
