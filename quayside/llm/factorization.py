"""A second-order factorization machine (Rendle, 2010) for sparse vectors, with a logistic loss.

The logit is the sum of a bias, a linear component and pairwise interactions, each weighted by the inner
product of the two terms' latent factors. Interactions are computed on the L2-normalized vector so that
they do not dominate for long vectors. They are summed in linear time, as half the difference between
the square of the sum and the sum of squares.
"""

from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

_BATCH_SIZE = 64
_MIN_STEPS = 60
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class SparseVectors:
    """A batch of sparse vectors, stored as flat term and value arrays plus each vector's entry count."""

    terms: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, batches: list["SparseVectors"]) -> "SparseVectors":
        return cls(
            *map(
                np.concatenate,
                zip(*[(batch.terms, batch.values, batch.sizes) for batch in batches]),
            )
        )

    def take(self, row_indices: np.ndarray) -> "SparseVectors":
        flat_indices = concat_ranges(
            sizes_to_offsets(self.sizes)[row_indices], self.sizes[row_indices]
        )
        return SparseVectors(
            self.terms[flat_indices], self.values[flat_indices], self.sizes[row_indices]
        )

    def renumbered(self, term_mapping: np.ndarray) -> "SparseVectors":
        """Remap each term t to ``term_mapping[t]``, dropping terms that map to a negative index."""
        terms = term_mapping.take(self.terms)
        valid_indices = np.flatnonzero(terms >= 0)
        return SparseVectors(
            terms[valid_indices],
            self.values[valid_indices],
            np.diff(np.searchsorted(valid_indices, sizes_to_offsets(self.sizes))),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per vector along the last axis, which must be aligned with ``terms``."""
        sums = np.zeros((*values.shape[:-1], len(self.sizes)))
        nonempty_rows = np.flatnonzero(self.sizes)
        sums[..., nonempty_rows] = np.add.reduceat(
            values, sizes_to_offsets(self.sizes)[nonempty_rows], axis=-1
        )
        return sums


@dataclass
class FactorizationMachine:
    """Model parameters. ``table`` has one column per term: row 0 is its linear weight, the rest its latent factors."""

    bias: float
    table: np.ndarray

    def probabilities(self, vectors: SparseVectors) -> np.ndarray:
        return self._forward(vectors)[0]

    def fit(
        self,
        vectors: SparseVectors,
        labels: np.ndarray,
        prior_scales: np.ndarray,
        l2_penalty: float,
        epochs: int,
        seed: int,
    ) -> None:
        """Train with AdaGrad on shuffled mini-batches. Small datasets run extra epochs to reach ``_MIN_STEPS``.

        Each parameter has a zero-mean Gaussian prior whose standard deviation, given in ``prior_scales``, also
        scales its step size. ``l2_penalty`` weights the prior relative to the loss of a single sample.
        """
        rng = np.random.default_rng(seed)
        n_samples = len(labels)
        n_steps = max(_MIN_STEPS, epochs * n_samples // _BATCH_SIZE)
        shuffled_indices = np.concatenate(
            [
                rng.permutation(n_samples)
                for _ in range(n_steps * _BATCH_SIZE // n_samples + 1)
            ]
        )
        # A term is only regularized in samples that contain it, so scale its penalty by inverse frequency.
        term_penalties = np.float32(
            l2_penalty
            * n_samples
            / np.maximum(np.bincount(vectors.terms, minlength=self.table.shape[1]), 1)
        )
        grad_sq_sums = np.ones_like(self.table)
        bias_grad_sq_sum = 1.0
        for batch_indices in np.split(
            shuffled_indices[: n_steps * _BATCH_SIZE], n_steps
        ):
            errors, terms, counts, gradients = self._slopes(
                vectors.take(batch_indices), labels[batch_indices]
            )
            params = self.table.take(terms, axis=1)
            scale = prior_scales.take(terms, axis=1)
            gradients = (
                gradients * scale
                + term_penalties[terms] * np.float32(counts) * params / scale
            )
            grad_sq_sums[:, terms] = updated_sq_sums = (
                grad_sq_sums.take(terms, axis=1) + gradients**2
            )
            self.table[:, terms] = (
                params - _LEARNING_RATE * scale * gradients / np.sqrt(updated_sq_sums)
            )
            bias_grad_sq_sum += errors.sum() ** 2
            self.bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)

    def _forward(
        self, vectors: SparseVectors
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's predicted probability, weighted factor sums and squared L2 norm."""
        weighted_params = self.table.take(vectors.terms, axis=1) * vectors.values
        sums = vectors.totals(weighted_params)
        sum_of_squares = vectors.totals(
            np.einsum("ft,ft->t", weighted_params[1:], weighted_params[1:])
        )
        squared_norms = np.where(
            vectors.sizes > 0, vectors.totals(vectors.values**2), 1
        )
        logits = (
            self.bias
            + sums[0]
            + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / (2 * squared_norms)
        )
        return (1 + np.tanh(logits / 2)) / 2, sums[1:], squared_norms

    def _slopes(
        self, vectors: SparseVectors, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return per-vector prediction errors, and the distinct terms with their counts and loss gradients."""
        probabilities, factor_sums, squared_norms = self._forward(vectors)
        errors = probabilities - labels
        row_indices = parent_indices(vectors.sizes)
        terms, inverse_indices, counts = np.unique(
            vectors.terms, return_inverse=True, return_counts=True
        )
        grad_coeffs = [errors, *(factor_sums * errors / squared_norms)]
        gradients = np.float32(
            [
                np.bincount(inverse_indices, coeffs[row_indices] * vectors.values)
                for coeffs in grad_coeffs
            ]
        )
        self_interactions = np.bincount(
            inverse_indices, (errors / squared_norms)[row_indices] * vectors.values**2
        )
        gradients[1:] -= np.float32(self_interactions) * self.table[1:].take(
            terms, axis=1
        )
        return errors, terms, counts, gradients
