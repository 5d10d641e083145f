"""A sparse factorization machine (Rendle, "Factorization Machines", 2010)."""

from dataclasses import dataclass

import numpy as np

from afterdeal.llm.ragged import Ragged


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix: each row's distinct ``terms``, with values in the flat array ``amounts``."""

    terms: Ragged
    amounts: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        amounts = Ragged(self.amounts, self.terms.offsets).take(indices)
        return SparseRows(self.terms.take(indices), amounts.values)

    def where(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(self.terms.where(mask), self.amounts[mask])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adagrad on the logistic loss, with a per-term lasso penalty.

    The penalty zeroes uninformative terms, whose small weights would otherwise add up and decide
    the prediction for long texts. Dropping a ``dropout`` fraction of each example's terms keeps
    the model from relying on one feature at the expense of those that co-occur with it.
    """

    n_factors: int = 4
    steps: int = 1500
    batch_size: int = 128
    rate: float = 0.5
    penalty: float = 1e-4
    dropout: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as ``bias`` plus term weights plus pairwise dot products of ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        n_terms: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> "FactorizationMachine":
        """Fit to binary (0/1) ``labels``. With no training data, every row gets odds of 1:2."""
        rng = np.random.default_rng(config.seed)
        prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        factors = rng.normal(0, 0.05, (config.n_factors, n_terms))
        model = cls(
            np.full((1, 1), np.log(prior_odds)), np.zeros((1, n_terms)), factors
        )
        params = (model.bias, model.weights, model.factors)
        penalties = (0, config.penalty, 2 * config.penalty)
        squared_grad_sums = [np.full(p.shape[1], 1e-3) for p in params]
        for _ in range(config.steps if len(labels) else 0):
            indices = rng.integers(len(labels), size=config.batch_size)
            batch = features.take(indices)
            masked_batch = batch.where(rng.random(len(batch.amounts)) >= config.dropout)
            gradients = model.gradients(masked_batch, labels[indices])
            for param, gradient, squared_grad_sum, penalty in zip(
                params, gradients, squared_grad_sums, penalties, strict=True
            ):
                squared_grad_sum += (gradient**2).sum(axis=0)
                step_size = config.rate / np.sqrt(squared_grad_sum)
                param -= step_size * gradient
                norm = np.sqrt((param**2).sum(axis=0)) + 1e-12
                param *= np.maximum(0, 1 - step_size * penalty / norm)
        return model

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(features)[0]

    def gradients(
        self, features: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return gradients of the mean logistic loss with respect to bias, weights and factors."""
        probabilities, other_factors = self._forward(features)
        errors = (probabilities - labels) / len(labels)
        n_terms = self.weights.shape[1]
        term_gradients = errors[None, features.terms.owners] * features.amounts
        return (
            errors.sum().reshape(1, 1),
            _sum_by(features.terms.values, term_gradients, n_terms),
            _sum_by(features.terms.values, term_gradients * other_factors, n_terms),
        )

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and, per term, the summed factors of the other terms in its row."""
        terms = features.terms.values
        row_ids = features.terms.owners
        n_rows = len(features.terms)
        factors = self.factors[:, terms] * features.amounts
        other_factors = _sum_by(row_ids, factors, n_rows)[:, row_ids] - factors
        scores = (
            self.weights[:, terms] * features.amounts
            + (factors * other_factors).sum(axis=0) / 2
        )
        log_odds = self.bias + _sum_by(row_ids, scores, n_rows)
        return 0.5 + 0.5 * np.tanh(log_odds[0] / 2), other_factors


def _sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    sums = [np.bincount(group_ids, row, n_groups) for row in values]
    return np.array(sums, float).reshape(len(values), n_groups)
