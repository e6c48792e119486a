"""A linear-chain conditional random field (CRF) that labels each line of a text good or bad.

Labels are +1 (good) and -1 (bad). A label sequence y has the probability

    exp(sum of emission[i] * y[i]  +  coupling * sum of y[i] * y[i + 1]) / Z,

where a line's emission score is linear in its own features and those of the previous and next
lines. With two labels, this can represent any table of emission and transition weights. A text's
quality score is the length-weighted mean of its lines' marginal probabilities of being good.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from spokehouse.llm import arrays
from spokehouse.llm.line_features import Lines

# Clip standardized features so that a single outlier cannot dominate the others.
_FEATURE_LIMIT = 6.0
_PERTURBATION = 1e-5
_LBFGS_HISTORY_SIZE = 10


class ChainBatch:
    """Batched forward-backward inference: step n processes the n-th line of every text."""

    def __init__(self, counts: np.ndarray):
        offsets = arrays.counts_to_offsets(counts)
        longest_first = np.argsort(-counts)
        self._firsts = offsets[longest_first]
        self._lasts = offsets[longest_first + 1] - 1
        self._running = np.searchsorted(
            -counts[longest_first], -np.arange(1, counts.max(initial=0))
        )

    def marginals(self, emissions: np.ndarray, coupling: float) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        tanh_coupling = np.tanh(coupling) * (1 - 1e-12)
        belief = emissions.copy()
        for starts, direction in ((self._firsts, 1), (self._lasts, -1)):
            scores = emissions.copy()
            for step, n_active in enumerate(self._running.tolist(), 1):
                indices = starts[:n_active] + direction * step
                scores[indices] += np.arctanh(
                    tanh_coupling * np.tanh(scores[indices - direction])
                )
            belief += scores - emissions
        return (1 + np.tanh(belief)) / 2


def _shares(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's text index and its fraction of that text's length."""
    text_ids = arrays.counts_to_group_ids(lines.counts)
    return text_ids, lines.lengths / np.bincount(text_ids, lines.lengths)[text_ids]


class LineModel(NamedTuple):
    """Parameters of a fitted CRF."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    coupling: float

    def inputs(self, lines: Lines) -> np.ndarray:
        """Build the design matrix: line and neighbour features, boundary flags and a bias term."""
        scaled = ((lines.features - self.means) / self.scales).clip(
            -_FEATURE_LIMIT, _FEATURE_LIMIT
        )
        is_first = arrays.differs_from_previous(
            arrays.counts_to_group_ids(lines.counts)
        )
        is_last = np.roll(is_first, -1)
        lag = np.roll(scaled, 1, axis=0) * ~is_first[:, None]
        lead = np.roll(scaled, -1, axis=0) * ~is_last[:, None]
        return np.column_stack(
            (scaled, lag, lead, is_first, is_last, np.ones(len(scaled)))
        )

    def score(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's quality score (0 if it has no lines) and each line's marginal."""
        probs = ChainBatch(lines.counts).marginals(
            self.inputs(lines) @ self.weights, self.coupling
        )
        text_ids, line_weights = _shares(lines)
        return (
            np.bincount(text_ids, line_weights * probs, len(lines.counts)).clip(
                0.0, 1.0
            ),
            probs,
        )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS until a step improves it by less than ``tolerance``."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
            if -gradient @ direction < tolerance:
                return point
        if direction @ (trial[1] - gradient) > 0:
            history = [*history, (direction, trial[1] - gradient)][
                -_LBFGS_HISTORY_SIZE:
            ]
        point, improvement, (value, gradient) = (
            point + direction,
            value - trial[0],
            trial,
        )
        if not improvement >= tolerance:
            return point


def fit_lines(
    lines: Lines, labels: np.ndarray, *, label_noise: float = 0.03, penalty: float = 2.0
) -> LineModel:
    """Fit the CRF to text-level labels (0 or 1), treating line labels as latent.

    Maximizes the log-likelihood of the labels given the quality scores, minus an L2 term of
    ``penalty / 2`` times the squared weights. ``label_noise`` is the fraction of labels assumed to
    be wrong. The gradient of a weighted sum of marginals is estimated by finite differences,
    perturbing the emission scores by those weights (Domke, 2010), so it only requires extra
    forward-backward passes.
    """
    text_ids, line_weights = _shares(lines)
    features = (
        lines.features if len(text_ids) else np.zeros((1, lines.features.shape[1]))
    )
    std = features.std(axis=0)
    model = LineModel(
        features.mean(axis=0), np.where(std > 1e-9, std, 1.0), np.zeros(0), 0.0
    )
    inputs = model.inputs(lines)
    chains = ChainBatch(lines.counts)
    n_examples = max(len(labels), 1)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = inputs @ parameters[:-1]
        coupling = parameters[-1]
        probs = chains.marginals(emissions, coupling)
        quality = np.bincount(text_ids, line_weights * probs, len(labels))
        label_probs = np.where(labels == 1, quality, 1 - quality)
        likelihood = label_noise + (1 - 2 * label_noise) * label_probs
        prob_grad = ((1 - 2 * labels) * (1 - 2 * label_noise) / likelihood)[
            text_ids
        ] * line_weights
        emission_diff = (
            chains.marginals(emissions + _PERTURBATION * prob_grad, coupling) - probs
        )
        coupling_diff = chains.marginals(emissions, coupling + _PERTURBATION) - probs
        gradient = (
            np.append(emission_diff @ inputs, coupling_diff @ prob_grad) / _PERTURBATION
        )
        loss = penalty / 2 * parameters @ parameters - np.log(likelihood).sum()
        return loss / n_examples, (gradient + penalty * parameters) / n_examples

    parameters = _minimize(objective, np.zeros(inputs.shape[1] + 1), tolerance=1e-6)
    return model._replace(weights=parameters[:-1], coupling=float(parameters[-1]))
