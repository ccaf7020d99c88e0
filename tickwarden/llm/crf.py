"""A linear-chain conditional random field (CRF) for inside/outside span tagging.

Sequences start and end in the outside state, so inside-to-inside is the only free transition weight; the other
three are absorbed into the bias. Sequences are concatenated with a separator that is always outside, so a single
vectorised forward-backward pass handles a whole batch of variable-length sequences.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwarden.llm.text_bytes import concat_ranges

_MAX_SCORE = 30.0
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF: `weights` for the known `features`, an inside `bias`, and the inside-to-inside weight `stay`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's probability of being inside a span.

        `features` has one column per token, and `lengths` gives the length of each sequence.
        """
        weights = np.append(self.weights, 0)
        vocab = pa.array(self.features)
        scores = sum(
            weights[pc.index_in(row, vocab).fill_null(len(vocab)).to_numpy()]
            for row in features
        )
        return forward_backward(scores + self.bias, lengths, self.stay)[0]


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    is_inside: np.ndarray,
    l2_penalty: float = 0.3,
    max_steps: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with L2 regularisation.

    Only features seen on an inside token get a weight. If there are no inside tokens, the model predicts no spans.
    """
    vocab = np.unique(features[:, is_inside])
    if not len(vocab):
        return LinearChainCRF(vocab, np.zeros(0), -_MAX_SCORE, 0.0)
    vocab_idx = pc.index_in(features.ravel(), pa.array(vocab)).fill_null(-1).to_numpy()
    token_idx = np.flatnonzero(vocab_idx >= 0) % len(is_inside)
    feature_idx = vocab_idx[vocab_idx >= 0]
    n_transitions = np.sum(
        is_inside[1:] & is_inside[:-1] & (concat_ranges(0, lengths)[1:] > 0)
    )
    penalties = np.concatenate([np.full(len(vocab), l2_penalty), [1e-6, l2_penalty]])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition_weight = parameters[-2:]
        scores = np.bincount(token_idx, parameters[feature_idx], len(is_inside)) + bias
        marginals, expected_transitions, log_partition = forward_backward(
            scores, lengths, transition_weight
        )
        gold_score = (
            np.minimum(scores[is_inside], _MAX_SCORE).sum()
            + transition_weight * n_transitions
        )
        errors = marginals - is_inside
        gradient = np.append(
            np.bincount(feature_idx, errors[token_idx], len(vocab)),
            [errors.sum(), expected_transitions - n_transitions],
        )
        return (
            log_partition - gold_score + penalties @ parameters**2 / 2,
            gradient + penalties * parameters,
        )

    initial_parameters = np.append(
        np.zeros(len(vocab)), [math.log(is_inside.mean()), 0]
    )
    # A weight's curvature grows with the number of tokens it affects, so precondition the steps by that count.
    counts = np.append(
        np.bincount(feature_idx, minlength=len(vocab)), [is_inside.sum(), n_transitions]
    )
    fitted = _minimise_lbfgs(
        loss_and_gradient, initial_parameters, 1 / np.sqrt(1 + counts), max_steps
    )
    return LinearChainCRF(vocab, fitted[:-2], float(fitted[-2]), float(fitted[-1]))


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, float, float]:
    """Return the token marginals, the expected inside-to-inside transition count and the log partition function."""
    positions = np.arange(len(scores)) + np.repeat(np.arange(len(lengths)), lengths)
    odds = np.zeros(len(scores) + len(lengths))
    transition_factor = math.exp(min(transition_weight, _MAX_SCORE))
    odds[positions] = np.exp(np.minimum(scores, _MAX_SCORE))
    forward = _compute_forward_odds(odds, transition_factor)
    backward = _compute_forward_odds(odds[::-1], transition_factor)[::-1]
    current_odds = forward[positions]
    next_odds = backward[positions + 1]
    joint_odds = transition_factor * current_odds * next_odds
    total = 1 + current_odds + next_odds + joint_odds
    return (
        (current_odds + joint_odds) / total,
        float((joint_odds / total).sum()),
        float(np.log1p(current_odds).sum()),
    )


def _compute_forward_odds(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Compute the odds of the inside state at each position, given the sequence up to that position.

    Each step is linear in the (outside, inside) weights, so the sequence is split into blocks whose transfer
    matrices are computed in one vectorised pass and then used to propagate the odds between blocks.
    """
    block_size = max(1, math.isqrt(len(odds) // 16))
    blocks = np.ascontiguousarray(
        np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T
    )
    outside, inside = np.eye(2)[:, :, None] * np.ones(blocks.shape[1])
    for row in blocks:
        outside, inside = outside + inside, row * (outside + transition_factor * inside)
        scale = 1 / (outside[0] + outside[1])
        outside *= scale
        inside *= scale

    boundary_odds = [0.0]
    for out_out, in_out, out_in, in_in in np.concatenate([outside, inside]).T.tolist():
        boundary_odds.append(
            (out_in + in_in * boundary_odds[-1])
            / (out_out + in_out * boundary_odds[-1])
        )
    previous_odds = np.array(boundary_odds[:-1])
    for row in blocks:
        row *= (1 + transition_factor * previous_odds) / (1 + previous_odds)
        previous_odds = row
    return blocks.T.ravel()[: len(odds)]


def _minimise_lbfgs(
    objective: Callable, x: np.ndarray, preconditioner: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimise a convex `objective` that returns (value, gradient), using L-BFGS with backtracking line search."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_scale = 1 / max(1.0, np.abs(preconditioner * gradient).max())
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = step_scale * preconditioner * direction
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        grad_diff = trial[1] - gradient
        if value - trial[0] < 1e-5 * (1 + abs(value)) or direction @ grad_diff <= 0:
            return x + direction
        history.append((direction, grad_diff))
        x, (value, gradient), step_scale = (
            x + direction,
            trial,
            direction @ grad_diff / (grad_diff @ (preconditioner * grad_diff)),
        )
    return x
