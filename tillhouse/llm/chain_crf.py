"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A label sequence's score is the sum of the *emission scores* at positions with label 1, minus a
*transition cost* for each label change. Computation is vectorized across all sequences in a batch.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from tillhouse.llm.batches import RaggedArray

CURVATURE_PAIRS = 10


def forward_backward(
    emissions: RaggedArray, transition_cost: float
) -> tuple[np.ndarray, float, float]:
    """Return label-1 marginals, the expected label change count and the log partition function.

    With two labels, a message is a single log-odds value.
    """
    lengths = emissions.lengths
    longest_first = np.argsort(-lengths)
    first_idx = emissions.bounds[longest_first]
    last_idx = emissions.bounds[longest_first + 1] - 1
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds, -transition_cost) - np.logaddexp(
            log_odds - transition_cost, 0
        )

    forward = emissions.values.astype(np.float64)
    backward = emissions.values.astype(np.float64)
    for step, active_count in enumerate(active_counts, 1):
        forward_idx = first_idx[:active_count] + step
        backward_idx = last_idx[:active_count] - step
        forward[forward_idx] += compute_message(forward[forward_idx - 1])
        backward[backward_idx] += compute_message(backward[backward_idx + 1])

    successor_idx = np.flatnonzero(emissions.places)
    alpha = forward[successor_idx - 1]
    beta = backward[successor_idx]
    switch_log_odds = (
        np.logaddexp(alpha, beta) - transition_cost - np.logaddexp(alpha + beta, 0)
    )
    log_partition = np.logaddexp(alpha - transition_cost, 0).sum()
    log_partition += np.logaddexp(
        forward[emissions.bounds[1:][lengths > 0] - 1], 0
    ).sum()
    marginals = _logistic(forward + backward - emissions.values)
    return marginals, _logistic(switch_log_odds).sum(), log_partition


def fit_chain_crf(
    features: RaggedArray,
    labels: np.ndarray,
    l2_penalties: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and transition cost by maximum likelihood with per-parameter L2 penalties."""
    observed_switches = np.count_nonzero(np.diff(labels)[features.places[1:] > 0])

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1].astype(features.values.dtype)
        transition_cost = params[-1]
        emissions = (features.values @ weights).astype(np.float64)
        marginals, expected_switches, log_partition = forward_backward(
            RaggedArray(emissions, features.bounds), transition_cost
        )
        residuals = (marginals - labels).astype(features.values.dtype)
        gradient = np.append(
            residuals @ features.values, observed_switches - expected_switches
        )
        log_likelihood = (
            emissions @ labels - transition_cost * observed_switches - log_partition
        )
        return (
            l2_penalties @ params**2 / 2 - log_likelihood,
            gradient + l2_penalties * params,
        )

    params = _minimize(
        compute_loss_and_gradient, np.zeros(len(l2_penalties)), max_iterations
    )
    return params[:-1], float(params[-1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(-log_odds, 0))


def _minimize(
    objective: Callable, params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex objective returning (loss, gradient)."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=CURVATURE_PAIRS)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= 1 + np.linalg.norm(direction)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        for step in (direction / 2**halvings for halvings in range(20)):
            next_loss, next_gradient = objective(params + step)
            if next_loss < loss + 1e-4 * gradient @ step:
                break
        if (
            loss - next_loss <= 1e-6 * abs(loss)
            or step @ (next_gradient - gradient) <= 0
        ):
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params
