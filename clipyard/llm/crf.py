"""A linear-chain conditional random field with two tags: inside a span and outside.

A tag sequence's score is the sum of its inside tokens' scores, plus ``coupling`` for each adjacent
pair of inside tokens; with two tags, this captures the whole transition matrix. Sequences are
concatenated in one array, and ``has_prev`` marks tokens that continue the previous token's sequence.
"""

from __future__ import annotations

import numpy as np

OUTSIDE, INSIDE, UNKNOWN = 0, 1, 2

# Large enough to make a tag effectively certain, yet small enough that products of odds don't overflow.
_MAX_LOG_ODDS = 40.0


def compute_marginals(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute P(token is inside) and P(token and its predecessor are inside) by forward-backward."""
    odds, transitions, forward = _forward(scores, has_prev, coupling)
    ones = np.ones(len(odds))
    backward = _solve_recurrence(
        (odds * np.roll(transitions, -1))[::-1], odds[::-1], ones
    )[::-1]
    inside_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1) * has_prev
    pair_weights = prev_forward * transitions * backward
    return inside_odds / (1 + inside_odds), pair_weights / (
        1 + prev_forward + backward + pair_weights
    )


def compute_loss_and_gradients(
    scores: np.ndarray, tags: np.ndarray, has_prev: np.ndarray, coupling: float
) -> np.ndarray:
    """Return three rows of per-token terms: the negative log-likelihood of ``tags``, and its gradients
    with respect to the token's score and the coupling. ``UNKNOWN`` tags are marginalized out.
    """
    is_known = tags != UNKNOWN
    is_inside = tags == INSIDE
    # Beyond this limit a score no longer affects other tags' marginals, and its loss grows linearly.
    clipped = scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    constrained = np.where(
        is_known, np.where(is_inside, _MAX_LOG_ODDS, -_MAX_LOG_ODDS), clipped
    )
    expected, observed = (
        np.stack(
            [
                _log_normaliser(logits, has_prev, coupling),
                *compute_marginals(logits, has_prev, coupling),
            ]
        )
        for logits in (clipped, constrained)
    )
    expected[0] += is_known * np.maximum(scores - clipped, 0)
    observed[0] += is_inside * (scores - _MAX_LOG_ODDS)
    return expected - observed


def _forward(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's emission odds, incoming transition weight and forward odds."""
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.where(has_prev, np.exp(coupling), 1.0)
    return (
        odds,
        transitions,
        _solve_recurrence(odds * transitions, odds, np.ones(len(odds))),
    )


def _log_normaliser(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> np.ndarray:
    """Return each token's contribution to the log partition function."""
    return np.log1p(_forward(scores, has_prev, coupling)[2])


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` from ``x[-1] = 0``.

    This is the forward recursion for the inside odds. Two steps compose into one of the same form,
    so the sequence is halved recursively, avoiding a per-token Python loop on long texts.
    """
    if len(a) < 2:
        return b
    n_pairs = len(a) // 2
    a0, b0, c0 = (coeffs[0::2][:n_pairs] for coeffs in (a, b, c))
    a1, b1, c1 = (coeffs[1::2] for coeffs in (a, b, c))
    scale = 1 / (c1 * b0 + 1)
    solution = np.empty(len(a))
    combined = a1 * a0 + b1 * c0, a1 * b0 + b1, c1 * a0 + c0
    solution[1::2] = _solve_recurrence(*(coeffs * scale for coeffs in combined))
    previous = np.append(0.0, solution[1:-1:2])
    solution[0::2] = (a[0::2] * previous + b[0::2]) / (c[0::2] * previous + 1)
    return solution
