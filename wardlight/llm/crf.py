"""A linear-chain conditional random field (CRF) with inside/outside tags, vectorized over multiple sequences.

Sequences begin and end in the outside state. A tag sequence's score is the sum of its inside tokens' emissions, plus
`coupling` for each adjacent pair of inside tokens. The other three transitions are absorbed into the emission bias.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wardlight.llm.arrays import segment_ids

_STEPS = 64
_LARGEST_SCORE = 40.0


@dataclass(frozen=True)
class Marginals:
    """Per-token inside probabilities, the expected count of adjacent inside pairs, and the total log partition."""

    inside: np.ndarray
    inside_pairs: float
    log_partition: float


def _messages(odds: np.ndarray, coupling_factor: float) -> np.ndarray:
    """Compute forward messages: the factor by which preceding tokens scale each token's odds of being inside.

    The chain is split into blocks that are processed in parallel. The first pass accumulates each block's transfer
    matrix, which gives the exact incoming message for every block. The second pass computes the remaining messages.
    """
    blocks = np.pad(odds, (0, -len(odds) % _STEPS)).reshape(-1, _STEPS).T.copy()
    to_outside, to_inside = np.eye(2)[:, :, None].repeat(blocks.shape[1], axis=2)
    for step_odds in blocks:
        via_inside = to_inside * step_odds
        to_outside, to_inside = (
            to_outside + via_inside,
            to_outside + coupling_factor * via_inside,
        )
        scale = 1 / (to_outside[0] + to_outside[1])
        to_outside = to_outside * scale
        to_inside = to_inside * scale

    incoming = [1.0]
    for out_to_out, in_to_out, out_to_in, in_to_in in zip(
        *to_outside.tolist(), *to_inside.tolist()
    ):
        incoming.append(
            (out_to_in + in_to_in * incoming[-1])
            / (out_to_out + in_to_out * incoming[-1])
        )

    messages = np.empty_like(blocks)
    message = np.array(incoming[:-1])
    for i, step_odds in enumerate(blocks):
        messages[i], forward = message, message * step_odds
        message = (1 + coupling_factor * forward) / (1 + forward)
    return messages.T.ravel()[: len(odds)]


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, coupling: float
) -> Marginals:
    """Compute exact marginals from the concatenated `emissions` of sequences with the given `lengths`."""
    # Separate sequences with a padding token that has zero odds of being inside.
    positions = np.arange(len(emissions)) + segment_ids(lengths)
    odds = np.zeros(len(emissions) + len(lengths))
    coupling_factor = np.exp(np.clip(coupling, -_LARGEST_SCORE, _LARGEST_SCORE))
    odds[positions] = np.exp(
        emissions.clip(-_LARGEST_SCORE, _LARGEST_SCORE), dtype=np.float64
    )
    forward = odds * _messages(odds, coupling_factor)
    posterior_odds = forward * _messages(odds[::-1], coupling_factor)[::-1]
    inside_probs = posterior_odds / (1 + posterior_odds)
    prev_inside_probs = (
        coupling_factor * forward[:-1] / (1 + coupling_factor * forward[:-1])
    )
    clip_correction = np.maximum(emissions - _LARGEST_SCORE, 0).sum()
    return Marginals(
        inside_probs[positions],
        float(inside_probs[1:] @ prev_inside_probs),
        float(np.log1p(forward).sum() + clip_correction),
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
    x0: np.ndarray,
    max_evaluations: int,
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with backtracking line search.

    `objective` must return its value, its gradient and a diagonal curvature estimate used as a preconditioner.
    """
    x, (value, gradient, curvature) = x0, objective(x0)
    history, step = deque(maxlen=6), None
    for _ in range(max_evaluations - 1):
        if step is None:
            step, alphas = -gradient, []
            for delta_x, delta_grad in reversed(history):
                alphas.append(delta_x @ step / (delta_x @ delta_grad))
                step = step - alphas[-1] * delta_grad
            step = step / curvature
            if history:
                delta_x, delta_grad = history[-1]
                step *= delta_x @ delta_grad / (delta_grad @ (delta_grad / curvature))
            for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
                step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            step /= max(1.0, np.abs(step).max() / 2)
        new_value, new_gradient, new_curvature = objective(x + step)
        if new_value > value + 1e-4 * (gradient @ step):
            step /= 3
            continue
        if value - new_value <= 1e-3 * abs(value):
            return x + step
        history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
        curvature = new_curvature
        step = None
    return x
