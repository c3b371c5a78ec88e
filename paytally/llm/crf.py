"""A linear-chain conditional random field that tags each token as inside or outside a span.

Sequences are concatenated and processed as one batch. ``follows`` is a boolean mask marking the
tokens that belong to the same sequence as the previous token.
"""

from dataclasses import dataclass

import numpy as np

from paytally.llm.optimize import dot, minimize

_CONVERGENCE_TOLERANCE = 1e-10
_MAX_SCORE = 50


@dataclass(frozen=True)
class ChainCrf:
    """The parameters of a linear-chain CRF.

    Attributes:
        weights: Each feature's contribution to the emission score of the inside tag.
        transitions: Transition scores from the previous tag (row) to the next tag (column). The
            inside tag is 1.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        follows: np.ndarray,
        size: int,
        penalty: float,
    ) -> "ChainCrf":
        """Maximize the log-likelihood of ``tags`` minus the L2 term ``penalty * ||w||^2 / 2``.

        Args:
            features: One row of feature indices per token, each less than ``size``.
        """
        active_features, columns = np.unique(features, return_inverse=True)
        successors = np.flatnonzero(follows)
        transition_counts = np.bincount(
            2 * tags[successors - 1] + tags[successors], minlength=4
        )

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = params[4:][columns].sum(axis=1)
            inference = _ForwardBackward(scores, params[:4].reshape(2, 2), follows)
            nll = (
                inference.log_partition()
                - dot(scores, tags)
                - dot(params[:4], transition_counts)
            )
            errors = np.repeat(inference.marginals() - tags, features.shape[1])
            weight_grad = np.bincount(columns.ravel(), errors, len(active_features))
            return nll, np.append(
                inference.expected_transitions() - transition_counts, weight_grad
            )

        params = minimize(loss, 4 + len(active_features), penalty)
        weights = np.zeros(size, np.float32)
        weights[active_features] = params[4:]
        return cls(weights, params[:4].reshape(2, 2))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=1, dtype=np.float64)

    def marginals(self, scores: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of the inside tag, given its whole sequence."""
        return _ForwardBackward(scores, self.transitions, follows).marginals()


class _ForwardBackward:
    """Forward-backward inference. With two tags, a message is just the odds of the inside tag."""

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, follows: np.ndarray
    ):
        self._odds = np.exp(np.minimum(scores, _MAX_SCORE))
        self._beyond = np.maximum(scores - _MAX_SCORE, 0).sum()
        self._moves = np.exp(transitions)
        self._follows = follows
        self._continued = np.append(follows, False)[1:]
        self._from_left = _propagate_messages(self._odds, self._moves, follows)
        self._from_right = _propagate_messages(
            self._odds[::-1], self._moves.T, self._continued[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        odds = self._from_left * self._odds * self._from_right
        return odds / (1 + odds)

    def log_partition(self) -> float:
        odds = self._from_left * self._odds
        to_outside = self._moves[0, 0] + odds * self._moves[1, 0]
        return (
            np.log(np.where(self._continued, to_outside, 1 + odds)).sum() + self._beyond
        )

    def expected_transitions(self) -> np.ndarray:
        forward = (self._from_left * self._odds)[self._continued]
        backward = (self._odds * self._from_right)[self._follows]
        pairs = self._moves.reshape(4, 1) * [
            np.ones_like(forward),
            backward,
            forward,
            forward * backward,
        ]
        return (pairs / pairs.sum(axis=0)).sum(axis=1)


def _propagate_messages(
    odds: np.ndarray, potentials: np.ndarray, follows: np.ndarray
) -> np.ndarray:
    """Compute each token's odds of the inside tag given the preceding tokens in its sequence.

    The recurrence is applied to all tokens at once, then reapplied wherever the previous message
    changed. This converges to the result of a per-token loop in a few passes instead of millions.
    """
    messages = np.ones(len(odds))
    follows = np.append(follows, False)
    pending = np.flatnonzero(follows)
    while pending.size:
        prev_odds = odds[pending - 1] * messages[pending - 1]
        updated = (potentials[0, 1] + prev_odds * potentials[1, 1]) / (
            potentials[0, 0] + prev_odds * potentials[1, 0]
        )
        changed = np.abs(updated - messages[pending]) > _CONVERGENCE_TOLERANCE * updated
        messages[pending] = updated
        pending = pending[changed] + 1
        pending = pending[follows[pending]]
    return messages
