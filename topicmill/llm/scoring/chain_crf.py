"""A binary linear-chain conditional random field (CRF), vectorised across sequences."""

from dataclasses import dataclass

import numpy as np

from topicmill.llm.scoring.training import minimise, sigmoid
from topicmill.llm.support.arrays import positions_in_row


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores ``features @ weights`` per label 1 and ``transitions[a, b]`` per a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        penalty: float,
    ) -> "ChainCrf":
        """Maximise the conditional likelihood of labelled sequences with an L2 ``penalty``."""
        non_first = np.flatnonzero(positions_in_row(bounds))
        last_indices = bounds[1:][np.diff(bounds) > 0] - 1
        transition_counts = np.bincount(
            2 * labels[non_first - 1] + labels[non_first], minlength=4
        )
        observed = np.concatenate([transition_counts, labels @ features])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            transitions = params[:4].reshape(2, 2)
            emissions = features @ params[4:]
            forward, backward = _forward_backward(emissions, transitions, bounds)
            # The normaliser factorises over each step's contribution to the weight of label 0.
            log_normaliser = np.logaddexp(0, forward[last_indices]).sum() + np.sum(
                np.logaddexp(
                    transitions[0, 0], forward[non_first - 1] + transitions[1, 0]
                )
            )
            marginals = sigmoid(forward + backward - emissions)
            expected_transitions = _expected_transition_counts(
                forward[non_first - 1], marginals[non_first], transitions
            )
            expected = np.concatenate([expected_transitions, marginals @ features])
            loss = log_normaliser - params @ observed + penalty * (params @ params) / 2
            return loss, expected - observed + penalty * params

        best_params = minimise(objective, np.zeros(len(observed)))
        return cls(best_params[4:], best_params[:4].reshape(2, 2))

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        emissions = features @ self.weights
        forward, backward = _forward_backward(emissions, self.transitions, bounds)
        return sigmoid(forward + backward - emissions)


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds of label 1. Both include its emission."""
    backward = _forward(emissions[::-1], transitions.T, bounds[-1] - bounds[::-1])[::-1]
    return _forward(emissions, transitions, bounds), backward


def _forward(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    (t00, t01), (t10, t11) = transitions
    log_odds = emissions.astype(float)
    positions, ends = bounds[:-1] + 1, bounds[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        previous = log_odds[positions - 1]
        log_odds[positions] += np.logaddexp(t01, previous + t11) - np.logaddexp(
            t00, previous + t10
        )
        positions = positions + 1
    return log_odds


def _expected_transition_counts(
    prev_log_odds: np.ndarray, marginals: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute expected transition counts from source forward log-odds and target marginals."""
    target_probs = np.stack([1 - marginals, marginals])
    from_one = target_probs * sigmoid(
        prev_log_odds + (transitions[1] - transitions[0])[:, None]
    )
    return np.concatenate([(target_probs - from_one).sum(axis=1), from_one.sum(axis=1)])
