"""A linear-chain conditional random field (CRF) with binary labels."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission score ``features @ weights`` for label 1 and ``transitions[a, b]`` from ``a`` to ``b``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence ``features[offsets[i]:offsets[i + 1]]``. Ties resolve to label 0."""
        scores = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(scores)
        for start, stop in pairwise(np.unique(offsets).tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : stop]:
                backpointers.append(
                    (
                        best_1 + trans_10 > best_0 + trans_00,
                        best_1 + trans_11 > best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + score,
                )
            label = labels[stop - 1] = best_1 > best_0
            for position in reversed(range(start, stop - 1)):
                label = labels[position] = backpointers[position - start][label]
        return np.array(labels, bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-position probabilities of label 1 and expected transition counts for equal-length sequences."""
        scores = np.clip(features @ self.weights, -50, 50)
        emission = np.stack([np.ones_like(scores), np.exp(scores)], axis=2)
        transition = np.exp(self.transitions)
        forward = emission.copy()
        backward = np.ones_like(emission)
        for step in range(1, emission.shape[1]):
            forward[:, step] *= _normalise(forward[:, step - 1]) @ transition
            backward[:, -1 - step] = (
                _normalise(backward[:, -step] * emission[:, -step]) @ transition.T
            )
        pair_probs = (
            forward[:, :-1, :, None]
            * transition
            * (emission * backward)[:, 1:, None, :]
        )
        pair_probs /= pair_probs.sum(axis=(2, 3), keepdims=True)
        return _normalise(forward * backward)[..., 1], pair_probs.sum(axis=(0, 1))

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        steps: int = 120,
        learning_rate: float = 0.3,
    ) -> Self:
        """Return the MAP model for equal-length labelled sequences, with a Gaussian prior centred on this model."""
        prior_mean = np.concatenate([self.weights, self.transitions.ravel()])
        observed = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        model = self
        params = prior_mean
        first_moment = 0.0
        second_moment = 0.0
        for step in range(1, steps + 1):
            probs, expected = model.marginals(features)
            gradient = np.concatenate(
                [np.tensordot(labels - probs, features, 2), observed - expected.ravel()]
            )
            gradient -= params - prior_mean
            # Adam update, with the learning rate decaying linearly to zero.
            first_moment = 0.8 * first_moment + 0.2 * gradient
            second_moment = 0.95 * second_moment + 0.05 * gradient**2
            direction = (
                first_moment
                / (1 - 0.8**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
            )
            params = params + learning_rate * (1 - step / steps) * direction
            model = type(self)(params[:-4], params[-4:].reshape(2, 2))
        return model


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
