"""Online learning components of the context mixing model.

Every prediction is the log odds of a bit's actual value. All stages are odd functions of their inputs and their
gates are symmetric in the two bit values, so the two probabilities always sum to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

# Additive smoothing applied to both counts of a predictor.
PRIOR_COUNT = 0.4
# A context's count bucket is the number of these thresholds that its count reaches.
CONTEXT_COUNT_THRESHOLDS = (1, 4, 32)
GATES = 8 * (len(CONTEXT_COUNT_THRESHOLDS) + 1) ** 2
# The probability map has one gain per integer value of log odds.
MAP_KNOTS = 12

MINIBATCH_GRAMS = 256
MIN_TRAINING_STEPS = 200
LEARNING_RATE = 0.05

# Within a text, the final mixer updates its weights after every step of this many bytes.
STEP_BYTES = 128
ADAPTATION_RATE = 0.3
TEXTS_PER_BATCH = 64


class Mixer:
    """Gated mixing weights followed by a probability map.

    Predictors are passed as two count arrays indexed by order, n-gram and bit: `actual_counts` for the bit's actual
    value and `opposite_counts` for the opposite value.
    """

    def __init__(self, n_predictors: int):
        self._weight_count = n_predictors * GATES
        initial_params = [
            np.full(self._weight_count, 1 / n_predictors),
            np.ones(MAP_KNOTS + 1),
        ]
        self.parameters = np.concatenate(initial_params, dtype=np.float32)
        self._squared_gradients = np.ones_like(self.parameters)

    def opinions(
        self, actual_counts: np.ndarray, opposite_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final mixer's inputs: the calibrated mixture and the shortest context's prediction."""
        inputs, _, mixed = self._mix(actual_counts, opposite_counts)
        return mixed * self._gain(mixed)[0], inputs[0]

    def learn(
        self,
        actual_counts: np.ndarray,
        opposite_counts: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Take one AdaGrad step on the weighted coding cost of the n-grams."""
        inputs, indices, mixed = self._mix(actual_counts, opposite_counts)
        gain, knot, frac = self._gain(mixed)
        error = weights[:, None] / (1 + np.exp(np.minimum(mixed * gain, 60)))
        gain_grad = error * mixed
        terms = (
            (indices, inputs * (error * gain)),
            (knot, gain_grad * (1 - frac)),
            (knot + 1, gain_grad * frac),
        )
        gradient = sum(
            np.bincount(index.ravel(), term.ravel(), len(self.parameters))
            for index, term in terms
        )
        self._squared_gradients += gradient**2
        self.parameters += LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)

    @staticmethod
    def lessons(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shuffled minibatches of row indices and weights, repeating frequent n-grams so no weight exceeds 1."""
        relative_counts = counts / counts.mean()
        repeats = np.ceil(relative_counts).astype(np.int64)
        indices = np.repeat(np.arange(len(counts)), repeats)
        weights = relative_counts / repeats
        n_batches = math.ceil(len(indices) / MINIBATCH_GRAMS)
        rng = np.random.default_rng(0)
        for _ in range(math.ceil(MIN_TRAINING_STEPS / n_batches)):
            for batch in np.array_split(rng.permutation(indices), n_batches):
                yield batch, weights[batch]

    def _mix(
        self, actual_counts: np.ndarray, opposite_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mix predictions, gated by the bit's position in its byte and the two longest contexts' count buckets."""
        inputs = np.log((actual_counts + PRIOR_COUNT) / (opposite_counts + PRIOR_COUNT))
        totals = actual_counts[-2:] + opposite_counts[-2:]
        shorter, longest = sum(
            (totals >= threshold).view(np.uint8)
            for threshold in CONTEXT_COUNT_THRESHOLDS
        )
        gate = (
            shorter * (len(CONTEXT_COUNT_THRESHOLDS) + 1) + longest
        ) * 8 + np.arange(8)
        indices = gate + GATES * np.arange(len(inputs))[:, None, None]
        return inputs, indices, (self.parameters[indices] * inputs).sum(axis=0)

    def _gain(self, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the map's linearly interpolated gain, the lower knot's index and the fractional offset from it."""
        frac, int_part = np.modf(np.minimum(np.abs(mixed), MAP_KNOTS - 1))
        knot = self._weight_count + int_part.astype(np.int64)
        return (
            self.parameters[knot] * (1 - frac) + self.parameters[knot + 1] * frac,
            knot,
            frac,
        )


def adaptive_coding_cost(
    logits: np.ndarray, ngram_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each text's coding cost under an adaptive mixer that starts with all weight on the first predictor.

    `logits` is indexed by predictor, distinct n-gram and bit. `ngram_ids` holds the n-gram of each byte. Texts start
    at `offsets`, which must be multiples of `STEP_BYTES`. Texts of similar length are batched together.
    """
    steps = ngram_ids.reshape(-1, STEP_BYTES)
    starts = offsets[:-1] // STEP_BYTES
    lengths = np.diff(offsets) // STEP_BYTES
    bits = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths)
    for batch_start in range(0, len(lengths), TEXTS_PER_BATCH):
        batch = longest_first[batch_start : batch_start + TEXTS_PER_BATCH]
        weights = np.zeros((len(logits), len(batch), 1), np.float32)
        weights[0] = 1
        for step in range(lengths[batch[0]]):
            batch = batch[lengths[batch] > step]
            weights = weights[:, : len(batch)]
            inputs = logits.take(steps[starts[batch] + step], axis=1).reshape(
                len(logits), len(batch), -1
            )
            odds_against = np.exp(np.minimum((-weights * inputs).sum(axis=0), 60))
            inverse_prob = 1 + odds_against
            bits[batch] += np.log2(inverse_prob).sum(axis=1)
            gradient = np.einsum("otb,tb->ot", inputs, odds_against / inverse_prob)
            weights += gradient[:, :, None] * (ADAPTATION_RATE / (8 * STEP_BYTES))
    return bits
