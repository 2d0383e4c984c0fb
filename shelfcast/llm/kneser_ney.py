"""Per-class bigram language models with interpolated Kneser-Ney smoothing."""

import numpy as np

from shelfcast.llm.words import find_sorted_indices

DISCOUNT = 0.75


class KneserNey:
    """One bigram model per class over token ids ``0 .. size - 1`` (Chen and Goodman 1998).

    Each class backs off from its bigram counts to its continuation counts, and then to continuation
    counts pooled across all classes. A token unseen in one class therefore still gets a probability
    from the pooled counts. ``counts`` has one row per distinct bigram in ``prev_ids`` and
    ``next_ids``, and one column per class.
    """

    def __init__(
        self, size: int, prev_ids: np.ndarray, next_ids: np.ndarray, counts: np.ndarray
    ):
        def sum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.stack(
                [np.bincount(keys, column, size) for column in values.T], axis=1
            )

        seen = counts > 0
        pooled = sum_by_key(next_ids, seen.any(axis=1, keepdims=True)) + 1
        continuations = sum_by_key(next_ids, seen)
        class_probs, backoff_mass = _discount_counts(
            continuations, seen.sum(axis=0), (continuations > 0).sum(axis=0)
        )
        self._lower = class_probs + backoff_mass * pooled / pooled.sum()

        totals = sum_by_key(prev_ids, counts)
        bigram_probs, _ = _discount_counts(counts, totals[prev_ids], 0)
        _, self._backoff = _discount_counts(0, totals, sum_by_key(prev_ids, seen))
        order = np.argsort(prev_ids * size + next_ids)
        self._size = size
        self._pairs = (prev_ids * size + next_ids)[order]
        # The trailing row of zeros is used for bigrams unseen in every class.
        self._direct = np.vstack([bigram_probs[order], np.zeros(counts.shape[1])])

    def log_probabilities(
        self, prev_ids: np.ndarray, next_ids: np.ndarray
    ) -> np.ndarray:
        """Return ``log P(next | prev)`` with one row per bigram and one column per class."""
        bigram_indices = find_sorted_indices(
            self._pairs, prev_ids * self._size + next_ids
        )
        bigram_probs = self._direct.take(bigram_indices, axis=0)
        backoff_probs = self._backoff.take(prev_ids, axis=0) * self._lower.take(
            next_ids, axis=0
        )
        return np.log(bigram_probs + backoff_probs)


def _discount_counts(
    counts, totals: np.ndarray, num_types
) -> tuple[np.ndarray, np.ndarray]:
    """Return discounted probabilities and the backoff mass, which is 1 where the total is zero."""
    divisor = np.maximum(totals, 1)
    backoff_mass = np.where(totals, DISCOUNT * num_types / divisor, 1)
    return np.maximum(counts - DISCOUNT, 0) / divisor, backoff_mass
