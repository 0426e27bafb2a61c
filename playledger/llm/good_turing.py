"""Good-Turing discounts and exactly normalizing weights for Katz backoff (Katz, 1987)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Counts above this are considered reliable and get only the minimum discount.
MAX_DISCOUNTED = 5
# Discount applied even to reliable counts, so that unseen words have nonzero probability in every context.
MIN_DISCOUNT_MASS = 0.01


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts that reserve probability mass for unseen words.

    ``losses[r]`` is the amount subtracted from a count of r. The last value applies to all higher counts.
    """

    losses: tuple[float, ...]

    @classmethod
    def estimate(cls, counts_of_counts: Mapping[int, int]) -> "Discounts":
        """Estimate discounts from the number of distinct n-grams that occur r times, for each r.

        If the data is too sparse or noisy to give a ratio between 0 and 1, r gets the minimum discount.
        """
        mass = [r * counts_of_counts.get(r, 0) for r in range(MAX_DISCOUNTED + 2)]
        discounts = [0.0] + [MIN_DISCOUNT_MASS] * (MAX_DISCOUNTED + 1)
        for r in range(1, MAX_DISCOUNTED + 1):
            if mass[r] and mass[r + 1] and mass[1] > mass[-1]:
                correction = mass[-1] / mass[1]
                ratio = (mass[r + 1] / mass[r] - correction) / (1 - correction)
                discounts[r] = r * (1 - ratio) if 0 < ratio < 1 else MIN_DISCOUNT_MASS
        return cls(tuple(discounts))

    def lost(self, counts: np.ndarray) -> np.ndarray:
        """Return the amount discounted from each count."""
        return np.take(self.losses, counts, mode="clip")

    def probabilities(self, counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
        """Return the discounted counts divided by their totals, or 0 for unseen n-grams."""
        return (counts - self.lost(counts)) / np.maximum(totals, 1)


def backoff_weights(
    totals: np.ndarray, discount_mass: np.ndarray, lower_order_mass: np.ndarray
) -> np.ndarray:
    """Compute the backoff weight for the unseen words of each context.

    ``discount_mass`` is the total discounted from the context's counts, and ``lower_order_mass`` is the
    probability of its seen words under the next lower-order model. The weight redistributes the discount mass
    over the rest of the lower-order distribution, so the probabilities sum to 1.
    """
    return discount_mass / totals / (1 - lower_order_mass)
