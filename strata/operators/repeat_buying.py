"""Expected future purchases, by a model of buying and dropping out.

While active, a customer buys at a rate of their own; after each purchase they leave
for good with a chance of their own.  Rates follow a gamma and chances a beta
distribution over all customers (the BG/NBD model of Fader, Hardie and Lee, 2005).
The four parameters are those under which the observed histories are most
likely.  A history is summed up by the number of repeat purchases, the time of the last
one and the customer's age, both since the first purchase.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import lgamma

import numpy as np

STARTS = (0.5, 5.0, 0.5, 5.0)
NODES = 200  # of the sum that stands for an integral over dropout chances


def _lgamma(values: np.ndarray) -> np.ndarray:
    distinct, place = np.unique(values, return_inverse=True)
    return np.array([lgamma(v) for v in distinct])[place]


@dataclass(frozen=True)
class RepeatBuying:
    """Shape and scale of the buying rates, and the two shapes of the dropout chances."""

    r: float
    alpha: float
    a: float
    b: float

    def _weights(self, repeats: np.ndarray, last: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihoods, up to a common term, of having stayed and of having left after the last purchase."""
        stayed = -(self.r + repeats) * np.log(self.alpha + age)
        left = np.log(self.a / np.maximum(self.b + repeats - 1, 1e-9)) - (self.r + repeats) * np.log(self.alpha + last)
        return stayed, np.where(repeats > 0, left, -np.inf)

    def likelihood(self, repeats: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
        """Log-likelihood of each history."""
        common = (_lgamma(self.r + repeats) - lgamma(self.r) + self.r * np.log(self.alpha) + lgamma(self.a + self.b)
                  + _lgamma(self.b + repeats) - lgamma(self.b) - _lgamma(self.a + self.b + repeats))
        return common + np.logaddexp(*self._weights(repeats, last, age))

    def expected(self, repeats: np.ndarray, last: np.ndarray, age: np.ndarray, ahead: float) -> np.ndarray:
        """Expected purchases within the time ``ahead``, for each history."""
        stayed, left = self._weights(repeats, last, age)
        active = 1 / (1 + np.exp(np.minimum(left - stayed, 700)))
        # Dropout chances p = s ** (1 / a), with s in equal steps of its cube root: dense where p is small.
        v = (np.arange(NODES) + 0.5) / NODES
        p = np.maximum(v ** (3 / self.a), 1e-12)
        weight = 2 * np.log(v) + (self.b + repeats[:, None] - 1) * np.log1p(-np.minimum(p, 1 - 1e-12))
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        start = (self.alpha + age)[:, None]
        bought = -np.expm1(-(self.r + repeats[:, None]) * np.log1p(p * ahead / start)) / p
        return active * (bought * weight).sum(axis=1) / weight.sum(axis=1)

    @classmethod
    def fit(cls, repeats: np.ndarray, last: np.ndarray, age: np.ndarray, customers: np.ndarray) -> RepeatBuying:
        """The most likely model of histories that so many ``customers`` share each.

        Each parameter in turn is raised or lowered by a factor as long as that helps;
        then the factor shrinks.
        """
        logs, factor = np.log(STARTS), 1.0
        score = lambda at: float(customers @ cls(*np.exp(at)).likelihood(repeats, last, age))
        best = score(logs)
        while factor > 0.01:
            before = best
            for step in factor * np.concatenate([np.eye(4), -np.eye(4)]):
                tried = np.clip(logs + step, -7, 7)
                if (now := score(tried)) > best:
                    logs, best = tried, now
            if best - before <= 1e-6 * abs(before):
                factor /= 2
        return cls(*map(float, np.exp(logs)))
