"""Radius search configuration and the output schema for its guesses."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column

from basketcover.errors import require_at_least

GUESS_COLUMNS = [
    "guess_no int",
    "initial_radius double",
    "radius double",
    "uncovered_weight bigint",
    "centers array<struct<point_id: bigint, features: array<double>, covered_weight: bigint>>",
]


def ball_factors(alpha: float) -> tuple[float, float]:
    """Return the small and large ball radius multipliers; ``alpha`` allows for coreset error."""
    return 1 + 2 * alpha, 3 + 4 * alpha


class InitialRadiusStrategy(Enum):
    """Strategy for choosing the initial search radius.

    The search starts at half the smallest positive distance among the first k + z + 1 points. It
    starts at 0 if there is no such distance, and in the cases described by each member's value.
    """

    POSITIVE = "in no other case"
    ZERO_IF_REPEATED = "if two of those points coincide"
    LOWER_BOUND = (
        "if two of them coincide or there are fewer, as the optimum may then be 0"
    )

    def is_zero(
        self, has_duplicates: bool | Column, too_few_points: bool | Column
    ) -> bool | Column:
        check_duplicates = self is not InitialRadiusStrategy.POSITIVE
        check_count = self is InitialRadiusStrategy.LOWER_BOUND
        return (has_duplicates & check_duplicates) | (too_few_points & check_count)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a search with at most ``k`` centers and ``z`` uncovered weight.

    ``alpha`` is 0 for raw points.
    """

    k: int
    z: int
    alpha: float = 0
    first_guess: InitialRadiusStrategy = InitialRadiusStrategy.ZERO_IF_REPEATED

    def __post_init__(self):
        require_at_least(1, k=self.k)
        require_at_least(0, z=self.z, alpha=self.alpha)

    @property
    def prefix(self) -> int:
        """Number of points needed to guarantee that two share a center in any solution."""
        return self.k + self.z + 1
