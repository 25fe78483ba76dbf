"""The lending policy: credit tiers, rate premiums, limits and the manual-review scorecard."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column

# A policy parameter: either a constant, or a Column that supplies a per-row value.
type Lever = float | Column

DEFAULT_INCOME_TYPE = "W2"


@dataclass(frozen=True)
class Tier:
    """An inclusive credit score range with its rate premium and DTI and LTV limits."""

    name: str
    min_score: int
    max_score: int
    premium: float
    max_dti: float
    max_ltv: float


@dataclass(frozen=True)
class PremiumSchedule:
    """A step function of (inclusive ceiling, premium) pairs; ``beyond`` applies above the last."""

    steps: tuple[tuple[float, float], ...]
    beyond: float

    def __post_init__(self) -> None:
        ceilings = [ceiling for ceiling, _ in self.steps]
        premiums = [premium for _, premium in self.steps] + [self.beyond]
        if ceilings != sorted(set(ceilings)) or premiums != sorted(premiums):
            raise ValueError(
                "a ladder's ceilings must rise and its premiums must not fall"
            )


@dataclass(frozen=True)
class ReviewRules:
    """Thresholds and weights for scoring a request's strengths and concerns in manual review."""

    workable_score: int = 600
    stable_job_months: int = 24
    adequate_job_months: int = 12
    savings_share: float = 0.20
    co_applicant_score: int = 680
    manageable_ltv: float = 1.10
    low_score: int = 570
    elevated_dti: float = 0.50
    borderline_dti: float = 0.43
    new_job_months: int = 6
    high_ltv: float = 1.20
    concern_weight: float = 1.5
    min_override_score: int = 540
    approve_scorecard: float = 2.0
    counter_scorecard: float = 0.0


@dataclass(frozen=True)
class Policy:
    """Underwriting configuration. The defaults define the standard policy.

    Rates and premiums are annual, expressed as fractions. ``payment_cap`` is the maximum payment as
    a share of monthly income. ``dti_shift`` and ``ltv_shift`` offset every tier's limits.
    ``min_counter_share`` is the minimum counter-offer as a share of the requested amount.
    """

    tiers: tuple[Tier, ...] = (
        Tier("Super Prime", 720, 850, premium=0.0, max_dti=0.50, max_ltv=1.20),
        Tier("Prime", 680, 719, premium=0.02, max_dti=0.48, max_ltv=1.20),
        Tier("Near Prime", 620, 679, premium=0.06, max_dti=0.43, max_ltv=1.15),
        Tier("Subprime", 550, 619, premium=0.12, max_dti=0.38, max_ltv=1.10),
        Tier("Deep Subprime", 300, 549, premium=0.19, max_dti=0.33, max_ltv=1.05),
    )
    base_rate: Lever = 0.055
    payment_cap: Lever = 0.15
    min_score: Lever = 500
    dti_shift: Lever = 0.0
    ltv_shift: Lever = 0.0
    default_term: int = 60
    term_premiums: tuple[tuple[int, float], ...] = (
        (36, 0.0),
        (48, 0.0025),
        (60, 0.005),
        (72, 0.0075),
        (84, 0.01),
    )
    other_term_premium: float = 0.01
    ltv_premiums: PremiumSchedule = PremiumSchedule(
        ((1.00, 0.0), (1.10, 0.005), (1.20, 0.0075)), beyond=0.015
    )
    age_premiums: PremiumSchedule = PremiumSchedule(
        ((2, 0.0), (4, 0.005), (6, 0.01), (8, 0.015)), beyond=0.025
    )
    min_counter_share: float = 0.80
    review: ReviewRules = ReviewRules()

    def __post_init__(self) -> None:
        if not self.tiers or len(set(self.tier_names)) < len(self.tiers):
            raise ValueError("a policy needs tiers, each with a name of its own")
        for higher_tier, lower_tier in zip(self.tiers, self.tiers[1:]):
            if lower_tier.max_score >= higher_tier.min_score:
                raise ValueError(
                    f"tier {lower_tier.name!r} must lie wholly below {higher_tier.name!r}"
                )

    @property
    def tier_names(self) -> tuple[str, ...]:
        """Tier names in descending credit score order, which is the order used in reports."""
        return tuple(tier.name for tier in self.tiers)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "Policy":
        """Build a policy from parsed JSON. Omitted settings use their default values."""
        kwargs = dict(settings)
        if "tiers" in kwargs:
            kwargs["tiers"] = tuple(Tier(**tier) for tier in kwargs["tiers"])
        if "term_premiums" in kwargs:
            kwargs["term_premiums"] = tuple(map(tuple, kwargs["term_premiums"]))
        for name in {"ltv_premiums", "age_premiums"} & kwargs.keys():
            kwargs[name] = PremiumSchedule(
                tuple(map(tuple, kwargs[name]["steps"])), kwargs[name]["beyond"]
            )
        if "review" in kwargs:
            kwargs["review"] = ReviewRules(**kwargs["review"])
        return cls(**kwargs)


STANDARD_POLICY = Policy()

# Default decision date. Vehicle age, and therefore the rate, depends on this date, so it is fixed
# rather than read from the system clock: a rerun in a later year must produce the same decisions.
STANDARD_AS_OF = date(2025, 6, 30)
