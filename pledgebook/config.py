"""Lending policy and run settings.

All thresholds are defined in :class:`Policy`. A JSON file with any subset of its fields overrides
the defaults, so a rule can be changed without a release.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date, datetime, time, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

from pledgebook.errors import ConfigError


@dataclass(frozen=True)
class FactorBand:
    """The discount for inspection factor values between ``low`` and ``high``, inclusive.

    A bound of ``None`` means unbounded. If bands overlap, the last one takes precedence.
    ``weight`` applies to the whole factor unless overridden by :attr:`Policy.factor_weights`.
    """

    factor_id: str
    low: int | None
    high: int | None
    discount: Decimal
    weight: Decimal = Decimal(1)


# Default bands for body condition, paint thickness, mileage and number of owners.
DEFAULT_FACTOR_BANDS = (
    FactorBand("body", 1, 1, Decimal("0")),
    FactorBand("body", 2, 2, Decimal("-0.03")),
    FactorBand("body", 3, 3, Decimal("-0.07")),
    FactorBand("body", 4, 4, Decimal("-0.15")),
    FactorBand("body", 5, 5, Decimal("-0.20")),
    FactorBand("thickness", None, 199, Decimal("0")),
    FactorBand("thickness", 200, 400, Decimal("-0.05")),
    FactorBand("thickness", 401, None, Decimal("-0.15")),
    FactorBand("mileage", None, 79_999, Decimal("0")),
    FactorBand("mileage", 80_000, 150_000, Decimal("-0.05")),
    FactorBand("mileage", 150_001, None, Decimal("-0.10")),
    FactorBand("owners", 1, 1, Decimal("0")),
    FactorBand("owners", 2, 2, Decimal("-0.03")),
    FactorBand("owners", 3, None, Decimal("-0.07")),
)


@dataclass(frozen=True)
class Policy:
    """Lending rules. Offsets are days since a loan's due date, negative before it is due."""

    # Start offset of each status after "active".
    attention_from: int = -6
    overdue_from: int = 2
    premarketing_from: int = 16
    realization_from: int = 32
    # Offset from which a loan without a priced inspection is added to the work list.
    inspection_due_from: int = 11
    # Days into realization on which to check the price, reduce it, and review offers.
    milestone_days: tuple[int, int, int] = (7, 14, 30)

    # Minimum sale price without approval, as a fraction of the principal, per liquidity class.
    floor_shares: Mapping[str, Decimal] = field(
        default_factory=lambda: {"green": Decimal("0.85"), "yellow": Decimal("0.90")}
    )
    depreciation_per_10_days: Decimal = Decimal("0.01")
    advised_cut: Decimal = Decimal("0.05")

    # Flat-rate candidate for the penalty rule, in percent: a daily penalty and a one-time fine.
    flat_penalty_percent: Decimal = Decimal("0.3")
    flat_fine_percent: Decimal = Decimal("2.5")

    # Ledger operation codes that renew a loan.
    renewal_codes: tuple[int, ...] = (0,)

    factor_bands: tuple[FactorBand, ...] = DEFAULT_FACTOR_BANDS
    # Discount multiplier per factor, applied to both configured and imported bands.
    factor_weights: Mapping[str, Decimal] = field(default_factory=dict)
    # Factors that block an inspection form when checked. "not_running" always blocks it.
    stop_factors: tuple[str, ...] = ()
    min_photos: int = 4
    max_photos: int = 12
    photo_types: tuple[str, ...] = ("inspection", "parking", "listing")

    # Flag a make for review if its first offers average below this fraction of the sale price.
    first_offer_threshold: float = 0.85
    # Thresholds on unredeemed share or median days to sell that classify a model as yellow or red.
    yellow_share: float = 0.10
    red_share: float = 0.25
    yellow_days: int = 30
    red_days: int = 60
    # Target maximum share of loans on red models, among loans whose model has a liquidity class.
    illiquid_target: Decimal = Decimal("0.10")

    stale_after_hours: int = 26
    digest_time_utc: time = time(3, 5)
    card_url: str = "/loan?id="

    def __post_init__(self) -> None:
        starts = [start for _, start in self.stages]
        checks = {
            "status offsets must rise": starts == sorted(set(starts)),
            "milestone_days must be three rising, positive numbers": (
                len(self.milestone_days) == 3
                and 0
                < self.milestone_days[0]
                < self.milestone_days[1]
                < self.milestone_days[2]
            ),
            "renewal_codes must not be empty": len(self.renewal_codes) > 0,
            "first_offer_threshold must lie between 0 and 1": 0
            < self.first_offer_threshold
            < 1,
            "0 < yellow_share < red_share <= 1 must hold": (
                0 < self.yellow_share < self.red_share <= 1
            ),
            "0 < yellow_days < red_days must hold": 0
            < self.yellow_days
            < self.red_days,
            "illiquid_target must lie between 0 and 1": 0 <= self.illiquid_target <= 1,
            "weights must lie between -99 and 99": all(
                abs(w) <= 99 for w in self.weights.values()
            ),
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ConfigError("; ".join(errors))

    @property
    def stages(self) -> list[tuple[str, int]]:
        """Each status after ``active`` with its start offset, in lifecycle order."""
        return [
            ("attention", self.attention_from),
            ("overdue", self.overdue_from),
            ("premarketing", self.premarketing_from),
            ("realization", self.realization_from),
        ]

    @property
    def weights(self) -> dict[str, Decimal]:
        """Configured weights by factor ID. Unlisted factors default to 1."""
        band_weights = {
            band.factor_id: band.weight
            for band in self.factor_bands
            if band.weight != 1
        }
        return {**band_weights, **self.factor_weights}

    @property
    def milestone_offsets(self) -> list[int]:
        """The three realization milestones as offsets from the due date."""
        return [self.realization_from + days for days in self.milestone_days]

    @classmethod
    def from_file(cls, path: str | Path) -> Policy:
        """Load policy overrides from a JSON file. Unknown keys are rejected to catch typos."""
        try:
            overrides = json.loads(
                Path(path).read_text(encoding="utf-8"), parse_float=Decimal
            )
        except (OSError, ValueError) as exc:
            raise ConfigError(f"cannot read the policy in {path}: {exc}") from exc
        unknown_keys = overrides.keys() - {setting.name for setting in fields(cls)}
        if unknown_keys:
            raise ConfigError(
                f"unknown policy settings in {path}: {sorted(unknown_keys)}"
            )
        return cls(
            **{
                name: _parse_policy_value(name, value)
                for name, value in overrides.items()
            }
        )


def _parse_policy_value(name: str, value: Any) -> Any:
    """Convert a JSON value to the type of the named policy field."""
    field_type = type(getattr(Policy(), name))
    if field_type is int and not isinstance(value, int):
        raise ConfigError(f"{name} must be a whole number, not {value!r}")
    if field_type is tuple and not isinstance(value, list):
        raise ConfigError(f"{name} must be a list, not {value!r}")
    try:
        if name == "factor_bands":
            return tuple(FactorBand(**band) for band in value)
        return time.fromisoformat(value) if field_type is time else field_type(value)
    except (ArithmeticError, TypeError, ValueError) as exc:
        raise ConfigError(f"{name} cannot be {value!r}: {exc}") from exc


@dataclass(frozen=True)
class Settings:
    """Configuration for a single job run.

    Attributes:
        run_time: Logical time of the run. No job reads the wall clock, so any day can be replayed.
        policy: The lending rules.
        warehouse_dir: Directory where jobs commit their tables. If unset, they write to a new
            scratch directory, making the run a dry run.
        landing_dir: Directory containing ``agent/``, ``inbox/``, ``probe/`` and ``config/``.
            If unset, files are read from the ``landing_lines`` table.
        stream_interval: Streaming trigger interval, such as ``"1 minute"``. If unset, a stream
            processes all available input and stops.
        files_per_batch: Maximum number of input files per micro-batch.
    """

    run_time: datetime
    policy: Policy = field(default_factory=Policy)
    warehouse_dir: str | None = None
    landing_dir: str | None = None
    stream_interval: str | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ConfigError("run_time needs a time zone")

    @property
    def business_date(self) -> date:
        """The UTC date of the run."""
        return self.run_time.astimezone(timezone.utc).date()
