"""Default query settings."""

from dataclasses import replace
from datetime import datetime, timezone
from decimal import Decimal

from pledgebook.config import Policy, Settings

# The default policy with a fixed run time, so that results are reproducible across days.
# All job output goes to a fresh scratch warehouse.
DRY_RUN_SETTINGS = Settings(run_time=datetime(2025, 6, 20, 2, tzinfo=timezone.utc))

# Dry-run settings with experimental factor weights: higher for body damage, lower for owners.
WEIGHTED_DRY_RUN_SETTINGS = replace(
    DRY_RUN_SETTINGS,
    policy=Policy(factor_weights={"body": Decimal("1.2"), "owners": Decimal("0.8")}),
)
