import json
from datetime import datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest

from pledgebook import FactorBand, Policy, Settings
from pledgebook.errors import ConfigError


def load_policy(tmp_path, **overrides) -> Policy:
    path = tmp_path / "policy.json"
    path.write_text(json.dumps(overrides))
    return Policy.from_file(path)


def test_policy_file_overrides_only_specified_settings(tmp_path):
    policy = load_policy(
        tmp_path,
        realization_from=40,
        floor_shares={"green": 0.8},
        digest_time_utc="04:30",
        factor_bands=[{"factor_id": "rust", "low": 1, "high": None, "discount": -0.1}],
    )
    assert policy.milestone_offsets == [47, 54, 70]
    assert policy.floor_shares == {"green": Decimal("0.8")}
    assert policy.digest_time_utc == time(4, 30)
    assert policy.factor_bands == (FactorBand("rust", 1, None, Decimal("-0.1")),)
    assert policy.overdue_from == Policy().overdue_from


def test_example_policy_file_matches_defaults():
    assert (
        Policy.from_file(Path(__file__).parents[1] / "policy.example.json") == Policy()
    )


@pytest.mark.parametrize(
    "values, complaint",
    [
        ({"overdue_form": 3}, "overdue_form"),
        ({"overdue_from": 20}, "must rise"),
        ({"overdue_from": 2.5}, "whole number"),
        ({"renewal_codes": []}, "renewal_codes"),
        ({"red_share": 0.05}, "red_share"),
        ({"stop_factors": "flooded"}, "must be a list"),
        ({"factor_bands": [{"factor": "rust"}]}, "factor_bands"),
    ],
)
def test_invalid_setting_raises_descriptive_error(tmp_path, values, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load_policy(tmp_path, **values)


def test_missing_policy_file_raises_config_error(tmp_path):
    with pytest.raises(ConfigError, match="nowhere.json"):
        Policy.from_file(tmp_path / "nowhere.json")


def test_business_date_is_utc_date_of_run_time():
    utc_plus_6 = timezone(timedelta(hours=6))
    assert (
        str(Settings(datetime(2025, 6, 20, 2, tzinfo=utc_plus_6)).business_date)
        == "2025-06-19"
    )
    with pytest.raises(ConfigError, match="time zone"):
        Settings(datetime(2025, 6, 20))
