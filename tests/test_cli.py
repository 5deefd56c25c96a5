"""Tests for CLI argument parsing and the job list in the README."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pledgebook import routines
from pledgebook.cli import build_parser
from pledgebook.operators.registry import SearchCriteria
from pledgebook.queries import get_all_queries, get_public_functions
from pledgebook.sources.inputs import CONTRACTS


def test_job_parameters_are_exposed_as_cli_options():
    def parse(*args):
        return build_parser().parse_args([*args, "--data", "book"])

    assert parse("alert_catch_up", "--first-day", "2025-06-01").first_day == date(
        2025, 6, 1
    )
    assert parse(
        "renewal_discovery_report", "--renewal-codes", "0", "3"
    ).renewal_codes == [0, 3]
    assert parse("chain_length_capped").cap == 10
    searches = parse(
        "registry_search", "--searches", '{"name": "big", "min_amount": 0.1}'
    ).searches
    assert searches == [SearchCriteria("big", min_amount=Decimal("0.1"))]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    jobs = [*get_all_queries(), *get_public_functions(routines)]
    assert [name for name in jobs if f"| `{name}` |" not in readme] == []
