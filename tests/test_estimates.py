"""Tests for sketches and models, using exact results or holdout data as no reference SQL exists."""

import random
from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pledgebook import Book, routines
from pledgebook.queries import inspections, portfolio
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.queries.statements import load_statement
from pledgebook.sources.inputs import ASSESSMENTS, CONTRACTS, OFFERS, OPERATIONS, TERMS
from pledgebook.sources.outputs import RISK_MODELS
from tests.support import (
    collect_by_key,
    connect_duckdb,
    inspection,
    loan,
    collect_dicts,
    run,
    collect_sorted_tuples,
)

FACTORS = ["body", "thickness", "mileage", "owners"]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, spark, sample_books, tmp_path):
    settings = replace(DRY_RUN_SETTINGS, warehouse_dir=str(tmp_path))
    return Book(spark, str(sample_books / request.param), settings)


def test_approx_distinct_contract_count_is_within_five_percent(sample):
    operations = connect_duckdb(sample.data_dir).sql(
        """SELECT op_vid, deposit_id,
            unnest([strftime(op_date, '%Y-%m'), strftime(op_date, '%Y'), 'all']) AS period
        FROM raw_operations WHERE op_vid + deposit_id IS NOT NULL AND op_date IS NOT NULL"""
    )
    exact_counts = operations.aggregate(
        "op_vid, period, count(*), count(DISTINCT deposit_id)"
    ).fetchall()
    expected = [
        (*row, pytest.approx(count, rel=0.05, abs=2))
        for *row, count in sorted(exact_counts)
    ]
    assert (
        collect_sorted_tuples(run(portfolio.approx_contracts_per_operation, sample))
        == expected
    )

    month_range = {"first_month": date(2024, 1, 15), "last_month": date(2024, 12, 1)}
    expected_2024 = [
        (code, *counts) for code, period, *counts in expected if period == "2024"
    ]
    assert (
        collect_sorted_tuples(run(routines.estimate_contracts, sample, **month_range))
        == expected_2024
    )


def test_quantile_rank_error_is_within_half_a_percent(sample):
    contracts = connect_duckdb(sample.data_dir).sql(load_statement("contracts"))
    measures_pdf = contracts.select(
        "coalesce(filial_id::VARCHAR, 'none') AS branch, deposit_sum AS principal_cents, "
        "plan_close_date - contract_date AS term_days"
    ).df()
    quantiles = collect_sorted_tuples(run(portfolio.approx_portfolio_quantiles, sample))
    assert len(quantiles) == (measures_pdf.branch.nunique() + 1) * 2 * 4
    for branch, measure, pct, count, estimate in quantiles:
        branch_pdf = (
            measures_pdf
            if branch == "all"
            else measures_pdf[measures_pdf.branch == branch]
        )
        values = sorted(branch_pdf[measure].dropna())
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def compute_roc_auc(scores, labels) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_risk_model_meets_holdout_auc_and_saved_model_reproduces_scores(sample):
    scored_df = run(portfolio.nonredemption_risk_model, sample)
    contracts = connect_duckdb(sample.data_dir).sql(load_statement("contracts"))
    ltv_baseline = contracts.select(
        "contract_id, coalesce(deposit_sum / nullif(subject_price, 0), -1) AS loan_to_value"
    )
    loans_pdf = scored_df.toArrow().to_pandas().merge(ltv_baseline.df())
    train_pdf, holdout_pdf = (
        loans_pdf[loans_pdf.split == name] for name in ("train", "holdout")
    )

    holdout_auc = compute_roc_auc(holdout_pdf.risk, holdout_pdf.label)
    assert (
        holdout_auc
        >= compute_roc_auc(holdout_pdf.loan_to_value, holdout_pdf.label) - 0.03
    )
    assert train_pdf.risk.mean() == pytest.approx(train_pdf.label.mean(), abs=0.005)
    assert loans_pdf.risk.between(0, 1).all()
    [saved_model] = collect_dicts(sample.warehouse.read(RISK_MODELS))
    assert saved_model["holdout_auc"] == pytest.approx(holdout_auc, abs=0.005)
    assert collect_sorted_tuples(
        run(routines.score_risk, sample)
    ) == collect_sorted_tuples(scored_df)


def test_risk_scoring_works_after_session_uses_observation(spark, make_book):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    book = make_book(
        {CONTRACTS: [loan(n, contract_state=1 + n % 2) for n in range(20)]}
    )
    risk_scores = collect_sorted_tuples(
        run(portfolio.nonredemption_risk_model, book), "risk"
    )
    assert risk_scores == [(pytest.approx(0.5, abs=0.01),)] * 20


def test_holdout_labels_do_not_leak_into_training(make_book):
    contracts = [loan(n, contract_state=2 if n % 5 == 0 else 1) for n in range(20)]
    book = make_book({CONTRACTS: [*contracts, loan(20)]})
    assert (
        collect_sorted_tuples(run(portfolio.nonredemption_risk_model, book), "risk")
        == [(0.0,)] * 21
    )


def make_sales_book(make_book, discounts, prices):
    def make_factors(row):
        return [
            {"factor_id": factor_id, "discount": discount}
            for factor_id, discount in zip(FACTORS, row)
        ]

    assessments = [
        inspection(
            f"{age_days}-{n}",
            n,
            age_days,
            applied_factors=applied_factors,
            base_price=price,
        )
        for n, row in enumerate(discounts)
        for age_days, applied_factors, price in [
            (3, [], 500),
            (2, make_factors(row), 2_000),
            (1, None, None),
        ]
    ]
    offers = [
        {
            "offer_id": str(n),
            "contract_id": n,
            "decision": "accepted",
            "offer_amount": price,
        }
        for n, price in enumerate(prices)
    ]
    return make_book({ASSESSMENTS: assessments, OFFERS: offers})


def test_factor_weights_match_least_squares(make_book):
    rng = random.Random(4)
    discounts = [
        [Decimal(-rng.choice([0, 5, 15])) / 100 for _ in FACTORS] for _ in range(200)
    ]
    prices = [int(1_800 + 2_500 * sum(row)) + rng.randint(0, 90) for row in discounts]
    design_matrix = np.array([[1, *row] for row in discounts], dtype=float)
    weights, [residual_sum_squares], *_ = np.linalg.lstsq(
        design_matrix, np.array(prices) / 2_000, rcond=None
    )

    result_df = run(
        inspections.factor_weight_calibration,
        make_sales_book(make_book, discounts, prices),
    )
    assert collect_by_key(result_df) == {
        term: pytest.approx(
            (weight, (residual_sum_squares / 200) ** 0.5, 200), rel=1e-9
        )
        for term, weight in zip(["intercept", *FACTORS], weights)
    }


def test_collinear_factors_produce_null_weights(make_book):
    discounts = [
        [Decimal(-pct) / 100 for pct in (n, 3 * n, n % 3, n % 2)] for n in range(12)
    ]
    book = make_sales_book(make_book, discounts, range(1_000, 1_012))
    assert set(
        collect_by_key(run(inspections.factor_weight_calibration, book)).values()
    ) == {(None, None, 12)}
