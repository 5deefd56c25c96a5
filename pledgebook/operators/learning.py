"""Fit two small models on the loan book: non-redemption risk and the price impact of defects.

Both first aggregate rows with identical features into weighted groups. The loan book is scanned
once, and fitting uses only the aggregated rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import create_literal_df, first_matching_label
from pledgebook.functions.factors import summed_discount
from pledgebook.functions.money import safe_divide
from pledgebook.functions.status import CLOSED, ON_SALE, OPEN, SOLD, is_open
from pledgebook.operators.assessments import get_latest_assessments
from pledgebook.operators.loans import is_reopened
from pledgebook.sources.scratch import materialize

HOLDOUT_MODULUS = 5
RISK_FEATURES = [
    "loan_to_value",
    "is_unvalued",
    "size_band",
    "pledge_kind",
    "branch",
    "reopened",
]
CALIBRATED_FACTORS = ["body", "thickness", "mileage", "owners"]

_NUM_HASHED_FEATURES = 2**12
# L2 regularization strength, in rows: the coefficient of a rare branch shrinks to almost zero.
_PRIOR_ROWS = 20


def build_risk_examples(contracts: DataFrame) -> DataFrame:
    """Build the ``split``, ``label`` and features for open and finished contracts.

    Features use only information available on the issue date. Loan-to-value is scaled by 10 so
    that regularization has little effect on it.
    """
    loan_amount = F.col("deposit_sum")
    appraised_value = F.col("subject_price")
    state = F.col("contract_state")
    ltv = F.when(
        (loan_amount > 0) & (appraised_value > 0),
        F.least(safe_divide(loan_amount, appraised_value), F.lit(1.5)),
    )
    split_conditions = {
        "open": is_open(),
        "holdout": F.col("contract_id") % HOLDOUT_MODULUS == 0,
    }
    return contracts.filter(state.isin(OPEN, CLOSED, SOLD, ON_SALE)).select(
        "contract_id",
        first_matching_label(split_conditions, "train").alias("split"),
        F.when(~is_open(), (state != CLOSED).cast("int")).alias("label"),
        F.coalesce(F.round(ltv * 10, 1), F.lit(0.0)).alias("loan_to_value"),
        ltv.isNull().alias("is_unvalued"),
        F.floor(F.log2(loan_amount)).cast("string").alias("size_band"),
        F.col("deposit_type").cast("string").alias("pledge_kind"),
        F.col("filial_id").cast("string").alias("branch"),
        is_reopened().alias("reopened"),
    )


def fit_risk_model(train_df: DataFrame, train_count: int) -> PipelineModel:
    """Fit an L2-regularized logistic regression. Feature hashing handles unseen branches."""
    weighted_examples = materialize(
        train_df.groupBy("label", *RISK_FEATURES).agg(F.count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=RISK_FEATURES, outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_ROWS / train_count,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def score_risk(
    examples: DataFrame, model: PipelineModel | None, base_rate: float
) -> DataFrame:
    """Predict each example's non-redemption probability, or use the base rate without a model."""
    if model is None:
        predictions = examples.withColumn("risk", F.lit(base_rate))
    else:
        predictions = model.transform(examples).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return predictions.select("contract_id", "split", "label", "risk")


def compute_roc_auc(predictions: DataFrame) -> float:
    """Compute the area under the ROC curve for labelled predictions."""
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(predictions)


def calibrate_factors(assessments: DataFrame, sale_prices: DataFrame) -> DataFrame:
    """Regress the sale-to-base price ratio on the inspection discounts using least squares.

    A weight above 1 means that a defect lowers the price more than its discount assumes. The
    normal equations are accumulated as decimals, so the check for a unique solution is exact.
    """
    latest_assessments = get_latest_assessments(
        assessments.filter(F.col("base_price") > 0), "base_price", "applied_factors"
    )
    features = {
        name: summed_discount(F.col("applied_factors"), name)
        for name in CALIBRATED_FACTORS
    }
    target = safe_divide(F.col("sale_price"), F.col("base_price"))
    group_stats = materialize(
        latest_assessments.join(sale_prices, "contract_id")
        .withColumns(features)
        .groupBy(*CALIBRATED_FACTORS)
        .agg(
            F.lit(1).alias("intercept"),
            F.count("*").alias("sales"),
            F.avg(target).alias("mean"),
            F.var_pop(target).alias("variance"),
        )
    )

    terms = ["intercept", *CALIBRATED_FACTORS]
    sale_count = F.col("sales")
    # Discounts have four decimal places. Scale them to integers to multiply without precision loss.
    scale = 10**4
    scaled_terms = [(F.col(term) * scale).cast("decimal(12,0)") for term in terms]
    sums = group_stats.agg(
        F.sum(sale_count).alias("examples"),
        F.array(
            *[
                F.array(*[F.sum(a * b * sale_count) for b in scaled_terms])
                for a in scaled_terms
            ]
        ).alias("left"),
        F.array(
            *[F.sum(a * scale * F.col("mean") * sale_count) for a in scaled_terms]
        ).alias("right"),
    ).first()

    weights = _solve_normal_equations(sums.left, sums.right) if sums.examples else None
    rmse = None
    if weights:
        residual = F.col("mean") - sum(
            F.col(term) * weight for term, weight in zip(terms, weights)
        )
        sum_squared_errors = F.sum(
            sale_count * (F.col("variance") + residual * residual)
        )
        rmse = group_stats.agg(F.sqrt(sum_squared_errors / sums.examples)).first()[0]
    rows = [
        {"term": term, "weight": weight, "rmse": rmse, "examples": sums.examples or 0}
        for term, weight in zip(terms, weights or [None] * len(terms))
    ]
    return create_literal_df(
        group_stats.sparkSession,
        rows,
        "term string, weight double, rmse double, examples bigint",
    )


def _solve_normal_equations(gram_matrix: list[list], rhs: list) -> list[float] | None:
    """Solve the normal equations in exact fractions, or return None without a unique solution.

    The matrix is positive semi-definite, so it is singular if and only if a pivot is zero.
    """
    rows = [
        [Fraction(value) for value in (*row, rhs_value)]
        for row, rhs_value in zip(gram_matrix, rhs)
    ]
    for index in range(len(rows)):
        pivot = rows[index][index]
        if pivot == 0:
            return None
        pivot_row = [value / pivot for value in rows[index]]
        rows = [
            [
                value - row[index] * pivot_row_value
                for value, pivot_row_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[index] = pivot_row
    return [float(row[-1]) for row in rows]
