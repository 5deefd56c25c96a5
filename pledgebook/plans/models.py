"""Model training, persistence and scoring."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.errors import MissingInputError
from pledgebook.functions.expressions import create_literal_df
from pledgebook.operators import learning
from pledgebook.operators.offers import get_sale_prices
from pledgebook.plans import views
from pledgebook.plans.runs import log
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import ASSESSMENTS, OFFERS
from pledgebook.sources.outputs import PROPOSED_WEIGHTS, RISK_MODELS
from pledgebook.sources.scratch import materialize


def train_risk_model(book: Book) -> DataFrame:
    """Train and save the non-redemption model, record its holdout AUC, and score the loan book.

    If the training set does not contain both classes, training is skipped and every loan is
    scored with the base rate.
    """
    examples = materialize(learning.build_risk_examples(views.contracts(book)))
    labels = {
        split: F.when(F.col("split") == split, F.col("label"))
        for split in ("train", "holdout")
    }
    train_stats, holdout_stats = examples.agg(
        *[
            F.struct(F.count(label).alias("rows"), F.avg(label).alias("rate"))
            for label in labels.values()
        ]
    ).first()
    base_rate = train_stats.rate if train_stats.rows else 0.5

    model, path, auc = None, None, None
    if train_stats.rows and 0 < train_stats.rate < 1:
        model = learning.fit_risk_model(
            examples.filter("split = 'train'"), train_stats.rows
        )
        path = f"_models/nonredemption-{uuid.uuid4().hex}"
        model.save(f"{book.warehouse.root}/{path}")
        # Reload the model to drop its training summary. The summary references the SparkSession,
        # which cannot be serialized to executors once any job has observed a metric.
        model = PipelineModel.load(f"{book.warehouse.root}/{path}")
    scored = learning.score_risk(examples, model, base_rate)
    if holdout_stats.rows and 0 < holdout_stats.rate < 1:
        auc = learning.compute_roc_auc(scored.filter("split = 'holdout'"))

    model_record = {
        "trained_at": book.now.isoformat(),
        "model_path": path,
        "train_rows": train_stats.rows,
        "base_rate": base_rate,
        "holdout_rows": holdout_stats.rows,
        "holdout_auc": auc,
    }
    book.warehouse.commit(
        {RISK_MODELS: create_literal_df(book.spark, [model_record], RISK_MODELS.ddl)}
    )
    log.info(
        "risk model: area under the curve %s on %d holdout rows",
        auc,
        holdout_stats.rows,
    )
    return scored


def score_with_saved_model(book: Book) -> DataFrame:
    """Score the loan book with the latest saved model, without retraining."""
    model_record = book.warehouse.read(RISK_MODELS).first()
    if model_record is None:
        raise MissingInputError("no risk model has been trained in this warehouse")
    path = model_record.model_path
    model = PipelineModel.load(f"{book.warehouse.root}/{path}") if path else None
    examples = learning.build_risk_examples(views.contracts(book))
    return learning.score_risk(examples, model, model_record.base_rate)


def propose_factor_weights(book: Book) -> DataFrame:
    """Write proposed factor weights calibrated on past sales. Assessments are not modified."""
    weights = learning.calibrate_factors(
        book.read(ASSESSMENTS), get_sale_prices(book.read(OFFERS))
    )
    book.warehouse.commit({PROPOSED_WEIGHTS: weights})
    return book.warehouse.read(PROPOSED_WEIGHTS)
