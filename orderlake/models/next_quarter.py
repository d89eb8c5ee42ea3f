"""Churn and spend prediction for the next window, trained on the previous window.

An example pairs an active customer's features at a cutoff with labels from the following window.
A backtest trains on examples whose label window ends at the scoring cutoff, which prevents
leakage of later data into the model.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.features.customers import (
    Period,
    mean_gap,
    period_totals,
    with_next_period_targets,
)
from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.functions.arithmetic import log_scale
from orderlake.models import NotConvergedError
from orderlake.operators.joins import union_by_name
from orderlake.sources.silver import Silver
from orderlake.workspace import materialize

MAX_PASSES = 200
FEATURE_COLUMNS = ("recency", "frequency", "spend", "gap", "tenure", "pace")

# Added to the tenure, so that a first order placed yesterday is not read as one order a day.
_TENURE_SMOOTHING_DAYS = 30
_QUARTER_DAYS = 90


def build_examples(
    silver: Silver, steps_back: Sequence[int], spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build examples for active customers at each of ``steps_back`` windows before the anchor.

    The ``FEATURE_COLUMNS`` are log-scaled; ``pace`` is orders per quarter over the whole tenure.
    ``next_orders`` and ``next_sales`` are the labels; at step 0 they are still unknown.
    """
    steps = {max(step - offset, 0) for step in steps_back for offset in (0, 1)}
    totals = period_totals(
        silver, [Period(spec.months, step) for step in sorted(steps)], spec
    )
    tenure = F.datediff("anchor", "first_date")
    feature_exprs = (
        F.datediff("anchor", "last_date"),
        F.col("orders"),
        F.col("sales"),
        mean_gap(),
        tenure,
        F.col("dated_orders") * _QUARTER_DAYS / (tenure + _TENURE_SMOOTHING_DAYS),
    )
    return (
        with_next_period_targets(totals)
        .where(F.col("steps_back").isin(list(steps_back)))
        .select(
            "customer_id",
            "steps_back",
            *(
                log_scale(expr).alias(name)
                for name, expr in zip(FEATURE_COLUMNS, feature_exprs)
            ),
            "sales",
            "next_orders",
            "next_sales",
        )
    )


def backtest_split(
    silver: Silver, spec: FeatureSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Return a time-based train/test split that holds out the latest complete window."""
    examples = materialize(build_examples(silver, (2, 1), spec))
    return examples.where(F.col("steps_back") == 2), examples.where(
        F.col("steps_back") == 1
    )


def score_active_customers(
    silver: Silver, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Score currently active customers with a churn model trained on the latest complete window.

    ``sales_at_risk`` is their sales in the current window times their ``churn_probability``.
    """
    examples = materialize(build_examples(silver, (1, 0), spec))
    model = fit_churn(examples.where(F.col("steps_back") == 1))
    return score_churn(model, examples.where(F.col("steps_back") == 0)).select(
        "customer_id",
        "churn_probability",
        (F.greatest("sales", F.lit(0.0)) * F.col("churn_probability")).alias(
            "sales_at_risk"
        ),
    )


def fit_churn(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression for churn, defined as placing no order in the next window."""
    return _fit(train_df, [_churn_regression()])


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a ``churn_probability`` column to ``features``."""
    return model.transform(features).select(*features.columns, "churn_probability")


def fit_spend(train_df: DataFrame) -> PipelineModel:
    """Fit a hurdle model: whether a customer buys again, and ln(1 + sales) among those who do.

    Excluding the zeros from the spend regression avoids inflating it for the largest accounts.
    """
    spend_regression = GeneralizedLinearRegression(
        labelCol="log_sales", weightCol="buyer_weight", predictionCol="if_buying"
    )
    return _fit(train_df, [_churn_regression(), spend_regression])


def score_spend(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a finite, non-negative ``predicted_sales`` column to ``features``.

    The prediction is the back-transformed expectation of ln(1 + sales). Small and large shops have
    equal weight on that scale, so it is a typical amount, not a mean skewed by a few large orders.
    """
    expected_log_sales = (1 - F.col("churn_probability")) * F.greatest(
        "if_buying", F.lit(0.0)
    )
    sales = F.expm1(
        F.least(expected_log_sales, F.lit(math.log(sys.float_info.max) - 1))
    )
    return model.transform(features).select(
        *features.columns, sales.alias("predicted_sales")
    )


def _churn_regression() -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(
        family="binomial",
        tol=1e-3,
        maxIter=MAX_PASSES,
        labelCol="churned",
        weightCol="weight",
        predictionCol="churn_probability",
    )


def _fit(
    train_df: DataFrame, regressions: list[GeneralizedLinearRegression]
) -> PipelineModel:
    labelled = train_df.select(
        *FEATURE_COLUMNS,
        (F.col("next_orders") == 0).cast("double").alias("churned"),
        log_scale(F.col("next_sales")).alias("log_sales"),
        F.lit(1.0).alias("weight"),
        (F.col("next_orders") > 0).cast("double").alias("buyer_weight"),
    )
    # Two low-weight pseudo-observations keep the fit well-defined when the history is too short
    # to produce examples, or contains only one class.
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        *(
            F.col("id").cast("double").alias(name)
            for name in (*FEATURE_COLUMNS, "log_sales")
        ),
        (1.0 - F.col("id")).alias("churned"),
        *(F.lit(1e-3).alias(name) for name in ("weight", "buyer_weight")),
    )
    # An L2 penalty of 1 / n regularises small samples and becomes negligible for large ones.
    reg_param = 1 / max(train_df.count(), 1)
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    stages = [
        assembler,
        *(regression.setRegParam(reg_param) for regression in regressions),
    ]
    model = Pipeline(stages=stages).fit(union_by_name([labelled, prior]))
    for stage in model.stages[1:]:
        # Spark stops silently at maxIter, so only a fit that stopped earlier counts as converged.
        if stage.summary.numIterations >= stage.getMaxIter():
            raise NotConvergedError(
                f"The fit of {stage.getLabelCol()} still moved after {stage.getMaxIter()} passes."
            )
    return model
