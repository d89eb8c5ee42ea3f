"""Customer lifetime value and the probability that a customer is still active.

An active customer's purchase days occur at a constant individual rate, and rates are
gamma-distributed across customers. After each purchase day, the customer drops out permanently
with a fixed probability. Long inactivity therefore signals churn for a frequent buyer but is
normal for an infrequent one. This is the BG/NBD model (Fader, Hardie and Lee, "Counting your
customers the easy way", 2005) with a single dropout probability for all customers, which also
applies after the first purchase.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.features.orders import buying_days
from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.models import NotConvergedError
from orderlake.sources.silver import Silver
from orderlake.workspace import materialize


@dataclass(frozen=True)
class BetaGeometricModel:
    """Daily purchase rates are Gamma(``shape``, ``days``); ``leaving`` is dropout probability."""

    shape: float = 1.0
    days: float = 30.0
    leaving: float = 0.05

    def chance_alive(self) -> Column:
        """Return the posterior P(alive), given no purchases between ``last_seen`` and ``age``."""
        log_ratio = F.log((self.days + F.col("age")) / (self.days + F.col("last_seen")))
        dropout_odds = (
            F.exp(self.posterior_shape() * log_ratio)
            * self.leaving
            / (1 - self.leaving)
        )
        return 1 / (1 + dropout_odds)

    def posterior_shape(self) -> Column:
        return self.shape + F.col("repeats")


def rfm_summary(silver: Silver, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the recency, frequency and monetary value (RFM) of each customer.

    ``repeats`` counts purchase days after the first, and ``ticket`` is the mean sales per purchase
    day. ``last_seen`` and ``age`` are the days from the first purchase to the last purchase and to
    the anchor date, respectively.
    """
    first_purchase_date = F.min("order_date")
    return (
        buying_days(silver, spec)
        .withColumn("anchor", spec.anchor(silver))
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).alias("repeats"),
            F.datediff(F.max("order_date"), first_purchase_date).alias("last_seen"),
            F.datediff(F.max("anchor"), first_purchase_date).alias("age"),
            F.greatest(F.avg("sales"), F.lit(0.0)).alias("ticket"),
        )
    )


def fit_buying_model(
    rfm: DataFrame, tolerance: float = 0.005, max_passes: int = 1000
) -> BetaGeometricModel:
    """Fit by maximum likelihood using expectation-maximisation, one aggregation per iteration.

    Customers with the same frequency, recency and age are grouped first, so the cost of an
    iteration is bounded by the date range rather than the number of customers.

    Raises:
        NotConvergedError: if a parameter's relative change still exceeds ``tolerance`` after
            ``max_passes``.
    """
    rfm_counts = materialize(rfm.groupBy("repeats", "last_seen", "age").count())
    model = BetaGeometricModel()
    for _ in range(max_passes):
        previous, model = model, _run_em_step(model, rfm_counts)
        rel_changes = (
            abs(new / old - 1) for new, old in zip(astuple(model), astuple(previous))
        )
        if max(rel_changes) <= tolerance:
            return model
    raise NotConvergedError(f"The buying model has not settled in {max_passes} passes.")


def lifetime_values(
    rfm: DataFrame,
    model: BetaGeometricModel,
    horizon_days: int = 91,
    yearly_discount: float = 0.1,
) -> DataFrame:
    """Predict each customer's P(alive), expected purchase days and lifetime value.

    ``expected_buying_days`` covers the next ``horizon_days``. ``lifetime_value`` is the present
    value of all future sales. ``expected_ticket`` is shrunk towards the mean across customers,
    with a prior weight of one purchase day.
    """
    p_alive = model.chance_alive()
    shape = model.posterior_shape()
    exposure = model.days + F.col("age")
    p_survival = (exposure / (exposure + model.leaving * horizon_days)) ** shape
    rate = shape / exposure
    discounted_days = rate / (
        math.log1p(yearly_discount) / 365.25 + model.leaving * rate
    )
    purchase_days = F.col("repeats") + 1
    mean_ticket = rfm.agg(F.avg("ticket")).scalar()
    expected_ticket = (purchase_days * F.col("ticket") + mean_ticket) / (
        purchase_days + 1
    )
    return rfm.select(
        "customer_id",
        purchase_days.alias("buying_days"),
        (F.col("age") - F.col("last_seen")).alias("recencia_dias"),
        p_alive.alias("alive_probability"),
        (p_alive * (1 - p_survival) / model.leaving).alias("expected_buying_days"),
        expected_ticket.alias("expected_ticket"),
        (p_alive * discounted_days * expected_ticket).alias("lifetime_value"),
    )


def _run_em_step(
    model: BetaGeometricModel, rfm_counts: DataFrame
) -> BetaGeometricModel:
    p_alive = F.col("alive")
    shape = model.posterior_shape()
    weight = F.col("count")
    t_alive = model.days + F.col("age")
    t_dropout = model.days + F.col("last_seen")
    rate = shape * (p_alive / t_alive + (1 - p_alive) / t_dropout)
    log_rate = (
        _digamma(shape) - p_alive * F.log(t_alive) - (1 - p_alive) * F.log(t_dropout)
    )
    expectations = (F.lit(1), rate, log_rate, 1 - p_alive, F.col("repeats") + 1)
    num_customers, rate_sum, log_rate_sum, dropouts, trials = (
        rfm_counts.withColumn("alive", model.chance_alive())
        .agg(*(F.sum(weight * value) for value in expectations))
        .first()
    )
    if not num_customers:
        return model
    # Closed-form approximation of the maximum likelihood estimate of the gamma shape.
    log_gap = max(
        math.log(rate_sum / num_customers) - log_rate_sum / num_customers, 1e-6
    )
    shape_mle = (3 - log_gap + math.sqrt((log_gap - 3) ** 2 + 24 * log_gap)) / (
        12 * log_gap
    )
    return BetaGeometricModel(
        shape_mle, shape_mle * num_customers / rate_sum, (dropouts + 0.5) / (trials + 1)
    )


def _digamma(x: Column) -> Column:
    """Approximate digamma to four decimals with two recurrence steps and an asymptotic series."""
    shifted = x + 1.5
    return F.log(shifted) + 1 / (24 * shifted * shifted) - 1 / x - 1 / (x + 1)
