"""Propensity model that predicts which users will return, based only on their activity.

The input has one row per user, with their distinct ``dates_active`` in ascending order.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

HORIZON_DAYS = 7

# Count features computed from activity up to the cutoff. The model uses ln(1 + count).
FEATURES = {
    "days_idle": "element_at(ages, -1)",
    "days_known": "element_at(ages, 1)",
    "active_days": "size(ages)",
    "active_days_in_week": "size(filter(ages, age -> age < 7))",
    "active_days_in_month": "size(filter(ages, age -> age < 28))",
}

_L2_PENALTY = 1e-4
# Round away floating-point noise from distributed sums so that training is reproducible.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class ReturnPropensityModel:
    """A logistic regression on ``FEATURES``."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the probability of a visit within the horizon for ``build_user_features`` rows."""
        terms = [
            f"{weight!r}D * log1p({name})" for name, weight in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )


# Fallback for less than a full week of history: probability starts at 0.5 and decays with idle days.
RECENCY_MODEL = ReturnPropensityModel(0.0, {"days_idle": -1.0})


def build_user_features(activity_df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute the features and ``returned`` label for each cutoff and each user active by then."""
    ages_expr = (
        "filter(transform(dates_active, day -> datediff(cutoff, day)), age -> age >= 0)"
    )
    label_expr = (
        f"exists(dates_active, day -> day > cutoff AND day <= cutoff + {HORIZON_DAYS})"
    )
    return (
        activity_df.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .where("dates_active[0] <= cutoff")
        .selectExpr(
            "* EXCEPT (dates_active)",
            f"{ages_expr} AS ages",
            f"{label_expr} AS returned",
        )
        .selectExpr(
            "* EXCEPT (ages)", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        )
    )


def train_return_model(activity_df: DataFrame, cutoff: date) -> ReturnPropensityModel:
    """Train on every full week that ends by the cutoff. Later activity is ignored.

    Users with identical features are aggregated into one weighted example, so the training set size
    depends on the date range rather than the number of users. If all examples have the same label,
    the model predicts the smoothed base rate. ``RECENCY_MODEL`` is returned only if there are no
    examples.
    """
    first_date = activity_df.selectExpr("min(dates_active[0])").first()[0] or cutoff
    weeks = range(1, (cutoff - first_date).days // HORIZON_DAYS + 1)
    if not weeks:
        log.warning(
            "no week of activity ends by %s, so users are scored by recency alone",
            cutoff,
        )
        return RECENCY_MODEL
    cutoffs = [cutoff - timedelta(HORIZON_DAYS * week) for week in weeks]
    examples, label_counts = materialize_with_metrics(
        build_user_features(activity_df, cutoffs)
        .groupBy(*FEATURES)
        .agg(F.expr("count(*) AS users"), F.expr("count_if(returned) AS returned")),
        F.expr("coalesce(sum(returned), 0) AS returned"),
        F.expr("coalesce(sum(users - returned), 0) AS lost"),
    )
    if not label_counts["returned"] or not label_counts["lost"]:
        return ReturnPropensityModel(
            math.log((label_counts["returned"] + 1) / (label_counts["lost"] + 1)), {}
        )

    features_df = examples.selectExpr(
        *(f"log1p({name}) AS {name}" for name in FEATURES),
        "returned / users AS label",
        "users",
    )
    train_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(features_df)
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="users", regParam=_L2_PENALTY
    )
    model = estimator.fit(train_df)
    weights = [round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients]
    return ReturnPropensityModel(
        round(model.intercept, _WEIGHT_DECIMALS), dict(zip(FEATURES, weights))
    )
