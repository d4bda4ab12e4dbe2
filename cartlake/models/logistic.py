"""Logistic regression that returns the fitted model as a column expression."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp

from cartlake.sources.scratch import cached

_REGULARIZATION = 1e-4
_FEATURE_DECIMALS = 2

log = logging.getLogger(__name__)


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: str
) -> Column | None:
    """Fit a model and return the probability that `label` is true. Warn and return None if either class is missing.

    Examples with the same label and features, rounded to two decimals, are aggregated into one weighted row. Every
    example still contributes, but the optimiser iterates over a table that barely grows with the input.
    """
    feature_array = array(
        *(F.round(feature.cast("double"), _FEATURE_DECIMALS) for feature in features)
    )
    weighted = examples.groupBy(
        feature_array.alias("point"), col(label).cast("double").alias("label")
    ).count()
    with cached(weighted.hint("rebalance")) as training:
        if training.select("label").distinct().count() < 2:
            log.warning(
                "the examples do not show both outcomes of %r, so a fixed formula scores instead",
                label,
            )
            return None
        regression = LogisticRegression(
            weightCol="count", regParam=_REGULARIZATION, tol=1e-4, family="binomial"
        )
        model = regression.fit(
            training.withColumn("features", array_to_vector("point"))
        )
    log_odds = sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))
