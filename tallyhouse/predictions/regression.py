"""Generalized linear models, trained on the cluster with MLlib and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit

from tallyhouse.sources.constants import create_literal_df

LOGISTIC, POISSON = "binomial", "poisson"

_INTERCEPT = "intercept"
# Keeps predictions finite for inputs far outside the training range.
_MAX_EXPONENT = 30.0


@dataclass(frozen=True)
class RegressionModel:
    """A fitted generalized linear model. Features without a weight are ignored."""

    family: str
    weights: Mapping[str, float]

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability (logistic) or mean (Poisson)."""
        terms = (
            features[name] * weight
            for name, weight in self.weights.items()
            if name != _INTERCEPT
        )
        linear_predictor = sum(terms, lit(self.weights[_INTERCEPT]))
        exp_predictor = exp(least(linear_predictor, lit(_MAX_EXPONENT)))
        return (
            exp_predictor / (1 + exp_predictor)
            if self.family == LOGISTIC
            else exp_predictor
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = [(self.family, name, weight) for name, weight in self.weights.items()]
        return create_literal_df(
            spark, rows, "family string, term string, weight double"
        )

    @staticmethod
    def from_table(df: DataFrame) -> RegressionModel:
        """Load a model from the output of `as_table`, which has one row per term."""
        rows = df.collect()
        return RegressionModel(rows[0].family, {row.term: row.weight for row in rows})


def fit(
    df: DataFrame, label: Column, features: Mapping[str, Column], family: str
) -> RegressionModel:
    """Regress `label` on `features`, all of which must be non-null. Regularization allows any number of rows.

    If the input is empty or the label is constant, return an intercept-only model that predicts a smoothed mean.
    """
    feature_columns = (value.alias(name) for name, value in features.items())
    training_data = df.select(label.cast("double").alias("label"), *feature_columns)
    training_data = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_data)
    training_data = training_data.select("label", "features").persist()
    try:
        count, label_sum, label_range = training_data.agg(
            F.count("*"), F.sum("label"), F.max("label") - F.min("label")
        ).first()
        if not label_range:
            mean = ((label_sum or 0.0) + 0.5) / (count + 1)
            return RegressionModel(
                family,
                {
                    _INTERCEPT: math.log(
                        mean / (1 - mean) if family == LOGISTIC else mean
                    )
                },
            )
        model = GeneralizedLinearRegression(
            family=family, regParam=1e-3, tol=1e-3, maxIter=25
        ).fit(training_data)
    finally:
        training_data.unpersist()
    return RegressionModel(
        family,
        {
            _INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients.tolist())),
        },
    )
