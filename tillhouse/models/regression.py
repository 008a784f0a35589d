"""Fitting generalised linear models with MLlib, and applying them as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, exp, least, lit, log1p

from tillhouse.operators.joins import lookup

# Prior weight, in rows, for smoothing a categorical value's rate towards the overall rate.
_PRIOR_ROWS = 20

_RIDGE = 1e-3
_MAX_LINEAR = 30.0


def fit_glm(
    training: DataFrame,
    label: Column,
    family: Literal["binomial", "poisson"],
    features: Sequence[Column],
) -> Column:
    """Fit a GLM and return an expression that predicts `label` as a probability or a count.

    Iteratively reweighted least squares needs about a tenth as many passes over the data as
    gradient methods. Falls back to the smoothed mean if the labels are constant or there are none.
    """
    label = label.cast("double")
    label_count, label_sum, min_label, max_label = training.agg(
        count(label), F.sum(label), F.min(label), F.max(label)
    ).first()
    if min_label == max_label:
        return lit(((label_sum or 0) + 0.5) / (label_count + 1))

    features = [feature.cast("double") for feature in features]
    examples = training.select(
        label.alias("label"), array_to_vector(array(*features)).alias("features")
    ).persist()
    try:
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE, tol=1e-3
        ).fit(examples)
    finally:
        examples.unpersist()

    weights = model.coefficients.tolist()
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    exp_predictor = exp(least(sum(terms, lit(model.intercept)), lit(_MAX_LINEAR)))
    return (
        exp_predictor / (1 + exp_predictor) if family == "binomial" else exp_predictor
    )


def with_lifts(
    df: DataFrame, training: DataFrame, outcome: Column, categorical_cols: Sequence[str]
) -> DataFrame:
    """Target-encode each categorical column as `NAME_lift`, the shift in the log odds of `outcome`.

    Every value in the training data, including null, gets its own smoothed rate regardless of
    cardinality. Unseen values get a lift of zero.
    """
    positive_count, total_count = training.agg(count_if(outcome), count("*")).first()
    base_rate = (positive_count + 0.5) / (total_count + 1)
    lift = log1p(count_if(outcome) / (_PRIOR_ROWS * base_rate)) - log1p(
        count_if(~outcome) / (_PRIOR_ROWS * (1 - base_rate))
    )
    for name in categorical_cols:
        lifts = training.groupBy(name).agg(lift.alias(f"{name}_lift"))
        df = lookup(df, lifts, name, nulls_match=True).fillna({f"{name}_lift": 0.0})
    return df
