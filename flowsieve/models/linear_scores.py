"""Linear model scoring as a column expression, which avoids assembling a feature vector per payment."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, lit, nanvl, raise_error, struct


def linear_scores(
    model: LogisticRegressionModel | LinearSVCModel,
    numeric_cols: Sequence[str],
    widths: dict,
) -> Column:
    """Build a struct of ``score`` and ``raw_score`` for rows that already have category indexes."""
    numeric_weights, *category_weights = np.split(
        model.coefficients.toArray(), np.cumsum([len(numeric_cols), *widths.values()])
    )
    terms = [
        col(name) * weight
        for name, weight in zip(numeric_cols, numeric_weights.tolist())
    ]
    terms += [
        lit([*weights.tolist(), 0.0])[col(f"{name}_index")]
        for name, weights in zip(widths, category_weights)
    ]
    invalid_input_error = raise_error(
        "a payment with a null or NaN input cannot be scored"
    )
    margin = coalesce(
        nanvl(sum(terms) + model.intercept, lit(None)), invalid_input_error
    )
    score = (
        1 - 1 / (1 + exp(margin))
        if isinstance(model, LogisticRegressionModel)
        else margin
    )
    return struct(score.alias("score"), margin.alias("raw_score"))
