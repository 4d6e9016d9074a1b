"""Feature contributions to a linear model's log-odds, relative to the training mean."""

from __future__ import annotations

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, struct

from flowsieve.models.classifiers import Classifier, TrainingSet
from flowsieve.schema import CATEGORY_COLUMNS, GRAPH_FEATURES
from flowsieve.sources.local import create_small_dataframe

_PARTS = {
    "amount_part": ("amount",),
    "graph_part": GRAPH_FEATURES,
    "category_part": CATEGORY_COLUMNS,
}


def model_terms(classifier: Classifier, training_set: TrainingSet) -> DataFrame:
    """Return each vector slot's name, coefficient and training mean, along with the model intercept."""
    means = training_set.vectors.select(Summarizer.mean(col("features"))).first()[0]
    slot_stats = enumerate(
        zip(classifier.model.coefficients.toArray().tolist(), means.toArray().tolist())
    )
    terms = create_small_dataframe(
        training_set.vectors.sparkSession,
        [
            (slot, coefficient, mean, classifier.model.intercept)
            for slot, (coefficient, mean) in slot_stats
        ],
        "slot int, coefficient double, training_mean double, intercept double",
    )
    return classifier.encoding.slot_names(classifier.features).join(terms, "slot")


def explain_log_odds(
    classifier: Classifier, terms: DataFrame, payments: DataFrame
) -> DataFrame:
    """Decompose each payment's log-odds into a baseline and three feature groups, and report the top contributor."""
    features = classifier.features
    encoding = classifier.encoding
    _, coefficients, means = np.array(
        sorted(terms.select("slot", "coefficient", "training_mean").collect())
    ).T
    contributions = {
        name: float(coefficients[slot]) * (col(name) - float(means[slot]))
        for slot, name in enumerate(features.numeric)
    }
    for name, offset in encoding.first_slots(features).items():
        block = slice(offset, offset + encoding.widths[name])
        contribution_by_index = (
            np.append(coefficients[block], 0) - coefficients[block] @ means[block]
        )
        contributions[name] = lit(contribution_by_index.tolist())[col(f"{name}_index")]
    group_totals = {
        group: sum(contributions.get(name, lit(0.0)) for name in names)
        for group, names in _PARTS.items()
    }
    base_log_odds = lit(float(classifier.model.intercept + coefficients @ means))
    top_contributor = least(
        *(
            struct((-value).alias("negated"), lit(name).alias("input"))
            for name, value in contributions.items()
        )
    )
    return encoding.index(payments, features.categories).select(
        "txn_id",
        "label",
        sum(group_totals.values(), base_log_odds).alias("log_odds"),
        base_log_odds.alias("base_log_odds"),
        *(value.alias(group) for group, value in group_totals.items()),
        top_contributor["input"].alias("top_input"),
        (-top_contributor["negated"]).alias("top_contribution"),
    )
