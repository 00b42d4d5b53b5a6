"""Predict a booking's rejection risk and wastage from features known before it runs.

Each code is target-encoded: its effect is how far the labels of its earlier records deviate from
the mean. Encodings are joined in as tables, so features can have any cardinality. MLlib fits only
the few weights that combine them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    xxhash64,
)

from shopfloor.functions import measures as m
from shopfloor.schema import CODE_COLUMNS, FREE_TEXT_COLUMNS
from shopfloor.sources.scratch import materialize, temporary_table

FEATURES = (*CODE_COLUMNS, *FREE_TEXT_COLUMNS, "repeat_order")

# Smoothing: shrink each code's effect as if it had this many extra records at the global mean.
_PRIOR_RECORDS = 20
_RIDGE_PENALTY = 1e-3


def rejection_risk(
    records: DataFrame, cutoff: date, limit_percent: int = 5
) -> DataFrame:
    """Predict the probability that a record's rejection rate exceeds ``limit_percent``.

    Trains on records before ``cutoff`` and scores the rest. With no training data, the risk is 0.5.
    """
    labelled = records.where(m.has_valid_units()).withColumn(
        "high_rejects", m.rejection_percent() > limit_percent
    )
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, standardization=False)
    scored = _predict(
        labelled, "high_rejects", cutoff, estimator, _logistic, untrained=0.5
    )
    return scored.select("record_id", "high_rejects", col("prediction").alias("risk"))


def expected_wastage(records: DataFrame, cutoff: date) -> DataFrame:
    """Predict the percentage of material that each record wastes.

    Trains on records before ``cutoff`` and scores the rest. With no training data, predicts 0.
    """
    processed = records.where((col("processed_qty") > 0) & (col("produced_qty") >= 0))
    labelled = processed.withColumn(
        "wastage_percent", m.percent(m.wastage(), "processed_qty")
    )
    estimator = LinearRegression(
        regParam=_RIDGE_PENALTY, standardization=False, solver="normal"
    )
    scored = _predict(
        labelled, "wastage_percent", cutoff, estimator, _clamp_percentage, untrained=0.0
    )
    predicted = col("prediction").alias("predicted_percent")
    return scored.select("record_id", "wastage_percent", predicted)


def _predict(
    records: DataFrame,
    label_col: str,
    cutoff: date,
    estimator: LogisticRegression | LinearRegression,
    response_fn: Callable[[Column], Column],
    untrained: float,
) -> DataFrame:
    """Train on records before ``cutoff`` and return the rest with a ``prediction`` column."""
    # Join on each feature's hash so that null is encoded as a category of its own.
    records = records.withColumns({feature: xxhash64(feature) for feature in FEATURES})
    is_train = col("doc_date") < cutoff
    train_df = records.where(is_train).withColumn(
        "label", col(label_col).cast("double")
    )
    scoring_df = records.where(~is_train)
    mean, stddev = train_df.select(avg("label"), stddev_pop("label")).first()
    if not stddev:
        return scoring_df.withColumn(
            "prediction", lit(untrained if mean is None else mean)
        )

    train_df = train_df.withColumn("deviation", (col("label") - mean) / stddev)
    stats = struct(F.sum("deviation").alias("total"), count("*").alias("records"))
    unpivoted = train_df.unpivot("deviation", list(FEATURES), "feature", "value")
    history = materialize(
        unpivoted.groupBy("feature", "value").agg(stats.alias("seen")), "feature"
    )

    # Leave-one-out encoding avoids target leakage: as in scoring, a record's own label is excluded.
    loo_effects = array(
        *(_feature_effect(f, col("deviation"), 1) for f in FEATURES)
    ).alias("effects")
    with temporary_table(
        _add_history_features(train_df, history).select("label", loo_effects)
    ) as examples:
        model = estimator.fit(
            examples.withColumn("features", array_to_vector("effects"))
        )

    score = lit(model.intercept)
    for feature, weight in zip(FEATURES, model.coefficients, strict=True):
        score += float(weight) * _feature_effect(feature, lit(0), 0)
    return _add_history_features(scoring_df, history).withColumn(
        "prediction", response_fn(score)
    )


def _add_history_features(records: DataFrame, history: DataFrame) -> DataFrame:
    for feature in FEATURES:
        feature_stats = history.where(col("feature") == feature).select("value", "seen")
        records = records.join(
            feature_stats.toDF(feature, f"{feature}_seen"), feature, "left"
        )
    return records


def _feature_effect(feature: str, excluded_sum: Column, excluded_count: int) -> Column:
    stats = col(f"{feature}_seen")
    effect = (stats["total"] - excluded_sum) / (
        stats["records"] - excluded_count + _PRIOR_RECORDS
    )
    return coalesce(effect, lit(0.0))


def _logistic(score: Column) -> Column:
    return 1 / (1 + exp(-score))


def _clamp_percentage(score: Column) -> Column:
    return least(greatest(score, lit(0.0)), lit(100.0))
