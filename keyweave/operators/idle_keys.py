"""Prediction of idle child keys, which are candidates for eviction from the active state."""

import logging
from collections import Counter
from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    exp,
    lit,
    log1p,
    rint,
    when,
)

from keyweave.files import materialize
from keyweave.functions.times import MICROS_PER_DAY, micros_between

_log = logging.getLogger(__name__)

# Training features are quantized to a grid with this many points per unit.
_GRID_RESOLUTION = 8
_REGULARIZATION = 1e-3


def score_idle_keys(updates: DataFrame, now: datetime, horizon: timedelta) -> DataFrame:
    """Predict the probability that each key seen before ``now`` has no update within ``horizon``.

    A logistic regression is trained with a cutoff one horizon earlier, so records at or after
    ``now`` cannot leak into ``idle_score``. If that yields only one class, earlier cutoffs are
    added until both occur. If they never do, all keys get the smoothed idle rate and a warning is
    logged. ``idle`` is the ground-truth label, for evaluation.
    """
    probability = _fit_idle_model(updates, now, horizon)
    return _summarize_activity(updates, now, horizon).select(
        "record_key", "idle", probability.alias("idle_score")
    )


def _summarize_activity(
    updates: DataFrame, now: datetime, horizon: timedelta
) -> DataFrame:
    """Aggregate each key's activity before ``now``, with an ``idle`` label for the next horizon."""
    timestamp = col("record_ts")
    is_past = timestamp < now
    idle_micros = micros_between(F.max(when(is_past, timestamp)), lit(now))
    return (
        updates.filter(timestamp < now + horizon)
        .groupBy("record_key")
        .agg(
            (idle_micros / MICROS_PER_DAY).alias("silent_days"),
            count_if(is_past).alias("updates"),
            count_if(is_past & (timestamp >= now - horizon)).alias("recent_updates"),
            bool_and(is_past).alias("idle"),
        )
        .filter(col("updates") > 0)
    )


def _feature_columns() -> list[Column]:
    return [log1p(name) for name in ("silent_days", "updates", "recent_updates")]


def _fit_idle_model(updates: DataFrame, now: datetime, horizon: timedelta) -> Column:
    """Return the fitted idle probability as an expression over ``_summarize_activity`` columns."""
    training_sets = []
    label_counts = Counter()
    lookback = horizon
    while (
        len(label_counts) < 2
        and lookback < now - datetime.min.replace(tzinfo=now.tzinfo) - horizon
    ):
        training_sets.append(
            _count_per_cell(_summarize_activity(updates, now - lookback, horizon))
        )
        new_counts = training_sets[-1].groupBy("label").sum("count").collect()
        if not new_counts:
            break
        label_counts.update(dict(new_counts))
        lookback *= 2
    if len(label_counts) < 2:
        idle_rate = (label_counts[1] + 1) / (label_counts.total() + 2)
        _log.warning(
            "the history has not both idle and active keys; all score %.3f", idle_rate
        )
        return lit(idle_rate)

    cell_counts = reduce(DataFrame.union, training_sets).coalesce(1)
    regression = LogisticRegression(weightCol="count", regParam=_REGULARIZATION)
    model = regression.fit(cell_counts.withColumn("features", array_to_vector("cell")))
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _count_per_cell(examples: DataFrame) -> DataFrame:
    """Count training examples by grid cell and label.

    The features are log-scaled, so the grid stays small regardless of key cardinality, and training
    on it gives reproducible coefficients.
    """
    cell = array(
        *(
            rint(feature * _GRID_RESOLUTION) / _GRID_RESOLUTION
            for feature in _feature_columns()
        )
    )
    label = col("idle").cast("double")
    counts = examples.groupBy(cell.alias("cell"), label.alias("label")).count()
    return materialize(
        counts.repartition(1).sortWithinPartitions("cell", "label"), "idle-cells"
    )
