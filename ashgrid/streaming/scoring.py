"""Structured Streaming helpers built on the batch operators.

* ``score_point_stream`` applies a bundle's preprocessing and model to a
  stream of points (every step is a per-row projection, so it streams as is).
* ``running_confusion`` keeps confusion counts per run over a prediction log
  stream.  A retried writer logs the same point twice, and late rows arrive
  up to a known delay after their neighbours, so duplicates are dropped
  within an event-time watermark before counting; state older than the
  watermark is released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrid.operators.learners import FittedClassifier
from ashgrid.plans.export import score_points


def score_point_stream(model: FittedClassifier, manifest: dict, points: DataFrame) -> DataFrame:
    """Probabilities and predicted class for each arriving point (id plus covariates)."""
    return score_points(model, manifest, points)


def running_confusion(predictions: DataFrame, delay: str = "20 days", time_col: str = "scored_at") -> DataFrame:
    """Confusion counts per run, label and prediction over a streaming prediction log.

    Use with output mode ``update`` or ``complete``; the metric operators
    (kappa, recall, F1) read these counts unchanged in ``foreachBatch``.
    """
    once = predictions.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(["run_id", "point_id"])
    return once.groupBy("run_id", F.col("sbs").alias("label"), F.col("predicted").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
