"""Feature importance: impurity, boosted gain, permutation and their consensus.

The consensus ranking reuses the importance-table operators: fitted scores
are written in the same long form (run_id, method, feature, importance,
importance_std) as logged ranking runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashgrid.operators.cleaning import (
    apply_standardization, complete_case_rows, model_matrix, standardize_stats,
)
from ashgrid.operators.importance import average_rank, consensus_score
from ashgrid.operators.learners import FittedClassifier, fit_importances
from ashgrid.operators.ranks import positions
from ashgrid.operators.splits import stratified_split
from ashgrid.plans.validation import materialize
from ashgrid.presets import SEED, ModelPreset

#: Test rows that a task predicts at once with all their swapped values.
ROWS_SWAPPED = 1_000


def alphabetical_codes(samples: DataFrame) -> tuple[DataFrame, list[str]]:
    """Label codes from the sorted observed labels (high 0 ... unburned 3 with all four)."""
    # One row per observed label.
    labels = sorted((r[0] for r in samples.select("label").distinct().collect()), key=lambda s: s.encode())
    code = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")).cast("int") - 1
    return samples.withColumn("label_code", code), labels


def ranking_split(samples: DataFrame, features: list[str], seed: int = SEED, min_rows: int = 500):
    """Complete-case rule, alphabetical codes, standardised features, stratified 80/20 split.

    Returns (train, test, feature names, class names).
    """
    rows, kept = complete_case_rows(samples, features, min_rows)
    coded, labels = alphabetical_codes(rows)
    if not kept:
        return None, None, [], labels
    mm = model_matrix(coded, kept, impute=False)
    mm = apply_standardization(mm, standardize_stats(mm, kept))
    split = materialize(stratified_split(mm, seed=seed))
    return split.where(F.col("part") == "train"), split.where(F.col("part") == "test"), kept, labels


def importance_table(importances: list[float], features: list[str], spark) -> DataFrame:
    rows = [(f, float(v)) for f, v in zip(features, importances)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"))
    ties = Window.partitionBy("importance")
    # One row per feature: ranking a small table on one partition.
    return df.withColumn("rank", F.rank().over(w).cast("double") + (F.count(F.lit(1)).over(ties) - 1) / 2.0)


def model_importance(train: DataFrame, features: list[str], preset: ModelPreset, seed: int = SEED) -> DataFrame:
    return importance_table(fit_importances(train, preset, seed=seed), features, train.sparkSession)


def macro_f1(cells: np.ndarray) -> np.ndarray:
    """Mean F1 over the classes of confusion counts (..., true class, predicted class); 0 where a class is undefined."""
    hits, either = np.einsum("...kk->...k", cells), cells.sum(-1) + cells.sum(-2)
    return np.divide(2 * hits, either, out=np.zeros(either.shape), where=either > 0).mean(-1)


def permutation_importance(model: FittedClassifier, test: DataFrame, features: list[str], classes: list[str], repeats: int = 10,
                           seed: int = SEED) -> DataFrame:
    """Mean and population std over repeats of the drop in macro F1 when one feature is shuffled.

    Takes a tree model.  In every repeat the test rows, in id order, are paired with the
    rows in a seeded-hash order (a permutation); each feature in turn comes from the
    paired row.  Tasks predict their rows with all these swaps and pass on confusion counts.
    """
    spark, width, k = test.sparkSession, len(features), len(classes)
    rows = materialize(positions(test.select("id", "label_code", "features"), [], "id").select("id", "label_code", "features", "_pos"))
    salt = F.concat(F.lit(f"{seed}:perm:"), F.col("r").cast("string"), F.lit(":"), F.col("id").cast("string"))
    order = rows.select("id", "features", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("r"))
    order = order.withColumn("_h", F.conv(F.substring(F.md5(salt), 1, 15), 16, 10).cast("bigint"))
    donors = positions(order, ["r"], "_h", ("id",)).groupBy("_pos").agg(F.collect_list(F.struct("r", "features")).alias("d"))
    pairs = rows.join(donors, "_pos").select("label_code", "features", F.transform(F.array_sort("d"), lambda d: d["features"]).alias("donors"))
    trees = spark.sparkContext.broadcast(model.models[0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, swapped = np.zeros(k * k, np.int64), np.zeros(repeats * width * k * k, np.int64)
        for batch in batches:
            for start in range(0, len(batch), ROWS_SWAPPED):
                part = batch.slice(start, ROWS_SWAPPED)
                label = part.column(0).to_numpy().astype(np.int64)
                x = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                given = part.column(2).flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, repeats, width)
                own, other = trees.value.swapped_predictions(x, given)
                plain += np.bincount(label * k + own, minlength=k * k)
                cell = np.arange(repeats * width).reshape(repeats, width) * k * k + label[:, None, None] * k + other
                swapped += np.bincount(cell.ravel(), minlength=len(swapped))
        n = np.concatenate([plain, swapped])
        yield pa.record_batch([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["cell", "n"])

    # Confusion counts per repeat and feature, after those without a swap.
    cells = np.zeros((1 + repeats * width) * k * k, np.int64)
    for r in pairs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        cells[r["cell"]] = r["n"]
    scores = macro_f1(cells.reshape(-1, k, k))
    drops = scores[0] - scores[1:].reshape(repeats, width)
    return spark.createDataFrame([(f, float(m), float(s)) for f, m, s in zip(features, drops.mean(0), drops.std(0))],
                                 "feature string, importance_mean double, importance_std double")


def consensus_ranking(rf: DataFrame, gain: DataFrame, perm: DataFrame, run_id: str = "fitted") -> DataFrame:
    """Consensus of the three fitted methods with tie-averaged ranks and categories."""
    long = (rf.select(F.lit("random_forest").alias("method"), "feature", "importance", F.lit(None).cast("double").alias("importance_std"))
            .unionByName(gain.select(F.lit("boosted_trees").alias("method"), "feature", "importance",
                                     F.lit(None).cast("double").alias("importance_std")))
            .unionByName(perm.select(F.lit("permutation").alias("method"), "feature",
                                     F.col("importance_mean").alias("importance"), "importance_std"))
            .withColumn("run_id", F.lit(run_id)))
    cons = consensus_score(long)
    ranks = average_rank(long)
    return cons.join(ranks, ["run_id", "feature"])


def select_top_features(samples: DataFrame, candidates: list[str], preset: ModelPreset, n: int,
                        seed: int = SEED) -> DataFrame:
    """The n best candidates by importance of a forest fitted on all rows (ties by name)."""
    mm = materialize(model_matrix(samples, candidates))
    imp = model_importance(mm, candidates, preset, seed)
    w = Window.orderBy(F.desc("importance"), F.col("feature").cast("binary"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance").where(F.col("rank") <= n)


def contrast_importance(rows: DataFrame, features: list[str], preset: ModelPreset, top: int = 10,
                        seed: int = SEED) -> DataFrame:
    """Forest importance for a two-class target (label_code 0/1), the top features by share."""
    mm = materialize(model_matrix(rows, features))
    imp = importance_table(fit_importances(mm, preset, n_classes=2, seed=seed), features, rows.sparkSession)
    w = Window.orderBy(F.desc("importance"), F.col("feature").cast("binary"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance").where(F.col("rank") <= top)
