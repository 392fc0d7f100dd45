"""Validation jobs: leave-one-group-out, stratified k-fold and a shared holdout.

Folds never copy rows: each fold's training rows are a filter of one cached
sample table, and its class weights come from class counts minus the
held-out part.  Fits run concurrently from a small driver thread pool (each
fit is itself a distributed job); each fold's predictions are written to the
shared checkpoint folder, so a lost executor never forces a refit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrid.functions.labels import decode_label
from ashgrid.operators.learners import FittedClassifier, class_counts, fit_classifier
from ashgrid.operators.metrics import (
    class_scores_from_cells, confusion_cells, group_metric_summary, group_metrics_from_cells, scores_from_cells,
)
from ashgrid.operators.resample import smote
from ashgrid.operators.splits import group_folds, stratified_kfold, stratified_split
from ashgrid.presets import CLASSES, SEED, ModelPreset
from ashgrid.session import checkpoint_dir

PRED_COLS = ["id", "fire_year", "fold", "label_code", "probability", "prediction_code"]


def cell_scores(pred: DataFrame, keys: list[str], n_classes: int = len(CLASSES), high: int = 3,
                label_col: str = "label_code", pred_col: str = "prediction_code") -> dict:
    """Kappa, accuracy, high-class recall and n per key from one count job.

    Only the confusion counts (keys x K x K cells) reach the driver; the
    metrics follow from them exactly as in the metric operators.
    """
    cells = pred.groupBy(*keys, label_col, pred_col).count().collect()
    by: dict = {}
    for r in cells:
        k = tuple(r[c] for c in keys)
        m = by.setdefault(k, [[0] * n_classes for _ in range(n_classes)])
        if r[label_col] is not None and r[pred_col] is not None:
            m[int(r[label_col])][int(r[pred_col])] += r["count"]
    out = {}
    for k, m in by.items():
        n = sum(map(sum, m))
        rows = [sum(x) for x in m]
        cols = [sum(m[i][j] for i in range(n_classes)) for j in range(n_classes)]
        po = sum(m[i][i] for i in range(n_classes)) / n if n else None
        pe = sum(rows[i] * cols[i] for i in range(n_classes)) / (float(n) * n) if n else None
        kappa = (po - pe) / (1 - pe) if n and pe < 1 else None
        hr = m[high][high] / rows[high] if high < n_classes and rows[high] else 0.0
        out[k] = {"kappa": kappa, "accuracy": po, "high_recall": hr, "n": n}
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Write a reliable checkpoint in the shared folder and continue from it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def labelled(pred: DataFrame, classes=CLASSES) -> DataFrame:
    """Add class names for the true and predicted codes."""
    return pred.withColumn("label", decode_label("label_code", classes)).withColumn(
        "prediction", decode_label("prediction_code", classes))


def fit_predict(train: DataFrame, test: DataFrame, preset: ModelPreset, fold_value, seed: int = SEED,
                grow_to: int | None = None, n_features: int | None = None, counts: dict | None = None) -> DataFrame:
    """Fit on ``train`` (optionally growing the high class first) and score ``test``."""
    if grow_to is not None:
        grown = smote(train.select("id", "label_code", "features"), target=grow_to, seed=seed)
        train = grown.select("label_code", "features")
        counts = None
    if counts is None:
        counts = class_counts(train)
    model = fit_classifier(train, preset, counts=counts, seed=seed, n_features=n_features)
    pred = model.predict(test.select("id", "fire_year", "label_code", "features"))
    return pred.select("id", "fire_year", F.lit(fold_value).alias("fold"), "label_code", "probability", "prediction_code")


def training_counts(data: DataFrame, fold_col: str, folds: list, null_trains: bool = False) -> dict:
    """Class counts of every fold's training part: totals minus the fold's own rows (one job)."""
    per = data.groupBy(fold_col, "label_code").count().collect()
    total: dict = {}
    own: dict = {}
    for r in per:
        total[r["label_code"]] = total.get(r["label_code"], 0) + r["count"]
        own.setdefault(r[fold_col], {})[r["label_code"]] = r["count"]
    return {f: {c: total[c] - own.get(f, {}).get(c, 0) for c in total} for f in folds}


def _run_folds(jobs, parallelism: int, keep: bool = True) -> DataFrame:
    """Run the fold jobs concurrently; with ``keep`` each fold's predictions are checkpointed."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(lambda f: materialize(f()) if keep else f(), jobs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class ValidationResult:
    predictions: DataFrame
    per_group: DataFrame
    cells: DataFrame
    pooled: DataFrame
    summary: DataFrame


def leave_group_out(matrix: DataFrame, preset: ModelPreset, group_col: str = "fire_year", min_samples: int = 1,
                    parallelism: int = 4, grow_to: int | None = None, seed: int = SEED) -> ValidationResult:
    """Predict every group from a model trained on all other rows.

    Rows with a NULL group always train.  With ``grow_to`` the high class of
    each training fold is grown by SMOTE before the weights are computed;
    held-out rows are never synthetic.
    """
    matrix = materialize(matrix.select("id", F.col(group_col).alias("fire_year"), "label_code", "features"))
    folds = group_folds(matrix, "fire_year", min_samples)
    n_features = len(matrix.select("features").first()[0])
    counts = training_counts(matrix, "fire_year", folds)

    def job(f):
        train = matrix.where(F.col("fire_year").isNull() | (F.col("fire_year") != f))
        test = matrix.where(F.col("fire_year") == f)
        return lambda: fit_predict(train, test, preset, f, seed, grow_to, n_features, counts[f])

    pred = labelled(_run_folds([job(f) for f in folds], parallelism))
    return summarize(pred, group_key="fire_year")


def summarize(pred: DataFrame, group_key: str = "fire_year") -> ValidationResult:
    per = confusion_cells(pred.where(F.col(group_key).isNotNull()).withColumnRenamed(group_key, "fire"), ["fire"],
                          label_col="label", pred_col="prediction")
    per_group = group_metrics_from_cells(per, ["fire"])
    cells = confusion_cells(pred, [], label_col="label", pred_col="prediction")
    pooled = scores_from_cells(cells, [])
    summary = group_metric_summary(per_group.withColumn("_all", F.lit("all")), by=["_all"]).drop("_all")
    return ValidationResult(pred, per_group, cells.drop("_ti", "_pi"), pooled, summary)


def cross_validate(matrix: DataFrame, preset: ModelPreset, k: int = 10, seed: int = SEED, parallelism: int = 4,
                   folds: DataFrame | None = None, keep_predictions: bool = True) -> tuple[DataFrame, DataFrame]:
    """Stratified k-fold out-of-fold predictions and per-fold kappa and high recall.

    ``folds`` may carry a precomputed (id, fold) assignment shared by many
    models.  Without ``keep_predictions`` (searches that only need scores)
    fold predictions are not checkpointed: scoring them re-runs the fitted
    models' transforms, never the fits.
    """
    base = matrix.select("id", "fire_year", "label", "label_code", "features")
    # A shared assignment is joined once; otherwise the fold is computed on the rows themselves.
    data = materialize(base.join(folds, "id") if folds is not None else stratified_kfold(base, k=k, seed=seed))
    n_features = len(data.select("features").first()[0])
    counts = training_counts(data, "fold", list(range(k)))

    def job(i):
        train = data.where(F.col("fold") != i)
        test = data.where(F.col("fold") == i)
        return lambda: fit_predict(train, test, preset, i, seed, None, n_features, counts[i])

    pred = _run_folds([job(i) for i in range(k)], parallelism, keep_predictions)
    pred = labelled(materialize(pred) if keep_predictions else pred)
    return pred, fold_scores(pred)


def fold_scores(pred: DataFrame, fold_col: str = "fold") -> DataFrame:
    """Kappa, high-class recall, accuracy and n per fold (from one count job)."""
    scores = cell_scores(pred, [fold_col])
    rows = [(k[0], v["kappa"], v["high_recall"], v["accuracy"], v["n"]) for k, v in sorted(scores.items())]
    return pred.sparkSession.createDataFrame(rows, f"{fold_col} int, kappa double, high_recall double, accuracy double, n long")


def holdout_split(matrix: DataFrame, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    return materialize(stratified_split(matrix.select("id", "fire_year", "label", "label_code", "features"),
                                        test_size, seed))


def holdout_comparison(matrix: DataFrame, presets: dict[str, ModelPreset], cv_folds: int = 5, seed: int = SEED,
                       parallelism: int = 4) -> tuple[DataFrame, DataFrame]:
    """Each configuration: k-fold kappa on the training part, then fit on it and test.

    Returns the comparison (one row per configuration) and the test
    confusion cells per configuration.
    """
    split = holdout_split(matrix, seed=seed)
    train = materialize(split.where(F.col("part") == "train").drop("part"))
    test = split.where(F.col("part") == "test").drop("part")
    cv_assign = materialize(stratified_kfold(train, k=cv_folds, seed=seed).select("id", "fold"))
    def one(item):
        name, preset = item
        _, fs = cross_validate(train, preset, k=cv_folds, seed=seed, parallelism=parallelism, folds=cv_assign,
                               keep_predictions=False)
        cv_kappa = fs.agg(F.avg("kappa").alias("cv_kappa"))
        pred = materialize(labelled(fit_predict(train, test, preset, 0, seed)))
        cells = confusion_cells(pred.withColumn("config", F.lit(name)), ["config"], label_col="label", pred_col="prediction")
        s = scores_from_cells(cells, ["config"])
        c = class_scores_from_cells(cells, ["config"])
        wide = c.groupBy("config").agg(*[
            F.max(F.when(F.col("label") == k, F.col(m))).alias(f"{k}_{m}")
            for k in CLASSES for m in ("precision", "recall", "f1")])
        mod = cells.where(F.col("label") == "moderate").groupBy("config").agg(
            *[F.try_divide(F.sum(F.when(F.col("prediction") == k, F.col("n"))) * 100.0, F.sum("n")).alias(f"_to_{k}")
              for k in ("low", "high", "moderate")])
        row = s.join(wide, "config").join(mod, "config").join(cv_kappa.withColumn("config", F.lit(name)), "config")
        row = row.select(
            "config", "cv_kappa", F.col("kappa").alias("test_kappa"), F.col("accuracy").alias("test_accuracy"),
            *[f"{k}_{m}" for k in CLASSES for m in ("precision", "recall", "f1")],
            F.coalesce("_to_low", F.lit(0.0)).alias("moderate_to_low_pct"),
            F.coalesce("_to_high", F.lit(0.0)).alias("moderate_to_high_pct"),
            F.coalesce("_to_moderate", F.lit(0.0)).alias("moderate_correct_pct"))
        return materialize(row), cells.drop("_ti", "_pi")

    with ThreadPoolExecutor(max_workers=max(1, min(4, len(presets)))) as pool:
        done = list(pool.map(one, list(presets.items())))
    rows = [r for r, _ in done]
    cells_all = [c for _, c in done]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    cells = cells_all[0]
    for c in cells_all[1:]:
        cells = cells.unionByName(c)
    return out, cells


def fit_final(matrix: DataFrame, preset: ModelPreset, seed: int = SEED, grow_to: int | None = None) -> FittedClassifier:
    """Refit on all rows (optionally growing the high class first) with balanced weights."""
    train = matrix.select("id", "label_code", "features")
    if grow_to is not None:
        train = smote(train, target=grow_to, seed=seed).select("id", "label_code", "features")
    return fit_classifier(train, preset, seed=seed)
