"""Feed-forward networks with early stopping, and the patch / covariate / fused comparison.

MLlib's network trainer has no per-epoch callback, so an epoch is one short
fit started from the previous weights (``initialWeights``).  After each
epoch the train and validation loss (cost-weighted cross-entropy) and
accuracy are scored as ordinary aggregations; the best weights are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrid.functions.numeric import zero_nonfinite
from ashgrid.operators.learners import (
    FittedClassifier, _label, class_counts, fit_classifier, replicate_balanced, right_sized, with_vector,
)
from ashgrid.operators.metrics import cost_weighted_loss
from ashgrid.operators.patches import PATCH_BANDS, PATCH_INDEX_BANDS, valid_patches
from ashgrid.operators.cleaning import apply_standardization, standardize_stats
from ashgrid.operators.splits import stratified_kfold
from ashgrid.plans.validation import fold_scores, labelled, materialize
from ashgrid.presets import CLASSES, MODEL_FEATURES, PATCH_PIXELS, SEED, ModelPreset


@dataclass
class EarlyStoppingResult:
    history: DataFrame
    model: FittedClassifier
    best_epoch: int


def _epoch_scores(model: FittedClassifier, rows: DataFrame, cost_weighted: bool) -> tuple[float, float]:
    pred = labelled(model.predict(rows.select("id", "label_code", "features")))
    d = pred.select(F.lit("e").alias("run_id"), F.col("id").alias("point_id"), F.col("label").alias("sbs"),
                    F.col("prediction").alias("predicted"), "probability", F.lit("m").alias("model"))
    loss = cost_weighted_loss(d).first()
    acc = pred.agg(F.avg((F.col("label_code") == F.col("prediction_code")).cast("double"))).first()[0]
    return float(loss["loss"] if cost_weighted else loss["plain_loss"]), float(acc)


def fit_with_early_stopping(train: DataFrame, val: DataFrame, preset: ModelPreset, seed: int = SEED,
                            cost_weighted: bool = True, iters_per_epoch: int = 1) -> EarlyStoppingResult:
    """Epoch-by-epoch network training; stops after ``preset.patience`` epochs without a lower validation loss."""
    spark = train.sparkSession
    counts = class_counts(train)
    n_features = len(train.select("features").first()[0])
    data = _label(with_vector(right_sized(train, sum(counts.values()))), "label_code", len(CLASSES))
    data = (replicate_balanced(data, counts) if preset.class_weight else data).cache()
    layers = [n_features, *preset.hidden_layers, len(CLASSES)]
    weights, best, best_model, best_epoch, wait, history = None, float("inf"), None, 0, 0, []
    for epoch in range(1, preset.max_epochs + 1):
        est = MultilayerPerceptronClassifier(featuresCol="_vec", labelCol="_label", layers=layers, seed=seed,
                                             maxIter=iters_per_epoch, blockSize=128)
        if weights is not None:
            est.setInitialWeights(weights)
        m = est.fit(data)
        weights = m.weights
        fitted = FittedClassifier(preset, [m], len(CLASSES), sorted(counts))
        tl, ta = _epoch_scores(fitted, train, cost_weighted)
        vl, va = _epoch_scores(fitted, val, cost_weighted)
        history.append((epoch, tl, ta, vl, va))
        if vl < best:
            best, best_model, best_epoch, wait = vl, fitted, epoch, 0
        else:
            wait += 1
            if wait >= preset.patience:
                break
    data.unpersist()
    hist = spark.createDataFrame(history, "epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double")
    return EarlyStoppingResult(hist, best_model, best_epoch)


def standardized_parts(parts: DataFrame, features: list[str]) -> DataFrame:
    """Standardise every part with the training part's mean and population std."""
    stats = standardize_stats(parts.where(F.col("part") == "train"), features)
    return apply_standardization(parts, stats)


# ---------------------------------------------------------------- patches


def patch_pooled_features(records: DataFrame, bands) -> DataFrame:
    """Per record and band: count, sum and sum of squares, max and centre of the raw pixels (one row per record)."""
    centre = PATCH_PIXELS // 2
    cols = []
    for b in bands:
        arr = F.col(b)
        cols += [F.aggregate(arr, F.lit(0.0), lambda a, x: a + x.cast("double")).alias(f"{b}__s"),
                 F.aggregate(arr, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")).alias(f"{b}__q"),
                 F.size(arr).cast("double").alias(f"{b}__n"),
                 F.array_max(arr).cast("double").alias(f"{b}__max"), arr[centre].cast("double").alias(f"{b}__c")]
    return records.select("id", "label", "label_code", "fold", *cols)


def fold_normalized_patch_features(pooled: DataFrame, bands, fold: int) -> DataFrame:
    """Pooled patch features (mean, std, max, centre) of pixels normalised with the training fold's band moments."""
    tr = pooled.where(F.col("fold") != fold)
    mom = tr.agg(*[F.sum(f"{b}__{p}").alias(f"{b}__{p}") for b in bands for p in ("s", "q", "n")]).first()
    feats = []
    for b in bands:
        n, s, q = mom[f"{b}__n"] or 0.0, mom[f"{b}__s"] or 0.0, mom[f"{b}__q"] or 0.0
        m = s / n if n else 0.0
        sd = max(q / n - m * m, 0.0) ** 0.5 if n else 0.0
        scale = sd + 1e-8
        mean_b = F.col(f"{b}__s") / F.col(f"{b}__n")
        std_b = F.sqrt(F.greatest(F.col(f"{b}__q") / F.col(f"{b}__n") - mean_b * mean_b, F.lit(0.0)))
        feats += [(mean_b - m) / scale, std_b / scale, (F.col(f"{b}__max") - m) / scale, (F.col(f"{b}__c") - m) / scale]
    return pooled.select("id", "label", "label_code", "fold", F.array(*[f.cast("float") for f in feats]).alias("patch"))


def multimodal_comparison(patches: DataFrame, preset: ModelPreset, k: int = 10, seed: int = SEED,
                          classes=CLASSES) -> DataFrame:
    """Patch-only, covariate-only and fused models on the same stratified folds.

    Patch input: per band, pixels normalised with the training fold's moments
    and pooled to mean, std, max and centre.  Covariate input: the model
    covariates, non-finite values 0, standardised on the training fold.
    """
    lab = F.lower(F.col("sbs"))
    lab = F.when(lab == "mod", F.lit("moderate")).otherwise(lab)
    recs = valid_patches(patches).withColumn("label", lab).where(F.col("label").isin(list(classes)))
    idx_ok = F.lit(True)
    for b in PATCH_INDEX_BANDS:
        idx_ok = idx_ok & F.coalesce(F.size(b) == PATCH_PIXELS, F.lit(False))
    all_idx = recs.agg(F.bool_and(idx_ok)).first()[0]
    bands = list(PATCH_BANDS) + (list(PATCH_INDEX_BANDS) if all_idx else [])
    recs = recs.withColumn("id", F.col("record_id")).withColumn(
        "label_code", F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label")).cast("int") - 1)
    folds = stratified_kfold(recs.select("id", "label"), k=k, seed=seed).select("id", "fold")
    recs = materialize(recs.join(folds, "id"))
    pooled = materialize(patch_pooled_features(recs, bands))
    cov = recs.select("id", "label", "label_code", "fold",
                      F.array(*[zero_nonfinite(F.col(c)).cast("float") for c in MODEL_FEATURES]).alias("covariates"))
    results = []
    for f in range(k):
        patch = fold_normalized_patch_features(pooled, bands, f)
        cstats = standardize_stats(cov.where(F.col("fold") != f).withColumnRenamed("covariates", "features"), list(MODEL_FEATURES))
        c = apply_standardization(cov.withColumnRenamed("covariates", "features"), cstats).withColumnRenamed("features", "covariates")
        both = patch.join(c.select("id", "covariates"), "id")
        inputs = {"patch": F.col("patch"), "covariate": F.col("covariates"), "fused": F.concat("patch", "covariates")}
        for modality, col in inputs.items():
            rows = both.select("id", "label", "label_code", "fold", col.alias("features"), F.lit(None).cast("string").alias("fire_year"))
            train = rows.where(F.col("fold") != f)
            test = rows.where(F.col("fold") == f)
            if test.count() == 0:
                continue
            model = fit_classifier(train, preset, seed=seed)
            pred = labelled(model.predict(test)).withColumn("fold", F.lit(f))
            s = fold_scores(pred).select(F.lit(modality).alias("modality"), F.col("fold").cast("int"), "kappa",
                                         "accuracy", "high_recall", F.col("n").alias("n_test"))
            results.append(materialize(s))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
