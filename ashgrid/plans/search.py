"""Model search: presets x feature sets by k-fold, forest hyperparameter search, learning curves.

One fold assignment is computed and checkpointed once and shared by every
configuration.  A failing configuration is reported with NULL scores and an
error message and does not stop the others.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from ashgrid.functions.hashing import seeded_bigint
from ashgrid.operators.cleaning import model_matrix
from ashgrid.operators.learners import fit_classifier
from ashgrid.operators.metrics import confusion_cells, scores_from_cells
from ashgrid.operators.ranks import positions
from ashgrid.operators.search_results import composite
from ashgrid.operators.splits import stratified_kfold
from ashgrid.plans.validation import cell_scores, cross_validate, holdout_split, labelled, materialize, training_counts
from ashgrid.presets import SEED, ModelPreset

SEARCH_SCHEMA = StructType([
    StructField("label", StringType()), StructField("model", StringType()), StructField("features", StringType()),
    StructField("n_features", LongType()), StructField("n_samples", LongType()),
    StructField("kappa_scores", ArrayType(DoubleType())), StructField("high_recall_scores", ArrayType(DoubleType())),
    StructField("error", StringType()),
])


def model_search(samples: DataFrame, presets: dict[str, ModelPreset], feature_sets: dict[str, list[str]],
                 k: int = 10, seed: int = SEED, parallelism: int = 4, medians: dict | None = None) -> DataFrame:
    """Every (feature set, preset) by the same k stratified folds.

    ``samples`` is the labelled sample table; each feature set builds its own
    model matrix (medians for missing values, then zeros for non-finite).
    """
    spark = samples.sparkSession
    folds = materialize(stratified_kfold(samples.select("id", "label"), k=k, seed=seed).select("id", "fold"))
    def one(item):
        set_name, feats, mm, n, name, preset = item
        label = f"{name}_{set_name}"
        try:
            _, fs = cross_validate(mm, preset, k=k, seed=seed, parallelism=parallelism, folds=folds,
                                   keep_predictions=False)
            got = {r["fold"]: (r["kappa"], r["high_recall"]) for r in fs.collect()}
            ks = [got[i][0] for i in range(k) if i in got]
            hs = [got[i][1] for i in range(k) if i in got]
            return (label, name, set_name, len(feats), n, ks, hs, None)
        except Exception as exc:  # a failed configuration is reported, not fatal
            return (label, name, set_name, len(feats), n, None, None, f"{type(exc).__name__}: {exc}"[:500])

    items = []
    for set_name, feats in feature_sets.items():
        mm = materialize(model_matrix(samples, feats, medians=medians))
        n = mm.count()
        items += [(set_name, feats, mm, n, name, preset) for name, preset in presets.items()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(one, items))
    df = spark.createDataFrame(rows, SEARCH_SCHEMA)
    return summarize_search(df)


def summarize_search(df: DataFrame) -> DataFrame:
    """Means, population stds, extremes and the composite score of each configuration."""
    def stat(arr, f):
        return F.when(F.size(arr) > 0, f(arr))

    mean = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x) / F.size(a)
    std = lambda a: F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + (x - mean(a)) * (x - mean(a))) / F.size(a))
    k = F.col("kappa_scores")
    h = F.col("high_recall_scores")
    out = df.select(
        "label", "model", "features", "n_features", "n_samples",
        stat(k, mean).alias("mean_kappa"), stat(k, std).alias("std_kappa"),
        stat(k, F.array_min).alias("min_kappa"), stat(k, F.array_max).alias("max_kappa"),
        stat(h, mean).alias("mean_high_recall"), stat(h, std).alias("std_high_recall"),
        "kappa_scores", "high_recall_scores", "error")
    out = out.withColumn("combined_score", composite(F.col("mean_kappa"), F.col("mean_high_recall")))
    return out.select("label", "model", "features", "n_features", "n_samples", "mean_kappa", "std_kappa", "min_kappa",
                      "max_kappa", "mean_high_recall", "std_high_recall", "combined_score", "kappa_scores",
                      "high_recall_scores", "error")


def grid_configurations(grid: dict[str, list]) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def sample_configurations(grid: dict[str, list], n: int, seed: int = SEED) -> list[dict]:
    """``n`` distinct configurations of the full grid, the first n in seeded hash order."""
    import hashlib

    configs = grid_configurations(grid)
    key = lambda c: hashlib.md5(f"{seed}:search:{sorted(c.items(), key=lambda kv: kv[0])}".encode()).hexdigest()
    return sorted(configs, key=key)[:n]


def forest_preset(params: dict, tree_fraction: float = 1.0) -> ModelPreset:
    trees = int(params["n_estimators"])
    if tree_fraction < 1.0:
        trees = max(2, math.ceil(trees * tree_fraction))
    depth = params["max_depth"]
    return ModelPreset(
        "RF_search", "forest", trees=trees, depth=None if depth is None else int(depth),
        min_split=int(params["min_samples_split"]), min_leaf=int(params["min_samples_leaf"]),
        features_per_split=str(params["max_features"]), class_weight=params["class_weight"])


def _kappa_of(pred: DataFrame, classes=None) -> float | None:
    from ashgrid.presets import CLASSES

    cells = confusion_cells(pred, [], label_col="label", pred_col="prediction", classes=classes or CLASSES)
    return scores_from_cells(cells, []).first()["kappa"]


def search_forest(matrix: DataFrame, configs: list[dict], cv: int = 5, seed: int = SEED, parallelism: int = 4,
                  tree_fraction: float = 1.0, classes=None) -> tuple[DataFrame, dict]:
    """Score each configuration by k-fold kappa (with training-fold kappa), rank, refit the best and test it.

    Returns the results table and a summary (best parameters, CV and test kappa, top 10).
    ``classes`` lists the label names in code order (default: the severity classes).
    """
    from ashgrid.presets import CLASSES

    classes = list(classes or CLASSES)
    nk = len(classes)
    spark = matrix.sparkSession
    split = holdout_split(matrix, seed=seed)
    train = materialize(split.where(F.col("part") == "train").drop("part"))
    test = split.where(F.col("part") == "test").drop("part")
    # The fold is a column of the training rows themselves: no join back to them.
    data = materialize(stratified_kfold(train, k=cv, seed=seed))

    counts = training_counts(data, "fold", list(range(cv)))
    n_features = len(data.select("features").first()[0])

    def score(i_cfg):
        i, cfg = i_cfg
        preset = forest_preset(cfg, tree_fraction)
        parts = []
        for f in range(cv):
            tr = data.where(F.col("fold") != f)
            te = data.where(F.col("fold") == f)
            model = fit_classifier(tr, preset, seed=seed, n_classes=nk, counts=counts[f], n_features=n_features)
            parts.append(model.predict(te).select(F.lit(f).alias("_f"), F.lit("test").alias("_kind"), "label_code", "prediction_code"))
            parts.append(model.predict(tr).select(F.lit(f).alias("_f"), F.lit("train").alias("_kind"), "label_code", "prediction_code"))
        allp = parts[0]
        for p in parts[1:]:
            allp = allp.unionByName(p)
        sc = cell_scores(allp, ["_f", "_kind"], n_classes=nk)
        tests = [sc.get((f, "test"), {}).get("kappa") for f in range(cv)]
        trains = [sc.get((f, "train"), {}).get("kappa") for f in range(cv)]
        return (f"cfg_{i:04d}", {k: "None" if v is None else str(v) for k, v in cfg.items()}, tests, trains)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(score, list(enumerate(configs))))
    schema = "config_id string, params map<string,string>, tests array<double>, trains array<double>"
    df = spark.createDataFrame(results, schema)
    mean = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0))) / F.size(a)
    std = lambda a: F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + (F.coalesce(x, F.lit(0.0)) - mean(a)) ** 2) / F.size(a))
    from pyspark.sql.window import Window

    out = df.select("config_id", "params", mean(F.col("tests")).alias("mean_test_score"),
                    std(F.col("tests")).alias("std_test_score"), mean(F.col("trains")).alias("mean_train_score"))
    out = out.withColumn("train_cv_gap", F.col("mean_train_score") - F.col("mean_test_score"))
    # One row per configuration: a small table ranked on one partition.
    out = out.withColumn("rank_test_score", F.rank().over(Window.orderBy(F.desc("mean_test_score"))).cast("int"))
    best = out.orderBy("rank_test_score", "config_id").first()
    best_cfg = configs[int(best["config_id"].split("_")[1])]
    model = fit_classifier(train, forest_preset(best_cfg, tree_fraction), seed=seed, n_classes=nk)
    test_kappa = _kappa_of(labelled(model.predict(test), classes), classes)
    top = [r.asDict() for r in out.orderBy("rank_test_score", "config_id").limit(10).collect()]
    summary = {"best_params": best_cfg, "best_cv_kappa": best["mean_test_score"], "test_kappa": test_kappa,
               "n_configurations": len(configs), "top10": top}
    return out, summary


def learning_curve(matrix: DataFrame, preset: ModelPreset, cv: int = 5, fractions=None, seed: int = SEED,
                   parallelism: int = 4) -> DataFrame:
    """Train and validation kappa on nested training subsets of each fold.

    Within a fold, training rows are ordered by a seeded hash; the subset of
    fraction f is the first ceil(f * n) of them, so larger subsets contain
    the smaller ones.
    """
    spark = matrix.sparkSession
    fractions = fractions or [round(0.1 * i, 1) for i in range(1, 11)]
    data = materialize(stratified_kfold(matrix.select("id", "label", "label_code", "features"), k=cv, seed=seed))

    def one(f):
        tr = data.where(F.col("fold") != f)
        ranked = materialize(positions(tr.withColumn("_h", seeded_bigint("id", f"curve-{f}", seed)), [], "_h", ("id",)))
        n = ranked.select("_n").first()[0]
        te = data.where(F.col("fold") == f)
        parts, sizes = [], {}
        for frac in fractions:
            size = max(1, math.ceil(frac * n - 1e-9))
            sizes[frac] = size
            sub = ranked.where(F.col("_pos") < size).drop("_h", "_pos", "_n")
            model = fit_classifier(sub, preset, seed=seed)
            parts.append(model.predict(sub).select(F.lit(frac).alias("_fr"), F.lit("train").alias("_kind"), "label_code", "prediction_code"))
            parts.append(model.predict(te).select(F.lit(frac).alias("_fr"), F.lit("val").alias("_kind"), "label_code", "prediction_code"))
        allp = parts[0]
        for p in parts[1:]:
            allp = allp.unionByName(p)
        sc = cell_scores(allp, ["_fr", "_kind"])
        return [(float(fr), f, sizes[fr], sc.get((fr, "train"), {}).get("kappa"), sc.get((fr, "val"), {}).get("kappa"))
                for fr in fractions]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = [r for part in pool.map(one, range(cv)) for r in part]
    df = spark.createDataFrame(rows, "fraction double, fold int, size long, train_kappa double, val_kappa double")
    return df.groupBy("fraction").agg(
        F.avg("size").alias("train_size"), F.avg("train_kappa").alias("train_mean"),
        F.stddev_pop("train_kappa").alias("train_std"), F.avg("val_kappa").alias("val_mean"),
        F.stddev_pop("val_kappa").alias("val_std")).orderBy("fraction")
