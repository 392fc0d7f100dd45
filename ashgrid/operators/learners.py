"""Learners behind the model presets.

Every fit is a distributed job; the driver only holds fitted models.

* forest, randomized_trees  the forests of ``operators/forests.py``.
* boosted                   softmax gradient boosting of ``operators/boosting.py``.
* mlp                       MultilayerPerceptronClassifier; MLlib has no sample weights
                            for it, so classes are balanced by replication.

Inputs are rows with ``features`` (array<float>) and ``label_code``.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.functions.arrays import argmax_first
from ashgrid.operators.boosting import BoostedTrees, fit_boosted_trees
from ashgrid.operators.forests import Forest, fit_forest, fit_stored_forest, forest_importances
from ashgrid.presets import CLASSES, SEED, ModelPreset
from ashgrid.session import checkpoint_dir

# Training rows per input partition of a network, which runs one job per step.
ROWS_PER_TASK = 200_000


def right_sized(df: DataFrame, n_rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Coalesce to about one partition per ``rows_per_task`` rows (never more than now)."""
    target = max(1, math.ceil(n_rows / rows_per_task))
    return df.coalesce(target) if df.rdd.getNumPartitions() > target else df


def with_vector(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(col)))


def _label(df: DataFrame, label_col: str, n_classes: int) -> DataFrame:
    """Label as double with nominal metadata, so every fit knows all K classes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": "_label"}}
    return df.select("*", F.col(label_col).cast("double").alias("_label", metadata=meta))


@dataclass
class FittedClassifier:
    """A fitted preset."""

    preset: ModelPreset
    models: list
    n_classes: int = len(CLASSES)
    present: list = field(default_factory=list)

    def predict(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Adds ``probability`` (array<double>, class order) and ``prediction_code`` (first maximum)."""
        if self.preset.kind != "mlp":
            out = df.withColumn("probability", self.models[0].probability(df.sparkSession, features_col))
            return out.withColumn("prediction_code", argmax_first("probability"))
        m = self.models[0].copy()
        m.setFeaturesCol("_vec").setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
        out = m.transform(with_vector(df, features_col))
        out = out.withColumn("probability", vector_to_array(F.col("_prob"))).drop("_prob", "_raw", "_pred")
        return out.drop("_vec").withColumn("prediction_code", argmax_first("probability"))

    def feature_importances(self) -> list[float]:
        """Impurity (forest) or gain share (boosting) per feature, summing to 1; none for networks."""
        return self.models[0].importances() if self.preset.kind != "mlp" else []

    def save(self, path: str) -> None:
        if self.preset.kind != "mlp":
            self.models[0].save(SparkSession.active(), f"{path}/trees")
        else:
            self.models[0].write().overwrite().save(f"{path}/model_0")

    @staticmethod
    def load(path: str, preset: ModelPreset, present: list, n_classes: int = len(CLASSES)) -> "FittedClassifier":
        if preset.kind != "mlp":
            trees = BoostedTrees if preset.kind == "boosted" else Forest
            return FittedClassifier(preset, [trees.load(SparkSession.active(), f"{path}/trees")], n_classes, present)
        return FittedClassifier(preset, [MultilayerPerceptronClassificationModel.load(f"{path}/model_0")], n_classes, present)


def class_counts(df: DataFrame, label_col: str = "label_code") -> dict[int, int]:
    # One row per class.
    return {int(r[0]): int(r[1]) for r in df.groupBy(label_col).count().collect() if r[0] is not None}


def balanced_weights(counts: dict[int, int], n_classes: int = len(CLASSES)) -> list[float]:
    """n / (K * n_class) with K the classes present; 0 for absent classes."""
    n, k = sum(counts.values()), len([c for c in counts.values() if c > 0])
    return [n / (k * counts[c]) if counts.get(c) else 0.0 for c in range(n_classes)]


def class_weights(preset: ModelPreset, counts: dict[int, int], n_classes: int) -> list[float]:
    """Row weights by class: balanced if the preset asks for it, else 1 for the classes present."""
    return balanced_weights(counts, n_classes) if preset.class_weight else [float(counts.get(c, 0) > 0) for c in range(n_classes)]


def fit_classifier(train: DataFrame, preset: ModelPreset, label_col: str = "label_code", features_col: str = "features",
                   n_classes: int = len(CLASSES), seed: int = SEED, counts: dict[int, int] | None = None,
                   n_features: int | None = None, trees_folder: str | None = None) -> FittedClassifier:
    """Fit a preset on rows with an array<float> feature column.

    With ``trees_folder``, a new shared folder, a forest stays there instead of in the driver's memory.

    With ``preset.class_weight`` set, balanced weights are computed from the
    training rows' class counts.
    """
    checkpoint_dir(train.sparkSession)
    if counts is None:
        counts = class_counts(train, label_col)
    if n_features is None:
        n_features = len(train.select(features_col).first()[0])
    present = sorted(c for c, v in counts.items() if v > 0)
    if preset.kind == "mlp":
        data = _label(with_vector(right_sized(train, sum(counts.values())), features_col), label_col, n_classes)
        return fit_mlp(data, preset, counts, n_features, n_classes, seed)
    weights = class_weights(preset, counts, n_classes)
    rows = train.withColumnsRenamed({label_col: "label_code", features_col: "features"})
    if preset.kind == "boosted":
        model = fit_boosted_trees(rows, preset, weights, n_features, seed)
    elif preset.kind in ("forest", "randomized_trees"):
        fit, where = (fit_stored_forest, [trees_folder]) if trees_folder else (fit_forest, [])
        model = fit(rows, preset, weights, sum(counts.values()), n_features, seed, *where)
    else:
        raise ValueError(f"unknown learner kind {preset.kind}")
    return FittedClassifier(preset, [model], n_classes, present)


def fit_importances(train: DataFrame, preset: ModelPreset, n_classes: int = len(CLASSES), seed: int = SEED) -> list[float]:
    """Importances of a preset fitted on ``features`` and ``label_code``, for jobs that need no model."""
    if preset.kind not in ("forest", "randomized_trees"):
        return fit_classifier(train, preset, n_classes=n_classes, seed=seed).feature_importances()
    counts, n_features = class_counts(train), len(train.select("features").first()[0])
    return forest_importances(train, preset, class_weights(preset, counts, n_classes), sum(counts.values()), n_features, seed)


def replicate_balanced(data: DataFrame, counts: dict[int, int], label_col: str = "_label") -> DataFrame:
    """Repeat each row round(w_k / min w) times so that classes weigh about equally."""
    n = sum(counts.values())
    k = len([v for v in counts.values() if v > 0])
    w = {c: n / (k * v) for c, v in counts.items() if v > 0}
    low = min(w.values())
    reps = F.element_at(F.array(*[F.lit(max(1, round(w.get(c, low) / low))) for c in range(max(counts) + 1)]),
                        F.col(label_col).cast("int") + 1)
    return data.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), reps))).drop("_rep")


def fit_mlp(data: DataFrame, preset: ModelPreset, counts: dict[int, int], n_features: int, n_classes: int, seed: int,
            max_iter: int | None = None, initial_weights=None) -> FittedClassifier:
    layers = [n_features, *preset.hidden_layers, n_classes]
    train = replicate_balanced(data, counts) if preset.class_weight else data
    est = MultilayerPerceptronClassifier(featuresCol="_vec", labelCol="_label", layers=layers, seed=seed,
                                         maxIter=max_iter or preset.max_epochs, blockSize=128)
    if initial_weights is not None:
        est.setInitialWeights(initial_weights)
    return FittedClassifier(preset, [est.fit(train)], n_classes, sorted(counts))


def preset_manifest(preset: ModelPreset) -> dict:
    d = asdict(preset)
    d["hidden_layers"] = list(preset.hidden_layers)
    return d


def scaled_preset(preset: ModelPreset, tree_fraction: float = 1.0, round_fraction: float | None = None,
                  epoch_fraction: float | None = None) -> ModelPreset:
    """The preset with its size scaled: forest trees by ``tree_fraction``,
    boosting rounds by ``round_fraction`` and network epochs by
    ``epoch_fraction`` (each defaults to ``tree_fraction``; at least 2)."""
    from dataclasses import replace

    rf = tree_fraction if round_fraction is None else round_fraction
    ef = tree_fraction if epoch_fraction is None else epoch_fraction
    frac = rf if preset.kind == "boosted" else tree_fraction
    trees = preset.trees if frac >= 1.0 else max(2, math.ceil(preset.trees * frac))
    epochs = preset.max_epochs if ef >= 1.0 else max(3, math.ceil(preset.max_epochs * ef))
    patience = preset.patience if ef >= 1.0 else max(2, math.ceil(preset.patience * ef))
    return replace(preset, trees=trees, max_epochs=epochs, patience=patience)
