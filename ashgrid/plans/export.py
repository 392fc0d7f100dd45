"""Final model, model bundle and batch scoring of points and raster tiles.

A bundle is a folder with the fitted model and a JSON manifest that
records everything needed to replay the training preprocessing: feature
order, classes, medians, scaling statistics, preset parameters and scores.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrid.functions.labels import decode_label
from ashgrid.operators.cleaning import column_medians, medians_dict, model_matrix, standardize_stats
from ashgrid.operators.learners import FittedClassifier, preset_manifest
from ashgrid.operators.patches import bad_bands_of_tile, tile_problems
from ashgrid.plans.validation import fit_final, materialize
from ashgrid.presets import CLASSES, MODEL_FEATURES, SEED, ModelPreset
from ashgrid.sources.sinks import read_manifest, write_manifest


def export_final_model(samples: DataFrame, preset: ModelPreset, bundle_dir: str, features=MODEL_FEATURES,
                       seed: int = SEED, grow_to: int | None = None, cv_scores: dict | None = None):
    """Refit on all samples, save the model and manifest; return (manifest rows, fitted model).

    Manifest rows: position, feature, median (over all samples, NULL if none),
    mean and population std of the model input after imputation and zeroing.
    """
    feats, samples = list(features), materialize(samples)
    med = column_medians(samples, feats)
    medians = medians_dict(med)
    mm = materialize(model_matrix(samples, feats, medians=medians))
    stats = standardize_stats(mm, feats)
    model = fit_final(mm, preset, seed=seed, grow_to=grow_to)
    model.save(f"{bundle_dir}/model")
    stat_rows = {r["feature"]: r for r in stats.collect()}
    manifest = {
        "features": feats, "classes": list(CLASSES), "class_order": {k: i for i, k in enumerate(CLASSES)},
        "preset": preset_manifest(preset), "present_classes": model.present, "medians": medians,
        "scaler": {"mean": [stat_rows[f]["mean"] for f in feats], "std": [stat_rows[f]["std"] for f in feats]},
        "cv_scores": cv_scores or {}, "grow_to": grow_to, "seed": seed,
        "created": dt.datetime.now(dt.timezone.utc).isoformat(),
    }
    write_manifest(manifest, bundle_dir)
    rows = samples.sparkSession.createDataFrame(
        [(i, f, medians.get(f), stat_rows[f]["mean"], stat_rows[f]["std"]) for i, f in enumerate(feats)],
        "position int, feature string, median double, mean double, std double")
    return rows, model


def load_bundle(bundle_dir: str) -> tuple[FittedClassifier, dict]:
    manifest = read_manifest(bundle_dir)
    p = dict(manifest["preset"])
    p["hidden_layers"] = tuple(p.get("hidden_layers") or ())
    preset = ModelPreset(**p)
    model = FittedClassifier.load(f"{bundle_dir}/model", preset, manifest["present_classes"], len(manifest["classes"]))
    return model, manifest


def score_points(model: FittedClassifier, manifest: dict, points: DataFrame) -> DataFrame:
    """Probabilities and predicted class of every row, with the bundle's preprocessing.

    ``points`` has ``id`` and the covariates; missing values get the
    manifest medians, then NaN and infinities become 0.
    """
    feats = manifest["features"]
    med = manifest["medians"]
    mm = model_matrix(points.withColumn("label_code", F.lit(None).cast("int")), feats, medians=med)
    pred = model.predict(mm.select("id", "features"))
    return pred.select("id", "probability", decode_label("prediction_code", manifest["classes"]).alias("prediction"))


def point_rows(main: DataFrame, supplement: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """All rows of both point tables (any label) with id and the model covariates."""
    def part(df, id_col):
        have = set(df.columns)
        cols = [(F.expr(f"try_cast(`{c}` as double)") if c in have else F.lit(None).cast("double")).alias(c) for c in features]
        return df.select(F.col(id_col).cast("bigint").alias("id"), F.col("fire_year"), *cols)

    return part(main, "point_id").unionByName(part(supplement, "buffer_id"))


def score_raster(model: FittedClassifier, manifest: dict, tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-tile probability grids in pixel order, and the rejected tiles with a reason.

    Takes a boosted model.  Tiles are scored where they are read, all pixels of a tile
    together.  Pixels are not imputed: NULL, NaN and infinite band values become 0.
    """
    feats = manifest["features"]
    trees = tiles.sparkSession.sparkContext.broadcast(model.models[0])

    @F.arrow_udf("struct<probability: array<array<double>>, prediction: array<int>>")
    def score(sizes: pa.Array, *bands: pa.Array) -> pa.Array:
        out = []
        for i, size in enumerate(sizes.to_pylist()):
            pixels = np.zeros((size, len(bands)), "<f4")
            for j, band in enumerate(bands):
                if band[i].is_valid:
                    pixels[:, j] = band[i].values.to_numpy(zero_copy_only=False)
            p = trees.value.probabilities(np.where(np.isfinite(pixels), pixels, 0))
            out.append({"probability": list(p), "prediction": p.argmax(1).astype("<i4")})
        return pa.array(out, pa.struct([("probability", pa.list_(pa.list_(pa.float64()))), ("prediction", pa.list_(pa.int32()))]))

    bad = bad_bands_of_tile(feats)
    scored = tiles.where(F.size(bad) == 0).select("tile_id", "h", "w", score(F.col("h") * F.col("w"), *feats).alias("_s")).select("tile_id", "h", "w", "_s.*")
    rejected = tile_problems(tiles, feats).where(F.size("bad_bands") > 0).select(
        "tile_id", F.concat(F.lit("bands not h*w long: "), F.array_join("bad_bands", ", ")).alias("reason"))
    return scored, rejected
