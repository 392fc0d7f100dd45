"""Named jobs: each takes (spark, tables_dir) and returns its result DataFrame.

``tables_dir`` holds the Parquet tables (``burn_points.parquet`` ...).  Jobs
whose work includes written results (CSV tables, model bundles, lists) write
them under a new folder in the session's shared checkpoint folder and log
the path.

Jobs that fit models run their presets whole: every tree, round and epoch.
"""

from __future__ import annotations

import logging
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.functions.categories import categorize_feature
from ashgrid.functions.labels import alias_label, decode_label, label_code
from ashgrid.operators import cleaning, importance, metrics, patches, profile, resample, samples, search_results
from ashgrid.operators import separation, splits
from ashgrid.plans import export, importance_jobs, networks, search, validation
from ashgrid.presets import (
    DEPLOYED_PRESET, FULL_FOREST_GRID, IMPORTANCE_BOOSTER, IMPORTANCE_FOREST, MLP_PRESET, MODEL_FEATURES,
    MODEL_PRESETS, QUICK_FOREST_GRID, SEED, STANDALONE_FOREST,
)
from ashgrid.session import new_output_dir
from ashgrid.sources.sinks import write_csv, write_manifest, write_text_lines
from ashgrid.sources.tables import covariate_columns, read_table

log = logging.getLogger("ashgrid.jobs")

PARALLELISM = 8


def _t(spark, d, name) -> DataFrame:
    return read_table(spark, d, name)


def _points(spark, d):
    return _t(spark, d, "burn_points"), _t(spark, d, "buffer_points")


def _samples(spark, d) -> DataFrame:
    return samples.load_samples(*_points(spark, d))


def _main_samples(spark, d) -> DataFrame:
    bp, bf = _points(spark, d)
    return samples.load_samples(bp, bf).where(F.col("origin") == "burn_points")


def _matrix(spark, d) -> DataFrame:
    return cleaning.model_matrix(_samples(spark, d))


def _out(spark, job) -> str:
    path = new_output_dir(spark, job)
    log.info("%s writes its results to %s", job, path)
    return path


# ----------------------------------------------------------------- samples


def load_samples(spark: SparkSession, d: str) -> DataFrame:
    """Labelled samples of both point tables on their shared covariates, with origin and label code."""
    return _samples(spark, d)


def union_tagged(spark, d):
    """Both point tables on shared columns, each row tagged original or upsampled."""
    return samples.union_tagged(*_points(spark, d))


def normalize_labels(spark, d):
    """Raw severity labels, their lower-cased aliased form and whether that is a known class."""
    return samples.normalize_labels(*_points(spark, d))


def filter_labels(spark, d):
    """Rows kept per label under the strict (known classes) and the lenient (non-null) rule."""
    bp, bf = _points(spark, d)
    out = _out(spark, "filter_labels")
    rows = bp.select("point_id", "fire_year", "sbs").withColumnRenamed("point_id", "id").unionByName(
        bf.select("buffer_id", "fire_year", "sbs").withColumnRenamed("buffer_id", "id"))
    for mode in ("strict", "lenient"):
        samples.filtered_rows(rows, mode).write.mode("overwrite").parquet(f"{out}/{mode}")
    return samples.filter_labels(bp, bf)


def encode_ordinal(spark, d):
    """Severity labels of the main points with their ordered codes and the decoded label."""
    return samples.encode_ordinal(_t(spark, d, "burn_points"))


def encode_alphabetical(spark, d):
    """Codes of the observed labels numbered in byte order, with counts."""
    return samples.encode_alphabetical(_samples(spark, d))


def binary_contrast(spark, d):
    """Moderate and high main points with a 0/1 target (1 for high)."""
    return samples.binary_contrast(_t(spark, d, "burn_points"))


def discover_features(spark, d):
    """Numeric feature columns of the main points in code-point order."""
    return samples.discover_features_table(spark, _t(spark, d, "burn_points"))


def complete_cases(spark, d):
    """Rows with every covariate present, or all rows with only the complete covariates."""
    bp = _t(spark, d, "burn_points")
    return cleaning.complete_cases(bp, covariate_columns(bp))


def impute_median(spark, d):
    """Median and fill count per covariate; the filled table is written."""
    bp = _t(spark, d, "burn_points")
    feats = covariate_columns(bp)
    med = cleaning.column_medians(bp, feats)
    filled = cleaning.fill_medians(bp, cleaning.medians_dict(med))
    filled.write.mode("overwrite").parquet(f"{_out(spark, 'impute_median')}/imputed")
    return med


def model_matrix(spark, d):
    """The model input: 30 covariates in model order, median-filled, non-finite to 0, as floats."""
    return cleaning.model_matrix(_samples(spark, d)).select("id", "fire_year", "label_code", "features")


def standardize(spark, d):
    """Mean, population std and scale of each model covariate; standardised rows are written."""
    mm = _matrix(spark, d)
    stats = cleaning.standardize_stats(mm)
    cleaning.apply_standardization(mm, stats).write.mode("overwrite").parquet(f"{_out(spark, 'standardize')}/rows")
    return stats


def trim_percentiles(spark, d):
    """Pooled 1st/99th percentile bounds per covariate and the values kept and dropped."""
    bp = _t(spark, d, "burn_points")
    return cleaning.trim_percentiles(bp, covariate_columns(bp))


# ----------------------------------------------------------------- profile


def class_distribution(spark, d):
    """Samples per class with percentages, zeros included."""
    return profile.class_distribution(_samples(spark, d))


def distribution_shift(spark, d):
    """Class counts of the main points against main plus supplement."""
    s = _samples(spark, d)
    return profile.distribution_shift(s.where(F.col("origin") == "burn_points"), s)


def group_class_crosstab(spark, d):
    """Samples per fire and class."""
    return profile.group_class_crosstab(_samples(spark, d))


def missing_profile(spark, d):
    """Missing values per covariate, most-missing first."""
    bp = _t(spark, d, "burn_points")
    return profile.missing_profile(bp, covariate_columns(bp))


def balanced_weights(spark, d):
    """Balanced class weights over all samples."""
    return profile.balanced_weights(_samples(spark, d))


def imputation_needs(spark, d):
    """Top-ranked features of each ranking run that have missing values."""
    bp = _t(spark, d, "burn_points")
    cons = importance.consensus_score(_t(spark, d, "importance_scores"))
    return importance.imputation_needs(cons, profile.missing_profile(bp, covariate_columns(bp)), k=30)


def join_display_names(spark, d):
    """Importance rows with display names and units (the name itself when none is defined)."""
    return importance.join_display_names(_t(spark, d, "importance_scores"), _t(spark, d, "feature_names"))


# -------------------------------------------------------------- separation


def _sep_values(spark, d):
    bp = _t(spark, d, "burn_points")
    return separation.separation_values(bp, covariate_columns(bp))


def class_separation_report(spark, d):
    """Nine moderate-against-high separation statistics per covariate, ranked by KS (table and summary written)."""
    report = validation.materialize(separation.class_separation_report(_sep_values(spark, d)))
    out = _out(spark, "class_separation_report")
    write_csv(report, f"{out}/separation", order_by=["rank"])
    write_csv(separation.separation_summary(report), f"{out}/summary")
    return report


def ks_two_sample(spark, d):
    """Two-sample KS statistic and asymptotic p-value per covariate, moderate against high."""
    return separation.ks_two_sample(_sep_values(spark, d))


def cohens_d(spark, d):
    """Cohen's d per covariate, moderate against high."""
    return separation.cohens_d(_sep_values(spark, d))


def class_histogram(spark, d):
    """Densities of moderate and high on 49 shared equal-width bins per covariate."""
    return separation.class_histogram(_sep_values(spark, d))


def overlap_coefficient(spark, d):
    """Histogram overlap of moderate and high per covariate."""
    return separation.overlap_coefficient(separation.class_histogram(_sep_values(spark, d)))


def js_distance(spark, d):
    """Jensen-Shannon distance of the moderate and high histograms per covariate."""
    return separation.js_distance(separation.class_histogram(_sep_values(spark, d)))


def class_kde(spark, d):
    """Gaussian kernel densities per class of the trimmed covariates on a 200-point grid."""
    bp = _t(spark, d, "burn_points")
    return separation.class_kde(bp, covariate_columns(bp))


def kde_overlap(spark, d):
    """Pointwise minimum of the two class densities and its area per covariate."""
    bp = _t(spark, d, "burn_points")
    return separation.kde_overlap(separation.class_kde(bp, covariate_columns(bp)))


def separation_summary(spark, d):
    """One row summarising separation over all covariates."""
    return separation.separation_summary(separation.class_separation_report(_sep_values(spark, d)))


# ----------------------------------------------------------------- patches


def record_shard_validation(spark, d):
    """Per shard: totals, valid records, class and provenance counts; quarantine and totals are written."""
    p = _t(spark, d, "patches")
    out = _out(spark, "record_shard_validation")
    patches.quarantined_records(p).write.mode("overwrite").parquet(f"{out}/quarantine")
    write_csv(patches.dataset_totals(p), f"{out}/totals")
    return patches.record_shard_validation(p)


def dataset_totals(spark, d):
    """Totals over all patch records: shards, records, fires, class and provenance shares."""
    return patches.dataset_totals(_t(spark, d, "patches"))


def shard_quarantine(spark, d):
    """The invalid patch records, each with the fields that make it invalid."""
    return patches.quarantined_records(_t(spark, d, "patches"))


def assemble_patch(spark, d):
    """Per-pixel rows of the 12 bands of every valid patch record."""
    return patches.assemble_patch(_t(spark, d, "patches"))


def normalize_patches(spark, d):
    """Per-band mean, std and scale over all pixels of the valid patch records."""
    return patches.normalize_patches(_t(spark, d, "patches"))


def patch_features(spark, d):
    """Mean, std, max and centre pixel per valid record and band."""
    return patches.patch_features(_t(spark, d, "patches"))


def pixel_table(spark, d):
    """One row per pixel of every well-formed raster tile with its 30 covariates."""
    return patches.pixel_table(_t(spark, d, "raster_tiles"))


# ------------------------------------------------------------- prediction logs


def _pred(spark, d):
    return _t(spark, d, "predictions")


def confusion_matrix(spark, d):
    """Dense confusion matrix per validation run."""
    return metrics.confusion_matrix(_pred(spark, d))


def confusion_normalized(spark, d):
    """Row-normalised confusion matrix per run with count-and-percent text."""
    return metrics.confusion_normalized(_pred(spark, d))


def error_breakdown(spark, d):
    """Where the true moderate points of each run are predicted, in percent."""
    return metrics.error_breakdown(_pred(spark, d))


def pooled_scores(spark, d):
    """Accuracy and Cohen's kappa per run over all its folds."""
    return metrics.pooled_scores(_pred(spark, d))


def run_pair_comparison(spark, d):
    """Every two validation runs compared on the points that both predicted."""
    return metrics.run_pair_comparison(_t(spark, d, "predictions"))


def class_metrics(spark, d):
    """Precision, recall, F1 and support per class and run."""
    return metrics.class_metrics(_pred(spark, d))


def classification_report(spark, d):
    """Per-class metrics plus macro, weighted and accuracy rows per run."""
    return metrics.classification_report(_pred(spark, d))


def per_group_metrics(spark, d):
    """Kappa, accuracy, class count and recalls per fire and run."""
    return metrics.per_group_metrics(_pred(spark, d))


def group_metric_summary(spark, d):
    """Summary of the per-fire kappas and recalls of each run."""
    return metrics.group_metric_summary(metrics.per_group_metrics(_pred(spark, d)))


def score_histogram(spark, d):
    """15-bin histogram of the per-fire kappas of each run."""
    return metrics.score_histogram(metrics.per_group_metrics(_pred(spark, d)))


def score_tiers(spark, d):
    """Fires per kappa tier and run, zeros included."""
    return metrics.score_tiers(metrics.per_group_metrics(_pred(spark, d)))


def cost_weighted_loss(spark, d):
    """Mean cost-weighted and plain cross-entropy of the logged probabilities per run."""
    return metrics.cost_weighted_loss(_pred(spark, d))


def argmax_class(spark, d):
    """First-maximum class of each logged probability vector and whether it agrees with the logged class."""
    return metrics.argmax_class(_pred(spark, d))


# ------------------------------------------------------------- sweep logs


def fold_summary(spark, d):
    """Fold score statistics and fold-ordered lists per sweep configuration."""
    return search_results.fold_summary(_t(spark, d, "fold_scores"))


def leaderboard(spark, d):
    """Configurations ranked by the kappa and high-recall composite, with tiers."""
    return search_results.leaderboard(_t(spark, d, "fold_scores"))


def fold_model_matrix(spark, d):
    """Model-to-kappa maps per sweep, feature set and fold, plus model means."""
    return search_results.fold_model_matrix(_t(spark, d, "fold_scores"))


def score_box_stats(spark, d):
    """Box-plot statistics of the fold kappas per sweep and model."""
    return search_results.score_box_stats(_t(spark, d, "fold_scores"))


def rank_configurations(spark, d):
    """The ten best configurations per sweep by mean kappa and their change from the baseline."""
    return search_results.rank_configurations(_t(spark, d, "fold_scores"))


# ------------------------------------------------------------- importance logs


def _imp(spark, d):
    return _t(spark, d, "importance_scores")


def join_importances(spark, d):
    """Forest, boosted and permutation importances side by side per run and feature."""
    return importance.join_importances(_imp(spark, d))


def average_rank(spark, d):
    """Tie-averaged ranks of each importance method per run."""
    return importance.average_rank(_imp(spark, d))


def consensus_score(spark, d):
    """Consensus ranking of features from the three importance methods per run."""
    return importance.consensus_table(_imp(spark, d))


def categorize_features(spark, d):
    """Category of every named feature."""
    names = _t(spark, d, "feature_names")
    return names.select("feature", categorize_feature("feature").alias("category"))


def category_summary(spark, d):
    """Consensus scores summarised per feature category."""
    return importance.category_summary(importance.consensus_score(_imp(spark, d)))


def top_k_per_category(spark, d):
    """The best features of each category per run."""
    return importance.top_k_per_category(importance.consensus_score(_imp(spark, d)))


def nested_feature_sets(spark, d):
    """Nested recommended feature sets from the consensus ranking."""
    return importance.nested_feature_sets(importance.consensus_score(_imp(spark, d)))


def write_feature_list(spark, d):
    """The 50 best features per run; the list is written one name per line."""
    top = importance.top_feature_list(importance.consensus_score(_imp(spark, d)), 50)
    out = _out(spark, "write_feature_list")
    # One text file per run, lines in rank order.
    (top.repartition("run_id").sortWithinPartitions("run_id", "rank").select("run_id", "feature")
     .write.mode("overwrite").partitionBy("run_id").text(f"{out}/lists"))
    return top


# ----------------------------------------------------------------- splits


def stratified_split(spark, d):
    """Seeded stratified 80/20 split of the labelled samples."""
    return splits.stratified_split(_samples(spark, d).select("id", "label")).select("id", "label", "part")


def train_val_test_split(spark, d):
    """Seeded stratified 60/20/20 split of the labelled samples."""
    return splits.train_val_test_split(_samples(spark, d).select("id", "label")).select("id", "label", "part")


def stratified_kfold(spark, d):
    """Seeded stratified ten-fold assignment of the labelled samples."""
    return splits.stratified_kfold(_samples(spark, d).select("id", "label")).select("id", "label", "fold")


def fold_class_weights(spark, d):
    """Balanced class weights of the training part of every stratified ten-fold split."""
    folds = splits.stratified_kfold(_samples(spark, d).select("id", "label", "label_code"), k=10)
    return profile.fold_class_weights(folds, "fold", "label_code").select(
        F.col("fold").cast("int").alias("fold"), decode_label("label_code").alias("label"), "n_class", "weight")


def leave_group_out_folds(spark, d):
    """Role of every sample in every leave-one-fire-out fold."""
    return splits.leave_group_out_folds(_samples(spark, d))


def matched_downsample(spark, d):
    """Per fire, unburned rows cut to the high count, originals first."""
    return splits.matched_downsample(splits.downsample_input(*_points(spark, d)))


def seeded_shuffle(spark, d):
    """Seeded permutation positions of the main points."""
    return splits.seeded_shuffle(_t(spark, d, "burn_points"))


def smote(spark, d):
    """The model input with the high class grown to 700 rows by SMOTE."""
    return resample.smote(_matrix(spark, d), target=700)


def borderline_smote(spark, d):
    """As smote, seeded only from high rows near the class border."""
    return resample.smote(_matrix(spark, d), target=700, borderline=True)


# ----------------------------------------------------------- model jobs


@lru_cache(maxsize=8)
def _bundle(spark: SparkSession, d: str) -> str:
    """Export the deployed model once per session and tables folder."""
    path = f"{_out(spark, 'final_model_export')}/bundle"
    export.export_final_model(_samples(spark, d), DEPLOYED_PRESET, path)
    return path


def _lofo(spark, d, job, grow_to=None):
    s = validation.materialize(_samples(spark, d))
    mm = cleaning.model_matrix(s)
    res = validation.leave_group_out(mm, DEPLOYED_PRESET, parallelism=PARALLELISM, grow_to=grow_to)
    out = _out(spark, job)
    write_csv(res.per_group, f"{out}/per_fire", order_by=["fire"])
    write_csv(res.cells, f"{out}/pooled_confusion")
    write_csv(res.pooled, f"{out}/pooled_scores")
    write_csv(res.summary, f"{out}/summary")
    pooled = res.pooled.first().asDict()
    export.export_final_model(s, DEPLOYED_PRESET, f"{out}/bundle", grow_to=grow_to, cv_scores=pooled)
    return res.per_group.select("fire", "kappa", "accuracy", "n_samples", "n_classes", "recall_unburned", "recall_low",
                                "recall_moderate", "recall_high")


def lofo_validation(spark, d):
    """Leave-one-fire-out validation of the deployed booster (pooled scores, summary and bundle written)."""
    return _lofo(spark, d, "lofo_validation")


def smote_lofo_validation(spark, d):
    """Leave-one-fire-out validation with SMOTE growth inside every training fold."""
    return _lofo(spark, d, "smote_lofo_validation", grow_to=700)


def cross_validate(spark, d):
    """Ten-fold out-of-fold predictions of the standalone forest; fold scores are written."""
    pred, fs = validation.cross_validate(_matrix(spark, d), STANDALONE_FOREST, k=10, parallelism=PARALLELISM)
    out = _out(spark, "cross_validate")
    write_csv(fs, f"{out}/fold_scores", order_by=["fold"])
    write_csv(fs.agg(F.avg("kappa").alias("mean_kappa"), F.stddev_pop("kappa").alias("std_kappa"),
                     F.avg("high_recall").alias("mean_high_recall"), F.stddev_pop("high_recall").alias("std_high_recall")),
              f"{out}/summary")
    return pred.select("id", "fire_year", "fold", "label", "prediction", "probability")


def holdout_comparison(spark, d):
    """Every model preset on one stratified 80/20 split, compared by test kappa and class errors."""
    presets = dict(MODEL_PRESETS)
    table, cells = validation.holdout_comparison(_matrix(spark, d), presets, parallelism=PARALLELISM)
    table = validation.materialize(table)
    out = _out(spark, "holdout_comparison")
    write_csv(table, f"{out}/comparison", order_by=[F.desc("test_kappa")])
    write_csv(cells, f"{out}/confusion")
    return table


def _feature_sets(spark, d, s):
    bp, bf = _points(spark, d)
    allf = [c for c in covariate_columns(bp) if c in set(bf.columns)]
    top = importance_jobs.select_top_features(s, allf, MODEL_PRESETS["RF_balanced"], 75)
    ranked = [r["feature"] for r in top.orderBy("rank").collect()]
    return {"Top30": list(MODEL_FEATURES), "Top50": ranked[:50], "Top75": ranked[:75], "All": allf}


def model_search(spark, d):
    """Every preset on every feature set by ten-fold CV, ranked by the composite score."""
    s = validation.materialize(_samples(spark, d))
    sets = _feature_sets(spark, d, s)
    medians = cleaning.medians_dict(cleaning.column_medians(s, sets["All"]))
    presets = dict(MODEL_PRESETS)
    res = validation.materialize(search.model_search(s, presets, sets, k=10, parallelism=PARALLELISM, medians=medians))
    out = _out(spark, "model_search")
    write_csv(res, f"{out}/by_composite", order_by=[F.desc_nulls_last("combined_score"), F.desc_nulls_last("mean_kappa"),
                                                    F.desc_nulls_last("mean_high_recall")])
    write_csv(res, f"{out}/by_high_recall", order_by=[F.desc_nulls_last("mean_high_recall")])
    return res.drop("error")


def _search_samples(spark, d):
    """Both point tables on shared columns; 'mod' read as 'moderate'; only NULL labels dropped."""
    bp, bf = _points(spark, d)
    feats = list(MODEL_FEATURES)

    def part(df, id_col):
        return df.select(F.col(id_col).alias("id"), "fire_year", alias_label("sbs").alias("label"),
                         *[F.expr(f"try_cast(`{c}` as double)").alias(c) for c in feats])

    rows = part(bp, "point_id").unionByName(part(bf, "buffer_id")).where(F.col("label").isNotNull())
    labels = sorted((r[0] for r in rows.select("label").distinct().collect()), key=lambda x: x.encode())
    code = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")).cast("int") - 1
    return rows.withColumn("label_code", code), labels


def _forest_search(spark, d, job, configs):
    rows, labels = _search_samples(spark, d)
    mm = cleaning.model_matrix(rows)
    table, summary = search.search_forest(mm, configs, cv=5, parallelism=PARALLELISM, classes=labels)
    out = _out(spark, job)
    write_manifest(summary, out, "summary.json")
    return table


def grid_search(spark, d):
    """Exhaustive balanced-forest search by five-fold kappa, best refitted and tested."""
    return _forest_search(spark, d, "grid_search", search.grid_configurations(QUICK_FOREST_GRID))


def random_search(spark, d):
    """Fifty seeded balanced-forest configurations by five-fold kappa, best refitted and tested."""
    return _forest_search(spark, d, "random_search", search.sample_configurations(FULL_FOREST_GRID, 50, SEED))


def learning_curve(spark, d):
    """Training and validation kappa of the balanced forest on growing training shares."""
    s = _samples(spark, d)
    bp, bf = _points(spark, d)
    allf = [c for c in covariate_columns(bp) if c in set(bf.columns)]
    mm = cleaning.model_matrix(s, allf)
    return search.learning_curve(mm, STANDALONE_FOREST, cv=5, parallelism=PARALLELISM)


def final_model_export(spark, d):
    """Refit of the deployed model on all samples and its bundle manifest."""
    path = f"{_out(spark, 'final_model_export')}/bundle"
    rows, _ = export.export_final_model(_samples(spark, d), DEPLOYED_PRESET, path)
    return rows


def score_points(spark, d):
    """Class probabilities and predicted class of every point from the exported bundle."""
    model, manifest = export.load_bundle(_bundle(spark, d))
    return export.score_points(model, manifest, export.point_rows(*_points(spark, d)))


def score_raster(spark, d):
    """Per-tile probability grids from the exported bundle; rejected tiles are written."""
    model, manifest = export.load_bundle(_bundle(spark, d))
    scored, rejected = export.score_raster(model, manifest, _t(spark, d, "raster_tiles"))
    write_csv(rejected, f"{_out(spark, 'score_raster')}/rejected")
    return scored


# ------------------------------------------------------------ networks


def _network_parts(spark, d, features=None):
    bp, bf = _points(spark, d)
    u = samples.union_outer(bp, bf)
    lab = alias_label(F.lower(F.col("sbs")))
    rows = u.withColumn("label", lab).where(F.col("label").isin("unburned", "low", "moderate", "high"))
    feats = features or covariate_columns(bp)
    rows = rows.withColumn("label_code", label_code("label"))
    mm = cleaning.model_matrix(rows, feats, impute=False)
    parts = splits.train_val_test_split(mm)
    parts = validation.materialize(networks.standardized_parts(parts, feats))
    return parts, feats


def mlp_training(spark, d):
    """Per-epoch history and test scores of the class-weighted network with early stopping."""
    parts, feats = _network_parts(spark, d)
    preset = MLP_PRESET
    res = networks.fit_with_early_stopping(parts.where(F.col("part") == "train"), parts.where(F.col("part") == "validation"),
                                           preset, cost_weighted=True)
    test = validation.labelled(res.model.predict(parts.where(F.col("part") == "test")))
    logged = test.select(F.lit("mlp_test").alias("run_id"), F.lit("MLP").alias("model"), F.col("id").alias("point_id"),
                         "fire_year", F.col("label").alias("sbs"), F.col("prediction").alias("predicted"), "probability")
    out = _out(spark, "mlp_training")
    write_csv(metrics.confusion_matrix(logged), f"{out}/test_confusion")
    write_csv(metrics.pooled_scores(logged), f"{out}/test_scores")
    write_csv(metrics.classification_report(logged), f"{out}/test_report")
    write_csv(metrics.per_group_metrics(logged), f"{out}/test_per_fire")
    res.model.save(f"{out}/bundle/model")
    stats = cleaning.standardize_stats(parts.where(F.col("part") == "train"), feats)
    write_manifest({"features": feats, "best_epoch": res.best_epoch,
                    "scaler": [r.asDict() for r in stats.orderBy("position").collect()]}, f"{out}/bundle")
    return res.history


def early_stopping_fit(spark, d):
    """Per-epoch history of the network fit that stops when validation loss stops improving."""
    parts, _ = _network_parts(spark, d, list(MODEL_FEATURES))
    res = networks.fit_with_early_stopping(parts.where(F.col("part") == "train"), parts.where(F.col("part") == "validation"),
                                           MLP_PRESET, cost_weighted=False)
    return res.history


def multimodal_comparison(spark, d):
    """Patch-only, covariate-only and fused models on the same ten folds of the patch records."""
    return networks.multimodal_comparison(_t(spark, d, "patches"), MODEL_PRESETS["RF_balanced"], k=10)


# ------------------------------------------------------------ fitted importance


def _ranking_parts(spark, d):
    s = _samples(spark, d)
    bp, bf = _points(spark, d)
    allf = [c for c in covariate_columns(bp) if c in set(bf.columns)]
    return importance_jobs.ranking_split(s, allf)


IMPORTANCE_SCHEMA = "feature string, importance double, rank double"
PERMUTATION_SCHEMA = "feature string, importance_mean double, importance_std double"
RANKING_SCHEMA = ("feature string, category string, rf_importance double, xgb_importance double, "
                  "perm_importance_mean double, rf_importance_norm double, xgb_importance_norm double, "
                  "perm_importance_norm double, rf_rank double, xgb_rank double, perm_rank double, avg_rank double, "
                  "combined_score double")


def impurity_importance(spark, d):
    """Impurity importance of a class-balanced forest per covariate."""
    train, _, feats, _ = _ranking_parts(spark, d)
    if not feats:  # the complete-case rule left no complete feature
        return spark.createDataFrame([], IMPORTANCE_SCHEMA)
    return importance_jobs.model_importance(train, feats, IMPORTANCE_FOREST)


def gain_importance(spark, d):
    """Gain importance of a boosted model per covariate."""
    train, _, feats, _ = _ranking_parts(spark, d)
    if not feats:
        return spark.createDataFrame([], IMPORTANCE_SCHEMA)
    return importance_jobs.model_importance(train, feats, IMPORTANCE_BOOSTER)


def permutation_importance(spark, d):
    """Drop in holdout macro F1 when each feature is shuffled among rows."""
    train, test, feats, labels = _ranking_parts(spark, d)
    if not feats:
        return spark.createDataFrame([], PERMUTATION_SCHEMA)
    from ashgrid.operators.learners import fit_classifier

    trees = f"{_out(spark, 'permutation_importance')}/trees"
    model = fit_classifier(train, IMPORTANCE_FOREST, n_classes=len(labels), trees_folder=trees)
    return importance_jobs.permutation_importance(model, test, feats, labels, repeats=10)


def feature_importance_ranking(spark, d):
    """Consensus ranking of all covariates from three importance methods; tables and lists are written."""
    from ashgrid.operators.learners import fit_classifier

    train, test, feats, labels = _ranking_parts(spark, d)
    if not feats:
        return spark.createDataFrame([], RANKING_SCHEMA)
    out = _out(spark, "feature_importance_ranking")
    forest = fit_classifier(train, IMPORTANCE_FOREST, n_classes=len(labels), trees_folder=f"{out}/trees")
    rf = importance_jobs.importance_table(forest.feature_importances(), feats, spark)
    gain = importance_jobs.model_importance(train, feats, IMPORTANCE_BOOSTER)
    perm = importance_jobs.permutation_importance(forest, test, feats, labels, repeats=10)
    ranked = validation.materialize(importance_jobs.consensus_ranking(rf, gain, perm))
    bp = _t(spark, d, "burn_points")
    write_csv(profile.missing_profile(bp, covariate_columns(bp)), f"{out}/missing_profile", order_by=["rank"])
    write_csv(ranked.drop("run_id"), f"{out}/ranking", order_by=[F.desc("combined_score")])
    write_text_lines(ranked.where(F.col("rank") <= 50), "feature", f"{out}/top50", order_by=["rank"])
    write_csv(importance.category_summary(ranked), f"{out}/category_summary")
    write_csv(importance.nested_feature_sets(ranked), f"{out}/nested_sets")
    return ranked.select("feature", "category", "rf_importance", "xgb_importance", "perm_importance_mean",
                         "rf_importance_norm", "xgb_importance_norm", "perm_importance_norm", "rf_rank", "xgb_rank",
                         "perm_rank", "avg_rank", "combined_score")


def select_top_features(spark, d):
    """The 50 best covariates by importance of a preliminary balanced forest."""
    s = _samples(spark, d)
    bp, bf = _points(spark, d)
    allf = [c for c in covariate_columns(bp) if c in set(bf.columns)]
    return importance_jobs.select_top_features(s, allf, MODEL_PRESETS["RF_balanced"], 50)


def contrast_importance(spark, d):
    """The covariates that best separate moderate from high by forest importance."""
    bp = _t(spark, d, "burn_points")
    feats = covariate_columns(bp) + ["latitude", "longitude"]
    # The target is a column of the same scan; the point rows are not joined back to themselves.
    rows = samples.binary_contrast(bp, keep=["point_id", *feats])
    data = rows.select(F.col("point_id").alias("id"), *[F.col(f"`{c}`") for c in feats], F.col("target").alias("label_code"))
    return importance_jobs.contrast_importance(data, feats, STANDALONE_FOREST)
