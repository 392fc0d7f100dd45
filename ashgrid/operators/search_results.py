"""Reports over per-fold scores of model-search sweeps.

A configuration is (sweep, config_label); a fold logged twice by a retried
writer counts once.  All reports aggregate to one row per configuration or
model before any ranking, so windows run over small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashgrid.operators.ranks import exact_percentiles
from ashgrid.presets import COMPOSITE_WEIGHTS

CONFIG = ["sweep", "config_label"]


def dedup_folds(scores: DataFrame, keep=None) -> DataFrame:
    """One row per (sweep, configuration, fold): the first one logged (``keep``: the columns read)."""
    from ashgrid.operators.metrics import first_logged

    return first_logged(scores, ["sweep", "config_label", "fold"], "score_id", keep)


def _ordered(values: str):
    """Values of the non-NULL-kappa folds in fold order."""
    pairs = F.array_sort(F.collect_list(F.when(F.col("kappa").isNotNull(), F.struct(F.col("fold"), F.col(values)))))
    return F.transform(pairs, lambda s: s[values].cast("double"))


def fold_summary(scores: DataFrame) -> DataFrame:
    """Mean, population std, extremes and ordered lists of fold kappa and high recall."""
    d = dedup_folds(scores, keep=["model", "dataset", "feature_set", "kappa", "high_recall", "error"])
    ok = F.col("kappa").isNotNull()
    k = F.when(ok, F.col("kappa"))
    r = F.when(ok, F.col("high_recall"))
    agg = d.groupBy(*CONFIG).agg(
        F.min("model").alias("model"), F.min("dataset").alias("dataset"), F.min("feature_set").alias("feature_set"),
        F.count_if(ok).cast("bigint").alias("n_folds"),
        F.avg(k).alias("mean_kappa"), F.stddev_pop(k).alias("std_kappa"),
        F.min(k).alias("min_kappa"), F.max(k).alias("max_kappa"),
        F.avg(r).alias("mean_high_recall"), F.stddev_pop(r).alias("std_high_recall"),
        _ordered("kappa").alias("kappa_scores"), _ordered("high_recall").alias("high_recall_scores"),
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("n_failed"),
    )
    return agg.where(F.col("n_folds") > 0)


def composite(mean_kappa, mean_recall, weights=COMPOSITE_WEIGHTS):
    return F.lit(weights[0]) * mean_kappa + F.lit(weights[1]) * mean_recall


def leaderboard(scores: DataFrame, tiers=(0.50, 0.55, 0.60)) -> DataFrame:
    """Rank by composite score (then kappa, recall, label) and by recall alone, with score tiers."""
    s = fold_summary(scores).withColumn("combined_score", composite(F.col("mean_kappa"), F.col("mean_high_recall")))
    w = Window.partitionBy("sweep").orderBy(F.desc_nulls_last("combined_score"), F.desc_nulls_last("mean_kappa"),
                                            F.desc_nulls_last("mean_high_recall"), F.col("config_label").cast("binary"))
    wr = Window.partitionBy("sweep").orderBy(F.desc_nulls_last("mean_high_recall"), F.col("config_label").cast("binary"))
    tier = F.lit(0)
    for i, t in enumerate(tiers):
        tier = F.when(F.col("combined_score") >= t, F.lit(i + 1)).otherwise(tier)
    return s.select(*CONFIG, "mean_kappa", "mean_high_recall", "combined_score",
                    F.row_number().over(w).cast("int").alias("rank"),
                    F.row_number().over(wr).cast("int").alias("recall_rank"), tier.cast("int").alias("tier"))


def fold_model_matrix(scores: DataFrame) -> DataFrame:
    """Per sweep, feature set and fold: model -> kappa; plus a NULL-fold row of model means."""
    d = dedup_folds(scores, keep=["model", "feature_set", "kappa"]).where(F.col("kappa").isNotNull())
    cell = d.groupBy("sweep", "feature_set", "fold", "model").agg(F.avg("kappa").alias("kappa"))
    folds = cell.groupBy("sweep", "feature_set", "fold").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("model", "kappa")))).alias("kappas"))
    means = cell.groupBy("sweep", "feature_set", "model").agg(F.avg("kappa").alias("kappa"))
    mean_row = means.groupBy("sweep", "feature_set").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("model", "kappa")))).alias("kappas"))
    mean_row = mean_row.select("sweep", "feature_set", F.lit(None).cast("int").alias("fold"), "kappas")
    return folds.select("sweep", "feature_set", F.col("fold").cast("int"), "kappas").unionByName(mean_row)


def score_box_stats(scores: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers, outliers, mean and extremes of fold kappas per sweep and model."""
    d = dedup_folds(scores, keep=["model", "kappa"]).where(F.col("kappa").isNotNull()).select(
        "sweep", "model", F.col("kappa").cast("double"))
    q = exact_percentiles(d, ["sweep", "model"], "kappa", [0.25, 0.5, 0.75])
    qs = q.groupBy("sweep", "model").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per sweep and model; the count of sweeps is open, so the planner picks the join.
    j = d.join(qs, ["sweep", "model"])
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    agg = j.groupBy("sweep", "model", "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min(F.when(F.col("kappa") >= lo, F.col("kappa"))).alias("whisker_low"),
        F.max(F.when(F.col("kappa") <= hi, F.col("kappa"))).alias("whisker_high"),
        F.avg("kappa").alias("mean"), F.min("kappa").alias("min"), F.max("kappa").alias("max"),
        # Values outside the fences are exactly those outside the whiskers; only they are gathered.
        F.collect_list(F.when((F.col("kappa") < lo) | (F.col("kappa") > hi), F.col("kappa"))).alias("_out"),
    )
    outliers = F.array_sort("_out")
    return agg.select("sweep", "model", "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                      outliers.alias("outliers"), "mean", "min", "max")


def rank_configurations(scores: DataFrame, baseline: str = "RF_balanced_Top30", top: int = 10) -> DataFrame:
    """Rank by mean kappa (ties share the lowest rank), keep the best, with the change from a baseline."""
    s = fold_summary(scores)
    w = Window.partitionBy("sweep").orderBy(F.desc("mean_kappa"))
    base = s.where(F.col("config_label") == baseline).select("sweep", F.col("mean_kappa").alias("_base"))
    ranked = s.select(*CONFIG, "mean_kappa", "std_kappa", F.rank().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= top).join(base, "sweep", "left").select(
        *CONFIG, "mean_kappa", "std_kappa", "rank", (F.col("mean_kappa") - F.col("_base")).alias("delta"))


# DuckDB check of the fold summary (means, population stds, extremes, fold-ordered lists).
FOLD_SUMMARY_SQL = """
WITH d AS (SELECT * FROM fold_scores QUALIFY row_number() OVER (PARTITION BY sweep, config_label, fold ORDER BY score_id) = 1)
SELECT sweep, config_label, min(model) AS model, min(dataset) AS dataset, min(feature_set) AS feature_set,
  CAST(count(kappa) AS BIGINT) AS n_folds, avg(kappa) AS mean_kappa, stddev_pop(kappa) AS std_kappa,
  min(kappa) AS min_kappa, max(kappa) AS max_kappa,
  avg(CASE WHEN kappa IS NOT NULL THEN high_recall END) AS mean_high_recall,
  stddev_pop(CASE WHEN kappa IS NOT NULL THEN high_recall END) AS std_high_recall,
  list(kappa ORDER BY fold) FILTER (WHERE kappa IS NOT NULL) AS kappa_scores,
  list(high_recall ORDER BY fold) FILTER (WHERE kappa IS NOT NULL) AS high_recall_scores,
  CAST(count(error) AS BIGINT) AS n_failed
FROM d GROUP BY sweep, config_label HAVING count(kappa) > 0
"""

# DuckDB check of the leaderboard ranks and tiers.
LEADERBOARD_SQL = """
WITH d AS (SELECT * FROM fold_scores QUALIFY row_number() OVER (PARTITION BY sweep, config_label, fold ORDER BY score_id) = 1),
s AS (SELECT sweep, config_label, avg(kappa) AS mean_kappa, avg(CASE WHEN kappa IS NOT NULL THEN high_recall END) AS mean_high_recall
      FROM d GROUP BY 1, 2 HAVING count(kappa) > 0),
c AS (SELECT *, 0.7 * mean_kappa + 0.3 * mean_high_recall AS combined_score FROM s)
SELECT sweep, config_label, mean_kappa, mean_high_recall, combined_score,
  CAST(row_number() OVER (PARTITION BY sweep ORDER BY combined_score DESC NULLS LAST, mean_kappa DESC NULLS LAST, mean_high_recall DESC NULLS LAST, config_label) AS INTEGER) AS rank,
  CAST(row_number() OVER (PARTITION BY sweep ORDER BY mean_high_recall DESC NULLS LAST, config_label) AS INTEGER) AS recall_rank,
  CAST(CASE WHEN combined_score >= 0.60 THEN 3 WHEN combined_score >= 0.55 THEN 2 WHEN combined_score >= 0.50 THEN 1 ELSE 0 END AS INTEGER) AS tier
FROM c
"""

# The ten best configurations per sweep by mean kappa (ties share a rank) and their change from the baseline.
RANK_CONFIGURATIONS_SQL = """
WITH d AS (SELECT * FROM fold_scores QUALIFY row_number() OVER (PARTITION BY sweep, config_label, fold ORDER BY score_id) = 1),
s AS (SELECT sweep, config_label, avg(kappa) AS mean_kappa, stddev_pop(kappa) AS std_kappa FROM d GROUP BY 1, 2 HAVING count(kappa) > 0),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY sweep ORDER BY mean_kappa DESC) AS INTEGER) AS rank FROM s),
b AS (SELECT sweep, mean_kappa AS base FROM s WHERE config_label = 'RF_balanced_Top30')
SELECT r.sweep, r.config_label, r.mean_kappa, r.std_kappa, r.rank, r.mean_kappa - b.base AS delta
FROM r LEFT JOIN b ON b.sweep = r.sweep WHERE r.rank <= 10
"""

# Box-plot statistics of the non-NULL fold kappas per sweep and model, each logged fold counted once.
SCORE_BOX_STATS_SQL = """
WITH d AS (SELECT * FROM fold_scores QUALIFY row_number() OVER (PARTITION BY sweep, config_label, fold ORDER BY score_id) = 1),
v AS (SELECT sweep, model, CAST(kappa AS DOUBLE) AS kappa FROM d WHERE kappa IS NOT NULL),
q AS (SELECT sweep, model, quantile_cont(kappa, 0.25) AS q1, quantile_cont(kappa, 0.5) AS median,
        quantile_cont(kappa, 0.75) AS q3 FROM v GROUP BY 1, 2),
j AS (SELECT v.*, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr FROM v JOIN q USING (sweep, model)),
w AS (SELECT sweep, model, q1, median, q3, iqr, CAST(count(*) AS BIGINT) AS n,
        min(kappa) FILTER (WHERE kappa >= q1 - 1.5 * iqr) AS whisker_low,
        max(kappa) FILTER (WHERE kappa <= q3 + 1.5 * iqr) AS whisker_high,
        avg(kappa) AS mean, min(kappa) AS min, max(kappa) AS max, list(kappa) AS vals
      FROM j GROUP BY sweep, model, q1, median, q3, iqr)
SELECT sweep, model, n, q1, median, q3, iqr, whisker_low, whisker_high,
  list_sort(list_filter(vals, lambda x: x < whisker_low OR x > whisker_high)) AS outliers, mean, min, max
FROM w
"""

# Model -> kappa per sweep, feature set and fold, and a NULL-fold row of each model's mean over its folds.
FOLD_MODEL_MATRIX_SQL = """
WITH d AS (SELECT * FROM fold_scores QUALIFY row_number() OVER (PARTITION BY sweep, config_label, fold ORDER BY score_id) = 1),
c AS (SELECT sweep, feature_set, fold, model, avg(kappa) AS kappa FROM d WHERE kappa IS NOT NULL GROUP BY 1, 2, 3, 4),
m AS (SELECT sweep, feature_set, model, avg(kappa) AS kappa FROM c GROUP BY 1, 2, 3)
SELECT sweep, feature_set, CAST(fold AS INTEGER) AS fold, map_from_entries(list((model, kappa) ORDER BY model)) AS kappas
FROM c GROUP BY 1, 2, 3
UNION ALL
SELECT sweep, feature_set, CAST(NULL AS INTEGER) AS fold, map_from_entries(list((model, kappa) ORDER BY model)) AS kappas
FROM m GROUP BY 1, 2
"""
