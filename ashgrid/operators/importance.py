"""Consensus ranking of feature-importance scores from several methods.

Input rows are (run_id, method, feature, importance, importance_std).  Each
run is ranked on its own; every window is partitioned by run (and method),
over at most one row per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashgrid.functions.categories import categorize_feature

METHODS = {"random_forest": "rf", "boosted_trees": "xgb", "permutation": "perm"}


def join_importances(scores: DataFrame) -> DataFrame:
    """One wide row per run and feature scored by all three methods."""
    pick = lambda m, c="importance": F.max(F.when(F.col("method") == m, F.col(c)))
    present = F.size(F.collect_set(F.when(F.col("method").isin(list(METHODS)), F.col("method"))))
    wide = scores.groupBy("run_id", "feature").agg(
        pick("random_forest").alias("rf_importance"), pick("boosted_trees").alias("xgb_importance"),
        pick("permutation").alias("perm_importance_mean"), pick("permutation", "importance_std").alias("perm_importance_std"),
        present.alias("_methods"))
    return wide.where(F.col("_methods") == len(METHODS)).drop("_methods")


def _avg_rank(col: str):
    """Descending rank with ties given the mean of the positions they occupy."""
    w = Window.partitionBy("run_id").orderBy(F.desc(col))
    ties = Window.partitionBy("run_id", col)
    return F.rank().over(w).cast("double") + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def average_rank(scores: DataFrame) -> DataFrame:
    j = join_importances(scores)
    r = j.select("run_id", "feature", _avg_rank("rf_importance").alias("rf_rank"),
                 _avg_rank("xgb_importance").alias("xgb_rank"), _avg_rank("perm_importance_mean").alias("perm_rank"))
    return r.withColumn("avg_rank", (F.col("rf_rank") + F.col("xgb_rank") + F.col("perm_rank")) / 3.0)


def consensus_score(scores: DataFrame) -> DataFrame:
    """Scores divided by their method maximum, averaged; ranked; categorised.

    A method whose maximum is 0 has NULL norms and contributes 0 to the mean.
    """
    j = join_importances(scores)
    wr = Window.partitionBy("run_id")

    def norm(c):
        mx = F.max(c).over(wr)
        return F.when(mx != 0, F.col(c) / mx)

    n = j.select("run_id", "feature", "rf_importance", "xgb_importance", "perm_importance_mean", "perm_importance_std",
                 norm("rf_importance").alias("rf_importance_norm"), norm("xgb_importance").alias("xgb_importance_norm"),
                 norm("perm_importance_mean").alias("perm_importance_norm"))
    combined = (F.coalesce("rf_importance_norm", F.lit(0.0)) + F.coalesce("xgb_importance_norm", F.lit(0.0))
                + F.coalesce("perm_importance_norm", F.lit(0.0))) / 3.0
    n = n.withColumn("combined_score", combined)
    w = Window.partitionBy("run_id").orderBy(F.desc("combined_score"), F.col("feature").cast("binary"))
    return n.select("run_id", "feature", categorize_feature("feature").alias("category"),
                    "rf_importance_norm", "xgb_importance_norm", "perm_importance_norm", "combined_score",
                    F.row_number().over(w).cast("int").alias("rank"),
                    "rf_importance", "xgb_importance", "perm_importance_mean", "perm_importance_std")


def consensus_table(scores: DataFrame) -> DataFrame:
    """The consensus rows with the columns of the consensus report."""
    return consensus_score(scores).select("run_id", "feature", "category", "rf_importance_norm", "xgb_importance_norm",
                                          "perm_importance_norm", "combined_score", "rank")


def category_summary(consensus: DataFrame) -> DataFrame:
    """Scores by run and feature category, the best category first."""
    agg = consensus.groupBy("run_id", "category").agg(
        F.bround(F.avg("combined_score"), 4).alias("mean_score"), F.bround(F.max("combined_score"), 4).alias("max_score"),
        F.count(F.lit(1)).cast("bigint").alias("n_features"), F.bround(F.avg("rank"), 4).alias("mean_rank"))
    return agg.orderBy(F.desc("mean_score"), "run_id", "category")


def top_k_per_category(consensus: DataFrame, k: int = 5) -> DataFrame:
    w = Window.partitionBy("run_id", "category").orderBy(F.desc("combined_score"), F.col("feature").cast("binary"))
    r = consensus.select("run_id", "category", F.row_number().over(w).cast("int").alias("position"), "feature", "combined_score")
    return r.where(F.col("position") <= k)


def nested_feature_sets(consensus: DataFrame, sizes=(("minimal", 15), ("recommended", 30), ("extended", 50))) -> DataFrame:
    sets = F.array(*[F.struct(F.lit(n).alias("set_name"), F.lit(k).alias("size")) for n, k in sizes])
    r = consensus.select("run_id", "feature", "rank", F.explode(sets).alias("s"))
    return r.where(F.col("rank") <= F.col("s.size")).select("run_id", F.col("s.set_name").alias("set_name"), "feature", "rank")


def top_feature_list(consensus: DataFrame, n: int = 50) -> DataFrame:
    return consensus.where(F.col("rank") <= n).select("run_id", "rank", "feature")


def join_display_names(scores: DataFrame, names: DataFrame) -> DataFrame:
    """Display name of each distinct feature, defaulting to the feature itself.

    The name table is small (one row per known feature) and broadcast.
    """
    feats = scores.select("feature").distinct()
    j = feats.join(F.broadcast(names.select("feature", "display_name", "unit")), "feature", "left")
    return j.select("feature", F.coalesce("display_name", "feature").alias("display_name"), "unit")


def imputation_needs(consensus: DataFrame, missing: DataFrame, k: int = 30) -> DataFrame:
    """Top-k features of each run that have missing values in the sample table."""
    top = consensus.where(F.col("rank") <= k).select("run_id", "feature", "rank")
    m = missing.where(F.col("missing_count") > 0).select(F.col("column").alias("feature"), "missing_count", "missing_pct")
    return top.join(F.broadcast(m), "feature").select("run_id", "feature", "rank", "missing_count", "missing_pct")


# DuckDB check of the tie-averaged ranks.
AVERAGE_RANK_SQL = """
WITH w AS (
  SELECT run_id, feature,
    max(CASE WHEN method = 'random_forest' THEN importance END) AS rf,
    max(CASE WHEN method = 'boosted_trees' THEN importance END) AS xgb,
    max(CASE WHEN method = 'permutation' THEN importance END) AS perm,
    count(DISTINCT CASE WHEN method IN ('random_forest', 'boosted_trees', 'permutation') THEN method END) AS m
  FROM importance_scores GROUP BY 1, 2),
j AS (SELECT * FROM w WHERE m = 3),
r AS (SELECT run_id, feature,
    rank() OVER (PARTITION BY run_id ORDER BY rf DESC) + (count(*) OVER (PARTITION BY run_id, rf) - 1) / 2.0 AS rf_rank,
    rank() OVER (PARTITION BY run_id ORDER BY xgb DESC) + (count(*) OVER (PARTITION BY run_id, xgb) - 1) / 2.0 AS xgb_rank,
    rank() OVER (PARTITION BY run_id ORDER BY perm DESC) + (count(*) OVER (PARTITION BY run_id, perm) - 1) / 2.0 AS perm_rank
  FROM j)
SELECT run_id, feature, CAST(rf_rank AS DOUBLE) AS rf_rank, CAST(xgb_rank AS DOUBLE) AS xgb_rank,
  CAST(perm_rank AS DOUBLE) AS perm_rank, CAST((rf_rank + xgb_rank + perm_rank) / 3.0 AS DOUBLE) AS avg_rank FROM r
"""


def _category_case(col: str) -> str:
    from ashgrid.presets import DEFAULT_CATEGORY, FEATURE_CATEGORY_RULES

    parts = []
    for category, kind, patterns in FEATURE_CATEGORY_RULES:
        if kind == "is":
            cond = f"{col} IN (" + ", ".join(f"'{p}'" for p in patterns) + ")"
        elif kind == "starts":
            cond = " OR ".join(f"starts_with({col}, '{p}')" for p in patterns)
        else:
            cond = " OR ".join(f"contains(lower({col}), '{p}')" for p in patterns)
        parts.append(f"WHEN {cond} THEN '{category}'")
    return "CASE " + " ".join(parts) + f" ELSE '{DEFAULT_CATEGORY}' END"


# Category of every display-name row by the ordered name rules.
CATEGORIZE_FEATURES_SQL = f"SELECT feature, {_category_case('feature')} AS category FROM feature_names"

_WIDE = """w AS (
  SELECT run_id, feature,
    max(CASE WHEN method = 'random_forest' THEN importance END) AS rf_importance,
    max(CASE WHEN method = 'boosted_trees' THEN importance END) AS xgb_importance,
    max(CASE WHEN method = 'permutation' THEN importance END) AS perm_importance_mean,
    max(CASE WHEN method = 'permutation' THEN importance_std END) AS perm_importance_std,
    count(DISTINCT CASE WHEN method IN ('random_forest', 'boosted_trees', 'permutation') THEN method END) AS m
  FROM importance_scores GROUP BY 1, 2),
j AS (SELECT * FROM w WHERE m = 3)"""

# Wide rows of features scored by all three methods.
JOIN_IMPORTANCES_SQL = f"""
WITH {_WIDE}
SELECT run_id, feature, rf_importance, xgb_importance, perm_importance_mean, perm_importance_std FROM j
"""

_CONSENSUS = f"""{_WIDE},
n AS (SELECT run_id, feature,
    CASE WHEN max(rf_importance) OVER (PARTITION BY run_id) <> 0 THEN rf_importance / max(rf_importance) OVER (PARTITION BY run_id) END AS rf_importance_norm,
    CASE WHEN max(xgb_importance) OVER (PARTITION BY run_id) <> 0 THEN xgb_importance / max(xgb_importance) OVER (PARTITION BY run_id) END AS xgb_importance_norm,
    CASE WHEN max(perm_importance_mean) OVER (PARTITION BY run_id) <> 0 THEN perm_importance_mean / max(perm_importance_mean) OVER (PARTITION BY run_id) END AS perm_importance_norm
  FROM j),
c AS (SELECT *, (coalesce(rf_importance_norm, 0) + coalesce(xgb_importance_norm, 0) + coalesce(perm_importance_norm, 0)) / 3.0 AS combined_score FROM n),
cs AS (SELECT run_id, feature, {_category_case('feature')} AS category, rf_importance_norm, xgb_importance_norm, perm_importance_norm, combined_score,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY combined_score DESC, feature COLLATE C) AS INTEGER) AS rank FROM c)"""

# Consensus score, rank and category per run and feature.
CONSENSUS_SCORE_SQL = f"WITH {_CONSENSUS} SELECT * FROM cs"

# Category summary of the consensus scores (half-even, 4 decimals).
CATEGORY_SUMMARY_SQL = f"""WITH {_CONSENSUS}
SELECT run_id, category, round_even(avg(combined_score), 4) AS mean_score, round_even(max(combined_score), 4) AS max_score,
  CAST(count(*) AS BIGINT) AS n_features, round_even(avg(rank), 4) AS mean_rank FROM cs GROUP BY run_id, category"""

# The five best features of each category.
TOP_K_PER_CATEGORY_SQL = f"""WITH {_CONSENSUS},
t AS (SELECT run_id, category, CAST(row_number() OVER (PARTITION BY run_id, category ORDER BY combined_score DESC, feature COLLATE C) AS INTEGER) AS position,
  feature, combined_score FROM cs)
SELECT * FROM t WHERE position <= 5"""

# Nested feature sets of 15, 30 and 50 by consensus rank.
NESTED_FEATURE_SETS_SQL = f"""WITH {_CONSENSUS},
s(set_name, size) AS (VALUES ('minimal', 15), ('recommended', 30), ('extended', 50))
SELECT cs.run_id, s.set_name, cs.feature, cs.rank FROM cs JOIN s ON cs.rank <= s.size"""

# Top 50 features per run in rank order.
WRITE_FEATURE_LIST_SQL = f"WITH {_CONSENSUS} SELECT run_id, rank, feature FROM cs WHERE rank <= 50"

# Display names defaulting to the feature name.
JOIN_DISPLAY_NAMES_SQL = """
SELECT f.feature, coalesce(n.display_name, f.feature) AS display_name, n.unit
FROM (SELECT DISTINCT feature FROM importance_scores) f LEFT JOIN feature_names n ON n.feature = f.feature
"""


def _imputation_needs_sql() -> str:
    from ashgrid.operators.profile import MISSING_PROFILE_SQL

    return f"""WITH {_CONSENSUS},
m AS ({MISSING_PROFILE_SQL})
SELECT cs.run_id, cs.feature, cs.rank, m.missing_count, m.missing_pct
FROM cs JOIN m ON m."column" = cs.feature WHERE cs.rank <= 30 AND m.missing_count > 0
"""


# The 30 best-ranked features of each run that have missing values in the main points.
IMPUTATION_NEEDS_SQL = _imputation_needs_sql()
