"""Profiling: class counts, group x class tables, missing values, class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashgrid.functions.numeric import is_missing
from ashgrid.presets import CLASSES


def _q(name: str):
    return F.col(f"`{name}`")


def _class_table(spark, classes=CLASSES) -> DataFrame:
    return spark.createDataFrame([(i, k) for i, k in enumerate(classes)], "_order int, label string")


def class_distribution(samples: DataFrame, classes=CLASSES, label_col: str = "label") -> DataFrame:
    """Count and percentage per class of the fixed list; absent classes report 0."""
    counts = samples.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    grid = _class_table(samples.sparkSession, classes)
    # The class list is a handful of rows: broadcast it and total over it.
    out = F.broadcast(grid).join(counts, "label", "left").select("_order", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return out.select("_order", "label", "n", F.try_divide(F.col("n") * 100.0, total).alias("pct")).orderBy("_order").drop("_order")


def distribution_shift(main_samples: DataFrame, all_samples: DataFrame, classes=CLASSES) -> DataFrame:
    """Class counts of the main rows, of the combined rows and their difference."""
    a = main_samples.groupBy("label").agg(F.count(F.lit(1)).alias("original"))
    b = all_samples.groupBy("label").agg(F.count(F.lit(1)).alias("combined"))
    grid = _class_table(all_samples.sparkSession, classes)
    out = F.broadcast(grid).join(a, "label", "left").join(b, "label", "left")
    o = F.coalesce("original", F.lit(0)).cast("bigint")
    c = F.coalesce("combined", F.lit(0)).cast("bigint")
    return out.select("_order", "label", o.alias("original"), c.alias("combined"), (c - o).alias("added")).orderBy("_order").drop("_order")


def group_class_crosstab(samples: DataFrame, group_col: str = "fire_year", classes=CLASSES) -> DataFrame:
    """Group x class counts (0 where none) with a total; NULL groups form one row."""
    aggs = [F.count_if(F.col("label") == F.lit(k)).cast("bigint").alias(k) for k in classes]
    return samples.groupBy(F.col(group_col).alias("fire")).agg(*aggs, F.count(F.lit(1)).cast("bigint").alias("total"))


def missing_profile(df: DataFrame, features: list[str]) -> DataFrame:
    """Missing (NULL or NaN) count and percentage per feature, most missing first.

    One wide aggregation over the table, then an unpivot of a single row.
    """
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_missing(_q(c))).alias(c) for c in features])
    long = agg.unpivot(["_rows"], features, "column", "missing_count")
    pct = F.bround(F.try_divide(F.col("missing_count") * 100.0, F.col("_rows")), 2)
    w = Window.orderBy(F.desc("missing_count"), F.col("column").cast("binary"))
    return long.select(
        "column", F.col("missing_count").cast("bigint").alias("missing_count"), pct.alias("missing_pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def balanced_weights(samples: DataFrame, by_fold: bool = False, group_col: str = "fire_year",
                     classes=CLASSES) -> DataFrame:
    """Balanced class weights n / (K * n_class) overall or per leave-one-group-out fold.

    Per fold the counts are the totals minus the held-out group's own, so
    rows are never copied per fold.
    """
    if not by_fold:
        counts = samples.groupBy("label").agg(F.count(F.lit(1)).alias("n_class"))
        w = Window.partitionBy()
        return counts.select(
            F.lit("all").alias("scope"), "label", F.col("n_class").cast("bigint").alias("n_class"),
            (F.sum("n_class").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_class"))).alias("weight"))
    per_group = samples.groupBy(F.col(group_col).alias("g"), "label").agg(F.count(F.lit(1)).alias("c"))
    totals = per_group.groupBy("label").agg(F.sum("c").alias("t"))
    folds = per_group.where(F.col("g").isNotNull()).select(F.col("g").alias("scope")).distinct()
    own = per_group.where(F.col("g").isNotNull()).select(F.col("g").alias("scope"), "label", "c")
    # One row per fold and class: the fold list times the class list.
    grid = folds.select("scope", F.explode(F.array(*[F.lit(k) for k in classes])).alias("label"))
    grid = grid.join(F.broadcast(totals), "label")
    cells = grid.join(own, ["scope", "label"], "left").select(
        "scope", "label", (F.col("t") - F.coalesce("c", F.lit(0))).alias("n_class")).where(F.col("n_class") > 0)
    w = Window.partitionBy("scope")
    return cells.select(
        "scope", "label", F.col("n_class").cast("bigint").alias("n_class"),
        (F.sum("n_class").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_class"))).alias("weight"))


def fold_class_weights(samples: DataFrame, fold_col: str, label_col: str = "label_code",
                       n_classes: int = len(CLASSES)) -> DataFrame:
    """Balanced weights of each training fold when folds are a column of the rows.

    Returns (fold, label, weight) for every fold value and class present in
    its training part (all rows with a different fold value).
    """
    per = samples.groupBy(fold_col, label_col).agg(F.count(F.lit(1)).alias("c"))
    totals = per.groupBy(label_col).agg(F.sum("c").alias("t"))
    folds = per.select(fold_col).distinct()
    grid = folds.select(fold_col, F.explode(F.array(*[F.lit(i) for i in range(n_classes)])).alias(label_col))
    cells = (grid.join(F.broadcast(totals), label_col)
             .join(per, [fold_col, label_col], "left")
             .select(fold_col, label_col, (F.col("t") - F.coalesce("c", F.lit(0))).alias("n_class")))
    cells = cells.where(F.col("n_class") > 0)
    w = Window.partitionBy(fold_col)
    return cells.select(fold_col, label_col, F.col("n_class").cast("bigint").alias("n_class"),
                        (F.sum("n_class").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_class"))).alias("weight"))


# ---------------------------------------------------------------- DuckDB checks
_KEPT = """(SELECT CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END AS label, fire_year, 'main' AS part FROM burn_points
  UNION ALL SELECT CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END, fire_year, 'supplement' FROM buffer_points)"""

# Count and percentage per class of the fixed class list.
CLASS_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT * FROM {_KEPT} WHERE label IN ('unburned', 'low', 'moderate', 'high')),
c(label) AS (VALUES ('unburned'), ('low'), ('moderate'), ('high')),
n AS (SELECT c.label, count(r.label) AS n FROM c LEFT JOIN r ON r.label = c.label GROUP BY c.label)
SELECT label, CAST(n AS BIGINT) AS n, CASE WHEN sum(n) OVER () > 0 THEN n * 100.0 / sum(n) OVER () END AS pct FROM n
"""

# Class counts of the main rows against both tables.
DISTRIBUTION_SHIFT_SQL = f"""
WITH r AS (SELECT * FROM {_KEPT} WHERE label IN ('unburned', 'low', 'moderate', 'high')),
c(label) AS (VALUES ('unburned'), ('low'), ('moderate'), ('high'))
SELECT c.label, CAST(count(r.label) FILTER (WHERE r.part = 'main') AS BIGINT) AS original,
  CAST(count(r.label) AS BIGINT) AS combined,
  CAST(count(r.label) - count(r.label) FILTER (WHERE r.part = 'main') AS BIGINT) AS added
FROM c LEFT JOIN r ON r.label = c.label GROUP BY c.label
"""

# Fire x class counts with totals.
GROUP_CLASS_CROSSTAB_SQL = f"""
WITH r AS (SELECT * FROM {_KEPT} WHERE label IN ('unburned', 'low', 'moderate', 'high'))
SELECT fire_year AS fire,
  CAST(count(*) FILTER (WHERE label = 'unburned') AS BIGINT) AS unburned, CAST(count(*) FILTER (WHERE label = 'low') AS BIGINT) AS low,
  CAST(count(*) FILTER (WHERE label = 'moderate') AS BIGINT) AS moderate, CAST(count(*) FILTER (WHERE label = 'high') AS BIGINT) AS high,
  CAST(count(*) AS BIGINT) AS total
FROM r GROUP BY fire_year
"""

# Balanced weights over all kept samples.
BALANCED_WEIGHTS_SQL = f"""
WITH r AS (SELECT * FROM {_KEPT} WHERE label IN ('unburned', 'low', 'moderate', 'high')),
c AS (SELECT label, count(*) AS n_class FROM r GROUP BY label)
SELECT 'all' AS scope, label, CAST(n_class AS BIGINT) AS n_class, sum(n_class) OVER () / (count(*) OVER () * n_class) AS weight FROM c
"""


def _missing_sql() -> str:
    from ashgrid.presets import POINT_COVARIATES

    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL OR isnan(\"{c}\")) AS m, count(*) AS n FROM burn_points"
        for c in POINT_COVARIATES)
    return f"""
WITH s AS ({unions})
SELECT "column", CAST(m AS BIGINT) AS missing_count, round_even(m * 100.0 / n, 2) AS missing_pct,
  CAST(row_number() OVER (ORDER BY m DESC, "column" COLLATE C) AS INTEGER) AS rank FROM s
"""


# Missing count, percentage (half-even, 2 decimals) and rank per covariate.
MISSING_PROFILE_SQL = _missing_sql()
