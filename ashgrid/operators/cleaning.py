"""Cleaning: complete cases, median imputation, model matrix, scaling, trimming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashgrid.functions.labels import accepted_raw_labels, strict_label
from ashgrid.functions.numeric import finite_or_null, is_missing, missing_to_null, to_float32, zero_nonfinite
from ashgrid.operators.ranks import exact_percentiles
from ashgrid.presets import MODEL_FEATURES


def _q(name: str):
    return F.col(f"`{name}`")


def long_form(df: DataFrame, ids: list[str], features: list[str], value_expr=None) -> DataFrame:
    """(ids..., feature, value) rows; ``value_expr(col)`` transforms each value."""
    f = value_expr or (lambda c: c)
    cols = [f(_q(c)).cast("double").alias(c) for c in features]
    wide = df.select(*[_q(i) for i in ids], *cols)
    return wide.unpivot(ids, features, "feature", "value")


def complete_cases(df: DataFrame, features: list[str], id_col: str = "point_id", min_rows: int = 500) -> DataFrame:
    """Rows with no missing feature, or all rows and only the complete features.

    Missing means NULL or NaN; infinities are values.  One aggregation counts
    the complete rows and the missing values per feature.
    """
    complete = reduce(lambda a, b: a & b, [~is_missing(_q(c)) for c in features])
    stats = df.agg(
        F.count_if(complete).alias("_complete"),
        *[F.count_if(is_missing(_q(c))).alias(c) for c in features],
    ).first()
    if stats["_complete"] >= min_rows:
        kept = list(features)
        return df.where(complete).select(
            _q(id_col), F.lit("rows").alias("mode"), F.array(*[F.lit(c) for c in kept]).alias("kept_features"))
    kept = [c for c in features if stats[c] == 0]
    arr = F.array(*[F.lit(c) for c in kept]) if kept else F.array().cast("array<string>")
    return df.select(_q(id_col), F.lit("columns").alias("mode"), arr.alias("kept_features"))


def complete_case_rows(df: DataFrame, features: list[str], min_rows: int = 500) -> tuple[DataFrame, list[str]]:
    """The table and feature list after the complete-case rule."""
    complete = reduce(lambda a, b: a & b, [~is_missing(_q(c)) for c in features])
    stats = df.agg(F.count_if(complete).alias("_complete"),
                   *[F.count_if(is_missing(_q(c))).alias(c) for c in features]).first()
    if stats["_complete"] >= min_rows:
        return df.where(complete), list(features)
    return df, [c for c in features if stats[c] == 0]


def column_medians(df: DataFrame, features: list[str]) -> DataFrame:
    """Interpolated median of the non-missing values of each feature, and the missing count.

    One row per feature: feature, median (NULL if the column has no value), n_filled.
    """
    # One pass counts the rows and the missing values per feature (one small row); the
    # largest number of values of any feature then sizes the exact median step.
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_missing(_q(c))).alias(c) for c in features]).first()
    largest = max([counts["_rows"] - counts[c] for c in features], default=0)
    lf = long_form(df, [], features, missing_to_null) if features else None
    medians = exact_percentiles(lf, ["feature"], "value", [0.5], largest=largest).select(
        "feature", F.col("value").alias("median"))
    names = df.sparkSession.createDataFrame([(i, c, int(counts[c])) for i, c in enumerate(features)],
                                            "_pos int, feature string, n_filled bigint")
    return (
        F.broadcast(names).join(medians, "feature", "left")
        .select("_pos", "feature", "median", "n_filled")
        .orderBy("_pos").drop("_pos")
    )


def medians_dict(medians: DataFrame) -> dict[str, float | None]:
    """Collect the per-feature medians (one value per feature)."""
    return {r["feature"]: r["median"] for r in medians.collect()}


def fill_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Replace NULL and NaN by the column median; a column without a median stays missing."""
    out = []
    for c in df.columns:
        if c in medians:
            m = medians[c]
            filled = missing_to_null(_q(c))
            if m is not None:
                filled = F.coalesce(filled, F.lit(float(m)))
            out.append(filled.alias(c))
        else:
            out.append(_q(c))
    return df.select(*out)


def model_matrix(samples: DataFrame, features=MODEL_FEATURES, impute: bool = True,
                 medians: dict[str, float | None] | None = None) -> DataFrame:
    """Model input: id, fire_year, label_code, features array<float> in the given order.

    Missing values become the medians over ``samples`` (or the given ones),
    values are rounded to float32, then NULL, NaN and infinities become 0.
    """
    feats = list(features)
    src = samples
    if impute:
        if medians is None:
            medians = medians_dict(column_medians(samples, feats))
        src = fill_medians(samples.select(*[c for c in samples.columns]), {c: medians.get(c) for c in feats})
    vec = F.array(*[zero_nonfinite(_q(c).cast("float")).cast("float") for c in feats])
    keep = [c for c in ("id", "fire_year", "label", "label_code", "origin") if c in samples.columns]
    return src.select(*[_q(c) for c in keep], vec.alias("features"))


def standardize_stats(matrix: DataFrame, features=MODEL_FEATURES, fold_col: str | None = None) -> DataFrame:
    """Mean and population std of each array element; scale = std, or 1 where std is 0.

    With ``fold_col`` the statistics are those of each training fold (all rows
    except the fold's own), computed as the total minus the fold's sums, so
    rows are never copied per fold.
    """
    n = len(features)
    sums = [F.sum(F.col("features")[i].cast("double")).alias(f"s{i}") for i in range(n)]
    sq = [F.sum(F.pow(F.col("features")[i].cast("double"), 2)).alias(f"q{i}") for i in range(n)]
    spark = matrix.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(features)], "position int, feature string")
    if fold_col is None:
        agg = matrix.agg(*[F.avg(F.col("features")[i].cast("double")).alias(f"m{i}") for i in range(n)],
                         *[F.stddev_pop(F.col("features")[i].cast("double")).alias(f"d{i}") for i in range(n)])
        long = agg.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("position"), F.col(f"m{i}").alias("mean"), F.col(f"d{i}").alias("std"))
            for i in range(n)])).alias("s")).select("s.*")
        out = names.join(long, "position")
        return out.select("position", "feature", "mean", "std",
                          F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"))
    per_fold = matrix.groupBy(fold_col).agg(F.count(F.lit(1)).alias("c"), *sums, *sq)
    # Totals over the per-fold sums: one row per fold, so an unpartitioned window is cheap.
    everything = Window.partitionBy()
    j = per_fold.select(
        "*", F.sum("c").over(everything).alias("tc"),
        *[F.sum(f"s{i}").over(everything).alias(f"ts{i}") for i in range(n)],
        *[F.sum(f"q{i}").over(everything).alias(f"tq{i}") for i in range(n)])
    cnt = F.col("tc") - F.col("c")
    items = []
    for i in range(n):
        s = F.col(f"ts{i}") - F.col(f"s{i}")
        q = F.col(f"tq{i}") - F.col(f"q{i}")
        mean = s / cnt
        var = F.greatest(q / cnt - mean * mean, F.lit(0.0))
        items.append(F.struct(F.lit(i).alias("position"), mean.alias("mean"), F.sqrt(var).alias("std")))
    long = j.select(fold_col, F.explode(F.array(*items)).alias("s")).select(fold_col, "s.*")
    out = long.join(F.broadcast(names), "position")
    return out.select(fold_col, "position", "feature", "mean", "std",
                      F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"))


def apply_standardization(matrix: DataFrame, stats: DataFrame) -> DataFrame:
    """(x - mean) / scale for each array element, with one-row-per-feature statistics."""
    rows = stats.orderBy("position").collect()
    means = [float(r["mean"]) if r["mean"] is not None else 0.0 for r in rows]
    scales = [float(r["scale"]) if r["scale"] is not None else 1.0 for r in rows]
    m = F.array(*[F.lit(v) for v in means])
    s = F.array(*[F.lit(v) for v in scales])
    scaled = F.transform(F.col("features"), lambda x, i: ((x.cast("double") - m[i]) / s[i]).cast("float"))
    return matrix.withColumn("features", scaled)


def trim_percentiles(main: DataFrame, features: list[str], per_class: bool = False,
                     classes=("moderate", "high"), lower_p: float = 0.01, upper_p: float = 0.99) -> DataFrame:
    """Bounds at the 1st and 99th percentiles and the values kept between them (inclusive)."""
    lab = strict_label("sbs", classes)
    rows = main.where(F.col("sbs").isin(accepted_raw_labels(classes))).select(lab.alias("label"), *[_q(c) for c in features]).where(F.col("label").isNotNull())
    lf = long_form(rows, ["label"], features, lambda c: finite_or_null(to_float32(c))).where(F.col("value").isNotNull())
    if per_class:
        lf = lf.withColumn("scope", F.col("label"))
    else:
        lf = lf.withColumn("scope", F.lit("pooled"))
    pct = exact_percentiles(lf, ["feature", "scope"], "value", [lower_p, upper_p])
    bounds = pct.groupBy("feature", "scope").agg(
        F.max(F.when(F.col("p") == lower_p, F.col("value"))).alias("lower"),
        F.max(F.when(F.col("p") == upper_p, F.col("value"))).alias("upper"),
    )
    # One row per (feature, scope): a small table.
    judged = lf.join(F.broadcast(bounds), ["feature", "scope"])
    keep = (F.col("value") >= F.col("lower")) & (F.col("value") <= F.col("upper"))
    return judged.groupBy("feature", "scope", "lower", "upper").agg(
        F.count_if(keep).cast("bigint").alias("n_kept"), F.count_if(~keep).cast("bigint").alias("n_dropped"))


def trimmed_values(main: DataFrame, features: list[str], classes=("moderate", "high"),
                   lower_p: float = 0.01, upper_p: float = 0.99) -> DataFrame:
    """Long (label, feature, value) rows kept by the pooled percentile trim."""
    lab = strict_label("sbs", classes)
    rows = main.where(F.col("sbs").isin(accepted_raw_labels(classes))).select(lab.alias("label"), *[_q(c) for c in features]).where(F.col("label").isNotNull())
    lf = long_form(rows, ["label"], features, lambda c: finite_or_null(to_float32(c))).where(F.col("value").isNotNull())
    pct = exact_percentiles(lf, ["feature"], "value", [lower_p, upper_p])
    bounds = pct.groupBy("feature").agg(
        F.max(F.when(F.col("p") == lower_p, F.col("value"))).alias("lower"),
        F.max(F.when(F.col("p") == upper_p, F.col("value"))).alias("upper"))
    return (lf.join(F.broadcast(bounds), "feature")
            .where((F.col("value") >= F.col("lower")) & (F.col("value") <= F.col("upper")))
            .select("label", "feature", "value"))


def _impute_median_sql() -> str:
    from ashgrid.presets import POINT_COVARIATES

    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, quantile_cont(\"{c}\", 0.5) FILTER (WHERE NOT isnan(\"{c}\")) AS median, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL OR isnan(\"{c}\")) AS n_filled FROM burn_points"
        for c in POINT_COVARIATES)
    return f"SELECT feature, median, CAST(n_filled AS BIGINT) AS n_filled FROM ({unions})"


# Interpolated median of the non-missing values and the missing count per covariate.
IMPUTE_MEDIAN_SQL = _impute_median_sql()


def _trim_percentiles_sql() -> str:
    from ashgrid.presets import POINT_COVARIATES

    cols = ", ".join(f'CAST(CAST("{c}" AS FLOAT) AS DOUBLE) AS "{c}"' for c in POINT_COVARIATES)
    names = ", ".join(f'"{c}"' for c in POINT_COVARIATES)
    return f"""
WITH r AS (SELECT CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END AS label, {cols} FROM burn_points),
l AS (UNPIVOT (SELECT * FROM r WHERE label IN ('moderate', 'high')) ON {names} INTO NAME feature VALUE value),
v AS (SELECT feature, value FROM l WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
b AS (SELECT feature, quantile_cont(value, 0.01) AS lower, quantile_cont(value, 0.99) AS upper FROM v GROUP BY feature)
SELECT feature, 'pooled' AS scope, lower, upper,
  CAST(count(*) FILTER (WHERE value BETWEEN lower AND upper) AS BIGINT) AS n_kept,
  CAST(count(*) FILTER (WHERE NOT (value BETWEEN lower AND upper)) AS BIGINT) AS n_dropped
FROM v JOIN b USING (feature) GROUP BY feature, lower, upper
"""


def _model_matrix_sql() -> str:
    from ashgrid.operators.samples import LOAD_SAMPLES_SQL

    meds = ", ".join(f'quantile_cont("{c}", 0.5) FILTER (WHERE NOT isnan("{c}")) AS "{c}"' for c in MODEL_FEATURES)
    cells = []
    for c in MODEL_FEATURES:
        filled = f'CAST(CASE WHEN s."{c}" IS NULL OR isnan(s."{c}") THEN m."{c}" ELSE s."{c}" END AS FLOAT)'
        cells.append(f"CASE WHEN {filled} IS NULL OR isnan({filled}) OR isinf({filled}) THEN CAST(0 AS FLOAT) ELSE {filled} END")
    return f"""
WITH s AS ({LOAD_SAMPLES_SQL}),
m AS (SELECT {meds} FROM s)
SELECT s.id, s.fire_year, s.label_code, [{", ".join(cells)}] AS features FROM s, m
"""


# Median-filled, zeroed, float model input of the labelled samples, covariates in model order.
MODEL_MATRIX_SQL = _model_matrix_sql()

# Mean, population std and scale (std, or 1 where it is 0) of each model covariate of the model input.
STANDARDIZE_SQL = f"""
WITH mm AS ({MODEL_MATRIX_SQL}),
names AS (SELECT i - 1 AS position, {list(MODEL_FEATURES)}[i] AS feature FROM range(1, {len(MODEL_FEATURES) + 1}) r(i)),
s AS (SELECT n.position, n.feature, avg(CAST(mm.features[n.position + 1] AS DOUBLE)) AS mean,
        stddev_pop(CAST(mm.features[n.position + 1] AS DOUBLE)) AS std FROM mm, names n GROUP BY 1, 2)
SELECT CAST(position AS INTEGER) AS position, feature, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM s
"""

# Values of moderate and high points kept between the pooled 1st and 99th percentiles, per covariate.
TRIM_PERCENTILES_SQL = _trim_percentiles_sql()


def _complete_cases_sql() -> str:
    from ashgrid.presets import POINT_COVARIATES

    missing = [f'("{c}" IS NULL OR isnan("{c}"))' for c in POINT_COVARIATES]
    complete = " AND ".join(f"NOT {m}" for m in missing)
    counts = ", ".join(f'count(*) FILTER (WHERE {m}) AS "{c}"' for c, m in zip(POINT_COVARIATES, missing))
    kept = " || ".join(f"CASE WHEN c.\"{c}\" = 0 THEN ['{c}'] ELSE [] END" for c in POINT_COVARIATES)
    return f"""
WITH c AS (SELECT count(*) FILTER (WHERE {complete}) AS n_complete, {counts} FROM burn_points),
r AS (SELECT point_id, {complete} AS is_complete FROM burn_points)
SELECT r.point_id, CASE WHEN c.n_complete >= 500 THEN 'rows' ELSE 'columns' END AS mode,
  CASE WHEN c.n_complete >= 500 THEN {list(POINT_COVARIATES)} ELSE CAST({kept} AS VARCHAR[]) END AS kept_features
FROM r, c WHERE c.n_complete < 500 OR r.is_complete
"""


# Complete rows when there are at least 500 of them, else every row with only the complete covariates.
COMPLETE_CASES_SQL = _complete_cases_sql()
