"""Evaluation metrics over prediction logs.

Every metric reads the confusion cells ``(by..., label, prediction, n)``, so
pooled, per-run, per-group and per-fold results are the same operator with a
different ``by``.  Cells are tiny (16 per key), so marginals are joins and
windows over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashgrid.functions.arrays import argmax_first
from ashgrid.functions.labels import decode_label
from ashgrid.functions.numeric import equal_width_bin
from ashgrid.presets import CLASSES, cost_matrix


def first_logged(df: DataFrame, keys: list[str], order_col: str, keep=None) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (the first one logged).

    A grouped ``min_by`` aggregates partially before the shuffle, so a key
    logged many times never gathers its copies in one task.  ``keep`` names
    the columns the caller reads (default: all); only those are scanned and
    carried through the shuffle.
    """
    if order_col not in df.columns:
        return df.dropDuplicates(keys)
    wanted = df.columns if keep is None else [c for c in df.columns if c in set(keep)]
    rest = [c for c in wanted if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order_col)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def dedup_predictions(pred: DataFrame, keys=("run_id", "point_id"), keep=None) -> DataFrame:
    """One row per (run, point): a retried writer logs a point again; the first log counts.

    ``keep`` lists the columns needed downstream, so that the probability
    arrays and timestamps are not shuffled when only labels are counted.
    """
    return first_logged(pred, list(keys), "pred_id", keep)


def _class_pairs(classes=CLASSES):
    """A literal array of all (true, predicted) class pairs with their codes."""
    return F.array(*[
        F.struct(F.lit(i).alias("_ti"), F.lit(t).alias("label"), F.lit(j).alias("_pi"), F.lit(p).alias("prediction"))
        for i, t in enumerate(classes) for j, p in enumerate(classes)])


def confusion_cells(pred: DataFrame, by: list[str], label_col: str = "sbs", pred_col: str = "predicted",
                    classes=CLASSES) -> DataFrame:
    """Dense confusion counts per key: all K x K cells, zeros included."""
    counts = pred.groupBy(*by, F.col(label_col).alias("label"), F.col(pred_col).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
    keys = pred.select(*by).distinct() if by else pred.sparkSession.range(1).select()
    # Every key gets the K x K literal class pairs.
    dense = keys.select(*by, F.explode(_class_pairs(classes)).alias("_c")).select(*by, "_c.*")
    out = dense.join(counts, [*by, "label", "prediction"], "left")
    return out.select(*by, "_ti", "_pi", "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def confusion_matrix(pred: DataFrame, by=("run_id",), classes=CLASSES) -> DataFrame:
    cells = confusion_cells(dedup_predictions(pred, keep=[*by, "sbs", "predicted"]), list(by), classes=classes)
    return cells.drop("_ti", "_pi")


def confusion_normalized(pred: DataFrame, by=("run_id",), classes=CLASSES) -> DataFrame:
    by = list(by)
    cells = confusion_cells(dedup_predictions(pred, keep=[*by, "sbs", "predicted"]), by, classes=classes)
    row_total = F.sum("n").over(Window.partitionBy(*by, "label"))
    share = F.try_divide(F.col("n").cast("double"), row_total)
    cells = cells.withColumn("share", F.when(row_total > 0, share))
    pct = F.coalesce(F.col("share") * 100.0, F.lit(0.0))
    cell = F.format_string("%d (%.1f%%)", F.col("n"), pct)
    return cells.select(*by, "label", "prediction", "n", "share", cell.alias("cell"))


def _marginals(cells: DataFrame, by: list[str]) -> DataFrame:
    """Per key and class: support (true), predicted count and correct count."""
    true_m = cells.groupBy(*by, "_ti", "label").agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("_ti") == F.col("_pi"), F.col("n")).otherwise(0)).alias("tp"))
    pred_m = cells.groupBy(*by, F.col("_pi").alias("_ti")).agg(F.sum("n").alias("predicted"))
    return true_m.join(pred_m, [*by, "_ti"], "left")


def scores_from_cells(cells: DataFrame, by: list[str]) -> DataFrame:
    """n, accuracy, unweighted Cohen's kappa and n_classes per key.

    kappa = (p_o - p_e) / (1 - p_e), p_e = sum_k row_k * col_k / n^2,
    computed in double (a long n^2 overflows near 3e9 rows); NULL when p_e = 1.
    """
    m = _marginals(cells, by)
    agg = m.groupBy(*by).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("_correct"),
        F.sum(F.col("support").cast("double") * F.col("predicted").cast("double")).alias("_rc"),
        F.count_if(F.col("support") > 0).alias("n_classes"),
    )
    n = F.col("n").cast("double")
    po = F.try_divide(F.col("_correct").cast("double"), n)
    pe = F.try_divide(F.col("_rc"), n * n)
    kappa = F.when(pe < 1.0, (po - pe) / (F.lit(1.0) - pe))
    return agg.select(*by, F.col("n").cast("bigint").alias("n"), po.alias("accuracy"), kappa.alias("kappa"),
                      F.col("n_classes").cast("bigint").alias("n_classes"))


def class_scores_from_cells(cells: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per class; 0 where a denominator is 0."""
    m = _marginals(cells, by)
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    out = m.select(*by, "_ti", "label", p.alias("precision"), r.alias("recall"),
                   F.col("support").cast("bigint").alias("support"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.select(*by, "_ti", "label", "precision", "recall", f1.alias("f1"), "support")


def pooled_scores(pred: DataFrame, by=("run_id",)) -> DataFrame:
    by = list(by)
    d = dedup_predictions(pred, keep=[*by, "model", "sbs", "predicted"])
    cells = confusion_cells(d, by)
    models = d.groupBy(*by).agg(F.min("model").alias("model"))
    s = scores_from_cells(cells, by)
    return models.join(s, by).select(*by, "model", "n", "accuracy", "kappa")


def run_pair_comparison(pred: DataFrame) -> DataFrame:
    """Every two runs on the points that both predicted: who is right where, and both kappas.

    Points are matched by ``point_id`` alone.  Counts per pair and class combination
    come first, so all later steps read a few rows per pair.
    """
    rows = dedup_predictions(pred, keep=["run_id", "point_id", "sbs", "predicted"])
    side = lambda s: rows.select("point_id", *[F.col(c).alias(f"{n}_{s}") for c, n in (("run_id", "run"), ("sbs", "label"), ("predicted", "prediction"))])
    cells = side("a").join(side("b"), "point_id").where("run_a < run_b").groupBy(
        "run_a", "run_b", *[f"{n}_{s}" for s in "ab" for n in ("label", "prediction")]).agg(F.count("*").alias("n"))
    right = {s: F.col(f"label_{s}").eqNullSafe(F.col(f"prediction_{s}")) for s in "ab"}
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    out = cells.groupBy("run_a", "run_b").agg(
        F.sum("n").alias("n_common"), count(right["a"] & right["b"]).alias("both_correct"), count(right["a"] & ~right["b"]).alias("only_a_correct"),
        count(~right["a"] & right["b"]).alias("only_b_correct"), count(~right["a"] & ~right["b"]).alias("both_wrong"),
        count(F.col("prediction_a") == F.col("prediction_b")).alias("same_class"))
    for s in "ab":
        own = cells.select("run_a", "run_b", F.col(f"label_{s}").alias("label"), F.col(f"label_{s}").alias("_ti"), F.col(f"prediction_{s}").alias("_pi"), "n")
        kappa = scores_from_cells(own, ["run_a", "run_b"]).select("run_a", "run_b", F.col("kappa").alias(f"kappa_{s}"))
        out = out.join(kappa, ["run_a", "run_b"])
    return out


RUN_PAIR_COMPARISON_SQL = """
WITH p AS (SELECT run_id, point_id, arg_min(sbs, pred_id) AS t, arg_min(predicted, pred_id) AS p FROM predictions GROUP BY 1, 2),
j AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.t AS ta, a.p AS pa, b.t AS tb, b.p AS pb
      FROM p a JOIN p b ON a.point_id = b.point_id AND a.run_id < b.run_id),
s AS (SELECT run_a, run_b, 'a' AS side, ta AS t, pa AS p FROM j UNION ALL SELECT run_a, run_b, 'b', tb, pb FROM j),
m AS (SELECT run_a, run_b, side, c, count(*) FILTER (WHERE t = c) * CAST(count(*) FILTER (WHERE p = c) AS DOUBLE) AS rc, count(*) AS n
      FROM s, (SELECT unnest(['unburned', 'low', 'moderate', 'high']) AS c) GROUP BY ALL),
e AS (SELECT run_a, run_b, side, sum(rc) / (any_value(n) * CAST(any_value(n) AS DOUBLE)) AS pe FROM m GROUP BY ALL),
o AS (SELECT run_a, run_b, side, avg(CAST(t = p AS INTEGER)) AS po FROM s GROUP BY ALL),
k AS (SELECT run_a, run_b, side, CASE WHEN pe < 1 THEN (po - pe) / (1 - pe) END AS kappa FROM o JOIN e USING (run_a, run_b, side))
SELECT run_a, run_b, count(*) AS n_common, count(*) FILTER (WHERE ta = pa AND tb = pb) AS both_correct,
  count(*) FILTER (WHERE ta = pa AND tb <> pb) AS only_a_correct, count(*) FILTER (WHERE ta <> pa AND tb = pb) AS only_b_correct,
  count(*) FILTER (WHERE ta <> pa AND tb <> pb) AS both_wrong, count(*) FILTER (WHERE pa = pb) AS same_class,
  any_value(ka.kappa) AS kappa_a, any_value(kb.kappa) AS kappa_b
FROM j JOIN k ka USING (run_a, run_b) JOIN k kb USING (run_a, run_b) WHERE ka.side = 'a' AND kb.side = 'b' GROUP BY run_a, run_b
"""


def class_metrics(pred: DataFrame, by=("run_id",)) -> DataFrame:
    by = list(by)
    cells = confusion_cells(dedup_predictions(pred, keep=[*by, "sbs", "predicted"]), by)
    return class_scores_from_cells(cells, by).drop("_ti")


def classification_report(pred: DataFrame, by=("run_id",)) -> DataFrame:
    """Per-class rows, then macro avg, weighted avg and accuracy rows per key."""
    by = list(by)
    cells = confusion_cells(dedup_predictions(pred, keep=[*by, "sbs", "predicted"]), by)
    cls = class_scores_from_cells(cells, by)
    overall = scores_from_cells(cells, by)
    tot = F.sum("support")
    macro = cls.groupBy(*by).agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        tot.cast("bigint").alias("support")).withColumn("row", F.lit("macro avg")).withColumn("_o", F.lit(4))
    wavg = lambda c: F.try_divide(F.sum(F.col(c) * F.col("support")), tot.cast("double"))
    weighted = cls.groupBy(*by).agg(
        wavg("precision").alias("precision"), wavg("recall").alias("recall"), wavg("f1").alias("f1"),
        tot.cast("bigint").alias("support")).withColumn("row", F.lit("weighted avg")).withColumn("_o", F.lit(5))
    acc = overall.select(*by, F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"),
                         F.col("accuracy").alias("f1"), F.col("n").alias("support"),
                         F.lit("accuracy").alias("row"), F.lit(6).alias("_o"))
    per = cls.select(*by, "precision", "recall", "f1", "support", F.col("label").alias("row"), F.col("_ti").alias("_o"))
    allrows = per.unionByName(macro).unionByName(weighted).unionByName(acc)
    return allrows.select(*by, "row", "precision", "recall", "f1", "support")


def group_metrics_from_cells(cells: DataFrame, by: list[str], classes=CLASSES) -> DataFrame:
    """Per key: kappa (NULL below two true classes), accuracy, n_samples, n_classes, recall per class."""
    s = scores_from_cells(cells, by)
    cls = class_scores_from_cells(cells, by)
    rec = cls.groupBy(*by).agg(*[F.max(F.when(F.col("label") == k, F.col("recall"))).alias(f"recall_{k}") for k in classes])
    out = s.join(rec, by)
    return out.select(
        *by, F.when(F.col("n_classes") >= 2, F.col("kappa")).alias("kappa"), "accuracy",
        F.col("n").alias("n_samples"), "n_classes", *[F.coalesce(f"recall_{k}", F.lit(0.0)).alias(f"recall_{k}") for k in classes])


def per_group_metrics(pred: DataFrame, group_col: str = "fire_year", by=("run_id",), holdout: bool = False,
                      min_rows: int = 10) -> DataFrame:
    by = list(by)
    d = dedup_predictions(pred, keep=[*by, group_col, "sbs", "predicted"])
    d = d.where(F.col(group_col).isNotNull()).withColumnRenamed(group_col, "fire")
    cells = confusion_cells(d, [*by, "fire"])
    out = group_metrics_from_cells(cells, [*by, "fire"])
    if holdout:
        out = out.where((F.col("n_samples") >= min_rows) & (F.col("n_classes") >= 2))
    return out


def group_metric_summary(groups: DataFrame, by=("run_id",), key: str = "fire", classes=CLASSES) -> DataFrame:
    """Mean, median, sample std and extremes of valid group kappas; mean recalls over all groups.

    Ties of the extremes go to the first group name in byte order.
    """
    by = list(by)
    valid = F.col("kappa").isNotNull()
    kb = F.struct(F.col("kappa"), F.col(key).cast("binary").alias("_k"), F.col(key).alias("_name"))
    worst = F.min(F.when(valid, kb))
    agg = groups.groupBy(*by).agg(
        F.count_if(valid).cast("bigint").alias("n_valid"),
        F.avg(F.when(valid, F.col("kappa"))).alias("mean_kappa"),
        F.median(F.when(valid, F.col("kappa"))).alias("median_kappa"),
        F.stddev_samp(F.when(valid, F.col("kappa"))).alias("std_kappa"),
        F.min(F.when(valid, F.col("kappa"))).alias("min_kappa"),
        F.max(F.when(valid, F.col("kappa"))).alias("max_kappa"),
        worst.alias("_worst"),
        *[F.avg(f"recall_{k}").alias(f"mean_recall_{k}") for k in classes],
    )
    # The best group: among rows at the maximum kappa, the first name.
    wmax = Window.partitionBy(*by)
    at_max = groups.where(valid).withColumn("_mx", F.max("kappa").over(wmax)).where(F.col("kappa") == F.col("_mx"))
    best = at_max.groupBy(*by).agg(F.min(F.struct(F.col(key).cast("binary").alias("_k"), F.col(key).alias("_name"))).alias("_b"))
    out = agg.join(best, by, "left")
    return out.select(
        *by, "n_valid", "mean_kappa", "median_kappa",
        F.when(F.col("n_valid") >= 2, F.col("std_kappa")).alias("std_kappa"), "min_kappa", "max_kappa",
        F.col("_worst._name").alias("worst_fire"), F.col("_b._name").alias("best_fire"),
        *[f"mean_recall_{k}" for k in classes])


def score_histogram(groups: DataFrame, by=("run_id",), bins: int = 15) -> DataFrame:
    """Equal-width histogram of the non-NULL kappas per key; the last bin is closed."""
    by = list(by)
    v = groups.where(F.col("kappa").isNotNull())
    rng = v.groupBy(*by).agg(F.min("kappa").alias("lo"), F.max("kappa").alias("hi"))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(equal_width_bin("kappa", "lo", "hi", bins))
    counts = v.join(rng, by).groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(*by, F.col("bin").cast("int").alias("bin"), (F.col("lo") + F.col("bin") * w).alias("left"),
                      F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * w).alias("right"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def score_tiers(groups: DataFrame, by=("run_id",), bounds=(0.3, 0.5, 0.65), closed_upper: bool = False) -> DataFrame:
    """Tier per non-NULL kappa (strict upper bounds by default) and counts per tier, zeros included."""
    by = list(by)
    v = groups.where(F.col("kappa").isNotNull())
    tier = F.lit(len(bounds))
    for i, b in reversed(list(enumerate(bounds))):
        cond = F.col("kappa") <= b if closed_upper else F.col("kappa") < b
        tier = F.when(cond, F.lit(i)).otherwise(tier)
    counts = v.groupBy(*by, tier.alias("tier")).agg(F.count(F.lit(1)).alias("n_fires"))
    keys = groups.select(*by).distinct()
    grid = keys.select(*by, F.explode(F.sequence(F.lit(0), F.lit(len(bounds)))).alias("tier"))
    return grid.join(counts, [*by, "tier"], "left").select(
        *by, F.col("tier").cast("int").alias("tier"), F.coalesce("n_fires", F.lit(0)).cast("bigint").alias("n_fires"))


def error_breakdown(pred: DataFrame, true_class: str = "moderate", by=("run_id",), classes=CLASSES) -> DataFrame:
    """Where the points of one true class go, in percent of that class."""
    by = list(by)
    d = dedup_predictions(pred, keep=[*by, "model", "sbs", "predicted"]).where(F.col("sbs") == true_class)
    agg = d.groupBy(*by).agg(
        F.min("model").alias("model"), F.count(F.lit(1)).cast("bigint").alias("n_true"),
        *[F.count_if(F.col("predicted") == k).alias(f"_c_{k}") for k in classes])
    return agg.select(*by, "model", "n_true",
                      *[(F.col(f"_c_{k}") * 100.0 / F.col("n_true")).alias(f"to_{k}_pct") for k in classes])


def cost_weighted_loss(pred: DataFrame, by=("run_id",), classes=CLASSES, eps: float = 1e-7) -> DataFrame:
    """Mean cost-weighted cross-entropy and plain cross-entropy of the logged probabilities."""
    by = list(by)
    d = dedup_predictions(pred, keep=[*by, "sbs", "probability"]).where(F.col("probability").isNotNull())
    cm = cost_matrix(classes)
    # Weight row of the true class: 1 on the true class, its costs elsewhere.
    wrows = F.array(*[F.array(*[F.lit(1.0 if i == j else cm[i][j]) for j in range(len(classes))]) for i in range(len(classes))])
    t = F.array_position(F.array(*[F.lit(k) for k in classes]), F.col("sbs")).cast("int")
    w = F.element_at(wrows, t)
    clip = lambda x: F.least(F.greatest(x, F.lit(eps)), F.lit(1 - eps))
    terms = F.zip_with(w, F.col("probability"), lambda a, p: a * F.log(clip(p)))
    loss = -F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    plain = -F.log(clip(F.element_at(F.col("probability"), t)))
    rows = d.where(t > 0).select(*by, loss.alias("loss"), plain.alias("plain_loss"))
    return rows.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("loss").alias("loss"),
                                 F.avg("plain_loss").alias("plain_loss"))


def argmax_class(pred: DataFrame, classes=CLASSES) -> DataFrame:
    d = pred.where(F.col("probability").isNotNull())
    code = argmax_first("probability")
    decoded = decode_label(code, classes)
    return d.select("pred_id", code.alias("code"), decoded.alias("decoded"),
                    F.coalesce(decoded == F.col("predicted"), F.lit(False)).alias("agrees"))


# DuckDB check of the confusion matrix: dense cells per run over deduplicated points.
CONFUSION_MATRIX_SQL = """
WITH d AS (SELECT run_id, point_id, sbs, predicted FROM (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY pred_id) = 1)),
c(k, i) AS (VALUES ('unburned', 0), ('low', 1), ('moderate', 2), ('high', 3)),
g AS (SELECT r.run_id, t.k AS label, p.k AS prediction FROM (SELECT DISTINCT run_id FROM d) r, c t, c p)
SELECT g.run_id, g.label, g.prediction, CAST(count(d.point_id) AS BIGINT) AS n
FROM g LEFT JOIN d ON d.run_id = g.run_id AND d.sbs = g.label AND d.predicted = g.prediction
GROUP BY g.run_id, g.label, g.prediction
"""

# DuckDB check of pooled accuracy and kappa per run.
POOLED_SCORES_SQL = """
WITH d AS (SELECT run_id, point_id, model, sbs, predicted FROM (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY pred_id) = 1)),
t AS (SELECT run_id, min(model) AS model, count(*) AS n, sum(CASE WHEN sbs = predicted THEN 1 ELSE 0 END) AS correct FROM d GROUP BY run_id),
r AS (SELECT run_id, sbs AS k, count(*) AS rk FROM d GROUP BY 1, 2),
c AS (SELECT run_id, predicted AS k, count(*) AS ck FROM d GROUP BY 1, 2),
pe AS (SELECT r.run_id, sum(CAST(rk AS DOUBLE) * ck) AS rc FROM r JOIN c ON r.run_id = c.run_id AND r.k = c.k GROUP BY 1)
SELECT t.run_id, t.model, CAST(t.n AS BIGINT) AS n, CAST(t.correct AS DOUBLE) / t.n AS accuracy,
  CASE WHEN coalesce(pe.rc, 0) / (CAST(t.n AS DOUBLE) * t.n) < 1
       THEN (CAST(t.correct AS DOUBLE) / t.n - coalesce(pe.rc, 0) / (CAST(t.n AS DOUBLE) * t.n)) / (1 - coalesce(pe.rc, 0) / (CAST(t.n AS DOUBLE) * t.n)) END AS kappa
FROM t LEFT JOIN pe ON t.run_id = pe.run_id
"""

# DuckDB check of per-class precision, recall, F1 and support per run.
CLASS_METRICS_SQL = """
WITH d AS (SELECT run_id, point_id, sbs, predicted FROM (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY pred_id) = 1)),
c(label) AS (VALUES ('unburned'), ('low'), ('moderate'), ('high')),
g AS (SELECT r.run_id, c.label FROM (SELECT DISTINCT run_id FROM d) r, c),
m AS (SELECT g.run_id, g.label,
        (SELECT count(*) FROM d WHERE d.run_id = g.run_id AND d.sbs = g.label) AS support,
        (SELECT count(*) FROM d WHERE d.run_id = g.run_id AND d.predicted = g.label) AS npred,
        (SELECT count(*) FROM d WHERE d.run_id = g.run_id AND d.sbs = g.label AND d.predicted = g.label) AS tp
      FROM g),
s AS (SELECT run_id, label, support,
        CASE WHEN npred > 0 THEN CAST(tp AS DOUBLE) / npred ELSE 0 END AS precision,
        CASE WHEN support > 0 THEN CAST(tp AS DOUBLE) / support ELSE 0 END AS recall FROM m)
SELECT run_id, label, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  CAST(support AS BIGINT) AS support
FROM s
"""

# Per-class rows, then macro, support-weighted and accuracy rows per run; summary supports are the run's points.
CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CLASS_METRICS_SQL}),
d AS (SELECT run_id, point_id, sbs, predicted FROM (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY pred_id) = 1)),
a AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE sbs = predicted) AS correct FROM d GROUP BY run_id)
SELECT run_id, label AS "row", precision, recall, f1, support FROM cm
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM cm GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM cm GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', CAST(correct AS DOUBLE) / n, CAST(correct AS DOUBLE) / n, CAST(correct AS DOUBLE) / n,
  CAST(n AS BIGINT) FROM a
"""

# DuckDB check of per-fire metrics per run (all fires, holdout off).
PER_GROUP_METRICS_SQL = """
WITH d AS (SELECT DISTINCT run_id, point_id, fire_year AS fire, sbs, predicted FROM (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY pred_id) = 1) WHERE fire_year IS NOT NULL),
t AS (SELECT run_id, fire, count(*) AS n, sum(CASE WHEN sbs = predicted THEN 1 ELSE 0 END) AS correct,
        count(DISTINCT sbs) AS n_classes,
        coalesce(sum(CASE WHEN sbs = 'unburned' AND predicted = 'unburned' THEN 1 END) / nullif(sum(CASE WHEN sbs = 'unburned' THEN 1 END), 0), 0) AS recall_unburned,
        coalesce(sum(CASE WHEN sbs = 'low' AND predicted = 'low' THEN 1 END) / nullif(sum(CASE WHEN sbs = 'low' THEN 1 END), 0), 0) AS recall_low,
        coalesce(sum(CASE WHEN sbs = 'moderate' AND predicted = 'moderate' THEN 1 END) / nullif(sum(CASE WHEN sbs = 'moderate' THEN 1 END), 0), 0) AS recall_moderate,
        coalesce(sum(CASE WHEN sbs = 'high' AND predicted = 'high' THEN 1 END) / nullif(sum(CASE WHEN sbs = 'high' THEN 1 END), 0), 0) AS recall_high
      FROM d GROUP BY 1, 2),
r AS (SELECT run_id, fire, sbs AS k, count(*) AS rk FROM d GROUP BY 1, 2, 3),
c AS (SELECT run_id, fire, predicted AS k, count(*) AS ck FROM d GROUP BY 1, 2, 3),
pe AS (SELECT r.run_id, r.fire, sum(CAST(rk AS DOUBLE) * ck) AS rc FROM r JOIN c USING (run_id, fire, k) GROUP BY 1, 2),
j AS (SELECT t.*, CAST(t.correct AS DOUBLE) / t.n AS po, coalesce(pe.rc, 0) / (CAST(t.n AS DOUBLE) * t.n) AS pe
      FROM t LEFT JOIN pe USING (run_id, fire))
SELECT run_id, fire, CASE WHEN n_classes >= 2 AND pe < 1 THEN (po - pe) / (1 - pe) END AS kappa, po AS accuracy,
  CAST(n AS BIGINT) AS n_samples, CAST(n_classes AS BIGINT) AS n_classes,
  CAST(recall_unburned AS DOUBLE) AS recall_unburned, CAST(recall_low AS DOUBLE) AS recall_low,
  CAST(recall_moderate AS DOUBLE) AS recall_moderate, CAST(recall_high AS DOUBLE) AS recall_high
FROM j
"""

# DuckDB check of the cost-weighted loss per run (cost 1.5 for moderate->low, 0.8 for moderate->high).
COST_WEIGHTED_LOSS_SQL = """
WITH d AS (SELECT run_id, point_id, sbs, probability FROM (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY pred_id) = 1) WHERE probability IS NOT NULL),
e AS (SELECT run_id, sbs, probability,
        list_position(['unburned', 'low', 'moderate', 'high'], sbs) AS t FROM d),
x AS (SELECT run_id,
        -(SELECT sum(CASE WHEN j = t THEN 1.0 WHEN t = 3 AND j = 2 THEN 1.5 WHEN t = 3 AND j = 4 THEN 0.8 ELSE 1.0 END
              * ln(least(greatest(probability[j], 1e-7), 1 - 1e-7))) FROM range(1, 5) r(j)) AS loss,
        -ln(least(greatest(probability[t], 1e-7), 1 - 1e-7)) AS plain_loss
      FROM e WHERE t IS NOT NULL)
SELECT run_id, CAST(count(*) AS BIGINT) AS n, avg(loss) AS loss, avg(plain_loss) AS plain_loss FROM x GROUP BY run_id
"""

# Where the true moderate points of each run go, in percent.
ERROR_BREAKDOWN_SQL = """
WITH d AS (SELECT run_id, point_id, model, sbs, predicted FROM (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY pred_id) = 1) WHERE sbs = 'moderate')
SELECT run_id, min(model) AS model, CAST(count(*) AS BIGINT) AS n_true,
  count(*) FILTER (WHERE predicted = 'unburned') * 100.0 / count(*) AS to_unburned_pct,
  count(*) FILTER (WHERE predicted = 'low') * 100.0 / count(*) AS to_low_pct,
  count(*) FILTER (WHERE predicted = 'moderate') * 100.0 / count(*) AS to_moderate_pct,
  count(*) FILTER (WHERE predicted = 'high') * 100.0 / count(*) AS to_high_pct
FROM d GROUP BY run_id
"""

# First-maximum class of the logged probabilities.
ARGMAX_CLASS_SQL = """
WITH p AS (SELECT pred_id, predicted, list_position(probability, list_max(probability)) - 1 AS code FROM predictions WHERE probability IS NOT NULL)
SELECT pred_id, CAST(code AS INTEGER) AS code, ['unburned', 'low', 'moderate', 'high'][code + 1] AS decoded,
  coalesce(['unburned', 'low', 'moderate', 'high'][code + 1] = predicted, false) AS agrees FROM p
"""

# Fires per kappa tier (strict bounds 0.3, 0.5, 0.65), zeros included.
SCORE_TIERS_SQL = f"""
WITH g AS ({PER_GROUP_METRICS_SQL}),
t AS (SELECT run_id, CASE WHEN kappa < 0.3 THEN 0 WHEN kappa < 0.5 THEN 1 WHEN kappa < 0.65 THEN 2 ELSE 3 END AS tier FROM g WHERE kappa IS NOT NULL),
grid AS (SELECT r.run_id, x.tier FROM (SELECT DISTINCT run_id FROM g) r, (VALUES (0), (1), (2), (3)) x(tier))
SELECT grid.run_id, CAST(grid.tier AS INTEGER) AS tier, CAST(count(t.tier) AS BIGINT) AS n_fires
FROM grid LEFT JOIN t ON t.run_id = grid.run_id AND t.tier = grid.tier GROUP BY grid.run_id, grid.tier
"""

# Row-normalised confusion cells with 'n (pct%)' text; a class with no points has a NULL share and 0.0%.
CONFUSION_NORMALIZED_SQL = f"""
WITH m AS ({CONFUSION_MATRIX_SQL}),
s AS (SELECT *, CASE WHEN sum(n) OVER (PARTITION BY run_id, label) > 0
                     THEN n / sum(n) OVER (PARTITION BY run_id, label) END AS share FROM m)
SELECT run_id, label, prediction, n, CAST(share AS DOUBLE) AS share,
  printf('%d (%.1f%%)', n, coalesce(share, 0) * 100) AS cell FROM s
"""

# Summary of the per-fire kappas of each run; extremes' ties go to the first fire name in byte order.
GROUP_METRIC_SUMMARY_SQL = f"""
WITH g AS ({PER_GROUP_METRICS_SQL})
SELECT run_id, CAST(count(kappa) AS BIGINT) AS n_valid, avg(kappa) AS mean_kappa,
  quantile_cont(kappa, 0.5) AS median_kappa, CASE WHEN count(kappa) >= 2 THEN stddev_samp(kappa) END AS std_kappa,
  min(kappa) AS min_kappa, max(kappa) AS max_kappa,
  arg_min(fire, (kappa, fire::BLOB)) FILTER (WHERE kappa IS NOT NULL) AS worst_fire,
  (list(fire ORDER BY kappa DESC, fire::BLOB) FILTER (WHERE kappa IS NOT NULL))[1] AS best_fire,
  avg(recall_unburned) AS mean_recall_unburned, avg(recall_low) AS mean_recall_low,
  avg(recall_moderate) AS mean_recall_moderate, avg(recall_high) AS mean_recall_high
FROM g GROUP BY run_id
"""

# 15 equal-width bins of the per-fire kappas per run: a kappa's bin is the last of the 16 edges at or below it.
SCORE_HISTOGRAM_SQL = f"""
WITH g AS ({PER_GROUP_METRICS_SQL}),
v AS (SELECT run_id, kappa FROM g WHERE kappa IS NOT NULL),
r AS (SELECT run_id, min(kappa) AS lo, max(kappa) AS hi FROM v GROUP BY run_id),
b AS (SELECT v.run_id, CASE WHEN r.hi = r.lo THEN 0
        ELSE len(list_filter(range(1, 15), lambda i: r.lo + i * ((r.hi - r.lo) / 15) <= v.kappa)) END AS bin
      FROM v JOIN r USING (run_id)),
c AS (SELECT run_id, bin, count(*) AS n FROM b GROUP BY 1, 2)
SELECT r.run_id, CAST(x.bin AS INTEGER) AS bin, r.lo + x.bin * ((r.hi - r.lo) / 15) AS "left",
  CASE WHEN x.bin = 14 THEN r.hi ELSE r.lo + (x.bin + 1) * ((r.hi - r.lo) / 15) END AS "right",
  CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM r CROSS JOIN range(0, 15) x(bin) LEFT JOIN c ON c.run_id = r.run_id AND c.bin = x.bin
"""
