"""How well each covariate separates two classes (moderate against high).

All statistics run on the long table (feature, label, value), so one plan
covers every feature.  Values pass through float32 and non-finite values are
dropped per feature.  Class a is the first class, class b the second.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashgrid.functions.labels import accepted_raw_labels, strict_label
from ashgrid.functions.numeric import equal_width_bin, finite_or_null, to_float32
from ashgrid.operators.cleaning import long_form, trimmed_values
from ashgrid.operators.ranks import running_totals

PAIR = ("moderate", "high")
BINS = 49


def separation_values(main: DataFrame, features: list[str], pair=PAIR) -> DataFrame:
    """Long (label, feature, value) rows of the two classes; finite float32 values only."""
    lab = strict_label("sbs", pair)
    rows = main.where(F.col("sbs").isin(accepted_raw_labels(pair))).select(lab.alias("label"), *[F.col(f"`{c}`") for c in features]).where(F.col("label").isNotNull())
    lf = long_form(rows, ["label"], features, lambda c: finite_or_null(to_float32(c)))
    return lf.where(F.col("value").isNotNull())


def cohens_d(values: DataFrame, pair=PAIR) -> DataFrame:
    a, b = pair
    va = F.when(F.col("label") == a, F.col("value"))
    vb = F.when(F.col("label") == b, F.col("value"))
    s = values.groupBy("feature").agg(
        F.count(va).alias("n_a"), F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"), F.avg(vb).alias("mean_b"),
        F.stddev_pop(va).alias("sd_a"), F.stddev_pop(vb).alias("sd_b"))
    s = s.where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    d = F.abs(F.col("mean_a") - F.col("mean_b")) / (F.sqrt((F.col("sd_a") ** 2 + F.col("sd_b") ** 2) / 2) + F.lit(1e-10))
    return s.select("feature", "mean_a", "mean_b", "sd_a", "sd_b", d.alias("d"))


def kolmogorov_sf(lam, terms: int = 100):
    """Survival function of the Kolmogorov distribution, clipped to [0, 1].

    Q(x) = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 x^2); below x = 0.2 the value
    is 1 to double precision and the alternating series converges slowly.
    """
    ks = F.sequence(F.lit(1), F.lit(terms))
    series = F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.exp(-2.0 * k * k * lam * lam))
    q = F.least(F.greatest(2.0 * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(q)


def ks_two_sample(values: DataFrame, pair=PAIR) -> DataFrame:
    """Exact two-sample KS statistic over the merged distinct values, asymptotic p-value."""
    a, b = pair
    dv = values.groupBy("feature", "value").agg(
        F.count_if(F.col("label") == a).alias("ca"), F.count_if(F.col("label") == b).alias("cb"))
    rt = running_totals(dv, ["feature"], "value", ["ca", "cb"])
    gap = F.abs(F.col("cum_ca") / F.col("tot_ca") - F.col("cum_cb") / F.col("tot_cb"))
    s = rt.where((F.col("tot_ca") > 0) & (F.col("tot_cb") > 0)).groupBy("feature").agg(
        F.first("tot_ca").cast("bigint").alias("n_a"), F.first("tot_cb").cast("bigint").alias("n_b"),
        F.max(gap).alias("ks_stat"))
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")  # their product outgrows a bigint
    en = F.sqrt(n_a * n_b / (n_a + n_b))
    return s.select("feature", "n_a", "n_b", "ks_stat", kolmogorov_sf(en * F.col("ks_stat")).alias("ks_p"))


def class_histogram(values: DataFrame, pair=PAIR, bins: int = BINS) -> DataFrame:
    """Per-class densities on shared equal-width bins from the pooled min to max.

    Bins are [left, right) except the last, which includes the maximum.
    Features whose classes are not both present or whose range is empty are left out.
    """
    a, b = pair
    rng = values.groupBy("feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.count_if(F.col("label") == a).alias("n_a"), F.count_if(F.col("label") == b).alias("n_b"))
    rng = rng.where((F.col("n_a") > 0) & (F.col("n_b") > 0) & (F.col("lo") < F.col("hi")))
    # One row per feature: small, broadcast to the value scan.
    j = values.join(F.broadcast(rng.select("feature", "lo", "hi")), "feature")
    bin_of = equal_width_bin("value", "lo", "hi", bins)
    counts = j.groupBy("feature", "label", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("feature", "lo", "hi", "n_a", "n_b",
                      F.explode(F.array(F.lit(a), F.lit(b))).alias("label"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    n_cls = F.when(F.col("label") == a, F.col("n_a")).otherwise(F.col("n_b"))
    out = grid.join(counts, ["feature", "label", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return out.select(
        "feature", F.col("label").alias("class"), F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * width).alias("left"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("right"),
        "count", (F.col("count") / (n_cls * width)).alias("density"))


def _paired_densities(hist: DataFrame, pair=PAIR) -> DataFrame:
    a, b = pair
    return hist.groupBy("feature", "bin").agg(
        F.max(F.when(F.col("class") == a, F.col("density"))).alias("da"),
        F.max(F.when(F.col("class") == b, F.col("density"))).alias("db"),
        F.max(F.col("right") - F.col("left")).alias("w"))


def overlap_coefficient(hist: DataFrame, pair=PAIR) -> DataFrame:
    p = _paired_densities(hist, pair)
    return p.groupBy("feature").agg(F.sum(F.least("da", "db") * F.col("w")).alias("overlap"))


def js_distance(hist: DataFrame, pair=PAIR, eps: float = 1e-10) -> DataFrame:
    """Jensen-Shannon distance (natural log) of the two density vectors plus eps, renormalised."""
    p = _paired_densities(hist, pair).withColumn("da", F.col("da") + eps).withColumn("db", F.col("db") + eps)
    w = Window.partitionBy("feature")
    p = p.withColumn("p", F.col("da") / F.sum("da").over(w)).withColumn("q", F.col("db") / F.sum("db").over(w))
    p = p.withColumn("m", (F.col("p") + F.col("q")) / 2)
    terms = F.col("p") * F.log(F.col("p") / F.col("m")) + F.col("q") * F.log(F.col("q") / F.col("m"))
    return p.groupBy("feature").agg(F.sqrt(F.greatest(F.sum(terms) / 2, F.lit(0.0))).alias("js"))


def class_kde(main: DataFrame, features: list[str], pair=PAIR, points: int = 200) -> DataFrame:
    """Gaussian kernel density per class on a shared grid of trimmed values.

    Bandwidth h = sample std * n^(-1/5).  Values are first reduced to distinct
    (feature, class, value, count); each contributes its kernel to every grid
    point, and partial aggregation sums the contributions before the shuffle.
    """
    t = trimmed_values(main, features, pair)
    grid = t.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = t.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"), F.count_distinct("value").alias("nd"))
    stats = stats.where(F.col("nd") >= 2).withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))
    params = stats.join(grid, "feature").select("feature", "label", "n", "h", "lo", "hi")
    dv = t.groupBy("feature", "label", "value").agg(F.count(F.lit(1)).alias("c"))
    # One row per feature and class: small, broadcast.
    j = dv.join(F.broadcast(params), ["feature", "label"])
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    j = j.select("feature", "label", "value", "c", "n", "h", "lo", "hi",
                 F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.when(F.col("point") == points - 1, F.col("hi")).otherwise(F.col("lo") + F.col("point") * step)
    z = (x - F.col("value")) / F.col("h")
    contrib = F.col("c") * F.exp(-0.5 * z * z) / (F.col("h") * math.sqrt(2 * math.pi))
    k = j.groupBy("feature", "label", "point", "n").agg(F.sum(contrib).alias("_s"), F.first(x).alias("x"))
    return k.select("feature", F.col("label").alias("class"), F.col("point").cast("int").alias("point"), "x",
                    (F.col("_s") / F.col("n")).alias("density"))


def kde_overlap(kde: DataFrame, pair=PAIR) -> DataFrame:
    a, b = pair
    p = kde.groupBy("feature", "point").agg(
        F.first("x").alias("x"),
        F.max(F.when(F.col("class") == a, F.col("density"))).alias("density_a"),
        F.max(F.when(F.col("class") == b, F.col("density"))).alias("density_b"))
    p = p.where(F.col("density_a").isNotNull() & F.col("density_b").isNotNull())
    p = p.withColumn("shared", F.least("density_a", "density_b"))
    w = Window.partitionBy("feature").orderBy("point")
    seg = (F.col("shared") + F.lead("shared").over(w)) / 2 * (F.lead("x").over(w) - F.col("x"))
    p = p.withColumn("_seg", seg)
    area = F.sum(F.coalesce("_seg", F.lit(0.0))).over(Window.partitionBy("feature"))
    return p.select("feature", F.col("point").cast("int").alias("point"), "x", "density_a", "density_b", "shared", area.alias("area"))


def class_separation_report(values: DataFrame, pair=PAIR) -> DataFrame:
    """Nine statistics per feature, ranked by KS statistic (ties by name)."""
    ks = ks_two_sample(values, pair)
    cd = cohens_d(values, pair)
    hist = class_histogram(values, pair)
    ov = overlap_coefficient(hist, pair)
    js = js_distance(hist, pair)
    r = (ks.join(cd, "feature").join(ov, "feature", "left").join(js, "feature", "left"))
    w = Window.orderBy(F.desc("ks_stat"), F.col("feature").cast("binary"))
    return r.select("feature", "ks_stat", "ks_p", F.col("d").alias("cohens_d"), "overlap",
                    F.col("js").alias("js_divergence"), F.col("mean_a").alias("mod_mean"), F.col("mean_b").alias("high_mean"),
                    F.col("sd_a").alias("mod_std"), F.col("sd_b").alias("high_std"),
                    F.row_number().over(w).cast("int").alias("rank"))


def separation_summary(report: DataFrame, k: int = 3, poor_overlap: float = 0.5) -> DataFrame:
    """Mean overlap and KS, best and worst k features by KS, and a poor-separation flag."""
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("ks_stat")).alias("k"), F.col("feature").cast("binary").alias("b"), "feature"))), 1, k)
    worst = F.slice(F.sort_array(F.collect_list(F.struct(F.col("ks_stat").alias("k"), F.col("feature").cast("binary").alias("b"), "feature"))), 1, k)
    agg = report.agg(F.count(F.lit(1)).cast("bigint").alias("n_features"), F.avg("overlap").alias("mean_overlap"),
                     F.avg("ks_stat").alias("mean_ks"), best.alias("_best"), worst.alias("_worst"))
    return agg.select("n_features", "mean_overlap", "mean_ks",
                      F.transform("_best", lambda s: s["feature"]).alias("best_features"),
                      F.transform("_worst", lambda s: s["feature"]).alias("worst_features"),
                      (F.col("mean_overlap") > poor_overlap).alias("poor_separation"))


def _values_cte() -> str:
    from ashgrid.presets import POINT_COVARIATES

    cols = ", ".join(f'CAST(CAST("{c}" AS FLOAT) AS DOUBLE) AS "{c}"' for c in POINT_COVARIATES)
    names = ", ".join(f'"{c}"' for c in POINT_COVARIATES)
    return f"""r AS (SELECT CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END AS label, {cols} FROM burn_points),
k AS (SELECT * FROM r WHERE label IN ('moderate', 'high')),
l AS (UNPIVOT k ON {names} INTO NAME feature VALUE value),
v AS (SELECT * FROM l WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value))"""


# Cohen's d between moderate and high per covariate (float32 values, finite only).
COHENS_D_SQL = f"""
WITH {_values_cte()},
s AS (SELECT feature,
        avg(value) FILTER (WHERE label = 'moderate') AS mean_a, avg(value) FILTER (WHERE label = 'high') AS mean_b,
        stddev_pop(value) FILTER (WHERE label = 'moderate') AS sd_a, stddev_pop(value) FILTER (WHERE label = 'high') AS sd_b,
        count(*) FILTER (WHERE label = 'moderate') AS n_a, count(*) FILTER (WHERE label = 'high') AS n_b
      FROM v GROUP BY feature)
SELECT feature, mean_a, mean_b, sd_a, sd_b, abs(mean_a - mean_b) / (sqrt((sd_a * sd_a + sd_b * sd_b) / 2) + 1e-10) AS d
FROM s WHERE n_a > 0 AND n_b > 0
"""

# Exact two-sample KS statistic and asymptotic Kolmogorov p-value per covariate.
KS_TWO_SAMPLE_SQL = f"""
WITH {_values_cte()},
dv AS (SELECT feature, value, count(*) FILTER (WHERE label = 'moderate') AS ca, count(*) FILTER (WHERE label = 'high') AS cb FROM v GROUP BY 1, 2),
c AS (SELECT feature, sum(ca) OVER w AS cum_a, sum(cb) OVER w AS cum_b, sum(ca) OVER (PARTITION BY feature) AS n_a, sum(cb) OVER (PARTITION BY feature) AS n_b
      FROM dv WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT feature, max(n_a) AS n_a, max(n_b) AS n_b, max(abs(cum_a / n_a - cum_b / n_b)) AS ks_stat
      FROM c WHERE n_a > 0 AND n_b > 0 GROUP BY feature),
p AS (SELECT *, sqrt(n_a * n_b / (n_a + n_b)) * ks_stat AS lam FROM s)
SELECT feature, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, ks_stat,
  CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * list_sum(list_transform(range(1, 101),
    lambda k: CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * k * k * lam * lam))), 0.0), 1.0) END AS ks_p
FROM p
"""

# Per-class densities on 49 shared bins: a value's bin is the last of the 50 edges lo + i * (hi - lo) / 49
# at or below it (the top edge closes the last bin).
CLASS_HISTOGRAM_SQL = f"""
WITH {_values_cte()},
rng AS (SELECT feature, min(value) AS lo, max(value) AS hi,
          count(*) FILTER (WHERE label = 'moderate') AS n_a, count(*) FILTER (WHERE label = 'high') AS n_b
        FROM v GROUP BY feature),
ok AS (SELECT * FROM rng WHERE n_a > 0 AND n_b > 0 AND lo < hi),
binned AS (SELECT v.feature, v.label,
             len(list_filter(range(1, 49), lambda i: ok.lo + i * ((ok.hi - ok.lo) / 49) <= v.value)) AS bin
           FROM v JOIN ok USING (feature)),
c AS (SELECT feature, label, bin, count(*) AS n FROM binned GROUP BY 1, 2, 3),
g AS (SELECT ok.*, cls.label, b.bin FROM ok, (VALUES ('moderate'), ('high')) cls(label), range(0, 49) b(bin))
SELECT g.feature, g.label AS class, CAST(g.bin AS INTEGER) AS bin,
  g.lo + g.bin * ((g.hi - g.lo) / 49) AS "left",
  CASE WHEN g.bin = 48 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 49) END AS "right",
  CAST(coalesce(c.n, 0) AS BIGINT) AS count,
  coalesce(c.n, 0) / (CASE WHEN g.label = 'moderate' THEN g.n_a ELSE g.n_b END * ((g.hi - g.lo) / 49)) AS density
FROM g LEFT JOIN c ON c.feature = g.feature AND c.label = g.label AND c.bin = g.bin
"""

# Histogram overlap: sum over the shared bins of the smaller class density times the bin width.
OVERLAP_COEFFICIENT_SQL = f"""
WITH h AS ({CLASS_HISTOGRAM_SQL})
SELECT feature, sum(least(da, db) * w) AS overlap FROM (
  SELECT feature, bin, max("right" - "left") AS w,
    max(density) FILTER (WHERE class = 'moderate') AS da, max(density) FILTER (WHERE class = 'high') AS db
  FROM h GROUP BY feature, bin) GROUP BY feature
"""

# Jensen-Shannon distance (natural log) of the two density vectors, each plus 1e-10 and renormalised.
JS_DISTANCE_SQL = f"""
WITH h AS ({CLASS_HISTOGRAM_SQL}),
e AS (SELECT feature, bin, max(density) FILTER (WHERE class = 'moderate') + 1e-10 AS da,
        max(density) FILTER (WHERE class = 'high') + 1e-10 AS db FROM h GROUP BY feature, bin),
pq AS (SELECT feature, da / sum(da) OVER (PARTITION BY feature) AS p, db / sum(db) OVER (PARTITION BY feature) AS q FROM e)
SELECT feature, sqrt(greatest(sum(p * ln(p / ((p + q) / 2)) + q * ln(q / ((p + q) / 2))) / 2, 0)) AS js
FROM pq GROUP BY feature
"""

# Nine separation statistics per covariate, ranked by KS statistic (ties by name in byte order).
CLASS_SEPARATION_REPORT_SQL = f"""
WITH ks AS ({KS_TWO_SAMPLE_SQL}), cd AS ({COHENS_D_SQL}), ov AS ({OVERLAP_COEFFICIENT_SQL}), js AS ({JS_DISTANCE_SQL})
SELECT ks.feature, ks.ks_stat, ks.ks_p, cd.d AS cohens_d, ov.overlap, js.js AS js_divergence,
  cd.mean_a AS mod_mean, cd.mean_b AS high_mean, cd.sd_a AS mod_std, cd.sd_b AS high_std,
  CAST(row_number() OVER (ORDER BY ks.ks_stat DESC, ks.feature COLLATE C) AS INTEGER) AS rank
FROM ks JOIN cd USING (feature) LEFT JOIN ov USING (feature) LEFT JOIN js USING (feature)
"""

# One summary row over the separation report.
SEPARATION_SUMMARY_SQL = f"""
WITH r AS ({CLASS_SEPARATION_REPORT_SQL})
SELECT CAST(count(*) AS BIGINT) AS n_features, avg(overlap) AS mean_overlap, avg(ks_stat) AS mean_ks,
  list(feature ORDER BY ks_stat DESC, feature COLLATE C)[1:3] AS best_features,
  list(feature ORDER BY ks_stat ASC, feature COLLATE C)[1:3] AS worst_features,
  avg(overlap) > 0.5 AS poor_separation
FROM r
"""


def _class_kde_sql() -> str:
    return f"""
WITH {_values_cte()},
b AS (SELECT feature, quantile_cont(value, 0.01) AS lower, quantile_cont(value, 0.99) AS upper FROM v GROUP BY feature),
t AS (SELECT v.feature, v.label, v.value FROM v JOIN b USING (feature) WHERE v.value BETWEEN b.lower AND b.upper),
g AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM t GROUP BY feature),
s AS (SELECT feature, label, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h FROM t
      GROUP BY feature, label HAVING count(DISTINCT value) >= 2),
x AS (SELECT g.feature, p.point, CASE WHEN p.point = 199 THEN g.hi ELSE g.lo + p.point * ((g.hi - g.lo) / 199) END AS x
      FROM g, range(0, 200) p(point))
SELECT s.feature, s.label AS class, CAST(x.point AS INTEGER) AS point, x.x,
  sum(exp(-0.5 * ((x.x - t.value) / s.h) * ((x.x - t.value) / s.h)) / (s.h * sqrt(2 * pi()))) / s.n AS density
FROM s JOIN x USING (feature) JOIN t ON t.feature = s.feature AND t.label = s.label
GROUP BY s.feature, s.label, x.point, x.x, s.n
"""


# Gaussian kernel densities of the trimmed values per class on 200 shared grid points.
CLASS_KDE_SQL = _class_kde_sql()

# Pointwise minimum of the two class densities and its trapezoid area per covariate.
KDE_OVERLAP_SQL = f"""
WITH k AS ({CLASS_KDE_SQL}),
p AS (SELECT feature, point, x, max(density) FILTER (WHERE class = 'moderate') AS density_a,
        max(density) FILTER (WHERE class = 'high') AS density_b FROM k GROUP BY feature, point, x),
q AS (SELECT *, least(density_a, density_b) AS shared FROM p WHERE density_a IS NOT NULL AND density_b IS NOT NULL),
a AS (SELECT feature, sum(seg) AS area FROM (
        SELECT feature, (shared + lead(shared) OVER w) / 2 * (lead(x) OVER w - x) AS seg FROM q
        WINDOW w AS (PARTITION BY feature ORDER BY point)) GROUP BY feature)
SELECT q.feature, CAST(q.point AS INTEGER) AS point, q.x, q.density_a, q.density_b, q.shared, a.area
FROM q JOIN a USING (feature)
"""
