"""The leave-one-fire-out loop checked exactly, with a nearest-centroid learner in place of the booster.

The learner assigns the class whose training mean of the first feature is
nearest (ties to the lowest code); its fit is a Spark group-by, so DuckDB can
recompute every fold's centroids and predictions and the per-fire scores.
"""

import duckdb
from pyspark.sql import functions as F

from ashgrid import jobs
from ashgrid.operators.cleaning import MODEL_MATRIX_SQL
from ashgrid.plans import validation
from ashgrid.presets import DEPLOYED_PRESET
from tests.helpers import assert_same, duck_frame


class _Centroids:
    def __init__(self, centroids):
        self.centroids = centroids

    def predict(self, df, features_col="features"):
        x = F.col(features_col)[0].cast("double")
        best = F.array_min(F.array(*[F.struct(F.abs(x - F.lit(c)).alias("d"), F.lit(k).alias("k"))
                                     for k, c in self.centroids]))["k"]
        prob = F.array(*[F.when(best == k, F.lit(1.0)).otherwise(F.lit(0.0)) for k in range(4)])
        return df.withColumn("probability", prob).withColumn("prediction_code", best)


def _fit_centroids(train, preset, **kwargs):
    rows = train.groupBy("label_code").agg(F.avg(F.col("features")[0].cast("double")).alias("c")).collect()
    return _Centroids(sorted((int(r["label_code"]), r["c"]) for r in rows))


CENTROID_LOFO_SQL = f"""
WITH mm AS ({MODEL_MATRIX_SQL}),
f AS (SELECT DISTINCT fire_year AS fold FROM mm WHERE fire_year IS NOT NULL),
cen AS (SELECT f.fold, m.label_code, avg(CAST(m.features[1] AS DOUBLE)) AS c
        FROM f JOIN mm m ON m.fire_year IS NULL OR m.fire_year <> f.fold GROUP BY 1, 2),
p AS (SELECT m.id, m.fire_year AS fire, m.label_code AS t,
        arg_min(cen.label_code, (abs(CAST(m.features[1] AS DOUBLE) - cen.c), cen.label_code)) AS p
      FROM mm m JOIN cen ON cen.fold = m.fire_year GROUP BY 1, 2, 3),
g AS (SELECT fire, count(*) AS n, count(*) FILTER (WHERE t = p) AS correct, count(DISTINCT t) AS n_classes FROM p GROUP BY fire),
r AS (SELECT fire, t AS k, count(*) AS rk FROM p GROUP BY 1, 2),
c AS (SELECT fire, p AS k, count(*) AS ck FROM p GROUP BY 1, 2),
pe AS (SELECT r.fire, sum(CAST(rk AS DOUBLE) * ck) AS rc FROM r JOIN c USING (fire, k) GROUP BY 1),
rec AS (SELECT fire, {", ".join(f"coalesce(count(*) FILTER (WHERE t = {i} AND p = {i}) / nullif(count(*) FILTER (WHERE t = {i}), 0), 0) AS recall_{k}" for i, k in enumerate(("unburned", "low", "moderate", "high")))}
        FROM p GROUP BY fire)
SELECT g.fire, CAST(g.correct AS DOUBLE) / g.n AS accuracy, CAST(g.n AS BIGINT) AS n_samples,
  CAST(g.n_classes AS BIGINT) AS n_classes,
  CASE WHEN g.n_classes >= 2 AND coalesce(pe.rc, 0) / (CAST(g.n AS DOUBLE) * g.n) < 1 THEN
    (CAST(g.correct AS DOUBLE) / g.n - coalesce(pe.rc, 0) / (CAST(g.n AS DOUBLE) * g.n))
    / (1 - coalesce(pe.rc, 0) / (CAST(g.n AS DOUBLE) * g.n)) END AS kappa,
  rec.recall_unburned, rec.recall_low, rec.recall_moderate, rec.recall_high
FROM g LEFT JOIN pe USING (fire) JOIN rec USING (fire)
"""


def test_leave_one_fire_out_loop_matches_sql(spark, data_root, monkeypatch):
    d = f"{data_root}/sf0.001"
    monkeypatch.setattr(validation, "fit_classifier", _fit_centroids)
    res = validation.leave_group_out(jobs.model_matrix(spark, d), DEPLOYED_PRESET, parallelism=8)
    con = duckdb.connect()
    for t in ("burn_points", "buffer_points"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    got = res.per_group.select("fire", "kappa", "accuracy", "n_samples", "n_classes", "recall_unburned", "recall_low",
                               "recall_moderate", "recall_high")
    assert_same(got, duck_frame(con, CENTROID_LOFO_SQL))


def _centroid_kfold_sql() -> str:
    from ashgrid.operators.splits import STRATIFIED_KFOLD_SQL

    return f"""
WITH mm AS ({MODEL_MATRIX_SQL}),
k AS ({STRATIFIED_KFOLD_SQL}),
d AS (SELECT mm.id, mm.label_code, mm.features, k.fold FROM mm JOIN k USING (id)),
cen AS (SELECT f.fold, d.label_code, avg(CAST(d.features[1] AS DOUBLE)) AS c
        FROM (SELECT DISTINCT fold FROM d) f JOIN d ON d.fold <> f.fold GROUP BY 1, 2)
SELECT d.id, CAST(d.fold AS INTEGER) AS fold,
  ['unburned', 'low', 'moderate', 'high'][arg_min(cen.label_code, (abs(CAST(d.features[1] AS DOUBLE) - cen.c), cen.label_code)) + 1]
    AS prediction
FROM d JOIN cen ON cen.fold = d.fold GROUP BY d.id, d.fold
"""


def test_stratified_kfold_loop_matches_sql(spark, data_root, monkeypatch):
    d = f"{data_root}/sf0.001"
    monkeypatch.setattr(validation, "fit_classifier", _fit_centroids)
    pred, scores = validation.cross_validate(jobs._matrix(spark, d), DEPLOYED_PRESET, k=10, parallelism=8)
    con = duckdb.connect()
    for t in ("burn_points", "buffer_points"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    assert_same(pred.select("id", F.col("fold").cast("int").alias("fold"), "prediction"), duck_frame(con, _centroid_kfold_sql()))
    assert scores.count() == 10


def _centroid_holdout_sql() -> str:
    from ashgrid.operators.splits import STRATIFIED_SPLIT_SQL

    return f"""
WITH mm AS ({MODEL_MATRIX_SQL}),
sp AS ({STRATIFIED_SPLIT_SQL}),
d AS (SELECT mm.id, mm.label_code, mm.features, sp.part FROM mm JOIN sp USING (id)),
cen AS (SELECT label_code, avg(CAST(features[1] AS DOUBLE)) AS c FROM d WHERE part = 'train' GROUP BY 1),
p AS (SELECT d.id, d.label_code AS t,
        arg_min(cen.label_code, (abs(CAST(d.features[1] AS DOUBLE) - cen.c), cen.label_code)) AS p
      FROM d, cen WHERE d.part = 'test' GROUP BY d.id, d.label_code),
cls(k, i) AS (VALUES ('unburned', 0), ('low', 1), ('moderate', 2), ('high', 3))
SELECT 'centroid' AS config, t.k AS label, q.k AS prediction, CAST(count(p.id) AS BIGINT) AS n
FROM cls t CROSS JOIN cls q LEFT JOIN p ON p.t = t.i AND p.p = q.i GROUP BY 1, 2, 3
"""


def test_holdout_loop_matches_sql(spark, data_root, monkeypatch):
    d = f"{data_root}/sf0.001"
    monkeypatch.setattr(validation, "fit_classifier", _fit_centroids)
    table, cells = validation.holdout_comparison(jobs._matrix(spark, d), {"centroid": DEPLOYED_PRESET}, parallelism=8)
    con = duckdb.connect()
    for t in ("burn_points", "buffer_points"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    assert_same(cells.select("config", "label", "prediction", "n"), duck_frame(con, _centroid_holdout_sql()))
    assert table.count() == 1


def _fold_kappas_sql() -> str:
    """Per fold of the training part: centroid kappa on the held-out fold ('test') and on its own rows ('train')."""
    from ashgrid.operators.splits import STRATIFIED_SPLIT_SQL, kfold_sql

    train = f"""SELECT mm.id, sp.label, mm.label_code, mm.features FROM ({MODEL_MATRIX_SQL}) mm
                JOIN ({STRATIFIED_SPLIT_SQL}) sp USING (id) WHERE sp.part = 'train'"""
    return f"""
WITH d AS ({kfold_sql(train, 5)}),
cen AS (SELECT f.fold, d.label_code, avg(CAST(d.features[1] AS DOUBLE)) AS c
        FROM (SELECT DISTINCT fold FROM d) f JOIN d ON d.fold <> f.fold GROUP BY 1, 2),
p AS (SELECT cen.fold, CASE WHEN d.fold = cen.fold THEN 'test' ELSE 'train' END AS kind, d.id, d.label_code AS t,
        arg_min(cen.label_code, (abs(CAST(d.features[1] AS DOUBLE) - cen.c), cen.label_code)) AS p
      FROM d JOIN cen ON true GROUP BY cen.fold, kind, d.id, d.label_code),
g AS (SELECT fold, kind, count(*) AS n, count(*) FILTER (WHERE t = p) AS correct FROM p GROUP BY 1, 2),
r AS (SELECT fold, kind, t AS k, count(*) AS rk FROM p GROUP BY 1, 2, 3),
c AS (SELECT fold, kind, p AS k, count(*) AS ck FROM p GROUP BY 1, 2, 3),
pe AS (SELECT fold, kind, sum(CAST(rk AS DOUBLE) * ck) AS rc FROM r JOIN c USING (fold, kind, k) GROUP BY 1, 2),
s AS (SELECT g.fold, g.kind, CAST(g.correct AS DOUBLE) / g.n AS po, coalesce(pe.rc, 0) / (CAST(g.n AS DOUBLE) * g.n) AS pe
      FROM g LEFT JOIN pe USING (fold, kind))
SELECT kind, avg(CASE WHEN pe < 1 THEN (po - pe) / (1 - pe) ELSE 0 END) AS mean_kappa FROM s GROUP BY kind
"""


def test_search_loop_matches_sql(spark, data_root, monkeypatch):
    from ashgrid.plans import search
    from ashgrid.presets import QUICK_FOREST_GRID

    d = f"{data_root}/sf0.001"
    monkeypatch.setattr(search, "fit_classifier", _fit_centroids)
    configs = search.grid_configurations(QUICK_FOREST_GRID)[:2]
    out, summary = search.search_forest(jobs._matrix(spark, d), configs, cv=5, parallelism=2)
    con = duckdb.connect()
    for t in ("burn_points", "buffer_points"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    expected = dict(con.sql(_fold_kappas_sql()).fetchall())
    rows = out.collect()
    assert len(rows) == 2
    for r in rows:
        assert abs(r["mean_test_score"] - expected["test"]) <= 1e-9
        assert abs(r["mean_train_score"] - expected["train"]) <= 1e-9


def _learning_curve_sql() -> str:
    """Nested seeded subsets of every fold's training rows, centroid kappas on them and on the fold, averaged."""
    from ashgrid.operators.splits import kfold_sql

    source = (f"SELECT id, ['unburned', 'low', 'moderate', 'high'][label_code + 1] AS label, label_code, features "
              f"FROM ({MODEL_MATRIX_SQL})")
    fractions = ", ".join(f"({i / 10!r})" for i in range(1, 11))
    order = "CAST('0x' || substr(md5('42:curve-' || CAST(f.fold AS VARCHAR) || ':' || CAST(d.id AS VARCHAR)), 1, 15) AS BIGINT)"
    return f"""
WITH d AS ({kfold_sql(source, 5)}),
fr AS (SELECT CAST(x AS DOUBLE) AS frac FROM (VALUES {fractions}) v(x)),
t AS (SELECT f.fold AS cf, d.id, d.label_code, d.features,
        row_number() OVER (PARTITION BY f.fold ORDER BY {order}, d.id) - 1 AS pos, count(*) OVER (PARTITION BY f.fold) AS n
      FROM (SELECT DISTINCT fold FROM d) f JOIN d ON d.fold <> f.fold),
sz AS (SELECT DISTINCT fr.frac, t.cf, greatest(1, CAST(ceil(fr.frac * t.n - 1e-9) AS BIGINT)) AS size FROM t, fr),
sub AS (SELECT sz.frac, sz.cf, t.id, t.label_code, t.features FROM t JOIN sz ON sz.cf = t.cf WHERE t.pos < sz.size),
cen AS (SELECT frac, cf, label_code, avg(CAST(features[1] AS DOUBLE)) AS c FROM sub GROUP BY 1, 2, 3),
ev AS (SELECT frac, cf, 'train' AS kind, id, label_code, features FROM sub
       UNION ALL SELECT fr.frac, d.fold AS cf, 'val' AS kind, d.id, d.label_code, d.features FROM d, fr),
p AS (SELECT ev.frac, ev.cf, ev.kind, ev.id, ev.label_code AS t,
        arg_min(cen.label_code, (abs(CAST(ev.features[1] AS DOUBLE) - cen.c), cen.label_code)) AS p
      FROM ev JOIN cen ON cen.frac = ev.frac AND cen.cf = ev.cf GROUP BY 1, 2, 3, 4, 5),
g AS (SELECT frac, cf, kind, count(*) AS n, count(*) FILTER (WHERE t = p) AS correct FROM p GROUP BY 1, 2, 3),
r AS (SELECT frac, cf, kind, t AS k, count(*) AS rk FROM p GROUP BY 1, 2, 3, 4),
c AS (SELECT frac, cf, kind, p AS k, count(*) AS ck FROM p GROUP BY 1, 2, 3, 4),
pe AS (SELECT frac, cf, kind, sum(CAST(rk AS DOUBLE) * ck) AS rc FROM r JOIN c USING (frac, cf, kind, k) GROUP BY 1, 2, 3),
s AS (SELECT g.frac, g.cf, g.kind, CAST(g.correct AS DOUBLE) / g.n AS po, coalesce(pe.rc, 0) / (CAST(g.n AS DOUBLE) * g.n) AS pe
      FROM g LEFT JOIN pe USING (frac, cf, kind)),
k AS (SELECT frac, kind, avg(CASE WHEN pe < 1 THEN (po - pe) / (1 - pe) END) AS kappa FROM s GROUP BY 1, 2)
SELECT sz.frac AS fraction, avg(sz.size) AS train_size,
  max(k.kappa) FILTER (WHERE k.kind = 'train') AS train_mean, max(k.kappa) FILTER (WHERE k.kind = 'val') AS val_mean
FROM sz JOIN k USING (frac) GROUP BY sz.frac
"""


def test_learning_curve_loop_matches_sql(spark, data_root, monkeypatch):
    from ashgrid.plans import search

    d = f"{data_root}/sf0.001"
    monkeypatch.setattr(search, "fit_classifier", _fit_centroids)
    out = search.learning_curve(jobs._matrix(spark, d), DEPLOYED_PRESET, cv=5, parallelism=5)
    con = duckdb.connect()
    for t in ("burn_points", "buffer_points"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    assert_same(out.select("fraction", "train_size", "train_mean", "val_mean"), duck_frame(con, _learning_curve_sql()))


def test_smote_grows_only_training_folds(spark, data_root, monkeypatch):
    import threading
    from collections import Counter

    d = f"{data_root}/sf0.001"
    seen, lock = [], threading.Lock()

    def recording_fit(train, preset, counts=None, **kwargs):
        with lock:
            seen.append(tuple(sorted((int(k), int(v)) for k, v in counts.items())))
        return _fit_centroids(train, preset)

    monkeypatch.setattr(validation, "fit_classifier", recording_fit)
    mm = jobs.model_matrix(spark, d)
    res = validation.leave_group_out(mm, DEPLOYED_PRESET, parallelism=8, grow_to=700)
    rows = mm.select("fire_year", "label_code").toPandas()
    expected = []
    for fire in sorted(rows["fire_year"].dropna().unique()):
        train = rows[rows["fire_year"].isna() | (rows["fire_year"] != fire)]
        counts = dict(Counter(int(c) for c in train["label_code"]))
        n_high = counts.get(3, 0)
        if 2 <= n_high < 700:
            counts[3] = 700
        expected.append(tuple(sorted(counts.items())))
    assert sorted(seen) == sorted(expected)
    # Held-out rows are scored as they are: one prediction per labelled row with a fire.
    assert res.predictions.count() == int(rows["fire_year"].notna().sum())
