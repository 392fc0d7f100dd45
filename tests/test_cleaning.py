"""Cleaning and profiling operators: fold statistics, weights, KDE and scan pushdown."""

import math

import numpy as np
import pytest

from ashgrid.operators import cleaning as C
from ashgrid.operators import profile as P
from ashgrid.operators import separation as SP


def test_fold_standardization_equals_direct(spark):
    rng = np.random.default_rng(2)
    rows = [(i, f"g{i % 3}", [float(x) for x in rng.normal(size=2).astype(np.float32)]) for i in range(60)]
    m = spark.createDataFrame(rows, "id long, fold string, features array<float>")
    got = {(r["fold"], r["position"]): (r["mean"], r["std"]) for r in C.standardize_stats(m, ["a", "b"], "fold").collect()}
    pdf = m.toPandas()
    for g in ("g0", "g1", "g2"):
        x = np.stack(pdf[pdf.fold != g]["features"].map(np.asarray).to_numpy()).astype(float)
        for j in range(2):
            assert got[(g, j)][0] == pytest.approx(x[:, j].mean()) and got[(g, j)][1] == pytest.approx(x[:, j].std())


def test_fold_weights_law(spark):
    rows = [(i, f"f{i % 5}" if i % 11 else None, ["unburned", "low", "moderate", "high"][i % 4 if i % 7 else 2])
            for i in range(200)]
    s = spark.createDataFrame(rows, "id long, fire_year string, label string")
    w = P.balanced_weights(s, by_fold=True).toPandas()
    pdf = s.toPandas()
    for scope, g in w.groupby("scope"):
        n = (pdf.fire_year != scope).sum()  # NULL fires train in every fold
        assert (g["n_class"] * g["weight"]).sum() == pytest.approx(n)


def test_medians_ignore_nan_keep_infinity(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (None,), (float("inf"),), (3.0,)], "x double")
    r = C.column_medians(df, ["x"]).first()
    assert r["median"] == 2.5 and r["n_filled"] == 2


def test_kde_matches_numpy(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(0, 1, 300), rng.normal(1, 1, 200)
    rows = [(int(i), "moderate", float(v)) for i, v in enumerate(a)] + [(1000 + i, "high", float(v)) for i, v in enumerate(b)]
    main = spark.createDataFrame(rows, "point_id long, sbs string, f double")
    k = SP.class_kde(main, ["f"]).toPandas()
    t = main.toPandas()
    vals = t["f"].astype(np.float32).astype(float).to_numpy()
    lo, hi = np.quantile(vals, [0.01, 0.99])
    keep = t[(vals >= lo) & (vals <= hi)]
    kv = keep["f"].astype(np.float32).astype(float)
    grid = np.linspace(kv.min(), kv.max(), 200)
    for cls in ("moderate", "high"):
        v = kv[keep["sbs"] == cls].to_numpy()
        h = v.std(ddof=1) * len(v) ** (-0.2)
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
        got = k[k["class"] == cls].sort_values("point")["density"].to_numpy()
        assert np.allclose(got, dens, rtol=1e-9, atol=1e-12)


def test_label_rule_is_pushed_into_the_scan(spark, sf001):
    from ashgrid.operators.samples import encode_ordinal

    df = encode_ordinal(spark.read.parquet(f"{sf001}/burn_points.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(sbs" in plan and "ReadSchema: struct<point_id:bigint,sbs:string>" in plan
