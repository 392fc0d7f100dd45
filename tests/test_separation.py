"""Class-separation statistics against brute force on small made-up samples."""

import math

import numpy as np
import pytest

from ashgrid.operators import separation as SP


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    rows = []
    for feat, shift in (("f1", 0.0), ("f2", 1.0), ("f3", 3.0)):
        a = rng.normal(0, 1, 80).round(1)
        b = rng.normal(shift, 1, 50).round(1)
        rows += [("moderate", feat, float(x)) for x in a] + [("high", feat, float(x)) for x in b]
    rows += [("moderate", "only_a", 1.0)]
    return spark.createDataFrame(rows, "label string, feature string, value double")


def _brute_ks(a, b):
    grid = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    return np.max(np.abs(fa - fb))


def test_ks_matches_brute_force(values):
    pdf = values.toPandas()
    got = {r["feature"]: r for r in SP.ks_two_sample(values).collect()}
    assert "only_a" not in got
    for f in ("f1", "f2", "f3"):
        a = pdf[(pdf.feature == f) & (pdf.label == "moderate")]["value"].to_numpy()
        b = pdf[(pdf.feature == f) & (pdf.label == "high")]["value"].to_numpy()
        assert got[f]["ks_stat"] == pytest.approx(_brute_ks(a, b))
        assert 0.0 <= got[f]["ks_p"] <= 1.0
    assert got["f3"]["ks_p"] < got["f1"]["ks_p"]


def test_kolmogorov_tail_value(spark):
    from pyspark.sql import functions as F

    q = spark.range(1).select(SP.kolmogorov_sf(F.lit(1.0)).alias("q")).first()["q"]
    assert q == pytest.approx(0.26999967167735456, abs=1e-12)


def test_histogram_densities_integrate_to_one(values):
    h = SP.class_histogram(values).toPandas()
    assert set(h.groupby(["feature", "class"]).size()) == {49}
    area = (h["density"] * (h["right"] - h["left"])).groupby([h["feature"], h["class"]]).sum()
    assert np.allclose(area, 1.0)
    ov = {r["feature"]: r["overlap"] for r in SP.overlap_coefficient(SP.class_histogram(values)).collect()}
    js = {r["feature"]: r["js"] for r in SP.js_distance(SP.class_histogram(values)).collect()}
    for f in ("f1", "f2", "f3"):
        assert 0.0 <= ov[f] <= 1.0 + 1e-9 and 0.0 <= js[f] <= math.sqrt(math.log(2)) + 1e-9
    assert ov["f3"] < ov["f1"] and js["f3"] > js["f1"]


def test_cohens_d(values):
    pdf = values.toPandas()
    d = {r["feature"]: r["d"] for r in SP.cohens_d(values).collect()}
    a = pdf[(pdf.feature == "f2") & (pdf.label == "moderate")]["value"].to_numpy()
    b = pdf[(pdf.feature == "f2") & (pdf.label == "high")]["value"].to_numpy()
    expect = abs(a.mean() - b.mean()) / (math.sqrt((a.std() ** 2 + b.std() ** 2) / 2) + 1e-10)
    assert d["f2"] == pytest.approx(expect)


def test_summary_lists(spark, values):
    rep = SP.class_separation_report(values)
    s = SP.separation_summary(rep).first()
    assert s["n_features"] == 3 and s["best_features"][0] == "f3" and s["worst_features"][0] == "f1"
