"""Metric operators against published values and hand-computed cases."""

import math

import pytest

from ashgrid.operators import metrics as M

CLASSES = ["unburned", "low", "moderate", "high"]
# Pooled confusion matrix of a published leave-one-fire-out run (rows are truth).
MATRIX = [[980, 106, 20, 4], [269, 222, 150, 24], [99, 189, 533, 206], [19, 23, 171, 189]]


def _log(spark, pairs, run="r", fire="f"):
    rows = [(run, "m", i, fire, t, p, None) for i, (t, p) in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "run_id string, model string, point_id long, fire_year string, sbs string, predicted string, probability array<double>")


@pytest.fixture(scope="module")
def golden(spark):
    pairs = [(CLASSES[a], CLASSES[b]) for a in range(4) for b in range(4) for _ in range(MATRIX[a][b])]
    return _log(spark, pairs)


def test_pooled_kappa_and_accuracy(golden):
    r = M.pooled_scores(golden).first()
    assert r["n"] == 3204
    assert r["kappa"] == pytest.approx(0.439852642258378, abs=1e-12)
    assert r["accuracy"] == pytest.approx(0.600499375780275, abs=1e-12)


def test_report_macro_and_weighted_f1(golden):
    rows = {r["row"]: r for r in M.classification_report(golden).collect()}
    assert rows["macro avg"]["f1"] == pytest.approx(0.544671, abs=1e-6)
    assert rows["weighted avg"]["f1"] == pytest.approx(0.587839, abs=1e-6)
    assert rows["high"]["precision"] == pytest.approx(0.446809, abs=1e-6)
    assert rows["unburned"]["recall"] == pytest.approx(0.882883, abs=1e-6)


def test_confusion_is_dense_and_sums_to_points(golden):
    cm = M.confusion_matrix(golden).collect()
    assert len(cm) == 16
    assert sum(r["n"] for r in cm) == 3204


def test_retried_rows_count_once(spark):
    log = _log(spark, [("low", "low"), ("high", "low")])
    twice = log.unionByName(log)
    assert M.pooled_scores(twice).first()["n"] == 2


def test_group_kappa_example(spark):
    # Truth (unburned, moderate), predicted (unburned, low).
    log = _log(spark, [("unburned", "unburned"), ("moderate", "low")])
    r = M.per_group_metrics(log).first()
    assert r["kappa"] == pytest.approx(1 / 3)
    assert r["accuracy"] == pytest.approx(0.5)
    assert r["n_classes"] == 2


def test_single_row_group_has_no_kappa(spark):
    r = M.per_group_metrics(_log(spark, [("low", "low")])).first()
    assert r["kappa"] is None and r["accuracy"] == 1.0
    assert r["recall_low"] == 1.0 and r["recall_high"] == 0.0


def test_summary_ties_go_to_first_name(spark):
    groups = spark.createDataFrame(
        [("r", "b_fire", 1.0), ("r", "a_fire", 1.0), ("r", "c_fire", 0.2), ("r", "d_fire", None)],
        "run_id string, fire string, kappa double").select(
        "*", *[__import__("pyspark.sql.functions", fromlist=["lit"]).lit(0.5).alias(f"recall_{k}") for k in CLASSES])
    r = M.group_metric_summary(groups).first()
    assert r["best_fire"] == "a_fire" and r["worst_fire"] == "c_fire"
    assert r["n_valid"] == 3 and r["median_kappa"] == 1.0
    assert r["std_kappa"] == pytest.approx(0.46188021535170065)


def test_histogram_and_tiers(spark):
    rows = [("r", f"f{i}", k) for i, k in enumerate([0.1, 0.3, 0.5, 0.64, 0.65, 0.9])]
    g = spark.createDataFrame(rows, "run_id string, fire string, kappa double")
    tiers = {r["tier"]: r["n_fires"] for r in M.score_tiers(g).collect()}
    assert tiers == {0: 1, 1: 1, 2: 2, 3: 2}
    hist = M.score_histogram(g).orderBy("bin").collect()
    assert len(hist) == 15 and sum(r["count"] for r in hist) == 6
    assert hist[-1]["right"] == 0.9 and hist[-1]["count"] == 1


def test_histogram_of_equal_values(spark):
    g = spark.createDataFrame([("r", "a", 0.4), ("r", "b", 0.4)], "run_id string, fire string, kappa double")
    hist = M.score_histogram(g).orderBy("bin").collect()
    assert hist[0]["count"] == 2 and all(r["left"] == r["right"] for r in hist)


def test_cost_weighted_loss_by_hand(spark):
    p = [0.1, 0.5, 0.3, 0.1]
    rows = [("r", "m", 1, "f", "moderate", "low", p)]
    log = spark.createDataFrame(rows, "run_id string, model string, point_id long, fire_year string, sbs string, predicted string, probability array<double>")
    r = M.cost_weighted_loss(log).first()
    expect = -(1 * math.log(0.1) + 1.5 * math.log(0.5) + 1 * math.log(0.3) + 0.8 * math.log(0.1))
    assert r["loss"] == pytest.approx(expect)
    assert r["plain_loss"] == pytest.approx(-math.log(0.3))


def test_argmax_first_on_ties(spark):
    rows = [(1, "low", [0.4, 0.4, 0.1, 0.1]), (2, "high", [0.1, 0.2, 0.3, 0.4])]
    df = spark.createDataFrame(rows, "pred_id long, predicted string, probability array<double>")
    got = {r["pred_id"]: (r["code"], r["decoded"], r["agrees"]) for r in M.argmax_class(df).collect()}
    assert got == {1: (0, "unburned", False), 2: (3, "high", True)}
