"""Fitted importance on made-up rows in which one covariate decides the class."""

from dataclasses import replace

import numpy as np
import pytest

from ashgrid.operators import forests
from ashgrid.operators.boosting import TreeModel
from ashgrid.operators.learners import fit_classifier
from ashgrid.plans import importance_jobs
from ashgrid.presets import CLASSES, IMPORTANCE_BOOSTER, IMPORTANCE_FOREST

NAMES = ["noise", "decides", "constant"]
FOREST = replace(IMPORTANCE_FOREST, trees=20)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    made = [(i, i % 4, [float(rng.normal()), i % 4 + float(rng.random()) / 2, 1.0]) for i in range(200)]
    return spark.createDataFrame(made, "id long, label_code int, features array<float>").cache()


@pytest.mark.parametrize("preset", [FOREST, replace(IMPORTANCE_BOOSTER, trees=5, column_share=1.0)])
def test_the_deciding_covariate_comes_first(rows, preset):
    got = {r.feature: r for r in importance_jobs.model_importance(rows, NAMES, preset).collect()}
    assert got["decides"]["rank"] == 1 and got["decides"].importance > 0.6
    assert got["constant"].importance == 0 and abs(sum(r.importance for r in got.values()) - 1) < 1e-9


def test_importances_need_no_nodes_on_the_driver(rows, monkeypatch):
    # With fewer rows held, ten batches of trees are grown by eight tasks.
    whole = fit_classifier(rows, FOREST).feature_importances()
    monkeypatch.setattr(forests, "ROWS_HELD", 2 * 200)
    several = fit_classifier(rows, FOREST).feature_importances()
    monkeypatch.setattr(forests.Forest, "of_batches", lambda *_: pytest.fail("the driver gathers all nodes"))
    got = {r.feature: r.importance for r in importance_jobs.model_importance(rows, NAMES, FOREST).collect()}
    assert np.allclose([got[n] for n in NAMES], several) and np.allclose(several, whole, atol=0.1)


def test_only_shuffling_the_deciding_covariate_hurts(rows):
    model = fit_classifier(rows, replace(FOREST, features_per_split="all"))
    got = {r.feature: r for r in importance_jobs.permutation_importance(model, rows, NAMES, list(CLASSES), repeats=2).collect()}
    assert got["decides"].importance_mean > 0.5 and got["constant"].importance_mean == 0


def test_swapped_values_predict_as_swapped_rows(rows):
    forest = fit_classifier(rows, replace(FOREST, features_per_split="all")).models[0]
    rng = np.random.default_rng(6)
    x, donors = (rng.normal(2, 2, shape).astype("f4") for shape in ((150, 3), (150, 4, 3)))
    own, swapped = forest.swapped_predictions(x, donors)
    plain_own, plain_swapped = TreeModel.swapped_predictions(forest, x, donors)
    assert (own == plain_own).mean() > 0.98 and (swapped == plain_swapped).mean() > 0.98  # equal sums of shares may round apart
    assert (swapped != own[:, None, None]).any()


def test_permutations_need_no_nodes_on_the_driver(rows, monkeypatch, tmp_path):
    known = fit_classifier(rows, FOREST)
    expected = importance_jobs.permutation_importance(known, rows, NAMES, list(CLASSES), repeats=3).collect()
    monkeypatch.setattr(forests.Forest, "of_batches", lambda *_: pytest.fail("the driver gathers all nodes"))
    stored = fit_classifier(rows, FOREST, trees_folder=str(tmp_path / "trees"))
    assert np.allclose(stored.feature_importances(), known.feature_importances())
    assert importance_jobs.permutation_importance(stored, rows, NAMES, list(CLASSES), repeats=3).collect() == expected
