"""Forests: splits against a plain search, random thresholds, least rows and other partitionings."""

from dataclasses import replace

import numpy as np
import pytest

from ashgrid.operators import boosting, forests
from ashgrid.operators.learners import balanced_weights, class_counts, fit_classifier
from ashgrid.presets import MODEL_PRESETS

RANDOM = replace(MODEL_PRESETS["ExtraTrees"], trees=4)
DRAWN = replace(MODEL_PRESETS["RF_balanced"], trees=4)


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [0, 0, 1, 2][i % 4], [float(v) for v in rng.integers(0, 12, 5) + (i % 4) * np.array([2, 0, 1, 0, 0])]) for i in range(160)]
    frame = spark.createDataFrame(rows, "id long, label_code int, features array<float>").cache()
    return np.array([r[2] for r in rows], "f4"), np.array([r[1] for r in rows]), frame


def rows_of_nodes(forest, x):
    """Per node the rows that pass it, found by walking every row down every tree."""
    seen = [[] for _ in forest.feature]
    for i, row in enumerate(x):
        for at in forest.roots:
            seen[at].append(i)
            while forest.feature[at] >= 0:
                at = forest.child[at] + (row[forest.feature[at]] >= forest.threshold[at])
                seen[at].append(i)
    return seen


def plain_purity(labels, weights):
    w = np.array([weights[labels == c].sum() for c in range(4)])
    return (w**2).sum() / w.sum()


def test_every_split_is_the_best_one(points, monkeypatch):
    x, y, frame = points
    monkeypatch.setattr(forests, "copies_drawn", lambda keys, trees, seed: np.ones((len(trees), len(keys)), np.int64))
    weights = balanced_weights(class_counts(frame))
    preset = replace(DRAWN, trees=1, features_per_split="all", depth=3, min_leaf=3)
    # Batches grown in this process, with one task's rows: all of them.
    cuts = boosting.cut_points(frame, 5)
    edges = np.stack([np.pad(c, (0, boosting.BINS - len(c))) for c in cuts])
    bins = np.stack([np.searchsorted(c, x[:, i], "right") for i, c in enumerate(cuts)], 1)
    grown = forests.grow(x, bins, edges, y, np.arange(len(y), dtype=np.uint64), np.array(weights), np.arange(1), preset, 1, lambda a, f: a)
    forest = forests.Forest(**grown)
    w, splits = np.array(weights)[y], 0
    for node, rows in enumerate(rows_of_nodes(forest, x)):
        assert np.allclose(forest.share[node], [w[rows][y[rows] == c].sum() / w[rows].sum() for c in range(4)])
        if forest.feature[node] < 0:
            continue

        def gained(f, cut):
            right = x[rows, f] >= cut
            if min(right.sum(), (~right).sum()) < 3:
                return -1
            return sum(plain_purity(y[rows][side], w[rows][side]) for side in (right, ~right))

        best = max(gained(f, cut) for f in range(5) for cut in cuts[f])
        assert np.isclose(gained(forest.feature[node], forest.threshold[node]), best)
        splits += 1
    assert splits > 3


def test_unbounded_random_trees_know_their_rows(points):
    x, y, frame = points
    forest = fit_classifier(frame, RANDOM).models[0]
    leaves = [(n, r) for n, r in enumerate(rows_of_nodes(forest, x)) if forest.feature[n] < 0]
    assert all(len({tuple(x[i]) for i in r}) == 1 or len({y[i] for i in r}) == 1 for _, r in leaves)
    assert (forest.probabilities(x).argmax(1) == y).mean() > 0.97  # rows with equal covariates may differ in class
    tops = [(forest.feature[r], forest.threshold[r]) for r in forest.roots]
    assert len(set(tops)) == len(tops)  # every tree draws its own thresholds


def test_small_nodes_stay_whole(points):
    x, _, frame = points
    forest = fit_classifier(frame, replace(RANDOM, min_split=40, min_leaf=5)).models[0]
    sizes = [len(r) for r in rows_of_nodes(forest, x)]
    assert min(s for s, f in zip(sizes, forest.feature) if f >= 0) >= 40 and min(sizes) >= 5


@pytest.mark.parametrize("preset", [RANDOM, DRAWN, replace(DRAWN, class_weight="balanced_subsample", depth=4)])
def test_partitioning_changes_nothing(points, monkeypatch, preset):
    x, _, frame = points
    preset = replace(preset, depth=4)
    whole = fit_classifier(frame, preset).models[0]
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 60)
    monkeypatch.setattr(forests, "ROWS_COPIED", 60)
    monkeypatch.setattr(forests, "COUNTS_HELD", 3_000)
    parts = fit_classifier(frame.repartition(5), preset).models[0]
    assert (whole.feature == parts.feature).all() and (whole.threshold == parts.threshold).all()
    assert np.allclose(whole.probabilities(x), parts.probabilities(x))


def test_one_class_or_one_row(spark):
    one = spark.createDataFrame([(1, 2, [1.0, 2.0])], "id long, label_code int, features array<float>")
    forest = fit_classifier(one, DRAWN.scaled(60)).models[0]
    assert (forest.feature == -1).all() and forest.importances() == [0.0, 0.0]


def test_tasks_that_hold_all_rows_wait_for_no_other(points, monkeypatch):
    _, _, frame = points
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 60)
    monkeypatch.setattr(forests, "over_tasks", lambda *_: pytest.fail("a task waits for the others"))
    assert len(fit_classifier(frame, DRAWN).models[0].roots) == 4


@pytest.mark.parametrize("classes", [4, 6])
def test_sorting_small_nodes_finds_the_same_splits(classes):
    rng = np.random.default_rng(3)
    bins, y = rng.integers(0, 30, (400, 6)).astype(np.uint8), rng.integers(0, classes, 400)
    edges, keys = np.tile(np.arange(1, 33, dtype="f4"), (6, 1)), np.arange(400, dtype=np.uint64)
    grown = [forests.grow(None, bins, edges, y, keys, np.linspace(1, 2, classes), np.arange(5), replace(DRAWN, min_leaf=2), 1, *by)
             for by in ((), (lambda array, function: array,))]
    assert (grown[0]["feature"] >= 0).sum() > 100
    assert all(np.array_equal(grown[0][name], grown[1][name]) for name in grown[0])
