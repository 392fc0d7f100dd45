"""The booster against a plain-Python one, under other partitionings, and on raster tiles."""

from dataclasses import replace

import numpy as np
import pytest

from ashgrid.operators import boosting
from ashgrid.operators.learners import fit_classifier
from ashgrid.plans import export
from ashgrid.presets import DEPLOYED_PRESET

PRESET = replace(DEPLOYED_PRESET, trees=3, depth=2, rate=0.3, row_share=1.0, column_share=1.0, min_child_weight=1.0)


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 3, [float(np.float32(v)) for v in rng.integers(0, 9, 4) + (i % 3) * np.array([2, 0, 1, 0])]) for i in range(90)]
    return rows, spark.createDataFrame(rows, "id long, label_code int, features array<float>").cache()


def plain_boosting(x, y, weights, cuts, preset):
    """Scores after all rounds: every node tries every cut, one class and row at a time."""
    classes = len(weights)
    scores = np.zeros((len(x), classes))

    def leaf(g, h):
        return -preset.rate * g.sum() / (h.sum() + boosting.L2)

    def grow(rows, g, h, depth, out):
        out[rows] = leaf(g[rows], h[rows])
        best = (1e-6, None)
        for f in range(x.shape[1]) if depth else ():
            for cut in cuts[f]:
                left, right = rows[x[rows, f] < cut], rows[x[rows, f] >= cut]
                if min(h[left].sum(), h[right].sum()) < preset.min_child_weight:
                    continue
                gain = sum(s * g[r].sum() ** 2 / (h[r].sum() + boosting.L2) for s, r in ((1, left), (1, right), (-1, rows)))
                if gain > best[0] + 1e-9:
                    best = (gain, (left, right))
        for side in best[1] or ():
            grow(side, g, h, depth - 1, out)

    for _ in range(preset.trees):
        p, step = boosting.softmax(scores), np.zeros_like(scores)
        for k in range(classes):
            w = np.array([weights[c] for c in y])
            grow(np.arange(len(x)), (p[:, k] - (y == k)) * w, 2 * p[:, k] * (1 - p[:, k]) * w, preset.depth, step[:, k])
        scores += step
    return scores


def test_trees_equal_those_of_a_plain_search(points):
    rows, frame = points
    x, y = np.array([r[2] for r in rows], "f4"), np.array([r[1] for r in rows])
    weights = [1.0, 2.0, 0.5]
    trees = boosting.fit_boosted_trees(frame, PRESET, weights, 4, 1)
    expected = boosting.softmax(plain_boosting(x, y, weights, boosting.cut_points(frame, 4), PRESET))
    assert np.allclose(trees.probabilities(x), expected, atol=1e-5)
    assert abs(sum(trees.importances()) - 1) < 1e-9


def test_partitioning_changes_nothing(points, monkeypatch):
    _, frame = points
    preset = replace(PRESET, row_share=0.7, column_share=0.6, trees=2)
    whole = boosting.fit_boosted_trees(frame, preset, [1.0, 1.0, 1.0, 0.0], 4, 5)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(boosting, "ROWS_ALONE", 30)
    parts = boosting.fit_boosted_trees(frame.repartition(5), preset, [1.0, 1.0, 1.0, 0.0], 4, 5)
    assert (whole.feature == parts.feature).all() and (whole.value == parts.value).all()
    assert parts.probabilities(np.zeros((1, 4), "f4"))[0, 3] == 0  # a class without rows is never predicted


@pytest.mark.parametrize("preset", [{}, {"min_leaf": 20, "min_split": 90}, {"column_share": 0.2}])
def test_keeping_the_rows_of_nodes_together_changes_no_tree(monkeypatch, preset):
    rng = np.random.default_rng(5)
    bins, labels, keys = rng.integers(0, boosting.BINS, (3_000, 7)).astype(np.uint8), rng.integers(0, 3, 3_000), np.arange(3_000, dtype=np.uint64)
    preset = replace(DEPLOYED_PRESET, trees=6, depth=4, rate=0.3, **preset)
    monkeypatch.setattr(boosting, "ROWS_BY_THREES", 400)
    monkeypatch.setattr(boosting, "ROWS_CACHED", 1_000)
    rows = bins, labels, np.array([1.0, 2.0, 0.5])[labels], keys, np.zeros(3), preset, 1
    for level, node in zip(boosting.grow(*rows, lambda sums: sums), boosting.grow_by_node(*rows), strict=True):
        assert np.array_equal(level[0], node[0]) and all(np.allclose(a, b) for a, b in zip(level, node))


def test_a_task_that_holds_all_rows_waits_for_no_other(points, monkeypatch):
    _, frame = points
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(boosting, "ROWS_BY_NODE", 30)
    monkeypatch.setattr(boosting, "over_tasks", lambda *_: pytest.fail("a task waits for the others"))
    assert len(boosting.fit_boosted_trees(frame, PRESET, [1.0] * 3, 4, 1).feature) == PRESET.trees


def test_small_nodes_stay_whole(points):
    _, frame = points
    trees = boosting.fit_boosted_trees(frame, replace(PRESET, min_split=91), [1.0] * 3, 4, 1)
    assert (trees.feature == -1).all() and trees.importances() == [0.0] * 4


def test_tiles_are_scored_in_pixel_order(spark, points):
    _, frame = points
    model = fit_classifier(frame, PRESET)
    nan = float("nan")
    tiles = [(1, 2, 2, [1.0, 5.0, nan, 3.0], [0.0] * 4, None, [9.0, float("inf"), 1.0, 2.0]), (2, 1, 2, [1.0, 2.0], [1.0], None, None)]
    tiles = spark.createDataFrame(tiles, "tile_id long, h int, w int, " + ", ".join(f"{b} array<float>" for b in "abcd"))
    scored, rejected = export.score_raster(model, {"features": list("abcd")}, tiles)
    (tile,) = scored.collect()
    expected = model.models[0].probabilities(np.array([[1, 0, 0, 9], [5, 0, 0, 0], [0, 0, 0, 1], [3, 0, 0, 2]], "f4"))
    assert np.allclose(tile.probability, expected) and tile.prediction == expected.argmax(1).tolist()
    assert [r.tile_id for r in rejected.collect()] == [2]
