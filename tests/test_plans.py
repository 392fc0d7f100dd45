"""Validation, export and scoring plans on a small made-up sample table."""

import numpy as np
import pytest

from ashgrid.operators.learners import scaled_preset
from ashgrid.plans import export, validation
from ashgrid.presets import CLASSES, DEPLOYED_PRESET, MODEL_FEATURES, STANDALONE_FOREST


@pytest.fixture(scope="module")
def sample_table(spark):
    rng = np.random.default_rng(21)
    rows = []
    for i in range(240):
        code = [0, 1, 2, 2, 3][i % 5]
        fire = None if i % 40 == 0 else f"fire_{i % 4}"
        vals = rng.normal(0, 1, len(MODEL_FEATURES))
        vals[0] = code + rng.normal(0, 0.3)
        vals = [float(v) for v in vals]
        if i % 17 == 0:
            vals[3] = None  # a missing value
        if i % 23 == 0:
            vals[4] = float("inf")
        rows.append((i, fire, CLASSES[code], code, *vals))
    schema = "id long, fire_year string, label string, label_code int, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)
    return spark.createDataFrame(rows, schema)


def test_leave_group_out(sample_table):
    from ashgrid.operators.cleaning import model_matrix

    mm = model_matrix(sample_table)
    res = validation.leave_group_out(mm, scaled_preset(STANDALONE_FOREST, 0.02), parallelism=4)
    pred = res.predictions.toPandas()
    # Every row of a non-NULL fire is predicted exactly once, by the fold of its own fire.
    assert len(pred) == 234 and pred["id"].is_unique and (pred["fold"] == pred["fire_year"]).all()
    assert np.allclose(pred["probability"].map(sum), 1.0)
    per = res.per_group.toPandas()
    assert sorted(per["fire"]) == ["fire_0", "fire_1", "fire_2", "fire_3"]
    assert res.pooled.first()["n"] == 234


def test_cross_validate_out_of_fold(sample_table):
    from ashgrid.operators.cleaning import model_matrix

    mm = model_matrix(sample_table)
    pred, fs = validation.cross_validate(mm, scaled_preset(STANDALONE_FOREST, 0.02), k=5, parallelism=4)
    p = pred.toPandas()
    assert len(p) == 240 and p["id"].is_unique and set(p["fold"]) == set(range(5))
    assert fs.count() == 5


def test_export_reload_and_score(sample_table, tmp_path):
    path = str(tmp_path / "bundle")
    rows, model = export.export_final_model(sample_table, scaled_preset(DEPLOYED_PRESET, 0.01, 0.002), path)
    r = {x["feature"]: x for x in rows.collect()}
    assert set(r) == set(MODEL_FEATURES) and r["dnbr"]["std"] > 0
    back, manifest = export.load_bundle(path)
    assert manifest["features"] == list(MODEL_FEATURES)
    pts = sample_table.select("id", *MODEL_FEATURES)
    a = export.score_points(model, manifest, pts).orderBy("id").collect()
    b = export.score_points(back, manifest, pts).orderBy("id").collect()
    assert [x["prediction"] for x in a] == [y["prediction"] for y in b]
    assert all(np.allclose(x["probability"], y["probability"]) for x, y in zip(a, b))
