"""Learners: probabilities in class order, better than the majority class, reloadable."""

from dataclasses import replace

import numpy as np
import pytest

from ashgrid.operators.learners import FittedClassifier, fit_classifier, scaled_preset
from ashgrid.presets import DEPLOYED_PRESET, MODEL_PRESETS


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        code = [0, 1, 2, 2, 3][i % 5]
        x = rng.normal(0, 0.5, 5)
        x[0] += code
        rows.append((i, code, [float(v) for v in x]))
    return spark.createDataFrame(rows, "id long, label_code int, features array<float>").cache()


@pytest.mark.parametrize("name", ["RF_balanced", "ExtraTrees", "GBM_default", "XGB_lr01"])
def test_fit_predict(data, name):
    preset = scaled_preset(MODEL_PRESETS[name], 0.02, 0.01)
    model = fit_classifier(data, preset)
    pred = model.predict(data).toPandas()
    sums = pred["probability"].map(sum)
    assert np.allclose(sums, 1.0)
    acc = (pred["prediction_code"] == pred["label_code"]).mean()
    assert acc > 0.4  # the majority class holds 40%
    imp = model.feature_importances()
    assert abs(sum(imp) - 1) < 1e-9 and imp[0] == max(imp)


def test_missing_class_still_gives_four_probabilities(data):
    model = fit_classifier(data.where("label_code != 3"), scaled_preset(MODEL_PRESETS["RF_balanced"], 0.02))
    p = model.predict(data.limit(5)).first()["probability"]
    assert len(p) == 4 and p[3] == 0.0


def test_save_and_reload_predict_the_same(data, tmp_path):
    preset = scaled_preset(DEPLOYED_PRESET, 0.01, 0.002)
    model = fit_classifier(data, preset)
    path = str(tmp_path / "bundle")
    model.save(path)
    back = FittedClassifier.load(path, preset, model.present)
    a = model.predict(data).select("id", "probability").orderBy("id").collect()
    b = back.predict(data).select("id", "probability").orderBy("id").collect()
    assert all(np.allclose(x["probability"], y["probability"]) for x, y in zip(a, b))
