"""Patch records and raster tiles on small made-up records, including malformed ones."""

import numpy as np
import pytest

from ashgrid.operators import patches as P
from ashgrid.presets import MODEL_FEATURES, PATCH_BANDS, PATCH_INDEX_BANDS


def _record(rid, shard, short=None, missing=None, sbs="High", source="original", fire="x_2020", index=False):
    rng = np.random.default_rng(rid)
    rec = {"record_id": rid, "shard": shard, "record_index": 0, "fire_year": fire, "sbs": sbs, "source": source}
    for b in PATCH_BANDS + PATCH_INDEX_BANDS:
        vals = [float(v) for v in rng.random(1089).astype(np.float32)]
        if b in PATCH_INDEX_BANDS and not index:
            vals = None
        if b == short:
            vals = vals[:1056]
        if b == missing:
            vals = None
        rec[b] = vals
    return rec


@pytest.fixture(scope="module")
def recs(spark):
    from pyspark.sql.types import ArrayType, FloatType, LongType, IntegerType, StringType, StructField, StructType

    fields = [StructField("record_id", LongType()), StructField("shard", StringType()), StructField("record_index", IntegerType()),
              StructField("fire_year", StringType()), StructField("sbs", StringType()), StructField("source", StringType())]
    fields += [StructField(b, ArrayType(FloatType())) for b in PATCH_BANDS + PATCH_INDEX_BANDS]
    rows = [
        _record(1, "patches_cov_x_2020_p000_00.tfrecord", index=True, sbs="mod"),
        _record(2, "patches_cov_x_2020_p000_00.tfrecord", index=True, short="pre_sr_b3"),
        _record(3, "patches_y_2021_p000_01.tfrecord", sbs="low", source="upsampled_buffer", fire="y_2021"),
        _record(4, "patches_y_2021_p000_01.tfrecord", missing="post_sr_b7", fire="y_2021"),
        _record(5, "patches_cov_z_2019_p000_00.tfrecord", index=False, sbs=None, fire="z_2019"),
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in fields) for r in rows], StructType(fields))


def test_shard_summary(recs):
    s = {r["shard"]: r for r in P.record_shard_validation(recs).collect()}
    a = s["patches_cov_x_2020_p000_00.tfrecord"]
    assert (a["fire"], a["total"], a["n_valid"], a["moderate"], a["high"], a["has_patch_indices"]) == ("x_2020", 2, 1, 1, 0, True)
    b = s["patches_y_2021_p000_01.tfrecord"]
    assert (b["fire"], b["n_valid"], b["low"], b["upsampled"], b["has_patch_indices"]) == ("y_2021", 1, 1, 1, False)
    c = s["patches_cov_z_2019_p000_00.tfrecord"]
    assert c["n_valid"] == 0
    q = {r["record_id"]: r["problems"] for r in P.quarantined_records(recs).collect()}
    assert q[2] == ["short:pre_sr_b3"] and q[4] == ["missing:post_sr_b7"] and "missing:sbs" in q[5]


def test_pixels_and_band_moments(recs):
    px = P.assemble_patch(recs)
    assert px.count() == 3 * 1089
    r = px.where("record_id = 1 and pixel = 1088").first()
    assert (r["row"], r["col"]) == (32, 32)
    pdf = recs.toPandas()
    ok = pdf[pdf.record_id.isin([1, 3, 5])]
    vals = np.concatenate(ok["post_sr_b2"].map(np.asarray).to_list()).astype(float)
    m = {r["band"]: r for r in P.normalize_patches(recs).collect()}["post_sr_b2"]
    assert m["n"] == vals.size and m["mean"] == pytest.approx(vals.mean()) and m["std"] == pytest.approx(vals.std())
    feats = P.patch_features(recs).toPandas()
    assert set(feats.groupby("record_id").size().to_dict().items()) == {(1, 16), (3, 12), (5, 12)}
    one = feats[(feats.record_id == 3) & (feats.band == "pre_sr_b2")].iloc[0]
    raw = np.asarray(pdf[pdf.record_id == 3]["pre_sr_b2"].iloc[0], dtype=float)
    assert one["centre"] == pytest.approx(raw[544]) and one["max"] == pytest.approx(raw.max())


def test_pixel_table_with_null_band_and_bad_tile(spark):
    fields = ", ".join(f"{b} array<float>" for b in MODEL_FEATURES)
    h, w = 1, 3
    good = [1, h, w] + [[float(i), float("nan"), 2.0] for i in range(30)]
    good[3 + 5] = None  # a band missing for the whole tile
    bad = [2, 2, 2] + [[1.0, 2.0, 3.0, 4.0] for _ in range(29)] + [[1.0]]
    df = spark.createDataFrame([tuple(good), tuple(bad)], f"tile_id long, h int, w int, {fields}")
    px = P.pixel_table(df).orderBy("pixel").collect()
    assert [r["tile_id"] for r in px] == [1, 1, 1]
    assert px[2]["col"] == 2 and px[0]["features"][5] is None and np.isnan(px[1]["features"][0])
    assert [r["tile_id"] for r in P.tile_problems(df).where("size(bad_bands) > 0").collect()] == [2]
