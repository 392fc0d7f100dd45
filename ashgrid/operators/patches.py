"""Image-patch records and raster tiles.

A patch record holds 33 x 33 pixels per band as one flat row-major float
array per band; a raster tile holds h x w pixels per covariate band.  Work
stays in array functions (one row per record) except where a per-pixel table
is the product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrid.functions.labels import alias_label
from ashgrid.presets import MODEL_FEATURES, PATCH_BANDS, PATCH_INDEX_BANDS, PATCH_PIXELS, PATCH_SIDE

SHARD_FIRE = r"^patches_(?:cov_)?(.+?)_p[0-9]+_[0-9]+\.tfrecord$"


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


def bands_complete(bands=PATCH_BANDS, pixels: int = PATCH_PIXELS):
    return _all([F.coalesce(F.size(F.col(b)) == pixels, F.lit(False)) for b in bands])


def is_index_shard():
    return F.col("shard").startswith("patches_cov_")


def problems_of_record(pixels: int = PATCH_PIXELS):
    """Column: the names of a record's missing or short required fields (empty when valid)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in ("sbs", "source", "fire_year")]
    for b in PATCH_BANDS:
        checks.append(F.when(F.col(b).isNull(), F.lit(f"missing:{b}")).when(F.size(b) != pixels, F.lit(f"short:{b}")))
    for b in PATCH_INDEX_BANDS:
        checks.append(F.when(is_index_shard() & F.col(b).isNull(), F.lit(f"missing:{b}"))
                      .when(is_index_shard() & (F.size(b) != pixels), F.lit(f"short:{b}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def record_problems(patches: DataFrame, pixels: int = PATCH_PIXELS) -> DataFrame:
    """Per record: the names of missing or short required fields (empty when valid)."""
    return patches.select("record_id", "shard", "record_index", problems_of_record(pixels).alias("problems"))


def quarantined_records(patches: DataFrame) -> DataFrame:
    """Invalid records with the fields that make them invalid."""
    return record_problems(patches).where(F.size("problems") > 0)


def record_shard_validation(patches: DataFrame) -> DataFrame:
    """Per shard: fire, totals, valid records, class and provenance counts, index-band presence."""
    # Validity is a column of the same scan: the record arrays are never shuffled.
    j = patches.withColumn("_valid", F.size(problems_of_record()) == 0)
    lab = alias_label("sbs")
    idx_present = _all([F.col(b).isNotNull() for b in PATCH_INDEX_BANDS])
    return j.groupBy("shard").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if("_valid").cast("bigint").alias("n_valid"),
        *[F.count_if(lab == k).cast("bigint").alias(k) for k in ("high", "low", "moderate", "unburned")],
        F.count_if(F.col("source") == "original").cast("bigint").alias("original"),
        F.count_if(F.col("source") == "upsampled_buffer").cast("bigint").alias("upsampled"),
        F.bool_and(idx_present).alias("has_patch_indices"),
    ).select("shard", F.regexp_extract("shard", SHARD_FIRE, 1).alias("fire"), "total", "n_valid", "high", "low",
             "moderate", "unburned", "original", "upsampled", "has_patch_indices")


def dataset_totals(patches: DataFrame) -> DataFrame:
    lab = alias_label("sbs")
    kinds = [("high", lab == "high"), ("low", lab == "low"), ("moderate", lab == "moderate"),
             ("unburned", lab == "unburned"), ("original", F.col("source") == "original"),
             ("upsampled", F.col("source") == "upsampled_buffer")]
    agg = patches.agg(
        F.count_distinct("shard").cast("bigint").alias("n_shards"), F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.count_distinct("fire_year").cast("bigint").alias("n_fires"),
        *[F.count_if(c).cast("bigint").alias(f"n_{k}") for k, c in kinds])
    return agg.select("*", *[F.try_divide(F.col(f"n_{k}") * 100.0, F.col("n_records")).alias(f"pct_{k}") for k, _ in kinds])


def valid_patches(patches: DataFrame) -> DataFrame:
    return patches.where(bands_complete())


def assemble_patch(patches: DataFrame, bands=PATCH_BANDS, side: int = PATCH_SIDE) -> DataFrame:
    """One row per valid record and pixel with its band values in band order."""
    v = valid_patches(patches).select("record_id", F.arrays_zip(*[F.col(b).alias(f"b{i}") for i, b in enumerate(bands)]).alias("_z"))
    px = v.select("record_id", F.posexplode("_z").alias("pixel", "_p"))
    return px.select("record_id", F.col("pixel").cast("int"), (F.col("pixel") / side).cast("int").alias("row"),
                     (F.col("pixel") % side).cast("int").alias("col"),
                     F.array(*[F.col("_p")[f"b{i}"].cast("float") for i in range(len(bands))]).alias("bands"))


def _sum(arr, f=lambda x: x):
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + f(x.cast("double")))


def band_moments(rows: DataFrame, bands=PATCH_BANDS) -> DataFrame:
    """Per band: n, mean, population std over all rows and pixels, scale = std + 1e-8.

    Each record contributes its count, sum and sum of squares (array
    aggregates), merged in one aggregation; nothing is exploded.
    """
    aggs = []
    for b in bands:
        aggs += [F.sum(F.size(b)).alias(f"{b}__n"), F.sum(_sum(F.col(b))).alias(f"{b}__s"),
                 F.sum(_sum(F.col(b), lambda x: x * x)).alias(f"{b}__q")]
    a = rows.agg(*aggs)
    items = []
    for b in bands:
        n = F.col(f"{b}__n").cast("double")
        mean = F.col(f"{b}__s") / n
        std = F.sqrt(F.greatest(F.col(f"{b}__q") / n - mean * mean, F.lit(0.0)))
        items.append(F.struct(F.lit(b).alias("band"), F.col(f"{b}__n").cast("bigint").alias("n"), mean.alias("mean"),
                              std.alias("std"), (std + F.lit(1e-8)).alias("scale")))
    return a.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def normalize_patches(patches: DataFrame) -> DataFrame:
    return band_moments(valid_patches(patches))


def patch_features(patches: DataFrame, pixels: int = PATCH_PIXELS) -> DataFrame:
    """Per record and band: mean, population std, max and centre pixel of the raw values."""
    centre = pixels // 2
    v = valid_patches(patches)

    def stats(b, guard=None):
        arr = F.col(b)
        n = F.size(arr).cast("double")
        mean = _sum(arr) / n
        var = _sum(arr, lambda x: x * x) / n - mean * mean
        s = F.struct(F.lit(b).alias("band"), mean.alias("mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"),
                     F.array_max(arr).cast("double").alias("max"), arr[centre].cast("double").alias("centre"))
        return s if guard is None else F.when(guard, s)

    items = [stats(b) for b in PATCH_BANDS] + [
        stats(b, F.coalesce(F.size(b) == pixels, F.lit(False))) for b in PATCH_INDEX_BANDS]
    rows = v.select("record_id", F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("s"))
    return rows.select("record_id", "s.*")


def bad_bands_of_tile(bands=MODEL_FEATURES):
    """Column: the bands of a tile whose length is not h*w (NULL bands are allowed)."""
    hw = F.col("h") * F.col("w")
    return F.filter(F.array(*[F.when(F.col(b).isNotNull() & (F.size(b) != hw), F.lit(b)) for b in bands]),
                    lambda x: x.isNotNull())


def tile_problems(tiles: DataFrame, bands=MODEL_FEATURES) -> DataFrame:
    """Per tile: the bands whose length is not h*w (NULL bands are allowed)."""
    return tiles.select("tile_id", bad_bands_of_tile(bands).alias("bad_bands"))


def pixel_table(tiles: DataFrame, bands=MODEL_FEATURES) -> DataFrame:
    """One row per pixel of every well-formed tile, with its covariates in model order."""
    t = tiles.where(F.size(bad_bands_of_tile(bands)) == 0)
    hw = F.col("h") * F.col("w")
    # A NULL band becomes h*w NULLs so that zipping keeps every pixel.
    padded = [F.coalesce(F.col(b).cast("array<float>"), F.array_repeat(F.lit(None).cast("float"), hw)).alias(f"b{i}")
              for i, b in enumerate(bands)]
    z = t.select("tile_id", "w", F.arrays_zip(*padded).alias("_z"))
    px = z.select("tile_id", "w", F.posexplode("_z").alias("pixel", "_p"))
    return px.select("tile_id", F.col("pixel").cast("int"), (F.col("pixel") / F.col("w")).cast("int").alias("row"),
                     (F.col("pixel") % F.col("w")).cast("int").alias("col"),
                     F.array(*[F.col("_p")[f"b{i}"] for i in range(len(bands))]).alias("features"))


# ---------------------------------------------------------------- DuckDB checks
_LAB = "CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END"

# Totals over all patch records.
DATASET_TOTALS_SQL = f"""
WITH s AS (SELECT count(DISTINCT shard) AS n_shards, count(*) AS n_records, count(DISTINCT fire_year) AS n_fires,
  count(*) FILTER (WHERE {_LAB} = 'high') AS n_high, count(*) FILTER (WHERE {_LAB} = 'low') AS n_low,
  count(*) FILTER (WHERE {_LAB} = 'moderate') AS n_moderate, count(*) FILTER (WHERE {_LAB} = 'unburned') AS n_unburned,
  count(*) FILTER (WHERE source = 'original') AS n_original, count(*) FILTER (WHERE source = 'upsampled_buffer') AS n_upsampled
  FROM patches)
SELECT CAST(n_shards AS BIGINT) AS n_shards, CAST(n_records AS BIGINT) AS n_records, CAST(n_fires AS BIGINT) AS n_fires,
  CAST(n_high AS BIGINT) AS n_high, CAST(n_low AS BIGINT) AS n_low, CAST(n_moderate AS BIGINT) AS n_moderate,
  CAST(n_unburned AS BIGINT) AS n_unburned, CAST(n_original AS BIGINT) AS n_original, CAST(n_upsampled AS BIGINT) AS n_upsampled,
  n_high * 100.0 / n_records AS pct_high, n_low * 100.0 / n_records AS pct_low, n_moderate * 100.0 / n_records AS pct_moderate,
  n_unburned * 100.0 / n_records AS pct_unburned, n_original * 100.0 / n_records AS pct_original,
  n_upsampled * 100.0 / n_records AS pct_upsampled
FROM s
"""

_BANDS_OK = " AND ".join(f"coalesce(len({b}) = 1089, false)" for b in PATCH_BANDS)
_INDEX_OK = " AND ".join(f"coalesce(len({b}) = 1089, false)" for b in PATCH_INDEX_BANDS)
_INDEX_PRESENT = " AND ".join(f"{b} IS NOT NULL" for b in PATCH_INDEX_BANDS)

# Per-shard validation summary.
RECORD_SHARD_VALIDATION_SQL = f"""
SELECT shard, regexp_extract(shard, '^patches_(?:cov_)?(.+?)_p[0-9]+_[0-9]+\\.tfrecord$', 1) AS fire,
  CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE sbs IS NOT NULL AND source IS NOT NULL AND fire_year IS NOT NULL AND {_BANDS_OK}
        AND (NOT starts_with(shard, 'patches_cov_') OR ({_INDEX_OK}))) AS BIGINT) AS n_valid,
  CAST(count(*) FILTER (WHERE {_LAB} = 'high') AS BIGINT) AS high, CAST(count(*) FILTER (WHERE {_LAB} = 'low') AS BIGINT) AS low,
  CAST(count(*) FILTER (WHERE {_LAB} = 'moderate') AS BIGINT) AS moderate, CAST(count(*) FILTER (WHERE {_LAB} = 'unburned') AS BIGINT) AS unburned,
  CAST(count(*) FILTER (WHERE source = 'original') AS BIGINT) AS original,
  CAST(count(*) FILTER (WHERE source = 'upsampled_buffer') AS BIGINT) AS upsampled,
  bool_and({_INDEX_PRESENT}) AS has_patch_indices
FROM patches GROUP BY shard
"""

_BAND_LIST = ", ".join(PATCH_BANDS)

# One row per valid record and pixel: row, column and the 12 band values at that pixel.
ASSEMBLE_PATCH_SQL = f"""
WITH v AS (SELECT record_id, {_BAND_LIST} FROM patches WHERE {_BANDS_OK}),
p AS (SELECT v.*, unnest(range(0, 1089)) AS i FROM v)
SELECT record_id, CAST(i AS INTEGER) AS pixel, CAST(i // 33 AS INTEGER) AS "row", CAST(i % 33 AS INTEGER) AS col,
  [{", ".join(f"{b}[i + 1]" for b in PATCH_BANDS)}] AS bands
FROM p
"""

# Per band: count, mean, population std and scale over every pixel of the valid records.
NORMALIZE_PATCHES_SQL = f"""
WITH v AS (SELECT record_id, {_BAND_LIST} FROM patches WHERE {_BANDS_OK}),
u AS (UNPIVOT v ON {_BAND_LIST} INTO NAME band VALUE arr),
x AS (SELECT band, CAST(unnest(arr) AS DOUBLE) AS x FROM u)
SELECT band, CAST(count(*) AS BIGINT) AS n, avg(x) AS mean, stddev_pop(x) AS std, stddev_pop(x) + 1e-8 AS scale
FROM x GROUP BY band
"""

# Per valid record and band (index bands only when complete): mean, population std, max and centre pixel.
PATCH_FEATURES_SQL = f"""
WITH v AS (SELECT record_id, {_BAND_LIST}, {", ".join(PATCH_INDEX_BANDS)} FROM patches WHERE {_BANDS_OK}),
u AS (UNPIVOT v ON {_BAND_LIST}, {", ".join(PATCH_INDEX_BANDS)} INTO NAME band VALUE arr)
SELECT record_id, band, list_aggregate(arr, 'avg') AS mean, list_aggregate(arr, 'stddev_pop') AS std,
  CAST(list_max(arr) AS DOUBLE) AS max, CAST(arr[545] AS DOUBLE) AS centre
FROM u WHERE len(arr) = 1089
"""

# One row per pixel of each tile whose non-NULL bands all hold h*w values; a NULL band gives NULL.
PIXEL_TABLE_SQL = f"""
WITH t AS (SELECT * FROM raster_tiles WHERE {" AND ".join(f"({b} IS NULL OR len({b}) = h * w)" for b in MODEL_FEATURES)}),
p AS (SELECT t.*, unnest(range(0, h * w)) AS i FROM t)
SELECT tile_id, CAST(i AS INTEGER) AS pixel, CAST(i // w AS INTEGER) AS "row", CAST(i % w AS INTEGER) AS col,
  [{", ".join(f"CAST({b}[i + 1] AS FLOAT)" for b in MODEL_FEATURES)}] AS features
FROM p
"""

# Invalid records and their problems: missing metadata, missing or short bands (index bands only in cov shards).
_PROBLEM_CHECKS = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'missing:{c}' END" for c in ("sbs", "source", "fire_year")]
    + [f"CASE WHEN {b} IS NULL THEN 'missing:{b}' WHEN len({b}) <> 1089 THEN 'short:{b}' END" for b in PATCH_BANDS]
    + [f"CASE WHEN starts_with(shard, 'patches_cov_') AND {b} IS NULL THEN 'missing:{b}' "
       f"WHEN starts_with(shard, 'patches_cov_') AND len({b}) <> 1089 THEN 'short:{b}' END" for b in PATCH_INDEX_BANDS])
SHARD_QUARANTINE_SQL = f"""
WITH p AS (SELECT record_id, shard, record_index, list_filter([{_PROBLEM_CHECKS}], lambda x: x IS NOT NULL) AS problems
           FROM patches)
SELECT * FROM p WHERE len(problems) > 0
"""
