"""Sample tables: loading, label rules, unions and encodings.

Main points (``burn_points``) and supplement points (``buffer_points``) are
appended on the covariates they share.  Names are matched exactly, so
``survey_source`` and ``source`` stay apart even though Spark resolves names
without case by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from ashgrid.functions.labels import accepted_raw_labels, decode_label, label_code, normalize_label, strict_label
from ashgrid.presets import CLASSES, EXCLUDED_FEATURE_NAMES, POINT_COVARIATES, SUPPLEMENT_MISSING, TAGGED_UNION_DROP
from ashgrid.sources.tables import covariate_columns, shared_covariates


def _q(name: str):
    return F.col(f"`{name}`")


def as_double(name: str):
    """Read a covariate as double; a value that is not numeric becomes NULL."""
    return F.expr(f"try_cast(`{name}` as double)").alias(name)


def load_samples(main: DataFrame, supplement: DataFrame, main_id: str = "point_id",
                 supplement_id: str = "buffer_id", label_col: str = "sbs",
                 group_col: str = "fire_year", classes=CLASSES) -> DataFrame:
    """Labelled sample table: main and supplement rows on their shared covariates.

    Label rule: whole value ``mod`` read as ``moderate``; rows whose label is
    not exactly one of the classes are dropped.  Values are kept as stored
    (NULL, NaN and infinities stay).
    """
    feats = shared_covariates(main, supplement)

    def part(df, id_col, origin):
        lab = strict_label(label_col, classes)
        return (
            df.where(_q(label_col).isin(accepted_raw_labels(classes)))
            .select(
                _q(id_col).cast("bigint").alias("id"),
                F.lit(origin).alias("origin"),
                _q(group_col).cast("string").alias("fire_year"),
                lab.alias("label"),
                *[as_double(c) for c in feats],
            )
            .where(F.col("label").isNotNull())
        )

    out = part(main, main_id, "burn_points").unionByName(part(supplement, supplement_id, "buffer_points"))
    return out.select("id", "origin", "fire_year", "label",
                      label_code("label", classes).alias("label_code"), *feats)


def union_tagged(main: DataFrame, supplement: DataFrame, include_upsampling: bool = True,
                 main_id: str = "point_id", supplement_id: str = "buffer_id") -> DataFrame:
    """Main rows tagged ``original`` plus, with the flag on, supplement rows tagged ``upsampled``.

    No row is filtered; labels are kept as stored; metadata columns are left out.
    """
    drop = set(TAGGED_UNION_DROP)
    feats = [c for c in shared_covariates(main, supplement) if c not in drop]

    def part(df, id_col, tag):
        return df.select(
            _q(id_col).cast("bigint").alias("id"),
            _q("fire_year").cast("string").alias("fire_year"),
            _q("sbs").cast("string").alias("sbs"),
            F.lit(tag).alias("data_source"),
            *[as_double(c) for c in feats],
        )

    out = part(main, main_id, "original")
    if include_upsampling:
        out = out.unionByName(part(supplement, supplement_id, "upsampled"))
    return out


def union_outer(main: DataFrame, supplement: DataFrame, main_id: str = "point_id",
                supplement_id: str = "buffer_id") -> DataFrame:
    """Append on all columns, padding absent ones with NULL.

    Columns are matched by exact name; the row id is unified as ``id``.
    """
    a = main.withColumnRenamed(main_id, "id")
    b = supplement.withColumnRenamed(supplement_id, "id")
    names_a = list(a.columns)
    names_b = [c for c in b.columns if c not in set(names_a)]
    types = {f.name: f.dataType for f in a.schema.fields}
    types.update({f.name: f.dataType for f in b.schema.fields if f.name not in types})
    cols = names_a + names_b

    def pad(df):
        have = set(df.columns)
        return df.select(*[(_q(c) if c in have else F.lit(None).cast(types[c])).alias(c) for c in cols])

    return pad(a).unionByName(pad(b))


def normalize_labels(main: DataFrame, supplement: DataFrame, classes=CLASSES) -> DataFrame:
    """Per row: the stored label, its lower-cased and aliased form, and whether it is a class."""
    def part(df, id_col):
        return df.select(_q(id_col).cast("bigint").alias("id"), F.col("sbs"))

    rows = part(main, "point_id").unionByName(part(supplement, "buffer_id"))
    lab = normalize_label("sbs", lower=True)
    return rows.select(
        "id", "sbs", lab.alias("label"),
        F.coalesce(lab.isin(list(classes)), F.lit(False)).alias("valid"),
    )


def filter_labels(main: DataFrame, supplement: DataFrame, classes=CLASSES) -> DataFrame:
    """Counts of kept rows per label under the strict and the lenient rule."""
    rows = main.select(F.col("sbs")).unionByName(supplement.select(F.col("sbs")))
    lab = normalize_label("sbs", lower=False).alias("label")
    counted = rows.select(lab).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    strict = counted.where(F.col("label").isin(list(classes))).select(F.lit("strict").alias("mode"), "label", "n")
    lenient = counted.where(F.col("label").isNotNull()).select(F.lit("lenient").alias("mode"), "label", "n")
    return strict.unionByName(lenient)


def filtered_rows(df: DataFrame, mode: str, classes=CLASSES) -> DataFrame:
    """The rows kept under one rule, with the normalised label in ``sbs``."""
    lab = normalize_label("sbs", lower=False)
    out = df.withColumn("sbs", lab)
    if mode == "strict":
        return out.where(F.col("sbs").isin(list(classes)))
    return out.where(F.col("sbs").isNotNull())


def encode_ordinal(main: DataFrame, classes=CLASSES) -> DataFrame:
    lab = strict_label("sbs", classes)
    rows = (main.where(F.col("sbs").isin(accepted_raw_labels(classes)))
            .select(F.col("point_id"), lab.alias("label")).where(F.col("label").isNotNull()))
    code = label_code("label", classes)
    return rows.select("point_id", "label", code.alias("label_code"), decode_label(code, classes).alias("decoded"))


def encode_alphabetical(samples: DataFrame, label_col: str = "label") -> DataFrame:
    """Codes numbered from 0 over the observed labels in byte order."""
    counts = samples.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # One row per observed label: a handful of rows, so a global ordering is cheap.
    w = Window.orderBy(F.col("label").cast("binary"))
    return counts.select("label", (F.row_number().over(w) - 1).cast("int").alias("code"), "n")


def binary_contrast(main: DataFrame, negative: str = "moderate", positive: str = "high",
                    keep=("point_id", "fire_year")) -> DataFrame:
    """Rows of the two classes with label and a 0/1 target (1 for ``positive``), plus the ``keep`` columns."""
    lab = strict_label("sbs", (negative, positive))
    return (
        main.where(F.col("sbs").isin(accepted_raw_labels((negative, positive))))
        .select(*[F.col(f"`{c}`") for c in keep], lab.alias("label"))
        .where(F.col("label").isNotNull())
        .withColumn("target", (F.col("label") == F.lit(positive)).cast("int"))
    )


def discover_features(df: DataFrame, id_col: str = "point_id", exclude=EXCLUDED_FEATURE_NAMES) -> list[str]:
    """Numeric columns minus excluded names (compared lower-cased) and the id, sorted by code point."""
    skip = {e.lower() for e in exclude}
    names = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name.lower() not in skip and f.name != id_col
    ]
    return sorted(names)


def discover_features_table(spark, df: DataFrame, id_col: str = "point_id") -> DataFrame:
    names = discover_features(df, id_col)
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, feature string")


def main_covariates(df: DataFrame) -> list[str]:
    """Every floating-point column except the coordinates, in table order."""
    return covariate_columns(df)


# ---------------------------------------------------------------- DuckDB checks

_SHARED = [c for c in POINT_COVARIATES if c not in SUPPLEMENT_MISSING]
_SHARED_CAST = ", ".join(f'TRY_CAST("{c}" AS DOUBLE) AS "{c}"' for c in _SHARED)
_SHARED_NAMES = ", ".join(f'"{c}"' for c in _SHARED)
_CLASS_LIST = "['unburned', 'low', 'moderate', 'high']"

# Labelled samples of both point tables on their shared covariates.
LOAD_SAMPLES_SQL = f"""
WITH r AS (
  SELECT point_id AS id, 'burn_points' AS origin, fire_year, CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END AS label, {_SHARED_CAST} FROM burn_points
  UNION ALL
  SELECT buffer_id AS id, 'buffer_points' AS origin, fire_year, CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END AS label, {_SHARED_CAST} FROM buffer_points)
SELECT id, origin, fire_year, label, CAST(list_position({_CLASS_LIST}, label) - 1 AS INTEGER) AS label_code, {_SHARED_NAMES}
FROM r WHERE label IN ('unburned', 'low', 'moderate', 'high')
"""

# Main and supplement rows tagged by origin, labels as stored.
UNION_TAGGED_SQL = f"""
SELECT point_id AS id, fire_year, sbs, 'original' AS data_source, {_SHARED_CAST} FROM burn_points
UNION ALL
SELECT buffer_id AS id, fire_year, sbs, 'upsampled' AS data_source, {_SHARED_CAST} FROM buffer_points
"""

# Lower-cased, aliased labels and whether they are classes.
NORMALIZE_LABELS_SQL = """
WITH r AS (SELECT point_id AS id, sbs FROM burn_points UNION ALL SELECT buffer_id AS id, sbs FROM buffer_points)
SELECT id, sbs, CASE WHEN lower(sbs) = 'mod' THEN 'moderate' ELSE lower(sbs) END AS label,
  coalesce((CASE WHEN lower(sbs) = 'mod' THEN 'moderate' ELSE lower(sbs) END) IN ('unburned', 'low', 'moderate', 'high'), false) AS valid
FROM r
"""

# Kept rows per label under the strict and the lenient rule.
FILTER_LABELS_SQL = """
WITH r AS (SELECT CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END AS label FROM burn_points
           UNION ALL SELECT CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END FROM buffer_points),
c AS (SELECT label, CAST(count(*) AS BIGINT) AS n FROM r GROUP BY label)
SELECT 'strict' AS mode, label, n FROM c WHERE label IN ('unburned', 'low', 'moderate', 'high')
UNION ALL SELECT 'lenient' AS mode, label, n FROM c WHERE label IS NOT NULL
"""

# Ordinal codes and their decoding for the main points.
ENCODE_ORDINAL_SQL = f"""
WITH r AS (SELECT point_id, CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END AS label FROM burn_points)
SELECT point_id, label, CAST(list_position({_CLASS_LIST}, label) - 1 AS INTEGER) AS label_code, label AS decoded
FROM r WHERE label IN ('unburned', 'low', 'moderate', 'high')
"""

# Codes numbered over the observed labels in byte order.
ENCODE_ALPHABETICAL_SQL = """
WITH r AS (SELECT CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END AS label FROM burn_points
           UNION ALL SELECT CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END FROM buffer_points),
c AS (SELECT label, count(*) AS n FROM r WHERE label IN ('unburned', 'low', 'moderate', 'high') GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY label COLLATE C) - 1 AS INTEGER) AS code, CAST(n AS BIGINT) AS n FROM c
"""

# Moderate and high main points with a binary target.
BINARY_CONTRAST_SQL = """
WITH r AS (SELECT point_id, fire_year, CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END AS label FROM burn_points)
SELECT point_id, fire_year, label, CAST(label = 'high' AS INTEGER) AS target FROM r WHERE label IN ('moderate', 'high')
"""

# Numeric columns of the point table minus the excluded names (lower-cased) and the id, in code-point order.
DISCOVER_FEATURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY column_name COLLATE C) - 1 AS INTEGER) AS position, column_name AS feature
FROM information_schema.columns
WHERE table_name = 'burn_points' AND column_name <> 'point_id'
  AND lower(column_name) NOT IN ({", ".join(repr(e) for e in EXCLUDED_FEATURE_NAMES)})
  AND (data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE', 'REAL')
       OR data_type LIKE 'DECIMAL%')
"""
