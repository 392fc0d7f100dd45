"""Table readers.

Tables are Parquet folders or files named ``<name>.parquet`` under a tables
folder.  Readers return lazy DataFrames, so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, DoubleType, FloatType

from ashgrid.presets import COORDINATE_COLS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def covariate_columns(df: DataFrame, exclude=COORDINATE_COLS) -> list[str]:
    """Floating-point columns in table order, minus the coordinate columns."""
    skip = set(exclude)
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType)) and f.name not in skip
    ]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def shared_covariates(main: DataFrame, supplement: DataFrame, exclude=COORDINATE_COLS) -> list[str]:
    """Covariates of ``main`` (in its order) also present in ``supplement``.

    Names are compared exactly (case counts).
    """
    other = set(supplement.columns)
    return [c for c in covariate_columns(main, exclude) if c in other]


# Text columns of exported sample tables; every other column is a covariate.
SAMPLE_TEXT_COLUMNS = ("system:index", "system_index", "SBS", "sbs", "Fire_year", "fire_year", "fire", "Source",
                       "source", "survey_source", "data_source", ".geo", "geo")


def read_sample_csv(spark: SparkSession, path: str, text_columns=SAMPLE_TEXT_COLUMNS) -> DataFrame:
    """A header CSV export of sample points, with covariates as doubles.

    Quoted fields may hold JSON text with doubled quotes (``escape='"'``).
    Covariates are read as text and converted with ``try_cast``, so values
    such as ``inf``, ``nan`` or ``NA`` never turn a whole column into text:
    infinities and NaN are kept, anything else that is not a number becomes
    NULL.  Column names are kept exactly (dots and colons included).
    """
    from pyspark.sql import functions as F

    raw = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
           .option("multiLine", False).option("inferSchema", False).csv(path))
    keep = set(text_columns)
    cols = []
    for name in raw.columns:
        ref = F.col(f"`{name}`")
        if name in keep:
            cols.append(ref.alias(name))
        else:
            text = F.lower(F.trim(ref))
            special = (F.when(text.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
                       .when(text.isin("-inf", "-infinity"), F.lit(float("-inf")))
                       .when(text == "nan", F.lit(float("nan"))))
            cols.append(F.coalesce(special, F.expr(f"try_cast(`{name}` as double)")).alias(name))
    return raw.select(*cols)
