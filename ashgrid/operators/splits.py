"""Repeatable splits, folds, permutations and per-group downsampling.

Randomness is a seeded hash of the row id (see ``functions.hashing``), so
the same seed gives the same assignment whatever the partitioning, and a
recomputed partition after an executor loss draws the same way.  Positions
inside a class come from the two-phase ranking helper, so a class holding a
third of the rows is still ranked by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrid.functions.hashing import seeded_bigint
from ashgrid.functions.labels import normalize_label
from ashgrid.operators.ranks import positions
from ashgrid.presets import CLASSES, SEED


def largest_remainder_quotas(counts: dict[str, int], total: int, order=CLASSES) -> dict[str, int]:
    """Share ``total`` among classes in proportion to their counts.

    Each class gets floor(total * n_k / n); the rest go one each to the largest
    fractional parts, ties to the larger class, then the class order.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    # Whole-number remainders: fractions that are equal must compare as equal.
    quota = {k: total * c // n for k, c in counts.items()}
    rest = total - sum(quota.values())
    rank = {k: i for i, k in enumerate(order)}
    by_fraction = sorted(counts, key=lambda k: (-(total * counts[k] % n), -counts[k], rank.get(k, len(rank)), k))
    for k in by_fraction[:rest]:
        quota[k] += 1
    return quota


def _class_counts(samples: DataFrame, label_col: str) -> dict[str, int]:
    # One row per class: collecting the class counts is bounded by the class list.
    return {r[0]: r[1] for r in samples.groupBy(label_col).count().collect()}


def _hash_order(samples: DataFrame, id_col: str, salt: str, seed: int) -> DataFrame:
    return samples.withColumn("_h", seeded_bigint(id_col, salt, seed))


def stratified_split(samples: DataFrame, test_size: float = 0.2, seed: int = SEED, id_col: str = "id",
                     label_col: str = "label", salt: str = "test", parts=("train", "test")) -> DataFrame:
    """Add ``part``: ceil(test_size * n) test rows shared among classes by largest remainder."""
    counts = _class_counts(samples, label_col)
    n = sum(counts.values())
    quota = largest_remainder_quotas(counts, math.ceil(test_size * n - 1e-9))
    q = F.coalesce(*[F.when(F.col(label_col) == k, F.lit(v)) for k, v in quota.items()], F.lit(0)) if quota else F.lit(0)
    ranked = positions(_hash_order(samples, id_col, salt, seed), [label_col], "_h", (id_col,))
    part = F.when(F.col("_pos") < q, F.lit(parts[1])).otherwise(F.lit(parts[0]))
    return ranked.withColumn("part", part).drop("_h", "_pos", "_n")


def train_val_test_split(samples: DataFrame, test_size: float = 0.2, val_size: float = 0.25, seed: int = SEED,
                         id_col: str = "id", label_col: str = "label") -> DataFrame:
    """60/20/20 by two stratified splits: test first, then validation from the rest."""
    first = stratified_split(samples, test_size, seed, id_col, label_col, salt="test")
    rest = first.where(F.col("part") == "train").drop("part")
    second = stratified_split(rest, val_size, seed, id_col, label_col, salt="validation",
                              parts=("train", "validation"))
    return first.where(F.col("part") == "test").unionByName(second)


def stratified_kfold(samples: DataFrame, k: int = 10, shuffle: bool = True, seed: int = SEED, id_col: str = "id",
                     label_col: str = "label", classes=CLASSES) -> DataFrame:
    """Add ``fold`` in 0..k-1 with every class spread as evenly as possible.

    Shuffled: rows of a class in seeded order are dealt round-robin, starting
    where the previous class stopped, so totals also differ by at most one.
    Unshuffled: each class in id order is cut into contiguous blocks of the
    sizes that dealing it round-robin would give.
    """
    counts = _class_counts(samples, label_col)
    order = sorted(counts, key=lambda c: (classes.index(c) if c in classes else len(classes), c))
    if shuffle:
        offset, start = {}, 0
        for c in order:
            offset[c] = start % k
            start += counts[c]
        off = F.coalesce(*[F.when(F.col(label_col) == c, F.lit(v)) for c, v in offset.items()], F.lit(0))
        ranked = positions(_hash_order(samples, id_col, "kfold", seed), [label_col], "_h", (id_col,))
        fold = F.pmod(off + F.col("_pos"), F.lit(k))
        return ranked.withColumn("fold", fold.cast("int")).drop("_h", "_pos", "_n")
    ends, start = {}, 0
    for c in order:
        sizes = [len(range(start + (f - start) % k, start + counts[c], k)) for f in range(k)]
        ends[c] = [sum(sizes[:f + 1]) for f in range(k)]
        start += counts[c]
    ranked = positions(samples, [label_col], id_col)
    before = F.coalesce(*[F.when(F.col(label_col) == c, F.array(*map(F.lit, e))) for c, e in ends.items()], F.array().cast("array<int>"))
    return ranked.withColumn("fold", F.size(F.filter(before, lambda end: end <= F.col("_pos")))).drop("_pos", "_n")


def group_folds(samples: DataFrame, group_col: str = "fire_year", min_samples: int = 1) -> list[str]:
    """Groups with at least min_samples rows, in byte order (one validation fold each)."""
    # One row per group: the fold list is bounded by the number of groups.
    rows = (samples.where(F.col(group_col).isNotNull()).groupBy(group_col).count()
            .where(F.col("count") >= min_samples).select(group_col).collect())
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


def leave_group_out_folds(samples: DataFrame, group_col: str = "fire_year", min_samples: int = 1,
                          id_col: str = "id") -> DataFrame:
    """One row per fold and sample with its role (test in its own group's fold, else train).

    This materialised table is for inspection and export; the validation jobs
    select each fold's rows with a filter instead of copying rows per fold.
    """
    folds = group_folds(samples, group_col, min_samples)
    arr = F.array(*[F.lit(f) for f in folds]) if folds else F.array().cast("array<string>")
    rows = samples.select(F.col(id_col).alias("id"), F.col(group_col).alias("_g"), F.explode(arr).alias("fold"))
    role = F.when(F.col("_g") == F.col("fold"), F.lit("test")).otherwise(F.lit("train"))
    return rows.select("fold", "id", role.alias("role"))


def seeded_shuffle(df: DataFrame, id_col: str = "point_id", seed: int = SEED) -> DataFrame:
    """A seeded permutation: position 0..n-1 by hash of the id (ties by id)."""
    ranked = positions(_hash_order(df, id_col, "shuffle", seed), [], "_h", (id_col,))
    return ranked.select(F.col(id_col), F.col("_pos").alias("position"))


def matched_downsample(rows: DataFrame, group_col: str = "fire_year", seed: int = SEED,
                       minority: str = "high", majority: str = "unburned") -> DataFrame:
    """Per group keep at most as many majority rows as minority rows, originals first.

    ``rows`` holds id, group, label (already cleaned) and a boolean ``synthetic``.
    With no minority rows a group keeps all its original majority rows and no
    synthetic ones.  Other classes pass unchanged.  NULL groups form one group.
    """
    g = F.struct(F.col(group_col).isNull().alias("n"), F.coalesce(F.col(group_col), F.lit("")).alias("v"))
    r = rows.withColumn("_g", g)
    counts = r.groupBy("_g").agg(
        F.count_if(F.col("label") == minority).alias("_h"),
        F.count_if(F.col("label") == majority).alias("_u"),
        F.count_if((F.col("label") == majority) & ~F.col("synthetic")).alias("_o"))
    quota = F.when(F.col("_h") > 0, F.least("_h", "_u")).otherwise(F.col("_o"))
    counts = counts.select("_g", quota.alias("_quota"))
    maj = r.where(F.col("label") == majority)
    # Originals sort before synthetic rows, then by seeded hash.
    order = F.col("synthetic").cast("long") * F.lit(1 << 61) + seeded_bigint("id", "downsample", seed)
    ranked = positions(maj.withColumn("_ord", order), ["_g"], "_ord", ("id",))
    # One row per group; the planner broadcasts it when it is small.
    kept = ranked.join(counts, "_g").where(F.col("_pos") < F.col("_quota"))
    out_cols = ["id", group_col, "label", "synthetic"]
    return r.where(F.col("label") != majority).select(*out_cols).unionByName(kept.select(*out_cols))


def downsample_input(main: DataFrame, supplement: DataFrame, classes=CLASSES) -> DataFrame:
    """Rows for ``matched_downsample``: both tables, label lower-cased and aliased, origin flag."""
    a = main.select(F.col("point_id").alias("id"), "fire_year", "sbs", F.lit(None).cast("string").alias("source"))
    b = supplement.select(F.col("buffer_id").alias("id"), "fire_year", "sbs", F.col("source"))
    u = a.unionByName(b)
    lab = normalize_label("sbs", lower=True)
    return (u.select("id", "fire_year", lab.alias("label"),
                     F.coalesce(F.col("source") == "upsampled_buffer", F.lit(False)).alias("synthetic"))
            .where(F.col("label").isin(list(classes))))


# Fold membership of leave-one-fire-out validation (min_samples 1).
LEAVE_GROUP_OUT_FOLDS_SQL = """
WITH s AS (
  SELECT point_id AS id, fire_year FROM burn_points WHERE (CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END) IN ('unburned', 'low', 'moderate', 'high')
  UNION ALL
  SELECT buffer_id, fire_year FROM buffer_points WHERE (CASE WHEN sbs = 'mod' THEN 'moderate' ELSE sbs END) IN ('unburned', 'low', 'moderate', 'high')),
f AS (SELECT DISTINCT fire_year AS fold FROM s WHERE fire_year IS NOT NULL)
SELECT f.fold, s.id, CASE WHEN s.fire_year = f.fold THEN 'test' ELSE 'train' END AS role FROM f, s
"""


# ---------------------------------------------------------------- DuckDB checks
# Seeded draws are md5 digests, so DuckDB reproduces them exactly.

def _hash_sql(id_col: str, salt: str, seed: int = SEED) -> str:
    return f"CAST('0x' || substr(md5('{seed}:{salt}:' || CAST({id_col} AS VARCHAR)), 1, 15) AS BIGINT)"


def _split_sql(source: str, salt: str, size: float, parts=("train", "test")) -> str:
    """A query over ``source`` (id, label) adding ``part`` as ``stratified_split`` does."""
    classes = list(CLASSES)
    return f"""
WITH s AS ({source}),
c AS (SELECT label, count(*) AS n FROM s GROUP BY label),
t AS (SELECT CAST(ceil({size} * sum(n) - 1e-9) AS BIGINT) AS total, sum(n) AS nn FROM c),
e AS (SELECT c.label, c.n, t.total, t.total::BIGINT * c.n::BIGINT % t.nn::BIGINT AS ex, t.total::BIGINT * c.n::BIGINT // t.nn::BIGINT AS fl FROM c, t),
k AS (SELECT *, row_number() OVER (ORDER BY ex DESC, n DESC, coalesce(list_position({classes}, label), 99), label) AS r,
        total - sum(fl) OVER () AS rest FROM e),
q AS (SELECT label, fl + CASE WHEN r <= rest THEN 1 ELSE 0 END AS quota FROM k),
p AS (SELECT id, label, row_number() OVER (PARTITION BY label ORDER BY {_hash_sql('id', salt)}, id) - 1 AS pos FROM s)
SELECT p.id, p.label, CASE WHEN p.pos < q.quota THEN '{parts[1]}' ELSE '{parts[0]}' END AS part FROM p JOIN q USING (label)
"""


def _samples_sql() -> str:
    from ashgrid.operators.samples import LOAD_SAMPLES_SQL

    return f"SELECT id, label FROM ({LOAD_SAMPLES_SQL})"


# Positions 0..n-1 of the main points in seeded-hash order (ties by id).
SEEDED_SHUFFLE_SQL = f"""
SELECT point_id, CAST(row_number() OVER (ORDER BY {_hash_sql('point_id', 'shuffle')}, point_id) - 1 AS BIGINT) AS position
FROM burn_points
"""

# 80/20 stratified split of the labelled samples; the test quota is shared by largest remainder.
STRATIFIED_SPLIT_SQL = _split_sql(_samples_sql(), "test", 0.2)

# Test part first, then a quarter of the rest as validation, both stratified.
TRAIN_VAL_TEST_SPLIT_SQL = f"""
WITH first AS ({STRATIFIED_SPLIT_SQL}),
second AS ({_split_sql("SELECT id, label FROM first WHERE part = 'train'", "validation", 0.25, ("train", "validation"))})
SELECT * FROM first WHERE part = 'test' UNION ALL SELECT * FROM second
"""

def kfold_sql(source: str, k: int = 10, seed: int = SEED) -> str:
    """A query over ``source`` (id, label, ...) adding ``fold`` as ``stratified_kfold`` (shuffled) does."""
    return f"""
WITH s AS ({source}),
c AS (SELECT label, count(*) AS n, coalesce(list_position({list(CLASSES)}, label), 99) AS o FROM s GROUP BY label),
f AS (SELECT label, coalesce(sum(n) OVER (ORDER BY o, label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % {k} AS start FROM c),
p AS (SELECT s.*, row_number() OVER (PARTITION BY label ORDER BY {_hash_sql('id', 'kfold', seed)}, id) - 1 AS pos FROM s)
SELECT p.* EXCLUDE (pos), CAST((f.start + p.pos) % {k} AS INTEGER) AS fold FROM p JOIN f USING (label)
"""


# Ten stratified folds: each class in seeded order dealt round-robin from where the previous class stopped.
STRATIFIED_KFOLD_SQL = kfold_sql(_samples_sql(), 10)

# Per fire at most as many unburned rows as high rows (all originals when there is no high row),
# originals before synthetic rows, each tier in seeded order.
MATCHED_DOWNSAMPLE_SQL = f"""
WITH u AS (SELECT point_id AS id, fire_year, sbs, CAST(NULL AS VARCHAR) AS source FROM burn_points
           UNION ALL SELECT buffer_id AS id, fire_year, sbs, source FROM buffer_points),
r AS (SELECT id, fire_year, CASE WHEN lower(sbs) = 'mod' THEN 'moderate' ELSE lower(sbs) END AS label,
        coalesce(source = 'upsampled_buffer', false) AS synthetic FROM u),
k AS (SELECT * FROM r WHERE label IN ('unburned', 'low', 'moderate', 'high')),
g AS (SELECT fire_year, count(*) FILTER (WHERE label = 'high') AS h, count(*) FILTER (WHERE label = 'unburned') AS un,
        count(*) FILTER (WHERE label = 'unburned' AND NOT synthetic) AS o FROM k GROUP BY fire_year),
q AS (SELECT fire_year, CASE WHEN h > 0 THEN least(h, un) ELSE o END AS quota FROM g),
m AS (SELECT k.*, row_number() OVER (PARTITION BY fire_year
        ORDER BY CAST(synthetic AS BIGINT) * 2305843009213693952 + {_hash_sql('id', 'downsample')}, id) - 1 AS pos
      FROM k WHERE label = 'unburned')
SELECT id, fire_year, label, synthetic FROM k WHERE label <> 'unburned'
UNION ALL
SELECT m.id, m.fire_year, m.label, m.synthetic FROM m JOIN q ON q.fire_year IS NOT DISTINCT FROM m.fire_year
WHERE m.pos < q.quota
"""

# Balanced weights n_train / (K * n_class) of the training part of every stratified fold.
FOLD_CLASS_WEIGHTS_SQL = f"""
WITH k AS ({STRATIFIED_KFOLD_SQL}),
per AS (SELECT fold, label, count(*) AS c FROM k GROUP BY 1, 2),
tot AS (SELECT label, sum(c) AS t FROM per GROUP BY 1),
cells AS (SELECT f.fold, tot.label, tot.t - coalesce(per.c, 0) AS n_class
          FROM (SELECT DISTINCT fold FROM per) f CROSS JOIN tot
          LEFT JOIN per ON per.fold = f.fold AND per.label = tot.label),
x AS (SELECT * FROM cells WHERE n_class > 0)
SELECT CAST(fold AS INTEGER) AS fold, label, CAST(n_class AS BIGINT) AS n_class,
  sum(n_class) OVER (PARTITION BY fold) / (count(*) OVER (PARTITION BY fold) * n_class) AS weight FROM x
"""
