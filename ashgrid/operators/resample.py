"""Synthetic minority over-sampling (SMOTE and its borderline variant).

Growth only applies while the minority class is below the target, so the
rows that seed and anchor synthetic points are bounded by the target and are
broadcast.  Exact nearest neighbours are found by scanning the reference rows
in parallel against broadcast queries: each Arrow batch keeps the k best
candidates per query, and a window over the candidates keeps the global k
best.  Larger query sets (the border test of a large class) meet only the
boxes of reference rows that can hold one of their nearest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashgrid.functions.hashing import seeded_bigint, seeded_uniform
from ashgrid.operators.ranks import positions
from ashgrid.presets import SEED
from ashgrid.session import checkpoint_dir

# Largest minority class whose joins get a broadcast hint.
MAX_QUERY_ROWS = 200_000
# Largest query set that is broadcast and compared with every reference row.
SCANNED_QUERIES = 2_000
# Reference rows per box when there are more queries.
BLOCK_ROWS = 5_000
# Reference rows that tell where the boxes are cut.
SAMPLED_ROWS = 50_000
# Distances held at once.
PAIRS_HELD = 1_000_000
CANDIDATES_SCHEMA = "query_id long, ref_id long, ref_label int, distance double"


def _as_matrix(values: pd.Series) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.stack(values.map(lambda v: np.asarray(v, dtype=np.float64)).to_numpy())


def _k_best(ids_q: np.ndarray, mat_q: np.ndarray, rid: np.ndarray, ref: np.ndarray, rlab: np.ndarray, k: int,
            exclude_self: bool, within: np.ndarray | None = None) -> pd.DataFrame:
    """The k nearest of ``ref`` for every query, ties to the smaller reference id, none farther than ``within``.

    Matrix products tell which rows can be among the nearest; only their distances are then taken exactly.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "int32"), np.zeros(0))]
    usable = np.isfinite(ref).all(1) if len(ref) else np.zeros(0, bool)  # other rows are at no finite distance
    rid, ref, rlab = rid[usable], ref[usable], rlab[usable]
    if len(ids_q) and len(rid):
        centre, kk = ref.mean(0), min(k, len(rid))
        r = ref - centre
        rr = (r * r).sum(1)
        chunk = max(1, PAIRS_HELD // len(rid))
        for s in range(0, len(ids_q), chunk):
            ids, q = ids_q[s:s + chunk], mat_q[s:s + chunk] - centre
            qq = (q * q).sum(1)
            d = q @ (-2 * r.T)
            d += rr
            if exclude_self:
                at = np.flatnonzero(np.isin(rid, ids))
                d[:, at] = np.where(ids[:, None] == rid[at], np.inf, d[:, at])
            limit = np.partition(d, kk - 1, axis=1)[:, kk - 1] if within is None else within[s:s + chunk] ** 2 - qq
            rows, cols = np.nonzero((d <= (limit + 1e-9 * (qq + rr.max()))[:, None]) & (d < np.inf))
            dist = np.concatenate([np.zeros(0), *(
                np.sqrt(((mat_q[s + rows[i:i + chunk_rows]] - ref[cols[i:i + chunk_rows]]) ** 2).sum(axis=1))
                for chunk_rows in (100_000,) for i in range(0, len(rows), chunk_rows))])
            order = np.lexsort((rid[cols], dist, rows))
            rows, cols, dist = rows[order], cols[order], dist[order]
            first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            found.append((ids[rows[first]], rid[cols[first]], rlab[cols[first]].astype("int32"), dist[first]))
    return pd.DataFrame(dict(zip(("query_id", "ref_id", "ref_label", "distance"), map(np.concatenate, zip(*found)))))


def nearest_neighbours(queries: DataFrame, reference: DataFrame, k: int, id_col: str = "id",
                       features_col: str = "features", label_col: str = "label_code",
                       exclude_self: bool = True, max_queries: int = SCANNED_QUERIES,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest reference rows (Euclidean) of every query row, exactly.

    Returns (query_id, ref_id, ref_label, distance, rank) with rank 1..k;
    ties in distance go to the smaller reference id.  Up to ``max_queries``
    query rows are broadcast and the reference is scanned in parallel; more
    queries meet only the reference rows in boxes of about ``block_rows`` rows
    that are near enough, and only k candidates per query and box leave a task.
    """
    n_q = queries.count()
    ref = reference.select(id_col, features_col, F.col(label_col).cast("int").alias(label_col))
    if n_q > max_queries:
        cand = _cell_candidates(queries.select(id_col, features_col), ref, k, id_col, features_col, label_col, exclude_self, block_rows)
    else:
        cand = _broadcast_candidates(queries, ref, k, id_col, features_col, label_col, exclude_self)
    w = Window.partitionBy("query_id").orderBy("distance", "ref_id")
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _broadcast_candidates(queries, ref, k, id_col, features_col, label_col, exclude_self) -> DataFrame:
    # Bounded by the caller's check: at most max_queries rows of features.
    qpdf = queries.select(id_col, features_col).toPandas()
    shared = queries.sparkSession.sparkContext.broadcast(
        (qpdf[id_col].to_numpy(dtype=np.int64), _as_matrix(qpdf[features_col])))

    def scan(batches):
        ids_q, mat_q = shared.value
        for pdf in batches:
            if pdf.empty or len(ids_q) == 0:
                continue
            yield _k_best(ids_q, mat_q, pdf[id_col].to_numpy(dtype=np.int64), _as_matrix(pdf[features_col]),
                          pdf[label_col].to_numpy(), k, exclude_self)

    return ref.mapInPandas(scan, CANDIDATES_SCHEMA)


class _Cells:
    """Boxes that cut the space where a sample of rows is widest, each time at its median."""

    def __init__(self, sample: np.ndarray, n_cells: int):
        width, self.depth = sample.shape[1], max(0, int(np.ceil(np.log2(n_cells))))
        inner = 2**self.depth - 1
        self.by, self.cut = np.zeros(inner, int), np.zeros(inner)
        low, high = np.full((2 * inner + 1, width), -np.inf), np.full((2 * inner + 1, width), np.inf)
        rows = {0: sample}
        for node in range(inner):
            x, left, right = rows.pop(node), 2 * node + 1, 2 * node + 2
            if len(x):
                self.by[node] = np.var(x, 0).argmax()
                self.cut[node] = np.sort(x[:, self.by[node]])[len(x) // 2]
            by, cut = self.by[node], self.cut[node]
            low[left], high[left], low[right], high[right] = low[node], high[node], low[node], high[node]
            high[left, by], low[right, by] = min(high[node, by], cut), max(low[node, by], cut)
            rows[left], rows[right] = x[x[:, by] < cut], x[x[:, by] >= cut]
        self.low, self.high = low[inner:], high[inner:]

    def home(self, x: np.ndarray) -> np.ndarray:
        """The box that holds each row."""
        at = np.zeros(len(x), int)
        for _ in range(self.depth):
            at = 2 * at + 1 + ~(x[np.arange(len(x)), self.by[at]] < self.cut[at])
        return at - len(self.by)

    def within(self, x: np.ndarray, distance: float) -> np.ndarray:
        """The boxes that reach as near to one row as ``distance``."""
        gap = np.maximum(np.maximum(self.low - x, x - self.high), 0)
        return np.flatnonzero(~(np.sqrt((gap**2).sum(1)) > distance * (1 + 1e-9)))


def _cell_candidates(queries, ref, k, id_col, features_col, label_col, exclude_self, block_rows) -> DataFrame:
    """Every query meets the rows of its own box, then those of all boxes within the k-th distance found there."""
    checkpoint_dir(ref.sparkSession)
    n_ref = ref.count()
    # The sample only places the cuts; every row takes part.
    some = ref.where(F.pmod(F.xxhash64(id_col), F.lit(-(-n_ref // SAMPLED_ROWS))) == 0).select(features_col).toPandas()
    sample = _as_matrix(some[features_col])
    cells = _Cells(sample[np.isfinite(sample).all(1)] if len(sample) else np.zeros((0, 1)), -(-n_ref // block_rows))
    matrix = lambda rows: rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(float)

    @F.arrow_udf("int")
    def home(rows: pa.Array) -> pa.Array:
        return pa.array(cells.home(matrix(rows)), pa.int32())

    @F.arrow_udf("array<int>")
    def within(rows: pa.Array, distance: pa.Array) -> pa.Array:
        return pa.array([cells.within(x, d) for x, d in zip(matrix(rows), distance.to_numpy(zero_copy_only=False))], pa.list_(pa.int32()))

    def pair(pdf: pd.DataFrame) -> pd.DataFrame:
        qs, rs = pdf[pdf["_within"].notna()], pdf[pdf["_within"].isna()]
        bound = qs["_within"].to_numpy(float)
        return pd.concat([_k_best(
            q["_id"].to_numpy(dtype=np.int64), _as_matrix(q["_f"]), rs["_id"].to_numpy(dtype=np.int64), _as_matrix(rs["_f"]),
            rs["_label"].to_numpy(), k, exclude_self, limit)
            for q, limit in ((qs[np.isinf(bound)], None), (qs[~np.isinf(bound)], bound[~np.isinf(bound)]))])

    r = ref.select(home(features_col).alias("_cell"), F.col(id_col).alias("_id"), F.col(features_col).alias("_f"),
                   F.col(label_col).alias("_label"), F.lit(None).cast("double").alias("_within"))
    q = queries.select(home(features_col).alias("_cell"), F.col(id_col).alias("_id"), F.col(features_col).alias("_f"),
                       F.lit(None).cast("int").alias("_label"), F.lit(float("inf")).alias("_within"))
    meet = lambda some: some.unionByName(r).groupBy("_cell").applyInPandas(pair, CANDIDATES_SCHEMA)
    near = meet(q).checkpoint()
    # Rows that repeat an id share the farthest of their distances; with fewer than k rows in its box, a query looks everywhere.
    found = near.groupBy(F.col("query_id").alias("_id")).agg(F.max("distance").alias("_far"), F.count("*").alias("_n"))
    rows = q.groupBy("_id").agg(F.count("*").alias("_rows"))
    bound = found.join(rows, "_id").where(F.col("_n") >= F.col("_rows") * k).select("_id", "_far")
    others = q.drop("_within").join(bound, "_id", "left").withColumn("_within", F.coalesce("_far", F.lit(float("inf")))).select(
        F.col("_cell").alias("_home"), F.explode(within("_f", "_within")).alias("_cell"), "_id", "_f", "_label", "_within")
    return near.unionByName(meet(others.where("_cell != _home").drop("_home")))


def border_rows(matrix: DataFrame, minority_code: int, m_neighbors: int = 10, id_col: str = "id") -> DataFrame:
    """Minority rows whose m nearest rows (any class, itself excluded) are at least half, but not all, other classes."""
    queries = matrix.where(F.col("label_code") == minority_code)
    nn = nearest_neighbours(queries, matrix, m_neighbors, id_col)
    other = nn.groupBy("query_id").agg(F.count_if(F.col("ref_label") != minority_code).alias("_other"),
                                       F.count(F.lit(1)).alias("_m"))
    danger = (F.col("_other") * 2 >= F.col("_m")) & (F.col("_other") < F.col("_m"))
    return other.where(danger).select(F.col("query_id").alias(id_col))


def smote(matrix: DataFrame, target: int | None = 700, k: int = 5, seed: int = SEED, minority_code: int = 3,
          borderline: bool = False, m_neighbors: int = 10, id_col: str = "id") -> DataFrame:
    """Grow the minority class to ``target`` rows with points x + u * (y - x).

    x is a minority row (with ``borderline``, only rows near the class
    border), y one of its min(k, n - 1) nearest minority rows on the given
    features, u uniform in [0, 1); all draws are seeded hashes.  Returns
    id, label_code, features, synthetic (and border with ``borderline``).
    """
    base = matrix.select(F.col(id_col).alias("id"), F.col("label_code").cast("int").alias("label_code"),
                         F.col("features"), F.lit(False).alias("synthetic"))
    minority = base.where(F.col("label_code") == minority_code)
    n_min = minority.count()
    border = None
    if borderline:
        if n_min:
            # The border ids feed the flag, the seed choice and a count: search once and keep
            # the result in the shared checkpoint folder.
            checkpoint_dir(matrix.sparkSession)
            border = border_rows(base, minority_code, m_neighbors).checkpoint(eager=True)

    def finish(extra: DataFrame | None) -> DataFrame:
        out = base
        if borderline:
            flag = border.withColumn("border", F.lit(True)) if border is not None else None
            # The border set grows with the minority class: no broadcast hint, the checkpoint's
            # size decides the join strategy.
            out = out.join(flag, "id", "left") if flag is not None else out.withColumn("border", F.lit(None))
            out = out.withColumn("border", F.when(F.col("label_code") == minority_code,
                                                  F.coalesce(F.col("border"), F.lit(False))).otherwise(F.lit(False)))
        if extra is not None:
            out = out.unionByName(extra)
        return out

    if target is None or n_min >= target or n_min < 2:
        return finish(None)
    kk = min(k, n_min - 1)
    seeds = minority if border is None else minority.join(border, "id", "left_semi")
    n_seeds = seeds.count()
    if n_seeds == 0:
        return finish(None)
    nn = nearest_neighbours(minority, minority, kk)
    ranked_seeds = positions(seeds.withColumn("_h", seeded_bigint("id", "smote-seed", seed)), [], "_h", ("id",))
    m = target - n_min
    spark = matrix.sparkSession
    draws = spark.range(m).select(
        F.floor(seeded_uniform("id", "smote-x", seed) * n_seeds).cast("bigint").alias("_pos"),
        (F.floor(seeded_uniform("id", "smote-nn", seed) * kk) + 1).cast("int").alias("rank"),
        seeded_uniform("id", "smote-gap", seed).alias("_u"))
    # Seeds, neighbours and minority rows are fewer than the target (growth applies only then):
    # broadcast while that stays within the broadcast limit, else plain shuffled joins.
    small = F.broadcast if n_min <= MAX_QUERY_ROWS else (lambda df: df)
    x = draws.join(small(ranked_seeds.select("_pos", F.col("id").alias("query_id"), F.col("features").alias("_x"))), "_pos")
    xy = x.join(small(nn.select("query_id", "rank", "ref_id")), ["query_id", "rank"])
    xy = xy.join(small(minority.select(F.col("id").alias("ref_id"), F.col("features").alias("_y"))), "ref_id")
    synth = F.zip_with("_x", "_y", lambda a, b: (a + F.col("_u") * (b - a)).cast("float"))
    extra = xy.select(F.lit(None).cast("bigint").alias("id"), F.lit(minority_code).cast("int").alias("label_code"),
                      synth.alias("features"), F.lit(True).alias("synthetic"))
    if borderline:
        extra = extra.withColumn("border", F.lit(False))
    return finish(extra)


# ---------------------------------------------------------------- DuckDB checks

def _uniform_sql(key: str, salt: str, seed: int = SEED) -> str:
    return f"(CAST('0x' || substr(md5('{seed}:{salt}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0)"


def _smote_sql(target: int = 700, k: int = 5, minority_code: int = 3, borderline: bool = False,
               m_neighbors: int = 10) -> str:
    from ashgrid.operators.cleaning import MODEL_MATRIX_SQL
    from ashgrid.presets import MODEL_FEATURES

    dims = len(MODEL_FEATURES)
    seed_hash = f"CAST('0x' || substr(md5('{SEED}:smote-seed:' || CAST(id AS VARCHAR)), 1, 15) AS BIGINT)"

    def dist(a: str, b: str) -> str:
        return (f"sqrt(list_sum([pow(CAST({a}.features[i] AS DOUBLE) - CAST({b}.features[i] AS DOUBLE), 2) "
                f"FOR i IN range(1, {dims + 1})]))")

    if borderline:
        border = f"""
ad AS (SELECT q.id AS qid, r.label_code AS rlab, row_number() OVER (PARTITION BY q.id ORDER BY {dist('q', 'r')}, r.id) AS rank
       FROM mi q JOIN base r ON q.id <> r.id),
bd AS (SELECT qid AS id FROM ad WHERE rank <= {m_neighbors} GROUP BY qid
       HAVING 2 * count(*) FILTER (WHERE rlab <> {minority_code}) >= count(*)
          AND count(*) FILTER (WHERE rlab <> {minority_code}) < count(*)),
sd AS (SELECT * FROM mi WHERE id IN (SELECT id FROM bd)),"""
        seeds_from, extra_col, base_border = "sd", ", false AS border", f", label_code = {minority_code} AND id IN (SELECT id FROM bd) AS border"
    else:
        border, seeds_from, extra_col, base_border = "", "mi", "", ""
    return f"""
WITH base AS (SELECT id, CAST(label_code AS INTEGER) AS label_code, features FROM ({MODEL_MATRIX_SQL})),
mi AS (SELECT * FROM base WHERE label_code = {minority_code}),{border}
n AS (SELECT count(*) AS n_min, least({k}, count(*) - 1) AS kk, (SELECT count(*) FROM {seeds_from}) AS n_seeds,
        CASE WHEN count(*) >= 2 AND count(*) < {target} THEN {target} - count(*) ELSE 0 END AS m FROM mi),
d AS (SELECT q.id AS qid, r.id AS rid, {dist('q', 'r')} AS dist FROM mi q JOIN mi r ON q.id <> r.id),
nn AS (SELECT qid, rid, row_number() OVER (PARTITION BY qid ORDER BY dist, rid) AS rank FROM d),
seeds AS (SELECT id, features, row_number() OVER (ORDER BY {seed_hash}, id) - 1 AS pos FROM {seeds_from}),
draws AS (SELECT CAST(floor({_uniform_sql('r.id', 'smote-x')} * n.n_seeds) AS BIGINT) AS pos,
            CAST(floor({_uniform_sql('r.id', 'smote-nn')} * n.kk) + 1 AS BIGINT) AS rank,
            {_uniform_sql('r.id', 'smote-gap')} AS u
          FROM n, range(0, (SELECT CASE WHEN n_seeds > 0 THEN m ELSE 0 END FROM n)) r(id)),
syn AS (SELECT CAST(NULL AS BIGINT) AS id, {minority_code} AS label_code,
          [CAST(s.features[i] + dr.u * (y.features[i] - s.features[i]) AS FLOAT) FOR i IN range(1, {dims + 1})] AS features,
          true AS synthetic{extra_col}
        FROM draws dr JOIN seeds s ON s.pos = dr.pos JOIN nn ON nn.qid = s.id AND nn.rank = dr.rank
        JOIN mi y ON y.id = nn.rid)
SELECT id, label_code, features, false AS synthetic{base_border} FROM base
UNION ALL SELECT * FROM syn
"""


# Original rows plus target - n_high synthetic high rows, each x + u * (y - x) with y among the
# min(5, n_high - 1) exact nearest high rows of x; seeds, neighbour ranks and gaps are md5 draws.
SMOTE_SQL = _smote_sql()

# As SMOTE, but x is drawn only from high rows whose 10 nearest rows of any class are at least half,
# but not all, of other classes; border flags those original high rows.
BORDERLINE_SMOTE_SQL = _smote_sql(borderline=True)
