"""Exact running totals and percentiles without one task per key.

A window partitioned only by a feature or a class puts every row of that key
into one task, and ``percentile``/``median`` keep every distinct value of a
group in one buffer.  Both break when one key holds a large share of the
data.  The helpers here work in two phases instead:

1. Rows are first reduced to distinct (key, value) pairs with their
   multiplicities (partial aggregation absorbs hot values).
2. Each key's distinct values are cut into value-range buckets at approximate
   quantiles; bucket totals are tiny, and a window over them gives each
   bucket's offset.
3. The running total inside a (key, bucket) window plus the bucket offset is
   the exact running total over the whole key.

Bucket bounds only balance the work; results are exact whatever the bounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest number of distinct values one (key, bucket) window should sort.
BUCKET_ROWS = 2_000_000


def _bucket_count(dv: DataFrame, keys: list[str], bucket_rows: int) -> int:
    """Buckets needed so that no (key, bucket) holds more than bucket_rows distinct values."""
    largest = dv.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    return max(1, math.ceil(largest / bucket_rows))


def _bucketed(dv: DataFrame, keys: list[str], order_col: str, n_buckets: int) -> DataFrame:
    """Add a ``_bucket`` column: value-range bucket of order_col within the keys."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = dv.groupBy(*keys).agg(
        F.percentile_approx(F.col(order_col), F.array(*[F.lit(p) for p in probs]), 10_000).alias("_bounds")
    )
    # One row per key: a small table, broadcast to every task.
    with_bounds = dv.join(F.broadcast(bounds), on=keys, how="left")
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(order_col)))
    return with_bounds.withColumn("_bucket", bucket).drop("_bounds")


def running_totals(dv: DataFrame, keys: list[str], order_col: str, weights: list[str],
                   bucket_rows: int = BUCKET_ROWS, tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """Inclusive running sums of ``weights`` in ``order_col`` order within ``keys``.

    ``dv`` should hold one row per (keys, order_col, *tiebreak) value; rows
    equal on all of them get distinct, arbitrary running positions.  Adds
    ``cum_<w>`` for every weight column and ``tot_<w>`` with the key total.
    """
    n_buckets = _bucket_count(dv, keys, bucket_rows)
    if n_buckets == 1:
        # Every key has at most bucket_rows distinct values: one window per key is bounded.
        wr = Window.partitionBy(*keys).orderBy(order_col, *tiebreak).rowsBetween(Window.unboundedPreceding, 0)
        wt = Window.partitionBy(*keys)
        return dv.select("*", *[F.sum(w).over(wr).alias(f"cum_{w}") for w in weights],
                         *[F.sum(w).over(wt).alias(f"tot_{w}") for w in weights])
    b = _bucketed(dv, keys, order_col, n_buckets)
    per_bucket = b.groupBy(*keys, "_bucket").agg(*[F.sum(w).alias(f"_b_{w}") for w in weights])
    wk = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wt = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_b_{w}").over(wk), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_b_{w}").over(wt).alias(f"tot_{w}") for w in weights],
    )
    # Bucket offsets: (keys x buckets) rows, bounded by the bucket count.
    joined = b.join(F.broadcast(offsets), on=[*keys, "_bucket"], how="inner")
    wr = Window.partitionBy(*keys, "_bucket").orderBy(order_col, *tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *[c for c in b.columns if c != "_bucket"],
        *[(F.sum(w).over(wr) + F.col(f"_off_{w}")).alias(f"cum_{w}") for w in weights],
        *[F.col(f"tot_{w}") for w in weights],
    )


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                      bucket_rows: int = BUCKET_ROWS, largest: int | None = None) -> DataFrame:
    """Percentiles by linear interpolation between order statistics at p*(n-1).

    NULL values are ignored (convert NaN to NULL first).  Returns one row per
    key present and probability: keys..., ``p``, ``n``, ``value``.
    ``largest`` is the most non-NULL values of any key when the caller knows
    it (or an upper bound); otherwise it is counted.
    """
    present = df.where(F.col(value).isNotNull())
    if largest is None:
        largest = present.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if largest <= bucket_rows:
        # At most bucket_rows values per key (checked): the exact percentile
        # aggregate holds at most that many (value, count) pairs per key.
        # Distinct values with multiplicities first: the shuffle spreads the
        # work over many tasks even when the scan has few partitions.
        plist = ", ".join(repr(float(p)) for p in probs)
        dv = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
        agg = dv.groupBy(*keys).agg(
            F.sum("_cnt").alias("n"),
            F.expr(f"percentile(`{value}`, array({plist}), _cnt)").alias("_vals"))
        return agg.select(*keys, F.posexplode("_vals").alias("_i", "value"), "n").select(
            *keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
            "n", "value")
    dv = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    rt = running_totals(dv, keys, value, ["_cnt"], bucket_rows)
    # Positions (0-based) covered by each distinct value: [cum - cnt, cum).
    rt = rt.select(*keys, value, (F.col("cum__cnt") - F.col("_cnt")).alias("_start"),
                   F.col("cum__cnt").alias("_end"), F.col("tot__cnt").alias("n"))
    ps = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    targets = rt.select(*keys, "n").distinct().select(*keys, "n", ps)
    targets = targets.select(
        *keys, "n", "p",
        (F.col("p") * (F.col("n") - 1)).alias("_pos"),
    ).select(*keys, "n", "p", "_pos", F.floor("_pos").alias("_lo"), F.ceil("_pos").alias("_hi"))

    def at(pos_col, alias):
        t = targets.select(*keys, "p", F.col(pos_col).alias("_at"))
        m = rt.select(*keys, value, "_start", "_end")
        return (
            m.join(F.broadcast(t), on=keys, how="inner")
            .where((F.col("_start") <= F.col("_at")) & (F.col("_at") < F.col("_end")))
            .select(*keys, "p", F.col(value).alias(alias))
        )

    lo = at("_lo", "_vlo")
    hi = at("_hi", "_vhi")
    out = targets.join(lo, on=[*keys, "p"]).join(hi, on=[*keys, "p"])
    frac = F.col("_pos") - F.col("_lo")
    val = F.when(frac == 0, F.col("_vlo")).otherwise(F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    return out.select(*keys, "p", "n", val.alias("value"))


def positions(df: DataFrame, keys: list[str], order_col: str, tiebreak: tuple[str, ...] = (),
              bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``_pos`` (0-based position in order within keys) and ``_n`` (rows of the key)."""
    if not keys:  # one key for all rows, cut into buckets like any other
        return positions(df.withColumn("_all", F.lit(0)), ["_all"], order_col, tiebreak, bucket_rows).drop("_all")
    one = df.withColumn("_one", F.lit(1))
    rt = running_totals(one, keys, order_col, ["_one"], bucket_rows, tiebreak)
    return rt.withColumn("_pos", (F.col("cum__one") - 1).cast("bigint")).withColumn(
        "_n", F.col("tot__one").cast("bigint")).drop("_one", "cum__one", "tot__one")
