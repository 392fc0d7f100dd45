"""Exact percentiles and running totals equal brute force, in both execution paths."""

import numpy as np
import pytest

from ashgrid.operators.ranks import exact_percentiles, positions, running_totals


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    rows = []
    for key, n in (("a", 301), ("b", 40), ("hot", 500)):
        v = rng.normal(size=n).round(2)
        if key == "hot":
            v[:400] = 1.5  # one value holding most rows
        rows += [(key, float(x)) for x in v]
    rows += [("b", None)]
    return spark.createDataFrame(rows, "k string, v double")


@pytest.mark.parametrize("bucket_rows", [2_000_000, 37])
def test_percentiles_match_numpy(spark, values, bucket_rows):
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    got = {(r["k"], r["p"]): r["value"] for r in exact_percentiles(values, ["k"], "v", probs, bucket_rows).collect()}
    pdf = values.toPandas().dropna()
    for k, grp in pdf.groupby("k"):
        for p in probs:
            assert got[(k, p)] == pytest.approx(np.quantile(grp["v"].to_numpy(), p, method="linear"), abs=1e-12)


@pytest.mark.parametrize("bucket_rows", [2_000_000, 11])
def test_running_totals_and_positions(spark, bucket_rows):
    rows = [("x", float(i % 17), 1) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, v double, w long").groupBy("k", "v").sum("w").withColumnRenamed("sum(w)", "w")
    rt = running_totals(df, ["k"], "v", ["w"], bucket_rows).toPandas().sort_values("v")
    assert list(rt["cum_w"]) == list(np.cumsum(rt["w"]))
    pos = positions(spark.range(100).withColumn("k", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1)),
                    ["k"], "id", bucket_rows=bucket_rows).toPandas()
    assert sorted(pos["_pos"]) == list(range(100)) and (pos["_pos"] == pos["id"]).all()
