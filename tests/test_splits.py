"""Splits, folds, permutations and downsampling: exact counts and repeatability."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ashgrid.operators import splits as S


def test_largest_remainder_quotas():
    counts = {"unburned": 1110, "low": 665, "moderate": 1027, "high": 402}
    assert S.largest_remainder_quotas(counts, 641) == {"unburned": 222, "low": 133, "moderate": 206, "high": 80}


@pytest.fixture(scope="module")
def rows(spark):
    data = [(i, ["unburned", "low", "moderate", "high"][i % 7 % 4]) for i in range(1, 1001)]
    return spark.createDataFrame(data, "id long, label string")


def test_stratified_split_counts_and_repeatability(rows):
    a = S.stratified_split(rows, 0.2, seed=3).toPandas()
    counts = Counter(rows.toPandas()["label"])
    quota = S.largest_remainder_quotas(dict(counts), 200)
    got = Counter(a[a["part"] == "test"]["label"])
    assert dict(got) == {k: v for k, v in quota.items() if v}
    b = S.stratified_split(rows.repartition(7), 0.2, seed=3).toPandas()
    assert a.sort_values("id")["part"].tolist() == b.sort_values("id")["part"].tolist()


def test_train_val_test_is_a_partition(rows):
    p = S.train_val_test_split(rows).toPandas()
    assert len(p) == 1000 and p["id"].is_unique
    assert Counter(p["part"]) == {"train": 600, "validation": 200, "test": 200}


@pytest.mark.parametrize("shuffle", [True, False])
def test_kfold_balance(rows, shuffle):
    f = S.stratified_kfold(rows, k=10, shuffle=shuffle).toPandas()
    per = f.groupby(["label", "fold"]).size().unstack(fill_value=0)
    assert (per.max(axis=1) - per.min(axis=1) <= 1).all()
    totals = f.groupby("fold").size()
    assert totals.max() - totals.min() <= 1
    if not shuffle:
        for _, g in f.groupby("label"):
            assert g.sort_values("id")["fold"].is_monotonic_increasing


def test_shuffle_is_a_permutation_independent_of_layout(spark):
    df = spark.range(500).withColumnRenamed("id", "point_id")
    a = S.seeded_shuffle(df, seed=9).toPandas().sort_values("point_id")
    b = S.seeded_shuffle(df.repartition(5).orderBy(F.desc("point_id")), seed=9).toPandas().sort_values("point_id")
    assert sorted(a["position"]) == list(range(500))
    assert a["position"].tolist() == b["position"].tolist()
    c = S.seeded_shuffle(df, seed=10).toPandas().sort_values("point_id")
    assert a["position"].tolist() != c["position"].tolist()


def test_matched_downsample_cases(spark):
    rows = []
    i = 0

    def add(group, label, synthetic, n):
        nonlocal i
        for _ in range(n):
            i += 1
            rows.append((i, group, label, synthetic))

    add("g1", "high", False, 3); add("g1", "unburned", False, 2); add("g1", "unburned", True, 5)
    add("g2", "unburned", False, 4); add("g2", "unburned", True, 3); add("g2", "low", False, 2)
    add("g3", "high", False, 5); add("g3", "unburned", True, 2)
    add(None, "high", False, 1); add(None, "unburned", True, 3)
    df = spark.createDataFrame(rows, "id long, fire_year string, label string, synthetic boolean")
    out = S.matched_downsample(df).toPandas()
    out["g"] = out["fire_year"].fillna("<null>")
    c = out.groupby(["g", "label", "synthetic"]).size().to_dict()
    assert c[("g1", "unburned", False)] == 2 and c[("g1", "unburned", True)] == 1
    assert c[("g2", "unburned", False)] == 4 and ("g2", "unburned", True) not in c and c[("g2", "low", False)] == 2
    assert c[("g3", "unburned", True)] == 2 and c[("g3", "high", False)] == 5
    assert c[("<null>", "unburned", True)] == 1


def test_leave_group_out_roles(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id long, fire_year string")
    r = S.leave_group_out_folds(df).toPandas()
    assert len(r) == 8
    tests = r[r["role"] == "test"]
    assert sorted(zip(tests["fold"], tests["id"])) == [("a", 1), ("a", 2), ("b", 3)]


def test_unshuffled_folds_are_even_in_every_class_and_in_total(spark):
    from collections import Counter

    from ashgrid.operators.splits import stratified_kfold

    for sizes, k, blocks in (([3, 4], 2, [[2, 1], [2, 2]]), ([3, 3], 2, [[2, 1], [1, 2]]), ([1, 5, 7], 3, [[1, 0, 0], [1, 2, 2], [3, 2, 2]])):
        labels = ["unburned", "low", "moderate"]
        rows = [(100 * c + i, labels[c]) for c, n in enumerate(sizes) for i in range(n)]
        got = stratified_kfold(spark.createDataFrame(rows, "id long, label string"), k=k, shuffle=False).collect()
        counts = Counter((r.label, r.fold) for r in got)
        assert [[counts[labels[c], f] for f in range(k)] for c in range(len(sizes))] == blocks
        in_order = [r.fold for r in sorted(got, key=lambda r: r.id) if r.label == "low"]
        assert in_order == sorted(in_order)
