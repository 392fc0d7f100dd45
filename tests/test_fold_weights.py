"""Balanced weights of the stratified k-fold training parts against a brute-force count."""

from ashgrid import jobs


def test_fold_class_weights_match_brute_force(spark, sf001):
    folds = jobs.stratified_kfold(spark, sf001).toPandas()
    got = jobs.fold_class_weights(spark, sf001).toPandas()
    expected = {}
    for f in sorted(folds["fold"].unique()):
        train = folds[folds["fold"] != f]
        counts = train["label"].value_counts()
        for label, n in counts.items():
            expected[(int(f), label)] = (int(n), len(train) / (len(counts) * n))
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        n, w = expected[(int(r.fold), r.label)]
        assert r.n_class == n
        assert abs(r.weight - w) <= 1e-12 * w


def test_every_class_weight_sums_to_training_size(spark, sf001):
    got = jobs.fold_class_weights(spark, sf001).toPandas()
    folds = jobs.stratified_kfold(spark, sf001).toPandas()
    for f, part in got.groupby("fold"):
        n_train = int((folds["fold"] != f).sum())
        assert abs((part["n_class"] * part["weight"]).sum() - n_train) <= 1e-9 * n_train * len(part)
