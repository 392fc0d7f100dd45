"""Written results: one feature list per run in rank order, and a CSV with a header."""

import glob
import os

from ashgrid import jobs
from ashgrid.session import local_path


def _latest(spark, job):
    from ashgrid.session import checkpoint_dir

    root = local_path(checkpoint_dir(spark))
    return max(glob.glob(os.path.join(root, "outputs", f"{job}-*")), key=os.path.getmtime)


def test_feature_list_files(spark, sf001):
    top = jobs.write_feature_list(spark, sf001).toPandas()
    out = _latest(spark, "write_feature_list")
    for run, g in top.groupby("run_id"):
        files = glob.glob(os.path.join(out, "lists", f"run_id={run}", "part-*"))
        lines = [line.rstrip("\n") for f in sorted(files) for line in open(f)]
        assert lines == g.sort_values("rank")["feature"].tolist()


def test_separation_report_csv(spark, sf001):
    report = jobs.class_separation_report(spark, sf001).toPandas()
    out = _latest(spark, "class_separation_report")
    files = glob.glob(os.path.join(out, "separation", "part-*.csv"))
    text = open(files[0]).read().splitlines()
    assert text[0].startswith("feature,ks_stat,ks_p,cohens_d")
    assert len(text) == len(report) + 1
    assert text[1].split(",")[0] == report.sort_values("rank")["feature"].iloc[0]
