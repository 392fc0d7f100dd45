"""The streaming confusion counts equal the batch counts once the stream has drained."""

from pyspark.sql import functions as F

from ashgrid.operators import metrics as M
from ashgrid.streaming import running_confusion


def test_running_confusion_matches_batch(spark, sf001, tmp_path):
    import shutil

    src = spark.read.parquet(f"{sf001}/predictions.parquet")
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    shutil.copy(f"{sf001}/predictions.parquet", log_dir / "part-0.parquet")
    stream = spark.readStream.schema(src.schema).parquet(str(log_dir))
    q = (running_confusion(stream).writeStream.outputMode("complete").format("memory")
         .queryName("running_confusion_test").option("checkpointLocation", str(tmp_path / "ckpt")).start())
    q.processAllAvailable()
    q.stop()
    got = {(r["run_id"], r["label"], r["prediction"]): r["n"] for r in spark.table("running_confusion_test").collect()}
    want = {(r["run_id"], r["label"], r["prediction"]): r["n"]
            for r in M.confusion_matrix(src).where(F.col("n") > 0).collect()}
    assert got == want
