"""A saved tree scores arriving specimens as the batch job does, also after a restart."""

from pyspark.sql import functions as F

from tablelearn.plans import models
from tablelearn.plans.points import load_points
from tablelearn.sources.tables import read_specimens
from tablelearn.streaming import specimens


def test_stream_equals_batch_across_a_restart(spark, odd, tmp_path):
    model, landing, output = (f"{tmp_path}/{name}" for name in ("model", "landing", "output"))
    models.save_tree(load_points(spark, odd), model)
    rows = read_specimens(spark, odd)
    # The second part brings some specimens of the first again.
    for part, condition in enumerate(["specimen_id % 3 < 2", "specimen_id % 3 > 0"]):
        rows.where(condition).write.parquet(f"{landing}/part{part}")
        specimens.start_scoring(spark, f"{landing}/*", model, output,
                                f"{output}_state").awaitTermination()
    got = specimens.read_predictions(spark, output)
    featured = {r[0] for r in rows.where("features IS NOT NULL").select("specimen_id").collect()}
    assert sorted(r.specimen_id for r in got.collect()) == sorted(featured)
    batch = models.decision_tree(spark, odd).withColumnRenamed("prediction", "batch")
    same = got.join(batch, "specimen_id").agg(
        F.count("*"), F.count_if(F.col("prediction") == F.col("batch"))).first()
    assert same[0] == same[1] == batch.count() > 0
