"""Tables stored by shard join without a shuffle and score as the unsharded model does."""

import re

from tablelearn.plans import models, sampling, shards
from tablelearn.plans.points import load_points


def test_stored_shards_join_in_place(spark, sf001):
    points = sampling.with_random_shards(load_points(spark, sf001))
    stored = [shards.write_by_shard(points.withColumn("prediction", points["label"]), name, 4)
              for name in ("points", "predictions")]
    joined = shards.joined_shards(stored[0].drop("prediction"), stored[1])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search("Exchange|Broadcast", plan)
    assert joined.where("prediction = label").count() == points.count()


def test_shard_scores_add_up_to_the_tree(spark, sf001):
    scores = shards.shard_scores(spark, sf001).collect()
    sizes = {r.shard: r.shard_rows for r in sampling.random_reshard(spark, sf001).collect()}
    tree = models.decision_tree(spark, sf001)
    assert {r.shard: r.points for r in scores} == sizes
    assert sum(r.test_points for r in scores) == tree.count()
    assert sum(r.correct for r in scores) == tree.where("label = prediction").count()
