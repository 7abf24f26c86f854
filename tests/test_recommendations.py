"""Recommendations against a full comparison of all users and products, and small tables."""

import numpy as np
import pytest

from tablelearn.plans import recommendations
from tablelearn.sources.tables import RATINGS_SCHEMA, read_ratings
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def given(spark):
    return recommendations.given_ratings(read_ratings(spark, data_dir("sf0.01"))).persist()


@pytest.fixture(scope="module")
def tastes(given):
    return recommendations.learn_tastes(given)


@pytest.mark.parametrize("strip", [3, 4096])
def test_best_products_equal_full_comparison(given, tastes, strip):
    products = {r.product_id: np.array(r.factors) for r in tastes.products.collect()}
    ids = np.array(sorted(products))
    factors = np.stack([products[k] for k in ids]).astype(float)
    rated = {(r.user_id, r.product_id) for r in given.collect()}
    got = {}
    rows = recommendations.best_unrated(tastes, given.select("user_id", "product_id"),
                                        strip=strip, user_block=50)
    for r in rows.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.product_id, r.predicted_rating))
    users = tastes.users.collect()
    assert got.keys() == {r.user_id for r in users} == {user for user, _ in rated}
    for r in users:
        predicted = np.round(tastes.mean + r.offset + factors @ np.array(r.factors), 9)
        want = [(ids[k], predicted[k]) for k in np.lexsort((ids, -predicted))
                if (r.user_id, ids[k]) not in rated][:10]
        assert got[r.user_id] == want


def test_model_fits_better_than_the_average(spark):
    rows = {r.method: r for r in recommendations.recommendation_holdout(
        spark, data_dir("sf0.01")).collect()}
    assert rows["model"].train_rmse < rows["average"].train_rmse
    assert rows["model"].train_ratings == rows["average"].train_ratings > 0
    assert rows["model"].test_rmse > 0


@pytest.mark.parametrize("ratings,want", [
    ([], {}),
    ([(1, 5, None)], {}),
    ([(1, 5, 4.0)], {}),  # nothing is left to recommend
    ([(1, 5, 4.0), (1, 6, 1.0), (2, 6, 5.0), (2, 6, 5.0)], {2: [5]}),
])
def test_few_ratings(spark, tmp_path, ratings, want):
    rows = [(user, product, rating, None) for user, product, rating in ratings]
    spark.createDataFrame(rows, RATINGS_SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    got = {}
    for r in recommendations.product_recommendations(spark, str(tmp_path)).collect():
        got.setdefault(r.user_id, []).append(r.product_id)
    assert got == want
    assert {r.method for r in recommendations.recommendation_holdout(
        spark, str(tmp_path)).collect()} == {"model", "average"}
