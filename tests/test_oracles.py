"""Every job with a DuckDB statement returns exactly the rows DuckDB computes over the same tables,
on the sf0.01 tables and on the small tables with nulls, repeats and odd values."""

import pytest

from tablelearn.plans import (
    articles, articles_sql, features, features_sql, neighbors, neighbors_sql, pages,
    pages_sql, points, points_sql, records, records_sql, sampling,
    sampling_sql, scoring, scoring_sql, vocabulary, vocabulary_sql,
)
from tests.oracle import assert_same, data_dir

CASES = [
    (articles.article_word_counts, articles_sql.WORD_COUNTS_SQL),
    (articles.article_top_words, articles_sql.TOP_WORDS_SQL),
    (articles.article_dump_audit, articles_sql.DUMP_AUDIT_SQL),
    (articles.clean_articles, articles_sql.CLEAN_ARTICLES_SQL),
    (articles.article_words, articles_sql.ARTICLE_WORDS_SQL),
    (articles.corpus_word_totals, articles_sql.CORPUS_TOTALS_SQL),
    (articles.distinct_words, articles_sql.DISTINCT_WORDS_SQL),
    (articles.word_counts_sql, articles_sql.WORD_COUNTS_SQL),
    (articles.parse_error_rate, articles_sql.PARSE_ERROR_RATE_SQL),
    (articles.page_revision_summary, articles_sql.PAGE_REVISION_SUMMARY_SQL),
    (articles.redirect_breakdown, articles_sql.REDIRECT_BREAKDOWN_SQL),
    (articles.article_dates, articles_sql.ARTICLE_DATES_SQL),
    (articles.lower_text_job, articles_sql.LOWER_TEXT_SQL),
    (articles.tokenize_text, articles_sql.TOKENS_SQL),
    (articles.filter_tokens, articles_sql.FILTERED_TOKENS_SQL),
    (articles.explode_words, articles_sql.EXPLODED_WORDS_SQL),
    (articles.first_words, articles_sql.FIRST_WORDS_SQL),
    (articles.stop_word_hits, articles_sql.STOP_WORD_HITS_SQL),
    (articles.unicode_word_counts, articles_sql.UNICODE_WORD_COUNTS_SQL),
    (articles.head_articles, articles_sql.HEAD_ARTICLES_SQL),
    (pages.latest_articles, pages_sql.LATEST_ARTICLES_SQL),
    (pages.page_keywords, pages_sql.PAGE_KEYWORDS_SQL),
    (pages.edit_count_reconciliation, pages_sql.EDIT_COUNT_RECONCILIATION_SQL),
    (vocabulary.article_term_vectors, vocabulary_sql.TERM_VECTORS_SQL),
    (records.edit_stats_typed, records_sql.EDIT_STATS_TYPED_SQL),
    (records.people_older_than_30, records_sql.PEOPLE_OLDER_THAN_30_SQL),
    (records.people_names_in_usa, records_sql.PEOPLE_NAMES_IN_USA_SQL),
    (records.people_average_age, records_sql.PEOPLE_AVERAGE_AGE_SQL),
    (records.stop_word_list, records_sql.STOP_WORD_LIST_SQL),
    (records.ratings_typed, records_sql.RATINGS_TYPED_SQL),
    (points.specimen_points, points_sql.SPECIMEN_POINTS_SQL),
    (points.feature_slots, points_sql.FEATURE_SLOTS_SQL),
    (points.vector_self_dot, points_sql.VECTOR_SELF_DOT_SQL),
    (points.vector_norm, points_sql.VECTOR_NORM_SQL),
    (points.vector_elements, points_sql.VECTOR_ELEMENTS_SQL),
    (points.sql_element_getter, points_sql.SQL_ELEMENT_GETTER_SQL),
    (points.first_two_features, points_sql.FIRST_TWO_FEATURES_SQL),
    (points.elementwise_feature_sum, points_sql.ELEMENTWISE_SUM_SQL),
    (points.feature_summary, points_sql.FEATURE_SUMMARY_SQL),
    (points.class_balance, points_sql.CLASS_BALANCE_SQL),
    (features.standard_scaled_features, features_sql.STANDARD_SCALED_SQL),
    (features.normalized_features, features_sql.NORMALIZED_SQL),
    (features.bucketized_features, features_sql.BUCKETIZED_SQL),
    (features.assembled_bucket_features, features_sql.ASSEMBLED_BUCKETS_SQL),
    (features.one_hot_buckets, features_sql.ONE_HOT_SQL),
    (features.indexed_labels, features_sql.INDEXED_LABELS_SQL),
    (features.polynomial_features, features_sql.POLYNOMIAL_SQL),
    (features.scaler_fit_on_train, features_sql.SCALER_FIT_ON_TRAIN_SQL),
    (sampling.random_split, sampling_sql.RANDOM_SPLIT_SQL),
    (sampling.exact_split, sampling_sql.EXACT_SPLIT_SQL),
    (sampling.kfold_assign, sampling_sql.KFOLD_SQL),
    (sampling.shard_profile, sampling_sql.SHARD_PROFILE_SQL),
    (sampling.random_reshard, sampling_sql.RANDOM_RESHARD_SQL),
    (scoring.attach_predictions, scoring_sql.ATTACH_PREDICTIONS_SQL),
    (scoring.scored_accuracy, scoring_sql.ACCURACY_SQL),
    (scoring.scored_accuracy_sql, scoring_sql.ACCURACY_SQL),
    (scoring.scored_roc_auc, scoring_sql.ROC_AUC_SQL),
    (scoring.scored_weighted_f1, scoring_sql.WEIGHTED_F1_SQL),
    (neighbors.knn_holdout, neighbors_sql.KNN_HOLDOUT_SQL),
    (neighbors.knn_k_sweep, neighbors_sql.KNN_K_SWEEP_SQL),
    (neighbors.knn_kfold, neighbors_sql.KNN_KFOLD_SQL),
    (neighbors.knn_per_shard, neighbors_sql.KNN_PER_SHARD_SQL),
    (neighbors.knn_label_unlabelled, neighbors_sql.KNN_LABEL_UNLABELLED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb_statement(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)
