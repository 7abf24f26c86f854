"""DuckDB statements for the point and vector jobs.

``_POINTS`` rebuilds the dense features: slot i holds the value paired with index i, else 0.
"""

_DENSE = """list_transform(range(features.size),
                      lambda i: coalesce(features."values"[list_position(features.indices, i)],
                                         0.0)) AS features"""

_POINTS = """points AS (
    SELECT DISTINCT specimen_id, label - 1.0 AS label, """ + _DENSE + """
    FROM specimens WHERE features IS NOT NULL AND label IS NOT NULL)"""

_FEATURED = """featured AS (
    SELECT DISTINCT specimen_id, """ + _DENSE + """
    FROM specimens WHERE features IS NOT NULL)"""

SPECIMEN_POINTS_SQL = "WITH " + _POINTS + """
SELECT specimen_id, label, features FROM points"""

FEATURE_SLOTS_SQL = """WITH s AS (SELECT DISTINCT specimen_id, features FROM specimens
                  WHERE features IS NOT NULL)
SELECT specimen_id, unnest(features.indices)::INTEGER AS slot,
       unnest(features."values")::DOUBLE AS value
FROM s"""

VECTOR_SELF_DOT_SQL = "WITH " + _FEATURED + """
SELECT specimen_id, list_sum(list_transform(features, lambda x: x * x))::DOUBLE AS dot
FROM featured"""

VECTOR_NORM_SQL = "WITH " + _FEATURED + """
SELECT specimen_id, sqrt(list_sum(list_transform(features, lambda x: x * x)))::DOUBLE AS norm
FROM featured"""

VECTOR_ELEMENTS_SQL = "WITH " + _POINTS + """
SELECT specimen_id, label, features[1] AS sepal_length, features[2] AS sepal_width,
       features[3] AS petal_length, features[4] AS petal_width
FROM points"""

SQL_ELEMENT_GETTER_SQL = "WITH " + _POINTS + """
SELECT specimen_id, features[1] AS sepal_length FROM points"""

FIRST_TWO_FEATURES_SQL = "WITH " + _POINTS + """
SELECT specimen_id, label, features[1:2] AS features2 FROM points"""

ELEMENTWISE_SUM_SQL = "WITH " + _POINTS + """,
slots AS (SELECT unnest(range(4))::INTEGER AS slot)
SELECT slot, coalesce((SELECT sum(features[slot + 1]) FROM points), 0.0)::DOUBLE AS total,
       (SELECT count(*) FROM points)::BIGINT AS points
FROM slots"""

FEATURE_SUMMARY_SQL = "WITH " + _POINTS + """,
cols AS (
    SELECT 'label' AS "column", label AS v FROM points
    UNION ALL SELECT 'sepal_length', features[1] FROM points
    UNION ALL SELECT 'sepal_width', features[2] FROM points)
SELECT "column", count(*)::BIGINT AS count, avg(v)::DOUBLE AS mean,
       stddev_samp(v)::DOUBLE AS stddev, min(v)::DOUBLE AS min, max(v)::DOUBLE AS max
FROM cols GROUP BY "column" """

CLASS_BALANCE_SQL = """WITH s AS (SELECT DISTINCT specimen_id, features, label FROM specimens)
SELECT label - 1.0 AS label, count(*)::BIGINT AS count FROM s
WHERE label IS NULL OR features IS NOT NULL
GROUP BY label"""
