"""DuckDB statements for the feature-engineering jobs, in closed form."""

from tablelearn.plans.points_sql import _POINTS

_U1 = """(('0x' || substr(md5('1:' || specimen_id::VARCHAR), 1, 8))::UBIGINT
          / 4294967296.0)"""

_BUCKET = """CASE WHEN {x} < -0.5 THEN 0.0 WHEN {x} < 0.0 THEN 1.0 WHEN {x} < 0.5 THEN 2.0
          ELSE 3.0 END"""

_ONE_HOT = "[CASE WHEN {b} = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN {b} = 1 THEN 1.0 ELSE 0.0 END, " \
           "CASE WHEN {b} = 2 THEN 1.0 ELSE 0.0 END]"

STANDARD_SCALED_SQL = "WITH " + _POINTS + """,
s AS (SELECT avg(features[1]) AS m0, stddev_samp(features[1]) AS s0,
             avg(features[2]) AS m1, stddev_samp(features[2]) AS s1 FROM points),
z AS (SELECT specimen_id,
             [CASE WHEN s0 = 0 THEN 0.0 ELSE (features[1] - m0) / s0 END,
              CASE WHEN s1 = 0 THEN 0.0 ELSE (features[2] - m1) / s1 END] AS standardized
      FROM points, s)
SELECT specimen_id, standardized, standardized[1] AS standardized_length FROM z"""

NORMALIZED_SQL = "WITH " + _POINTS + """,
n AS (SELECT specimen_id, features[1] AS a, features[2] AS b,
             sqrt(features[1] * features[1] + features[2] * features[2]) AS len FROM points)
SELECT specimen_id,
       CASE WHEN len = 0 THEN [0.0, 0.0] ELSE [a / len, b / len] END AS normalized,
       len AS features_length,
       CASE WHEN len = 0 THEN 0.0
            ELSE sqrt((a / len) * (a / len) + (b / len) * (b / len)) END AS normalized_length
FROM n"""

BUCKETIZED_SQL = "WITH " + _POINTS + """
SELECT specimen_id, """ + _BUCKET.format(x="features[1]") + """ AS length_bucket,
       """ + _BUCKET.format(x="features[2]") + """ AS width_bucket
FROM points"""

ASSEMBLED_BUCKETS_SQL = "WITH " + _POINTS + """
SELECT specimen_id, label,
       [""" + _BUCKET.format(x="features[1]") + ", " + _BUCKET.format(x="features[2]") + """]
           AS features_bucketized
FROM points"""

ONE_HOT_SQL = "WITH " + _POINTS + """,
b AS (SELECT specimen_id, """ + _BUCKET.format(x="features[1]") + """ AS lb,
             """ + _BUCKET.format(x="features[2]") + """ AS wb FROM points)
SELECT specimen_id, """ + _ONE_HOT.format(b="lb") + """ AS length_one_hot,
       """ + _ONE_HOT.format(b="wb") + """ AS width_one_hot,
       """ + _ONE_HOT.format(b="lb") + " || " + _ONE_HOT.format(b="wb") + """ AS features_one_hot
FROM b"""

INDEXED_LABELS_SQL = "WITH " + _POINTS + """,
f AS (SELECT label + 1.0 AS label, count(*) AS n FROM points GROUP BY 1),
o AS (SELECT label, (row_number() OVER (ORDER BY n DESC, label::VARCHAR) - 1)::DOUBLE AS indexed
      FROM f)
SELECT specimen_id, p.label + 1.0 AS label, indexed FROM points p JOIN o ON p.label + 1.0 = o.label"""

POLYNOMIAL_SQL = "WITH " + _POINTS + """,
s AS (SELECT specimen_id, features[1] AS a, features[2] AS b, features[3] AS c,
             features[4] AS d FROM points)
SELECT specimen_id, [a, a * a, b, a * b, b * b, c, a * c, b * c, c * c,
                     d, a * d, b * d, c * d, d * d] AS poly_features
FROM s"""

SCALER_FIT_ON_TRAIN_SQL = "WITH " + _POINTS + """,
t AS (SELECT *, """ + _U1 + """ < 0.3 AS is_test FROM points),
s AS (SELECT avg(features[1]) AS m0, stddev_samp(features[1]) AS s0,
             avg(features[2]) AS m1, stddev_samp(features[2]) AS s1 FROM t WHERE NOT is_test)
SELECT specimen_id,
       [CASE WHEN s0 = 0 THEN 0.0 ELSE (features[1] - m0) / s0 END,
        CASE WHEN s1 = 0 THEN 0.0 ELSE (features[2] - m1) / s1 END] AS standardized
FROM t, s WHERE is_test"""
