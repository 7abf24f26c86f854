"""DuckDB statements for the rule-scoring jobs."""

from tablelearn.plans.points_sql import _POINTS

_SCORED = _POINTS + """,
scored AS (
    SELECT specimen_id, label,
           CASE WHEN features[3] < -0.6 THEN 0.0 WHEN features[3] < 0.6 THEN 1.0 ELSE 2.0 END
               AS prediction
    FROM points)"""

ATTACH_PREDICTIONS_SQL = "WITH " + _SCORED + """
SELECT specimen_id, label, prediction, (prediction = label)::INTEGER AS correct FROM scored"""

ACCURACY_SQL = "WITH " + _SCORED + """
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE prediction = label)::BIGINT AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) END AS accuracy
FROM scored"""

ROC_AUC_SQL = "WITH " + _POINTS + """,
s AS (SELECT floor(10 * (features[3] + features[4])) AS score, label = 2.0 AS pos FROM points),
p AS (SELECT score FROM s WHERE pos),
n AS (SELECT score FROM s WHERE NOT pos),
c AS (SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
             (SELECT sum(CASE WHEN p.score > n.score THEN 1.0
                              WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
              FROM p, n) AS wins)
SELECT positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL
            ELSE wins / (positives * negatives) END AS auc
FROM c"""

WEIGHTED_F1_SQL = "WITH " + _SCORED + """,
cls AS (SELECT DISTINCT label AS c FROM scored),
st AS (SELECT c,
              (SELECT count(*) FROM scored WHERE label = c) AS support,
              (SELECT count(*) FROM scored WHERE label = c AND prediction = c) AS tp,
              (SELECT count(*) FROM scored WHERE prediction = c) AS predicted
       FROM cls),
pr AS (SELECT support, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS prec,
              tp / support AS rec FROM st),
f AS (SELECT support, prec, rec,
             CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1
      FROM pr)
SELECT sum(f1 * support) / sum(support) AS weighted_f1,
       sum(prec * support) / sum(support) AS weighted_precision,
       sum(rec * support) / sum(support) AS weighted_recall
FROM f"""
