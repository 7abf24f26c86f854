"""DuckDB statements for the nearest-neighbour jobs: brute force over all
(query, training) pairs, which the Spark jobs avoid. Distances add the squared slot gaps in
slot order, as the Spark expression does, so equal distances compare equal on both sides."""

from tablelearn.plans.points_sql import _POINTS
from tablelearn.plans.sampling_sql import _u

_D2 = """((q.f[1] - t.f[1]) * (q.f[1] - t.f[1]) + (q.f[2] - t.f[2]) * (q.f[2] - t.f[2])
        + (q.f[3] - t.f[3]) * (q.f[3] - t.f[3]) + (q.f[4] - t.f[4]) * (q.f[4] - t.f[4]))"""

_SPLIT = _POINTS + f""",
r AS (SELECT specimen_id, label, features AS f,
             row_number() OVER (ORDER BY {_u(1)}, specimen_id) - 1 AS rk,
             count(*) OVER () AS n FROM points),
test AS (SELECT * FROM r WHERE rk < floor(0.3 * n)),
train AS (SELECT * FROM r WHERE rk >= floor(0.3 * n))"""


def _votes(k_filter: str) -> str:
    return f"""v AS (SELECT qid, k, tl, count(*) AS c FROM nb, ks WHERE rank <= {k_filter}
           GROUP BY qid, k, tl),
pred AS (SELECT qid, k, tl AS prediction, c AS votes FROM v
         QUALIFY row_number() OVER (PARTITION BY qid, k ORDER BY c DESC, tl) = 1)"""


KNN_HOLDOUT_SQL = "WITH " + _SPLIT + """,
nb AS (SELECT q.specimen_id AS qid, t.specimen_id AS tid, t.label AS tl,
              row_number() OVER (PARTITION BY q.specimen_id ORDER BY """ + _D2 + """, t.specimen_id)
                  AS rank
       FROM test q, train t QUALIFY rank <= 5),
ks AS (SELECT 5 AS k),
""" + _votes("k") + """
SELECT q.specimen_id, q.label, pred.prediction,
       coalesce((pred.prediction = q.label)::INTEGER, 0) AS correct
FROM test q LEFT JOIN pred ON q.specimen_id = pred.qid"""

KNN_K_SWEEP_SQL = "WITH " + _SPLIT + """,
nb AS (SELECT q.specimen_id AS qid, t.specimen_id AS tid, t.label AS tl,
              row_number() OVER (PARTITION BY q.specimen_id ORDER BY """ + _D2 + """, t.specimen_id)
                  AS rank
       FROM test q, train t QUALIFY rank <= 10),
ks AS (SELECT unnest(range(1, 11)) AS k),
""" + _votes("k") + """,
grid AS (SELECT q.specimen_id, q.label, ks.k FROM test q, ks)
SELECT g.k::INTEGER AS k, count(*) FILTER (WHERE p.prediction = g.label)::BIGINT AS correct,
       count(*)::BIGINT AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE p.prediction = g.label))::DOUBLE / count(*) END
           AS accuracy
FROM grid g LEFT JOIN pred p ON g.specimen_id = p.qid AND g.k = p.k
GROUP BY g.k"""

KNN_KFOLD_SQL = "WITH " + _POINTS + """,
r AS (SELECT specimen_id, label, features AS f,
             row_number() OVER (ORDER BY specimen_id) - 1 AS rk, count(*) OVER () AS n
      FROM points),
fq AS (SELECT *, n // 10 AS q, n % 10 AS rem FROM r),
folds AS (SELECT specimen_id, label, f,
                 (CASE WHEN rk < rem * (q + 1) THEN rk // (q + 1)
                       ELSE rem + (rk - rem * (q + 1)) // greatest(q, 1) END)::INTEGER AS fold
          FROM fq),
nb AS (SELECT q.specimen_id AS qid, t.specimen_id AS tid, t.label AS tl,
              row_number() OVER (PARTITION BY q.specimen_id ORDER BY """ + _D2 + """, t.specimen_id)
                  AS rank
       FROM folds q JOIN folds t ON q.fold <> t.fold QUALIFY rank <= 5),
ks AS (SELECT 5 AS k),
""" + _votes("k") + """
SELECT q.fold, count(*) FILTER (WHERE p.prediction = q.label)::BIGINT AS correct,
       count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE p.prediction = q.label))::DOUBLE / count(*) AS accuracy
FROM folds q LEFT JOIN pred p ON q.specimen_id = p.qid
GROUP BY q.fold"""

KNN_PER_SHARD_SQL = "WITH " + _POINTS + f""",
s AS (SELECT specimen_id, label, features AS f, least(floor(5 * {_u(3)}), 4)::INTEGER AS shard,
             {_u(4)} AS v FROM points),
r AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY v, specimen_id) - 1 AS rk,
             count(*) OVER (PARTITION BY shard) AS m FROM s),
test AS (SELECT * FROM r WHERE rk < ceil(0.25 * m)),
train AS (SELECT * FROM r WHERE rk >= ceil(0.25 * m)),
nb AS (SELECT q.specimen_id AS qid, t.specimen_id AS tid, t.label AS tl,
              row_number() OVER (PARTITION BY q.specimen_id ORDER BY """ + _D2 + """, t.specimen_id)
                  AS rank
       FROM test q JOIN train t ON q.shard = t.shard QUALIFY rank <= 5),
ks AS (SELECT 5 AS k),
""" + _votes("k") + """
SELECT q.shard, count(*) FILTER (WHERE p.prediction = q.label)::BIGINT AS correct,
       count(*)::BIGINT AS total
FROM test q LEFT JOIN pred p ON q.specimen_id = p.qid
GROUP BY q.shard"""

KNN_LABEL_UNLABELLED_SQL = """WITH s AS (
    SELECT DISTINCT specimen_id, label,
           list_transform(range(features.size),
                          lambda i: coalesce(features."values"[list_position(features.indices, i)],
                                             0.0)) AS f
    FROM specimens WHERE features IS NOT NULL),
test AS (SELECT * FROM s WHERE label IS NULL),
train AS (SELECT * FROM s WHERE label IS NOT NULL),
nb AS (SELECT q.specimen_id AS qid, t.specimen_id AS tid, t.label AS tl,
              row_number() OVER (PARTITION BY q.specimen_id ORDER BY """ + _D2 + """, t.specimen_id)
                  AS rank
       FROM test q, train t QUALIFY rank <= 5),
ks AS (SELECT 5 AS k),
""" + _votes("k") + """
SELECT qid AS specimen_id, prediction AS predicted_label, votes::INTEGER AS votes FROM pred"""
