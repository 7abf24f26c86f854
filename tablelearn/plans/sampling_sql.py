"""DuckDB statements for splits, folds and shards."""

from tablelearn.plans.points_sql import _POINTS


def _u(seed: int) -> str:
    """The seeded uniform number of a specimen id."""
    return (f"(('0x' || substr(md5('{seed}:' || specimen_id::VARCHAR), 1, 8))::UBIGINT"
            " / 4294967296.0)")


RANDOM_SPLIT_SQL = "WITH " + _POINTS + f"""
SELECT specimen_id, {_u(0)} < 0.25 AS test_25, {_u(1)} < 0.3 AS test_30 FROM points"""

EXACT_SPLIT_SQL = "WITH " + _POINTS + f""",
r AS (SELECT specimen_id, row_number() OVER (ORDER BY {_u(1)}, specimen_id) - 1 AS rk,
             count(*) OVER () AS n FROM points)
SELECT specimen_id, rk < floor(0.3 * n) AS is_test FROM r"""

KFOLD_SQL = "WITH " + _POINTS + """,
r AS (SELECT specimen_id, row_number() OVER (ORDER BY specimen_id) - 1 AS rk,
             count(*) OVER () AS n FROM points),
q AS (SELECT specimen_id, rk, n // 10 AS q, n % 10 AS rem FROM r)
SELECT specimen_id,
       (CASE WHEN rk < rem * (q + 1) THEN rk // (q + 1)
             ELSE rem + (rk - rem * (q + 1)) // greatest(q, 1) END)::INTEGER AS fold
FROM q"""

SHARD_PROFILE_SQL = "WITH " + _POINTS + """,
r AS (SELECT label, row_number() OVER (ORDER BY label, specimen_id) - 1 AS rk,
             count(*) OVER () AS n FROM points),
s AS (SELECT label, n // 8 AS q, n % 8 AS rem, rk FROM r),
t AS (SELECT label, (CASE WHEN rk < rem * (q + 1) THEN rk // (q + 1)
                          ELSE rem + (rk - rem * (q + 1)) // greatest(q, 1) END)::INTEGER AS shard
      FROM s)
SELECT shard, label, count(*)::BIGINT AS count,
       (sum(count(*)) OVER (PARTITION BY shard))::BIGINT AS shard_rows
FROM t GROUP BY shard, label"""

RANDOM_RESHARD_SQL = "WITH " + _POINTS + f""",
t AS (SELECT label, least(floor(5 * {_u(3)}), 4)::INTEGER AS shard FROM points)
SELECT shard, label, count(*)::BIGINT AS count,
       (sum(count(*)) OVER (PARTITION BY shard))::BIGINT AS shard_rows
FROM t GROUP BY shard, label"""
