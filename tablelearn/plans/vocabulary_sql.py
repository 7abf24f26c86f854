"""DuckDB statements for the vocabulary jobs, used as an independent check."""

from tablelearn.plans.articles_sql import _KEPT

TERM_VECTORS_SQL = "WITH " + _KEPT + """,
slots AS (SELECT word, (row_number() OVER (ORDER BY word) - 1)::INTEGER AS slot
          FROM (SELECT DISTINCT word FROM kept)),
counts AS (SELECT rev_id, slot, count(*)::DOUBLE AS n FROM kept JOIN slots USING (word)
           GROUP BY ALL),
vectors AS (SELECT rev_id, list(slot ORDER BY slot) AS indices, list(n ORDER BY slot) AS vals
            FROM counts GROUP BY rev_id)
SELECT rev_id, (SELECT count(*) FROM slots)::INTEGER AS size, coalesce(indices, []) AS indices,
       coalesce(vals, []) AS values
FROM (SELECT DISTINCT rev_id FROM valid) LEFT JOIN vectors USING (rev_id)"""

# Exact counts, which the estimates are compared with.
VOCABULARY_BY_DAY_SQL = "WITH " + _KEPT + """,
words AS (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, word
          FROM kept JOIN valid USING (rev_id) WHERE ts IS NOT NULL),
days AS (SELECT DISTINCT day FROM words)
SELECT days.day, count(DISTINCT word) FILTER (words.day = days.day)::DOUBLE AS words_day,
       count(DISTINCT word) FILTER (words.day > days.day - 30)::DOUBLE AS words_30_days,
       count(DISTINCT word)::DOUBLE AS words_to_date
FROM days JOIN words ON words.day <= days.day GROUP BY days.day"""
