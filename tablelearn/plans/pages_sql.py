"""DuckDB statements for the page and title jobs, used as an independent check."""

from tablelearn.plans.articles_sql import _KEPT, _LOWER, _VALID

LATEST_ARTICLES_SQL = "WITH " + _VALID + """
SELECT page_id, rev_id, title, ts, text FROM valid
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY ts DESC NULLS LAST, rev_id DESC) = 1"""

PAGE_KEYWORDS_SQL = "WITH " + _KEPT + """,
counts AS (SELECT page_id, word, count(*) AS occurrences
           FROM kept JOIN valid USING (rev_id) GROUP BY ALL),
spread AS (SELECT word, count(*) AS pages_with_word FROM counts GROUP BY word),
scored AS (SELECT *, round(occurrences * ln(((SELECT count(DISTINCT page_id) FROM counts) + 1)
                                            / (pages_with_word + 1)), 6) AS score
           FROM counts JOIN spread USING (word))
SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY score DESC, word))::INTEGER
           AS rank, word, occurrences, pages_with_word, score
FROM scored QUALIFY rank <= 10"""

EDIT_COUNT_RECONCILIATION_SQL = f"""
WITH reported AS (
    SELECT {_LOWER.format(c="trim(title, ' ')")} AS title, sum(number_of_edits) AS edits
    FROM (SELECT DISTINCT * FROM edit_stats) WHERE title IS NOT NULL GROUP BY 1),
found AS (
    SELECT {_LOWER.format(c="trim(title, ' ')")} AS title, count(DISTINCT rev_id) AS revisions
    FROM article_revisions WHERE title <> '<PARSE ERROR>' GROUP BY 1)
SELECT title, edits::BIGINT AS reported_edits, coalesce(revisions, 0) AS found_revisions,
       (edits - coalesce(revisions, 0))::BIGINT AS difference
FROM reported FULL JOIN found USING (title)"""
