"""DuckDB statements for the article text jobs, used as an independent check.

Each statement reads the input tables as views named after them (``article_revisions``,
``stop_words``) and states what the job returns without Spark. DuckDB's ``lower`` maps a final
capital sigma to ``σ`` where Spark gives ``ς``; statements that return lower-cased text repair
that with a regular expression, which is enough for the text the tables carry.
"""

# Valid revisions, each rev_id once.
_VALID = """valid AS (
    SELECT DISTINCT rev_id, page_id, title, ts, text FROM article_revisions
    WHERE title IS NOT NULL AND title <> '<PARSE ERROR>' AND redirect_title IS NULL
      AND text IS NOT NULL)"""

# Kept tokens of the valid revisions, one row per occurrence.
_KEPT = _VALID + """,
tokens AS (
    SELECT rev_id, unnest(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+')) AS word
    FROM valid),
kept AS (
    SELECT rev_id, word FROM tokens
    WHERE length(word) >= 3 AND NOT regexp_matches(word, '[0-9_]')
      AND word NOT IN (SELECT word FROM stop_words))"""

# Per-revision kept-word lists, in token order.
_LISTS = _VALID + """,
stop AS (SELECT list(DISTINCT word) AS words FROM stop_words),
lists AS (
    SELECT rev_id,
           list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'),
                       lambda t: length(t) >= 3 AND NOT regexp_matches(t, '[0-9_]')
                            AND NOT list_contains(stop.words, t)) AS words
    FROM valid, stop)"""

# Lower-casing with a final sigma, as Spark does it.
_LOWER = r"lower(regexp_replace({c}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"

WORD_COUNTS_SQL = "WITH " + _KEPT + """
SELECT word, count(*)::BIGINT AS counts FROM kept GROUP BY word"""

TOP_WORDS_SQL = "WITH " + _KEPT + """,
counts AS (SELECT word, count(*)::BIGINT AS counts FROM kept GROUP BY word)
SELECT (row_number() OVER (ORDER BY counts DESC, word))::INTEGER AS rank, word, counts
FROM counts ORDER BY counts DESC, word LIMIT 5"""

DISTINCT_WORDS_SQL = "WITH " + _KEPT + """
SELECT DISTINCT word FROM kept"""

ARTICLE_WORDS_SQL = "WITH " + _LISTS + """
SELECT rev_id, words, len(words)::INTEGER AS n_words FROM lists"""

CORPUS_TOTALS_SQL = "WITH " + _LISTS + """
SELECT coalesce(sum(len(words)), 0)::BIGINT AS total_words,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(words) AS w FROM lists))::BIGINT
           AS distinct_words,
       count(*)::BIGINT AS revisions,
       count(*) FILTER (WHERE len(words) > 0)::BIGINT AS revisions_with_words
FROM lists"""

EXPLODED_WORDS_SQL = "WITH " + _LISTS + """
SELECT rev_id, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word
FROM lists"""

FIRST_WORDS_SQL = "WITH " + _LISTS + """
SELECT rev_id, words[1] AS first_word, words[2] AS second_word FROM lists"""

STOP_WORD_HITS_SQL = "WITH " + _VALID + """,
tokens AS (
    SELECT unnest(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+')) AS word FROM valid)
SELECT word, count(*)::BIGINT AS hits FROM tokens
WHERE word <> '' AND word IN (SELECT word FROM stop_words) GROUP BY word"""

UNICODE_WORD_COUNTS_SQL = "WITH " + _VALID + """,
tokens AS (
    SELECT unnest(regexp_extract_all(""" + _LOWER.format(c="text") + r""", '[\pL\pN_]+'))
           AS word FROM valid)
SELECT word, count(*)::BIGINT AS counts FROM tokens
WHERE length(word) >= 3 AND NOT regexp_matches(word, '[0-9_]')
  AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word"""

DUMP_AUDIT_SQL = """WITH revs AS (
    SELECT rev_id, count(*) AS copies,
           bool_or(title = '<PARSE ERROR>') AS parse_error,
           bool_or(redirect_title IS NOT NULL) AS redirect,
           bool_or(title IS NULL) AS null_title,
           bool_or(text IS NULL) AS null_text,
           bool_or(title IS NOT NULL AND title <> '<PARSE ERROR>' AND redirect_title IS NULL
                   AND text IS NOT NULL) AS valid
    FROM article_revisions GROUP BY rev_id)
SELECT coalesce(sum(copies), 0)::BIGINT AS delivered_rows,
       count(*)::BIGINT AS total_rows,
       (coalesce(sum(copies), 0) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE parse_error)::BIGINT AS parse_errors,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE parse_error))::DOUBLE / count(*) END AS parse_error_rate,
       count(*) FILTER (WHERE redirect)::BIGINT AS with_redirect,
       count(*) FILTER (WHERE NOT redirect)::BIGINT AS without_redirect,
       count(*) FILTER (WHERE null_title)::BIGINT AS null_title,
       count(*) FILTER (WHERE null_text)::BIGINT AS null_text,
       count(*) FILTER (WHERE valid)::BIGINT AS valid_rows
FROM revs"""

PARSE_ERROR_RATE_SQL = """WITH revs AS (
    SELECT DISTINCT rev_id, title FROM article_revisions)
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE title = '<PARSE ERROR>')::BIGINT AS parse_errors,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE title = '<PARSE ERROR>'))::DOUBLE / count(*) END
           AS parse_error_rate
FROM revs"""

REDIRECT_BREAKDOWN_SQL = """WITH revs AS (
    SELECT DISTINCT rev_id, redirect_title IS NOT NULL AS has_redirect FROM article_revisions)
SELECT has_redirect, count(*)::BIGINT AS count FROM revs GROUP BY has_redirect"""

ARTICLE_DATES_SQL = """SELECT DISTINCT rev_id, ts,
       strftime(timezone('UTC', ts), '%m/%d/%Y') AS date
FROM article_revisions"""

LOWER_TEXT_SQL = """SELECT DISTINCT rev_id, """ + _LOWER.format(c="text") + """ AS lower_text
FROM article_revisions"""

TOKENS_SQL = """WITH revs AS (SELECT DISTINCT rev_id, text FROM article_revisions),
t AS (SELECT rev_id,
             list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '')
                 AS tokens
      FROM revs)
SELECT rev_id, tokens, len(tokens)::INTEGER AS n_tokens FROM t"""

FILTERED_TOKENS_SQL = """WITH revs AS (
    SELECT DISTINCT rev_id, text FROM article_revisions WHERE text IS NOT NULL),
stop AS (SELECT list(DISTINCT word) AS words FROM stop_words),
t AS (SELECT rev_id,
             list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '')
                 AS tokens
      FROM revs),
k AS (SELECT rev_id, tokens,
             list_filter(tokens, lambda x: length(x) >= 3 AND NOT regexp_matches(x, '[0-9_]')
                                     AND NOT list_contains(stop.words, x)) AS kept
      FROM t, stop)
SELECT rev_id, kept, (len(tokens) - len(kept))::INTEGER AS removed FROM k"""

CLEAN_ARTICLES_SQL = "WITH " + _VALID + """
SELECT rev_id, page_id, title, strftime(timezone('UTC', ts), '%m/%d/%Y') AS date,
       """ + _LOWER.format(c="text") + """ AS text
FROM valid"""

HEAD_ARTICLES_SQL = """WITH revs AS (
    SELECT DISTINCT rev_id, title, redirect_title, ts FROM article_revisions)
SELECT (row_number() OVER (ORDER BY rev_id))::INTEGER AS rank, rev_id, title, redirect_title, ts
FROM revs ORDER BY rev_id LIMIT 5"""

PAGE_REVISION_SUMMARY_SQL = """WITH revs AS (
    SELECT DISTINCT rev_id, page_id, title, redirect_title, ts, text FROM article_revisions)
SELECT page_id, count(*)::BIGINT AS revisions,
       count(*) FILTER (WHERE title IS NOT NULL AND title <> '<PARSE ERROR>'
                        AND redirect_title IS NULL AND text IS NOT NULL)::BIGINT
           AS valid_revisions,
       count(*) FILTER (WHERE title = '<PARSE ERROR>')::BIGINT AS parse_errors,
       count(*) FILTER (WHERE redirect_title IS NOT NULL)::BIGINT AS redirects,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM revs GROUP BY page_id"""
