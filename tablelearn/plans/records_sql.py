"""DuckDB statements for the record-level jobs."""

PEOPLE_OLDER_THAN_30_SQL = """SELECT DISTINCT person_id, name, age FROM people WHERE age > 30"""

PEOPLE_NAMES_IN_USA_SQL = """SELECT DISTINCT person_id, name FROM people
WHERE address.country = 'USA'"""

PEOPLE_AVERAGE_AGE_SQL = """WITH p AS (SELECT DISTINCT person_id, age FROM people)
SELECT avg(age)::DOUBLE AS avg_age, count(*)::BIGINT AS people, count(age)::BIGINT AS with_age
FROM p"""

STOP_WORD_LIST_SQL = """SELECT DISTINCT word FROM stop_words"""

RATINGS_TYPED_SQL = """SELECT user_id::BIGINT AS user_id, product_id::BIGINT AS product_id,
       rating::DOUBLE AS rating
FROM ratings WHERE rating IS NOT NULL"""

EDIT_STATS_TYPED_SQL = """SELECT title, number_of_edits::BIGINT AS number_of_edits,
       redacted::BOOLEAN AS redacted
FROM edit_stats WHERE title IS NOT NULL"""
