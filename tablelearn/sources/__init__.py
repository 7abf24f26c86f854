"""Readers and writers for the library's tables."""

from tablelearn.sources.tables import (
    EDIT_STATS_SCHEMA, PEOPLE_SCHEMA, RATINGS_SCHEMA, REVISIONS_SCHEMA, SPECIMENS_SCHEMA,
    STOP_WORDS_SCHEMA, read_edit_stats, read_people, read_ratings, read_revisions,
    read_specimens, read_stop_words, read_table, table_path, write_table,
)
