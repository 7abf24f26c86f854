"""Daily vocabulary summaries against exact counts, and summaries that arrive later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import vocabulary, vocabulary_sql
from tablelearn.sources.tables import REVISIONS_SCHEMA
from tests.oracle import data_dir, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_within_two_percent(spark, scale):
    root = data_dir(scale)
    got = {r[0]: r[1:] for r in vocabulary.vocabulary_by_day(spark, root).collect()}
    want = {r[0]: r[1:] for r in duckdb_rows(vocabulary_sql.VOCABULARY_BY_DAY_SQL, root)[1]}
    assert got.keys() == want.keys()
    for day, exact in want.items():
        assert got[day] == pytest.approx(exact, rel=0.02)


def test_late_revisions_are_summarised_on_their_own(spark):
    def revisions(*rows):
        return spark.createDataFrame(
            [(k, 1, "T", None, ts and dt.datetime(2024, 3, ts), dt.datetime(2024, 5, 1), text)
             for k, ts, text in rows], REVISIONS_SCHEMA)

    stops = spark.createDataFrame([("the",)], "word string")
    early = vocabulary.day_summaries(revisions((1, 1, "the red fox"), (2, 9, "red hen")), stops)
    late = vocabulary.day_summaries(revisions((3, 1, "red owl"), (4, None, "no day"), (5, 2, "a")),
                                    stops)
    got = vocabulary.vocabulary_sizes(early.union(late)).collect()
    assert sorted(tuple(r) for r in got) == [(dt.date(2024, 3, 1), 3, 3, 3),
                                             (dt.date(2024, 3, 9), 2, 4, 4)]


def test_words_are_counted_before_one_shuffle(spark, capsys):
    words = spark.createDataFrame([(1, ["b", "a", "b", "d", "b"]), (2, []), (3, ["a"]), (3, ["c", "a"])],
                                  "rev_id long, words array<string>")
    slots = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", 3)], "word string, slot int")
    vectors = vocabulary.term_vectors(words, F.broadcast(slots))
    vectors.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(tuple(row) for row in vectors.collect()) == [
        (1, 4, [0, 1, 3], [1.0, 3.0, 1.0]), (2, 4, [], []), (3, 4, [0, 2], [2.0, 1.0])]
