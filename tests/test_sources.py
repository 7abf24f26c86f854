"""Readers return the declared schemas; written tables read back unchanged."""

from tablelearn.session import fresh_path
from tablelearn.sources import tables
from tests.oracle import data_dir


def test_declared_schemas(spark):
    root = data_dir("sf0.001")
    for name, schema in (("article_revisions", tables.REVISIONS_SCHEMA),
                         ("stop_words", tables.STOP_WORDS_SCHEMA),
                         ("edit_stats", tables.EDIT_STATS_SCHEMA),
                         ("people", tables.PEOPLE_SCHEMA),
                         ("ratings", tables.RATINGS_SCHEMA),
                         ("specimens", tables.SPECIMENS_SCHEMA)):
        df = tables.read_table(spark, root, name)
        assert [(f.name, f.dataType) for f in df.schema] == \
            [(f.name, f.dataType) for f in schema]
        assert df.count() > 0


def test_write_table_round_trip(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "id long, s string, x double")
    written = tables.write_table(df, fresh_path(spark, "round_trip"))
    assert sorted(written.collect()) == sorted(df.collect())
    assert written.dtypes == df.dtypes
