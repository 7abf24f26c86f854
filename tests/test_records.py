"""Record jobs: declared schema with metadata, quarantine and nested filters."""

from pyspark.sql import functions as F

from tablelearn.plans import records
from tablelearn.sources.tables import read_edit_stats


def test_edit_stats_schema_and_quarantine(spark, odd):
    typed = records.edit_stats_typed(spark, odd)
    field = typed.schema["title"]
    assert not field.nullable and field.metadata == {"language": "English"}
    source = read_edit_stats(spark, odd)
    good, quarantine = records.split_edit_counts(source)
    assert typed.count() + quarantine.count() == source.count()
    assert quarantine.where(F.col("reason") != "null title").count() == 0


def test_required_title_rejects_null(spark):
    # A made-up edit row with a null title, to show the declared schema refuses it.
    df = spark.createDataFrame([(None, 3, True)], "title string, number_of_edits long, "
                                                  "redacted boolean")
    good, quarantine = records.split_edit_counts(df.withColumn("language", F.lit("English")))
    assert good.count() == 0 and quarantine.count() == 1


def test_people_filters(spark, odd):
    older = records.people_older_than_30(spark, odd)
    assert older.where(F.col("age") <= 30).count() == 0
    assert older.count() == older.select("person_id").distinct().count()
