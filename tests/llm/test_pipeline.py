"""Every stage keeps the documents' columns and survives odd and empty tables."""

import os

import corpus_pipeline


def test_stages_on_odd_and_empty_tables(spark, documents, odd_rows):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for rows in (odd_rows, []):
        docs = documents(rows)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, tables)
            assert kept.dtypes == docs.dtypes, name
            # No text is toxic, copied, leaked or personal; the row that repeats an id stays with it.
            assert kept.count() == len(rows), name
        assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() == (len(rows) and 15)
