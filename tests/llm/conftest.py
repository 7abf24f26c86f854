import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "component_id long, score double, text_key string, runs int, draws int, row int")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with further columns whose names the operators
    use inside."""
    def build(rows):
        return spark.createDataFrame(
            [(doc_id, text, None, "s", None, 1, 0.5, "k", 1, 2, 3) for doc_id, text in rows],
            SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Missing, empty, wordless and long texts, repeated rows and a row without an id."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 30_000), (5, "a b"), (5, "a b"),
            (None, "no id here"), (6, "№ ¿ … 漢字 é́   x"), (7, None)]
