import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; it also has columns that clash with names used inside the library."""
    def build(texts, **columns):
        rows = [(i, t, "en", "src", None if t is None else len(t), "x", 1, None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, spans int, `source url` string")
    return build
