import pytest


@pytest.fixture
def documents(spark):
    """Documents from (doc_id, text) rows, with the columns that a corpus table has and one that clashes with results."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made-up", None if t is None else len(t), -1.0) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, score double")
    return build
