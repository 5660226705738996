import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_removed int, `odd name` string"


@pytest.fixture
def make(spark):
    """Documents from (doc_id, text, lang, source) rows, with two more columns."""

    def build(rows):
        full = [(*r, *[None] * (4 - len(r)), 7, "x") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build
