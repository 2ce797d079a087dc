import pytest

TABLE = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, start int, item string"


@pytest.fixture
def documents(spark):
    """Build a small documents table; further columns have names that operators use themselves."""

    def build(texts):
        return spark.createDataFrame([(i, t, "en", "s", 0, "x", 7, "y") for i, t in texts], TABLE)

    return build
