import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a small document table; ``extra`` columns clash with names used inside the operators."""

    def build(rows):
        return spark.createDataFrame(
            [(i, text, "x", 1) for i, text in rows], "doc_id long, text string, registers string, n long"
        )

    return build
