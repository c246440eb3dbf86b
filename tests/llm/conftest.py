import pytest


@pytest.fixture(scope="session")
def doc_rows(spark):
    """Makes a documents table from (doc_id, text) pairs, spread over two partitions."""
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    return make
