import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""
    def build(rows, **more):
        extra = "".join(f", {name} {kind}" for name, kind in more.items())
        return spark.createDataFrame(rows, f"doc_id bigint, text string{extra}")
    return build
