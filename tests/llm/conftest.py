import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, (id, text) pairs or (id, text, source) rows."""

    def build(rows):
        full = []
        for i, r in enumerate(rows):
            r = (i, r) if r is None or isinstance(r, str) else r
            source = r[2] if len(r) > 2 else "a"
            full.append((r[0], r[1], "en", source, len(r[1] or "")))
        return spark.createDataFrame(full, DOCUMENTS)

    return build
