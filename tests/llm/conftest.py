"""Small tables of documents with the odd rows that every operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, ids counting from 0; extra columns have clashing names."""

    def build(texts, ids=None):
        rows = [(i, t, "en", None, None) for i, t in zip(ids or range(len(texts)), texts)]
        docs = spark.createDataFrame(rows, SCHEMA)
        for name in ("id", "name", "version", "score", "ids", "key", "set", "rate"):
            docs = docs.selectExpr("*", f"'x' as `{name}`")
        return docs

    return build


@pytest.fixture(scope="session")
def sample(spark, data_root):
    """The documents of the smallest folder and of the one with nulls and repeated rows."""
    return {d: spark.read.parquet(f"{data_root}/{d}/documents.parquet") for d in ("sf0.001", "odd")}
