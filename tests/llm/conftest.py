"""Fixtures providing small input tables for the corpus operator tests."""

import pytest

from skyledger.llm.queries import resolve_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id key row size start end words score spans block digest host position n_tokens count pieces".split()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory for three-partition DataFrames with extra columns that collide with the operators' own."""

    def create_df(data, schema="doc_id long, text string"):
        df = spark.createDataFrame(list(data), schema).coalesce(3)
        return df.selectExpr(
            "*",
            *(
                f"'extra' AS `{name}`"
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            ),
        )

    return create_df


@pytest.fixture(scope="session")
def sample_documents(spark, sample_tables):
    """Return the sample corpus as (doc_id, text) tuples."""
    return [
        tuple(row)
        for row in spark.read.parquet(f"{sample_tables}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    ]


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path()
