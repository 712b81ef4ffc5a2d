"""Test that corpus queries with a SQL definition return the same rows as that SQL in DuckDB."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tickloom.llm import queries, sql

DEFINITIONS = {
    "documents": (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS),
    "pages": (queries.url_verdicts, sql.URL_VERDICTS),
    "embeddings": (queries.near_duplicate_embeddings, sql.NEAR_DUPLICATE_EMBEDDINGS),
}


@pytest.mark.parametrize("table", DEFINITIONS)
def test_query_matches_sql_definition(spark, sample_dir, table):
    query, statement = DEFINITIONS[table]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, sample_dir), expected)
