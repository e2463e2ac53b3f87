import duckdb
import pytest

from tests.support import assert_rows, sample_data_dir
from wardsight.llm import queries

WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(queries) if name.endswith("_SQL")
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_duckdb_on_sample_tables(spark, name):
    sf_dir = sample_data_dir("sf0.01")
    result_df = getattr(queries, name)(spark, sf_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
