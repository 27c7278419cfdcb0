import duckdb
import pytest

from pricetrail.llm import queries
from pricetrail.plain_sql import load_query_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("query", [queries.exact_copies, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, data_dir, query):
    folder = f"{data_dir}/sf0.01"
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    result = query(spark, folder)
    expected = conn.execute(load_query_sql(query))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())
