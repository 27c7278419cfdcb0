"""Helpers for building test tables and comparing results. All cars, prices and rates are synthetic."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricetrail.plain_sql import load_query_sql
from pricetrail.schemas import TABLES


def at(text):
    return datetime.fromisoformat(text)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dict ``rows``, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLES[table_name], rows), path)
    return str(path)


def write_tables(folder, **tables):
    """Write all landing tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def car_row(car_id, price, currency="USD", mark="Audi", model="A4", year=2022):
    return {
        "id": car_id,
        "mark": mark,
        "model": model,
        "engine_volume": Decimal("2.0"),
        "year_of_manufacture": year,
        "currency": currency,
        "price": None if price is None else Decimal(price),
    }


def dimension_row(
    car_sk, mark="Audi", model="A4", year=2022, engine="2.0", added="2023-01-01"
):
    return {
        "car_sk": car_sk,
        "mark": mark,
        "model": model,
        "engine_volume": engine,
        "year_of_manufacture": year,
        "last_modified": at(added),
    }


def version_row(sk, car_sk, price, start, end=None, currency="USD", rate="1"):
    return {
        "sk": sk,
        "car_sk": car_sk,
        "price_foreign": Decimal(price),
        "currency_code_foreign": currency,
        "price_rub": Decimal(price) * Decimal(rate),
        "ex_rate": Decimal(rate),
        "effective_from": start,
        "effective_to": end,
        "is_current": end is None,
        "source_filename": f"cars-{start}.csv",
        "load_ts": start,
    }


def rate_entry(code, rate):
    return (
        f'<Valute ID="T1"><NumCode>001</NumCode><CharCode>{code}</CharCode><Nominal>1</Nominal>'
        f"<Name>Валюта</Name><Value>{rate}</Value><VunitRate>{rate}</VunitRate></Valute>"
    )


def rate_xml(day, **rates):
    entries = "".join(rate_entry(code, rate) for code, rate in rates.items())
    prolog = '<?xml version="1.0" encoding="windows-1251"?>'
    return f'{prolog}<ValCurs Date="{at(day):%d.%m.%Y}" name="Test">{entries}</ValCurs>'


def fetch_row(fetch_id, day, payload=None, status=200, fetched_at=None, **rates):
    return {
        "fetch_id": fetch_id,
        "requested_date": at(day).date(),
        "fetched_at": at(fetched_at or day),
        "http_status": status,
        "payload": rate_xml(day, **rates) if rates else payload,
    }


def _sort_rows(rows):
    def floats_last_key(row):
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, type(value).__name__, value) for value in values]

    return sorted(map(tuple, rows), key=floats_last_key)


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return _sort_rows(df.select(*columns or ["*"]).collect())


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def run_sql(folder, statement):
    conn = duckdb.connect()
    for name in TABLES:
        conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return conn.execute(statement)


def assert_matches_sql(spark, query, folder):
    result = query(spark, folder)
    expected = run_sql(folder, load_query_sql(query))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())
