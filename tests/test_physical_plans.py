"""Test the physical plan properties that determine query performance on large tables."""

import io
import re
from contextlib import redirect_stdout
from unittest import mock

import pytest

from pricetrail.jobs import loading, steps
from pricetrail.jobs.dry_run import create_temp_warehouse
from pricetrail.models import queries as models
from pricetrail.operators import joins
from pricetrail.operators.sizing import BROADCAST_BYTES_SETTING
from pricetrail.plans import queries
from pricetrail.session import settings
from pricetrail.sources.warehouse import Warehouse
from tests.installation import FRIDAY, THURSDAY
from tests.support import collect_sorted_rows


@pytest.fixture
def folder(spark, awkward_folder):
    """Yield the test data directory with auto-broadcast joins disabled to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield awkward_folder


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def extract_shuffle_keys(plan):
    return re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan))


def test_view_supports_predicate_pushdown_and_column_pruning(spark, folder):
    queries.price_dynamics(spark, folder)
    plan = get_physical_plan(
        spark.sql("SELECT * FROM car_price_dynamics WHERE mark = 'Orvane'")
    )
    assert "EqualTo(mark,Orvane)" in plan
    assert (
        "struct<car_sk:bigint,price_rub:decimal(28,10),effective_from:timestamp_ntz>"
        in plan
    )


def test_price_conversion_shuffles_only_if_rates_exceed_broadcast_threshold(
    spark, folder
):
    assert "SortMergeJoin" not in get_physical_plan(
        queries.convert_price(spark, folder)
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        assert "Broadcast" not in get_physical_plan(
            queries.convert_price(spark, folder)
        )


@pytest.mark.parametrize("query", [queries.history_change_feed, queries.listing_spells])
def test_history_is_shuffled_once_without_hot_keys(spark, folder, query):
    assert extract_shuffle_keys(get_physical_plan(query(spark, folder))) == ["car_sk"]


def test_scd2_merge_joins_snapshot_to_current_versions_once(spark, folder):
    with mock.patch.object(
        steps, "with_new_keys", wraps=steps.with_new_keys
    ) as mock_with_new_keys:
        steps.scd2_merge(spark, folder)
    plan = get_physical_plan(mock_with_new_keys.call_args.args[0])
    assert extract_shuffle_keys(plan) == ["car_sk, _values"] * 2
    assert "EqualTo(is_current,true)" in plan


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (queries.convert_price, ["rate_date", "_currency"]),
        (queries.catalog_match, ["mark_key"]),
        (queries.approx_price_quantiles, ["mark", "month"]),
        (queries.snapshot_churn, ["source_filename"]),
        (models.fair_price_model, ["fit", "mark_key"]),
        (models.delisting_risk_model, ["mark_key"]),
        (models.model_price_forecast, ["currency_code_foreign"]),
    ],
)
def test_lookup_join_checks_for_hot_keys_when_too_large_to_broadcast(
    spark, folder, query, keys
):
    with settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        with mock.patch.object(
            joins, "find_hot_keys", return_value=None
        ) as mock_find_hot_keys:
            query(spark, folder)
    assert keys in [call.args[1] for call in mock_find_hot_keys.call_args_list]


def test_dimension_join_does_not_sort_history(spark, folder):
    warehouse = Warehouse(spark, create_temp_warehouse(spark, folder))
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        shuffle_join_df = warehouse.named_history()
    assert not re.search("Sort|Broadcast", get_physical_plan(shuffle_join_df))
    assert extract_shuffle_keys(get_physical_plan(shuffle_join_df)) == ["car_sk"] * 2

    broadcast_join_df = warehouse.named_history()
    assert extract_shuffle_keys(get_physical_plan(broadcast_join_df)) == []
    assert (
        collect_sorted_rows(shuffle_join_df)
        == collect_sorted_rows(broadcast_join_df)
        != []
    )


def test_rate_date_join_does_not_sort_history(spark, site):
    site.drop(THURSDAY)
    loading.load_snapshot(*site.locations)
    site.drop(FRIDAY)
    loading.load_with_fallback(
        *site.locations[:3], site.path("archive"), site.warehouse
    )
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        result_df = loading.with_rate_dates(site.open())
        assert not re.search("Sort|Broadcast", get_physical_plan(result_df))
        rate_dates = [version.rate_date for version in sorted(result_df.collect())]
    assert rate_dates == [None] * 3 + [FRIDAY.date()] * 2


def test_top_price_cuts_applies_limit_before_shuffle(spark, folder):
    assert "row_number(), 10, Partial" in get_physical_plan(
        queries.top_price_cuts(spark, folder)
    )


def test_sample_n_avoids_shuffle(spark, folder):
    plan = get_physical_plan(queries.sample_n(spark, folder))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_snapshot_overlap,
        queries.comparable_cars,
        queries.cross_currency_prices,
        queries.daily_stock_value,
        queries.history_integrity_check,
        queries.rate_asof_fallback,
        queries.snapshot_admission,
        queries.time_weighted_monthly_price,
    ],
)
def test_range_and_neighbour_queries_use_equi_joins_and_no_python_udfs(
    spark, folder, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(query(spark, folder))
    )
