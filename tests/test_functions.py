from datetime import date
from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import lit, sequence, transform

from pricetrail.functions import dates, money, names, parsing
from pricetrail.schemas import INT, LITRES, PRICE, PRICE_TOTAL, RATE
from tests.support import at


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def test_business_date_maps_weekend_to_friday(value_of):
    date_range = sequence(lit(date(2025, 5, 29)), lit(date(2025, 6, 2)))
    business_days = value_of(transform(date_range, dates.business_date))
    assert [day.day for day in business_days] == [29, 30, 30, 30, 2]


def test_timestamps_ignore_daylight_saving(value_of):
    dst_gap_timestamp = at("2024-03-10 02:30:00.000001")
    assert value_of(dates.timestamp_ntz_literal(dst_gap_timestamp)) == dst_gap_timestamp
    before = dates.timestamp_ntz_literal(at("2024-03-09 12:00"))
    after = dates.timestamp_ntz_literal(at("2024-03-10 12:00"))
    assert value_of(dates.days_between(before, after)) == 1


def test_conversion_preserves_precision_and_returns_null_on_overflow(value_of):
    def convert(price, rate):
        return value_of(money.to_roubles(lit(price).cast(PRICE), lit(rate).cast(RATE)))

    assert convert("0.01", "0.00324267") == Decimal("0.0000324267")
    assert convert("9" * 16, "1000") is None


def test_large_total_is_converted_without_rounding(value_of):
    total = Decimal("12345678901234567890123.45")
    rate = Decimal("80.88831237")
    product = money.total_to_roubles(lit(total).cast(PRICE_TOTAL), lit(rate).cast(RATE))
    with localcontext(prec=50):
        assert value_of(product) == total * rate


def test_snapshot_names_sort_chronologically_with_zero_microseconds(value_of):
    timestamps = [at("2024-04-23 14:05:31"), at("2024-04-23 14:05:31.00001")]
    filenames = [names.snapshot_name(ts) for ts in timestamps]
    assert filenames == sorted(filenames)
    assert filenames == [
        value_of(names.snapshot_name_column(dates.timestamp_ntz_literal(ts)))
        for ts in timestamps
    ]
    assert filenames[0] == "cars-2024-04-23 14:05:31.000000.csv"


def test_normalize_name_only_lowercases_and_trims_spaces(value_of):
    assert (
        value_of(names.normalize_name(lit("\xa0 ŽERAVÉ  Ярвень\t ")))
        == "žeravé  ярвень\t"
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" 1.25 ", "1.3"),
        ("-1.25", "-1.3"),
        ("999.95", None),
        ("1,6", None),
        ("1e1", None),
    ],
)
def test_parse_number_rounds_half_up_and_returns_null_if_invalid(
    value_of, text, expected
):
    assert value_of(parsing.parse_number(lit(text), LITRES)) == (
        expected and Decimal(expected)
    )


def test_parse_rate_number_accepts_decimal_comma_and_rejects_sign(value_of):
    assert value_of(parsing.parse_rate_number(lit("80,8883"), RATE)) == Decimal(
        "80.8883"
    )
    assert value_of(parsing.parse_rate_number(lit("-1"), RATE)) is None
    assert value_of(parsing.parse_rate_number(lit("1,0"), INT)) is None


def test_split_fields_preserves_long_quoted_field(value_of):
    long_field = 'says "new", ' * 20_000
    line = '1,"' + long_field.replace('"', '""') + '",'
    assert value_of(parsing.split_fields(lit(line), ",")) == ["1", long_field, ""]
    assert value_of(parsing.split_fields(lit(line + '"'), ",")) is None
