"""Small synthetic tables with frequent edge cases: ties, nulls, duplicates and malformed text."""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    at,
    car_row,
    dimension_row,
    fetch_row,
    rate_entry,
    rate_xml,
    version_row,
)

# Synthetic test data: names that are deliberately misspelt, blank or hard to quote.
MAKES = [
    "Orvane",
    "Orvane",
    "Orvane",
    " orvane\xa0",
    "Ярвень",
    "",
    "NA",
    'Say "when", she said',
]
MODELS = [
    "Tilvara",
    "Tilvara",
    "Tilvar",
    "Tilvora",
    "Tílvara",
    "0710",
    "a;b\\",
    "a\r\nb",
    "🚗",
]
CURRENCIES = ["USD", "USD", "EUR", "JPY"]
PRICES = ["100", "100", "90", "110.55", "1000", "0", "-5"]
RATES = ["80.5", "80.5", "0.00324267"]

# Boundary cases: noon, month ends, weekends, the DST gap and the cutoffs that the queries use.
TIMESTAMPS = [
    at(text)
    for text in (
        "2023-11-05 01:30:00",
        "2023-11-30 23:59:59.999999",
        "2023-12-18 00:00:00",
        "2024-01-01 00:00:00",
        "2024-01-15 00:00:00.000001",
        "2024-01-15 12:00:00",
        "2024-01-15 12:00:00.000001",
        "2024-02-15 00:00:00",
        "2024-02-26 12:00:00",
        "2024-03-01 00:00:00",
        "2024-03-09 08:00:00",
        "2024-03-10 02:30:00",
    )
]


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    files, rows = _make_snapshots(rng)
    cars = [_make_car(rng, car_id) for car_id in range(1, 50) if rng.random() < 0.7]
    return {
        "cars": cars,
        "car_changes": _make_changes(rng),
        "car_catalog": [
            _with_nulls(rng, _make_car(rng, rng.randint(1, 30))) for _ in range(40)
        ]
        * 2,
        "snapshot_files": files,
        "snapshot_rows": rows,
        "upload_lines": _make_csv_lines(
            rng, ",", ["7", "Audi", "A4", "1.6", "2022", "USD", "9.5", _TIME]
        ),
        "price_list_lines": _make_csv_lines(
            rng, ";", ["Audi", "A4", "1.6", "2022", "100.005"]
        ),
        "rate_documents": _make_fetches(rng),
        "rate_archive": _make_rate_archive(rng),
        "dim_cars": _make_dimension(rng),
        "fact_cars": _make_history(rng),
    }


def _make_car(rng, car_id):
    return car_row(
        car_id, *map(rng.choice, (PRICES, CURRENCIES, MAKES, MODELS, [2020, 2022]))
    )


def _with_nulls(rng, row, null_rate=0.08):
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _make_dimension(rng):
    rows = []
    for car_sk in range(1, 56):
        make_model = rng.choice(
            [("Orvane", "Tilvara"), (rng.choice(MAKES), rng.choice(MODELS))]
        )
        year = rng.choice([2022, 2022, 2022, 2025])
        added_at = str(rng.choice(TIMESTAMPS))
        rows.append(dimension_row(car_sk, *make_model, year, added=added_at))
    return rows


def _make_history(rng):
    """Build a skewed history: car 1 has about a third of the rows; keys above 55 are orphans."""
    rows = []
    for car_sk in [1] * 30 + list(range(2, 60)):
        start_index = rng.randrange(len(TIMESTAMPS))
        price = rng.choice(PRICES[:3])
        currency = rng.choice(CURRENCIES[:3])
        for index in range(
            start_index, min(start_index + rng.randint(1, 5), len(TIMESTAMPS))
        ):
            end = [*TIMESTAMPS, None][index + 1]
            if rng.random() < 0.3:
                end = rng.choice([*TIMESTAMPS, *[None] * 12])
            if rng.random() < 0.3:
                price = rng.choice(PRICES)
                currency = rng.choice(CURRENCIES)
            row = version_row(
                0, car_sk, price, TIMESTAMPS[index], end, currency, rng.choice(RATES)
            )
            corruptions = {
                "is_current": not row["is_current"],
                "price_rub": Decimal("12345678.0123456789"),
                "source_filename": rng.choice(["by hand", "cars-2024-02-30.csv"]),
                "load_ts": rng.choice(TIMESTAMPS),
            }
            row |= {
                name: value
                for name, value in corruptions.items()
                if rng.random() < 0.08
            }
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    rng.shuffle(rows)
    return [row | {"sk": sk} for sk, row in enumerate(rows, start=1)]


def _make_snapshots(rng):
    files, rows = [], []
    cars = {
        car_id: _make_car(rng, car_id) for car_id in [*range(1, 30), *range(60, 70)]
    }
    for day in range(16):
        collected_at = at("2024-03-07 23:00:00.5") + timedelta(days=day)
        file_name = f"cars-{collected_at}.csv"
        if day != 6:
            delay = timedelta(days=9 if day == 14 else rng.choice([0, 0, 0, 1, 2]))
            files.append(
                {"file_name": file_name, "last_modified": collected_at + delay}
            )
        cars |= {
            car_id: _make_car(rng, car_id) for car_id in cars if rng.random() < 0.2
        }
        snapshot = [
            row | {"collected_at": collected_at}
            for row in cars.values()
            if rng.random() < 0.8
        ]
        fault = (
            None
            if day == 14
            else rng.choice([None] * 5 + ["null", "copy", "rate", "empty"])
        )
        if fault == "null" or day == 4:
            snapshot = [_with_nulls(rng, row) for row in snapshot]
        if fault == "copy" or day == 5:
            snapshot += snapshot[:3] + [
                row | {"price": Decimal(7)} for row in snapshot[2:9]
            ]
        if fault == "rate":
            snapshot[0] |= {"currency": "usd"}
            snapshot[1] |= {"price": Decimal("9" * 16), "currency": "EUR"}
            snapshot[2] |= {"collected_at": at("2024-01-01")}
        rows += [
            row | {"source_filename": file_name} for row in snapshot if fault != "empty"
        ]
    return files, rows


def _make_changes(rng):
    rows = []
    for change_id in range(5, 125):
        values = _make_car(rng, None) | {"car_id": rng.choice([3, rng.randint(1, 70)])}
        kind = rng.choice(
            ["insert", "update", "update", "update", "UPDATE", None, "delete"]
        )
        if kind == "delete":
            values["car_id"] = rng.randint(4, 70)
        changed_at = rng.choice(TIMESTAMPS[:3])
        change = {"change_id": change_id, "change_kind": kind, "changed_at": changed_at}
        rows += [_with_nulls(rng, values) | change] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_fetches(rng):
    rows = [
        fetch_row(1, "2024-05-31", USD="91,2345"),
        fetch_row(2, "2024-06-07", USD=80.5, EUR=1, JPY=2),
    ]
    for offset in range(20):
        day = str(date(2024, 3, 5) + timedelta(days=offset))
        for _ in range(rng.choice([0, 1, 1, 2])):
            valid_xml = rate_xml(
                day, USD="80,5", EUR=rng.choice(["150", "150,123456785"]), JPY="0.5"
            )
            # Synthetic test data: variants of a malformed response.
            payload = rng.choice(
                [valid_xml] * 8
                + [
                    valid_xml.replace(
                        "</ValCurs>", rate_entry(" JPY ", " 0,6 ") + "</ValCurs>"
                    ),
                    valid_xml.replace(
                        "</ValCurs>", rate_entry("chf", 3) + "</ValCurs>"
                    ),
                    valid_xml.replace("<Nominal>1", "<Nominal>1,0").replace(
                        "Валюта", ""
                    ),
                    valid_xml.replace("<VunitRate>0.5", "<VunitRate>-0.5"),
                    valid_xml.replace(".03.2024", ".13.2024"),
                    valid_xml[:-20],
                    rate_xml(day),
                    "<html><body>Closed</body></html>",
                    "",
                    None,
                ]
            )
            rows.append(
                fetch_row(
                    len(rows) + 1, day, payload, rng.choice([200] * 8 + [500, None])
                )
            )
    return rows


def _make_rate_archive(rng):
    days = [date(2023, 3, 11), date(2023, 3, 12), date(2023, 3, 13), date(2024, 3, 10)]
    days += [
        date(2024, 3, 9) - timedelta(days=offset)
        for offset in range(70)
        if rng.random() < 0.5
    ]
    return [
        {
            "rate_date": day,
            "currency": code,
            "unit_rate": Decimal(rng.choice([*RATES, "81", "0"])),
        }
        for day in days
        for code in ("USD", "EUR", "GBP")
        if rng.random() < 0.85
    ]


_TIME = "2024-03-10 02:30:00.25"

# Synthetic test data: deliberately corrupted fields.
_CSV_FIELD_VALUES = [
    *(
        "",
        '""',
        " ",
        '"a""b"',
        '"a,b;c"',
        '"two\nlines"',
        '""""',
        'a"b',
        '"open',
        '"a"b',
        ' "a"',
    ),
    *(
        " 12 ",
        "-0",
        "+1",
        "1e3",
        "1.",
        ".5",
        "1.25",
        "999.95",
        '"1,6"',
        "NA",
        "12\n",
        "٣",
    ),
    "\N{BYTE ORDER MARK}1",
    *(
        "2147483648",
        "9" * 16,
        "9" * 19,
        "2024-02-30 00:00:00",
        "2024-03-01",
        "2024-03-01 24:00:00",
    ),
    *(
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00.1234567",
        "2024-03-01 10:00:60",
        f" {_TIME}",
    ),
]


def _make_csv_lines(rng, sep, valid_row):
    lines = [
        sep.join(valid_row),
        "",
        sep.join(valid_row[1:]),
        sep.join([*valid_row, ""]),
    ]
    for index in range(len(valid_row)):
        lines += [
            sep.join([*valid_row[:index], value, *valid_row[index + 1 :]])
            for value in _CSV_FIELD_VALUES
        ]
    rng.shuffle(lines)
    return [
        {
            "line_id": i,
            "file_name": f"{i // 99}.csv",
            "line_no": i % 99 + 1,
            "line_text": line,
        }
        for i, line in enumerate(lines)
    ]
