from datetime import date
from decimal import Decimal

from pricetrail.jobs import car_table, reloading
from pricetrail.jobs.car_table import CarTable
from pricetrail.sources.store import VersionedStore
from tests.installation import THURSDAY, stopping
from tests.support import car_row, collect_sorted_rows, write_parquet


def test_reload_catalog_overwrites_table(spark, tmp_path):
    csv_path = tmp_path / "cars.csv"
    target = str(tmp_path / "catalog")
    header = "id;mark;model;engine_volume;year\n"
    for lines in ("9;Old;X;1.0;2000\n", '1;NA;0710;0.0;2022\n1;" K;9 ";"";;\n'):
        csv_path.write_text(header + lines)
        reloading.reload_catalog(spark, str(csv_path), target)
    assert collect_sorted_rows(
        VersionedStore(spark, target).read(reloading.CATALOG_TABLE)
    ) == [
        (1, " K;9 ", "", None, None),
        (1, "NA", "0710", Decimal("0.0"), 2022),
    ]


def test_reload_price_list_is_atomic(spark, site):
    csv_path = site.folder / "list +1.csv"
    target = site.path("prices")

    def reload(lines, run_date):
        csv_path.write_text("brand;model;engine_capacity;prod_year;price_usd\n" + lines)
        return reloading.reload_price_list(
            spark, str(csv_path), site.rates, target, run_date
        )

    # Synthetic test data: a valid line, an unparseable price and a malformed line.
    for _ in range(2):
        reload(
            '"Au;di";A4;2.0;2022;100\nBMW;X5;3.0;2021;ask\nno "record\n',
            date(2025, 5, 31),
        )
    assert reload("Kia;Rio;1.6;2020;1\n", date(2025, 6, 2)).refused == {
        str(csv_path): "no_rate"
    }
    with stopping():
        reload("Kia;Rio;1.6;2020;1\n", date(2025, 5, 30))

    store = VersionedStore(spark, target)
    prices = collect_sorted_rows(store.read(reloading.PRICES_TABLE), "brand", "price")
    assert prices == [("Au;di", 8100), ("BMW", None)]
    assert collect_sorted_rows(store.read(reloading.SET_ASIDE_TABLE)) == [
        (csv_path.name, 'no "record')
    ]


def test_apply_changes_is_idempotent_and_never_reuses_ids(spark, tmp_path):
    table_path = str(tmp_path / "table")

    def apply_batch(*changes):
        rows = [
            car_row(None, price)
            | {
                "change_id": change_id,
                "change_kind": kind,
                "car_id": car_id,
                "changed_at": THURSDAY,
            }
            for change_id, kind, car_id, price in changes
        ]
        changes_path = write_parquet(tmp_path / "changes.parquet", "car_changes", rows)
        return car_table.apply_changes(spark, changes_path, table_path)

    def read_cars():
        return collect_sorted_rows(
            CarTable(VersionedStore(spark, table_path)).cars(), "id", "price"
        )

    first_batch = [
        (1, "insert", None, 10),
        (2, "insert", None, 20),
        (3, "delete", 2, None),
    ]
    first_batch += [(4, "insert", None, None), (5, "hold", 1, None)]
    with stopping():
        apply_batch(*first_batch)
    for _ in range(2):
        rejection_counts = apply_batch(*first_batch).figures
        assert rejection_counts == {
            "unknown_car": 1,
            "missing_value": 1,
            "unknown_kind": 1,
        }
        assert read_cars() == [(1, 10), (2, 20)]

    apply_batch((6, "delete", 2, None), (7, "update", 1, 11), (8, "insert", None, 30))
    updated_car, (new_id, new_price) = read_cars()
    assert updated_car == (1, 11) and new_price == 30 and new_id > 2
