import gzip
import itertools
import os
from pathlib import Path
from unittest import mock

import pytest

from pricetrail.schemas import CARS
from pricetrail.session import settings
from pricetrail.sources import bucket as bucket_module
from pricetrail.sources.bucket import Bucket
from pricetrail.sources.files import Location
from tests.installation import FRIDAY, MONDAY, THURSDAY, stopping
from tests.support import assert_same_rows, car_row, collect_sorted_rows

# Synthetic values that CSV readers and writers are known to corrupt.
CSV_EDGE_CASES = [
    *(
        "",
        " ",
        " a ",
        "NA",
        "null",
        "0710",
        "#x",
        ",",
        ";",
        '"',
        '""',
        '"a"',
        'a\\"b',
        "\\",
    ),
    *("a\nb", "a\rb", "a\r\nb", "\n", "\t", "\x00", "Ярвень\xa0🚗", "advert " * 9000),
    "\N{BYTE ORDER MARK}a",
]


def read_bucket_rows(site):
    bucket = Bucket(site.spark, site.snapshots)
    return bucket.read(bucket.files())


def test_export_round_trips_all_values(site):
    texts = [None, *map("".join, itertools.product(CSV_EDGE_CASES, repeat=2))]
    cars = [car_row(n, "0.01", text, text, text) for n, text in enumerate(texts)]
    site.export(THURSDAY, cars)
    assert_same_rows(
        collect_sorted_rows(read_bucket_rows(site), *CARS.names),
        [row.values() for row in cars],
    )


def test_export_overwrites_only_file_with_same_name(site):
    thursday_file = site.drop(THURSDAY, [car_row(1, 1)])
    friday_file = site.drop(FRIDAY, [car_row(2, 1)])
    site.export(FRIDAY, [car_row(3, 1)])
    site.export(FRIDAY, [car_row(4, 1)])
    assert collect_sorted_rows(read_bucket_rows(site), "id", "source_filename") == [
        (1, thursday_file),
        (4, friday_file),
    ]


def test_interrupted_export_is_not_visible_to_readers(site):
    site.export(THURSDAY, [car_row(1, 1)])
    for collected_at in (THURSDAY, FRIDAY):
        with stopping(Location, "create_file"):
            site.export(collected_at, [car_row(2, 1)])
    assert collect_sorted_rows(read_bucket_rows(site), "id") == [(1,)]


def test_read_newest_reads_only_last_modified_file(site):
    site.drop(MONDAY)
    tied_files = site.drop(FRIDAY), site.drop(THURSDAY)
    for name in tied_files:
        os.utime(f"{site.snapshots}/{name}", (1_800_000_000,) * 2)
    with mock.patch.object(
        bucket_module, "read_records", wraps=bucket_module.read_records
    ) as read_spy:
        df = Bucket(site.spark, site.snapshots).read_newest()
    assert set(collect_sorted_rows(df, "source_filename", "collected_at")) == {
        (tied_files[1], THURSDAY)
    }
    assert len(read_spy.call_args.args[1]) == 1


def test_no_fallback_when_latest_file_is_missing_or_empty(site, caplog):
    assert Bucket(site.spark, site.snapshots).read_newest().isEmpty()
    assert "holds no snapshot" in caplog.text
    site.drop(THURSDAY)
    site.drop(FRIDAY, [])
    assert Bucket(site.spark, site.snapshots).read_newest().isEmpty()
    assert "has no rows" in caplog.text
    site.drop(MONDAY)
    Path(site.snapshots, "cut off.csv").touch()
    assert Bucket(site.spark, site.snapshots).read_newest().isEmpty()


def test_resolves_columns_by_name_in_external_files(site):
    standard_file = site.drop(THURSDAY, [car_row(1, 5)])
    header = "\N{BYTE ORDER MARK}price,colour,model,Mark,id"
    Path(site.snapshots, "by [hand] +1.csv").write_text(
        f"{header}\r\n7,red,X5,BMW,2\r\n", "utf-8"
    )
    Path(site.snapshots, "blank.csv").write_text("\n")
    assert collect_sorted_rows(
        read_bucket_rows(site), "id", "mark", "price", "currency", "source_filename"
    ) == [
        (1, "Audi", 5, "USD", standard_file),
        (2, "BMW", 7, None, "by [hand] +1.csv"),
    ]


def test_unparseable_values_become_null(site):
    site.drop(
        THURSDAY,
        [car_row(1, 1) | {"engine_volume": "1,6", "price": "ask", "collected_at": "?"}],
    )
    assert collect_sorted_rows(
        read_bucket_rows(site), "id", "engine_volume", "price", "collected_at"
    ) == [(1, None, None, None)]


@pytest.fixture(params=["128m", "700"], ids=["whole", "split"])
def split_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield request.param


def put(site, key, text):
    path = Path(site.snapshots, key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if key.endswith(".gz") else text.encode()
    )


def test_single_file_preserves_values_for_any_split_size(site, split_size):
    fragments = [text[:20] for text in CSV_EDGE_CASES if text]
    models = [
        *map("".join, itertools.product(fragments, repeat=2)),
        "1,a,b,2.0,3,c,4,5\n" * 120,
    ]
    models = models[::-3] if split_size == "700" else models
    site.drop(
        THURSDAY,
        [car_row(n, 1, mark=text, model=text) for n, text in enumerate(models)],
    )
    df = read_bucket_rows(site)
    expected = [(n, text, text, THURSDAY) for n, text in enumerate(models)]
    assert collect_sorted_rows(df, "id", "mark", "model", "collected_at") == expected


def test_preserves_rows_with_mixed_line_endings_blank_lines_and_unbalanced_quotes(
    site, split_size
):
    # Synthetic files that mimic malformed CSV from upstream producers.
    long_value = "x" * 900
    default_rows = [(1, "a"), (2, "b"), (3, "c")]
    files = {
        "crlf header": ("id,mark\r\n1,a\n2,b\n3,c\n", default_rows),
        "one lf": ("id,mark\r\n1,a\r\n2,b\n3,c\r\n", default_rows),
        "one cr": ("id,mark\n1,a\r2,b\n3,c", default_rows),
        "only cr": (
            f'id,mark\r1,"{long_value}\r\nb"\r2,b\r',
            [(1, f"{long_value}\r\nb"), (2, "b")],
        ),
        "spaces": ("id,mark\n1,a\n   \n2,b\nid,mark\n3,c\n\n", default_rows),
        "blank first": (
            '\nid,mark\n1,"a\n\n b"\n2,""\n3,\n',
            [(1, "a\n\n b"), (2, ""), (3, None)],
        ),
        "inches": (
            'mark,id\n17" a,1\n18",2\nc,3\n',
            [(1, '17" a'), (2, '18"'), (3, "c")],
        ),
        "never closed": (
            f'id,mark\n1,"a\n2,{long_value}\n3,c\n',
            [(1, None), (2, long_value), (3, "c")],
        ),
        "then a pair": (
            'id,mark\n1,"a\n2,"b\nb"\n3,c\n',
            [(1, None), (2, "b\nb"), (3, "c")],
        ),
        "two strays": (
            'id,mark\n1,"a\n2,"b"\n3,c"\n',
            [(1, None), (2, "b"), (3, 'c"')],
        ),
        "too wide": ('id,mark,x\n1,a,"\n2,b",\n', [(1, "a"), (2, 'b"')]),
        "packed.gz": ("id,mark\n1,a\n2,b\n3,c\n", default_rows),
    }
    for name, (text, _) in files.items():
        put(site, name, text)
    expected = [(name, *row) for name, (_, rows) in files.items() for row in rows]
    assert_same_rows(
        collect_sorted_rows(read_bucket_rows(site), "source_filename", "id", "mark"),
        expected,
    )


def test_job_count_does_not_grow_with_file_count(spark, site):
    def count_jobs(n_files):
        for n in range(n_files):
            put(site, f"{n}.csv", f"id,mark\n{n},a\n")
        jobs_before = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
        assert read_bucket_rows(site).count() == n_files
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() - jobs_before

    assert count_jobs(40) == count_jobs(120) < 12


def test_lists_objects_recursively_and_reports_empty_objects(site, caplog):
    put(site, "a.csv", "id\n1\n1\n")
    put(site, "year=2024/_old/a.csv", "id\n2\n")
    put(site, "вручную/50% #1.json", "id\n3\n")
    put(site, "manual/nothing.txt", "")
    put(site, "README", "These are\nthe snapshots.\n")
    df = Bucket(site.spark, site.snapshots).read_all()
    assert collect_sorted_rows(df, "object_key", "id", "is_empty") == [
        ("README", None, True),
        *[("a.csv", 1, False)] * 2,
        ("manual/nothing.txt", None, True),
        ("year=2024/_old/a.csv", 2, False),
        ("вручную/50% #1.json", 3, False),
    ]
    assert "README is empty or holds no snapshot" in caplog.text
