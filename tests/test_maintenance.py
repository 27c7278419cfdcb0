from datetime import date

import pytest

from pricetrail.jobs import loading, report
from pricetrail.jobs.catch_up import catch_up
from pricetrail.jobs.dry_run import create_temp_warehouse
from pricetrail.jobs.snapshot_archive import SnapshotArchive, archive_snapshots
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.warehouse import Warehouse
from tests.installation import FRIDAY, THURSDAY, WEEK_SNAPSHOTS
from tests.support import at, car_row, collect_sorted_rows


@pytest.fixture
def location(spark, awkward_folder):
    return create_temp_warehouse(spark, awkward_folder)


def read_history_rows(spark, warehouse_path):
    return collect_sorted_rows(Warehouse(spark, warehouse_path).history())


def test_incremental_refresh_matches_rebuild_without_rewriting_other_months(
    spark, site
):
    def read_report(name, months=None):
        return VersionedStore(spark, site.path(name)).read(report.REPORT_TABLE, months)

    for snapshot_time in WEEK_SNAPSHOTS:
        site.drop(snapshot_time)
    loading.backfill(*site.locations)
    report.build_report(spark, site.warehouse, site.path("rebuilt"))
    report.build_report(
        spark, site.warehouse, site.path("kept"), loaded_before=at("2025-06-01")
    )
    may_files = read_report("kept").inputFiles()
    for _ in range(2):
        report.refresh_report(
            spark, site.warehouse, site.path("kept"), at("2025-06-01")
        )
    assert read_report("kept", ["2025-05"]).inputFiles() == may_files
    report_rows = [
        collect_sorted_rows(read_report(name).drop("refresh_kind"))
        for name in ("kept", "rebuilt")
    ]
    assert report_rows[0] == report_rows[1]


def test_rearchiving_file_replaces_only_that_file(spark, site):
    site.drop(THURSDAY, [car_row(1, 1), car_row(1, 1)])
    site.drop(at("2025-05-30 12:00"), [car_row(2, 1)])
    site.drop(FRIDAY, [car_row(3, 1) | {"collected_at": THURSDAY}])
    archive_snapshots(spark, site.snapshots, site.path("archive"))
    corrected_file = site.drop(FRIDAY, [car_row(4, 1)])
    result = archive_snapshots(
        spark, site.snapshots, site.path("archive"), site.last_arrival
    )
    assert result.taken == [corrected_file]

    archive = SnapshotArchive(spark, site.path("archive"))
    friday_df = archive.read(date(2025, 5, 30))
    assert collect_sorted_rows(archive.read(), "id") == [(1,), (2,), (4,)]
    assert collect_sorted_rows(friday_df, "id") == [(2,), (4,)]
    assert all("2025-05-30" in file for file in friday_df.inputFiles())
