import json

from pricetrail.cli import main
from tests.installation import THURSDAY, WEEK_SNAPSHOTS
from tests.support import write_parquet


def run(command, **options):
    return main(
        [*command.split(), *(f"--{name}={value}" for name, value in options.items())]
    )


def test_export_load_and_query(spark, site, capsys):
    source = write_parquet(
        site.folder / "cars.parquet", "cars", WEEK_SNAPSHOTS[THURSDAY]
    )
    paths = {
        "snapshots": site.snapshots,
        "rates": site.rates,
        "warehouse": site.warehouse,
    }

    assert run("load-snapshot", **paths) == 1
    assert json.loads(capsys.readouterr().out)["refused"] == {
        site.snapshots: "no_snapshot"
    }

    assert (
        run("export-snapshot", source=source, snapshots=site.snapshots, at=THURSDAY)
        == 0
    )
    assert run("load-snapshot", **paths) == 0
    statement = "SELECT max_price FROM car_price_dynamics WHERE mark = 'BMW'"
    assert run("sql", warehouse=site.warehouse, statement=statement) == 0
    assert "1802234.0000000000" in capsys.readouterr().out

    run(
        "query price_dynamics_by_year",
        folder=site.warehouse,
        year=2023,
        output=site.path("out"),
    )
    assert [row.mark for row in spark.read.parquet(site.path("out")).collect()] == [
        "Honda"
    ]
