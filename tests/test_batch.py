"""Test the CSV-to-database batch job, its retries and revision merging."""

from collections import Counter
from pathlib import Path

import pytest

from airside.dataset import Dataset
from airside.operators.cleaning import clean
from airside.plans import batch
from airside.plans.warehouse import Warehouse
from airside.sources.manifest import UncommittedTableError
from tests.builders import make_df, make_report, make_revision
from tests.comparison import collect_sorted_rows

# Synthetic flights: one is duplicated, one has an unparseable date and two are invalid.
FILES = {
    "2023.csv": "FlightDate,Origin,Dest,ArrDelayMinutes,WeatherDelay\n2023-12-31,AAA,BBB,20,20\n,AAA,,0,\n",
    "2024.csv": "Dest,Origin,FlightDate,WeatherDelay,ArrDelayMinutes,Distance\n"
    "BBB,AAA,2023-12-31,20.00,20.00,\nAAA,BBB,2024-01-01,,0,100\nAAA,BBB,soon,,,\nAAA,CCC,2024-01-01,,,-1\n",
}


@pytest.fixture
def warehouse(tmp_path):
    return Warehouse(str(tmp_path / "warehouse"))


def test_dataset_reads_enriched_table_from_warehouse(spark, warehouse):
    batch.store_valid(
        make_df(spark, "flights_raw", [make_report(arrdelayminutes="20")] * 2),
        warehouse,
    )
    batch.update_enriched(spark, warehouse)
    assert collect_sorted_rows(
        Dataset(spark, warehouse.base).flights().select("routeid", "isdelayed")
    ) == [("AAA-BBB", True)]


def test_reading_one_year_scans_only_its_files(spark, warehouse):
    reports = [
        make_report(flightdate=day)
        for day in ("0999-01-01", "2023-12-31", "2024-01-01", "undated")
    ]
    batch.write_enriched(clean(make_df(spark, "flights_raw", reports)), warehouse)
    for year, day in {None: "2024-01-01", 2023: "2023-12-31"}.items():
        flights_df = warehouse.flights_of_year(spark, year)
        assert collect_sorted_rows(flights_df.select("flightdate")) == [(day,)]
        assert len(flights_df.inputFiles()) == 1


class FlakyStages:
    """Three stub stages that count their calls and fail a configured number of times before succeeding."""

    def __init__(self, **failures: int) -> None:
        self.calls, self.failures = Counter(), failures
        self.stages = {
            name: lambda name=name: self.run(name)
            for name in ("first", "second", "third")
        }

    def run(self, name: str) -> dict[str, int]:
        self.calls[name] += 1
        if self.calls[name] <= self.failures.get(name, 0):
            raise OSError(f"{name} failed")
        return {"call": self.calls[name]}


LOADED_REPORTS = [
    make_report(1, tail_number="OLD"),
    make_report(2, tail_number="OLD"),
    make_report(3, flightdate="2024-04-01"),
]
EARLIER_DELIVERY = [
    make_revision(90, 0, 1, tail_number="EARLY"),
    make_revision(20, 0, 4, flightdate="", tail_number="NEW"),
]
LATER_DELIVERY = [
    make_revision(30, 1, 1, tail_number="TIED"),
    make_revision(31, 1, 1),
    make_revision(32, 1, 2, distance="0"),
]


def test_dataset_raises_on_uncommitted_enriched_table(spark, warehouse):
    Path(warehouse.enriched.path).mkdir(parents=True)
    with pytest.raises(UncommittedTableError):
        Dataset(spark, warehouse.base).flights()


def test_check_input_reports_skipped_files(spark, tmp_path, warehouse, caplog):
    for name in ("a.csv", "_b.csv", "sub/.c.csv", "sub/d.csv", "_SUCCESS"):
        (tmp_path / "input" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "input" / name).write_text(FILES["2023.csv"])
    assert batch.check_input(spark, str(tmp_path / "input"), warehouse) == {
        "skipped_files": 2
    }
    assert "_b.csv" in caplog.text and "sub/.c.csv" in caplog.text
