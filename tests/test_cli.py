"""End-to-end tests that run the CLI commands in sequence, as a user would."""

from pathlib import Path

import pytest

from fareloom import cli
from fareloom.sources.bronze import land_lines
from fareloom.sources.tables import read_table
from tests.support import make_table, response, collect_sorted_rows


@pytest.fixture
def stored(spark, tmp_path):
    def write_input_table(name: str, rows: list[dict]) -> str:
        make_table(spark, name, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_input_table


def test_run_all_produces_same_verdicts_on_rerun(spark, lake, stored):
    # The Sunday (14 July) is a holiday. Every fare is 55.10, so the forecast is 55.10, plus 10% on the holiday.
    dates = ["2024-07-12", "2024-07-13", "2024-07-14"]
    calls = [{"departure_date": date, "payload": response(date)} for date in dates]
    calls += [
        {
            "destination": "AMS",
            "departure_date": dates[0],
            "payload": response(*dates[:1] * 2, route="LHR-AMS"),
        }
    ]
    deal_requests = [
        {"price": 56},
        {"price": 56, "departure_date": dates[-1]},
        {"destination": "AMS"},
        {"price": 0},
    ]
    command = [
        "run-all",
        "--lake",
        lake.root,
        "--routes",
        "LHR-CDG",
        "LHR-AMS",
        "--dates",
        dates[0],
        dates[-1],
    ]
    command += [
        "--calls",
        stored("api_calls", calls),
        "--requests",
        stored("deal_requests", deal_requests),
    ]
    for _ in range(2):
        cli.main([*command, "--as-of", "2024-01-01"])
        assert collect_sorted_rows(
            lake.verdicts.read(),
            "request_id",
            "history_rows",
            "reason",
            "optimal_price",
            "verdict",
        ) == [
            (1, 3, None, 55.1, "Not a Good Deal"),
            (2, 3, None, pytest.approx(60.61), "Good Deal"),
            (3, 0, "no_history", None, None),
            (4, 3, "bad_price", None, None),
        ]


def test_import_quotes_renames_casts_and_validates_columns(spark, lake, tmp_path):
    spark.sql(
        """SELECT * FROM VALUES
            ('EUR', '2024-07-14', 'CDG', true, 'LHR', 55.1D, 160D, 240.5D, 410.99D),
            ('EUR', '2024-07-14', 'AMS', true, 'LHR', double('NaN'), 160D, 240.5D, 410.99D)
        AS q(CurrencyCode, Departure_Date, Destination, OneWay, Origin, Economy, PremiumEconomy, Business, First)"""
    ).write.orc(str(tmp_path / "other"))
    cli.main(
        [
            "import-quotes",
            "--lake",
            lake.root,
            "--quotes",
            str(tmp_path / "other"),
            "--format",
            "orc",
        ]
    )
    assert collect_sorted_rows(lake.verified.read()) == [
        (
            "LHR-CDG",
            "LHR",
            "CDG",
            "2024-07-14",
            "EUR",
            True,
            "55.10",
            "160.00",
            "240.50",
            "410.99",
        )
    ]


def test_streaming_job_processes_available_data_and_stops(spark, stored, tmp_path):
    input_path = stored(
        "fare_observations",
        [{"price": 90}, {"price": 80, "booking_date": "2024-01-01"}, {"origin": "AMS"}],
    )
    cli.main(
        [
            "stream",
            "--job",
            "price-board",
            "--inbox",
            input_path,
            "--folder",
            str(tmp_path / "job"),
        ]
    )
    price_board_df = read_table(
        spark, str(tmp_path / "job" / "price_board"), ["LHR-CDG"]
    )
    assert collect_sorted_rows(price_board_df, "price", "lowest_price") == [
        ("90.00", "80.00")
    ]


def test_streaming_job_flattens_bronze_lines_incrementally(spark, lake, tmp_path):
    for month in (7, 8):
        line = {"folder_month": month, "payload": response(f"2024-0{month}-01")}
        land_lines(
            make_table(spark, "bronze_lines", [line, line | {"payload": ""}]),
            lake.bronze,
        )
        # Write a synthetic truncated record.
        Path(lake.bronze, f"year=2024/month=0{month}/cut.json").write_text(
            '{"line_id":9,"route_la'
        )
        cli.main(
            [
                "stream",
                "--job",
                "flatten",
                "--inbox",
                lake.bronze,
                "--folder",
                str(tmp_path / "job"),
            ]
        )
    quotes_df, quarantine_df = (
        read_table(spark, str(tmp_path / "job" / name))
        for name in ("quotes", "quarantine")
    )
    assert collect_sorted_rows(quotes_df, "departure_date") == [
        ("2024-07-01",),
        ("2024-08-01",),
    ]
    expected_rejects = [
        (2024, month, reason)
        for month in (7, 8)
        for reason in ("blank", "damaged_record")
    ]
    assert (
        collect_sorted_rows(quarantine_df, "folder_year", "folder_month", "reason")
        == expected_rejects
    )


def test_named_queries_are_listed_and_run(small, capsys):
    cli.main(["list"])
    assert "holiday_departures: The quoted departures" in capsys.readouterr().out
    cli.main(["query", "--name", "holiday_departures", "--data", small.folder])
    assert "is_holiday_route" in capsys.readouterr().out


def test_schema_mismatch_exits_with_clear_error(lake, small):
    with pytest.raises(SystemExit, match="quote_id is missing"):
        cli.main(
            ["merge-quotes", "--lake", lake.root, "--quotes", small.path("airports")]
        )
