"""Test the batch jobs from bronze to export, including auxiliary tables, reruns and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareloom.jobs import silver
from fareloom.jobs.full_run import run_all_layers
from fareloom.jobs.lake import Lake
from fareloom.operators.holidays import enrich_holidays
from fareloom.operators.quality import validate_routes
from fareloom.operators.responses import (
    PRICE_BANDS,
    flatten_quotes,
    parse_lines,
    reprice_fares,
)
from fareloom.plans.loads import dim_holiday
from fareloom.plans.loads_sql import HOLIDAY_MEMBERS
from fareloom.plans.silver import reprice_and_verify
from fareloom.plans.silver_sql import QUOTES_ACCEPTED_AFTER_REPRICING
from fareloom.schema import FARES, ROUTE_DATE
from fareloom.sources.bronze import land_lines, land_new_lines, read_lines
from fareloom.sources.route_folders import RouteFolders
from tests.support import (
    simulate_crash_before_commit,
    assert_same_rows,
    list_data_files,
    count_scanned_partitions,
    make_table,
    response,
    collect_sorted_rows,
    run_sql,
    stop,
)

# The truncated line is synthetic test data.
LINES = [
    {"payload": response("2024-07-14", "2024-07-15")},
    {"payload": response("2024-07-16", route="LHR-ZZZ")},
    {"payload": response("2024-07-17")[:-5]},
    {"payload": '{"errors":[{"status":429}]}'},
    {"payload": response("2020-07-14"), "folder_year": 2020},
    {
        "payload": response("2024-12-26", route="LHR-AMS"),
        "route_label": "LHR-AMS",
        "folder_month": 12,
    },
    {
        "payload": response("2024-07-14", "2024-07-14", route="BCN-FCO"),
        "route_label": "BCN-FCO",
    },
]
EXPECTED_EXPORT_ROWS = [
    (
        "LHR",
        "AMS",
        "2024-12-26",
        "Boxing Day",
        "Amsterdam Airport Schiphol - Amsterdam",
    ),
    ("LHR", "CDG", "2024-07-14", "National Day", "Charles de Gaulle Airport - Paris"),
    ("LHR", "CDG", "2024-07-15", None, "Charles de Gaulle Airport - Paris"),
    ("LHR", "ZZZ", "2024-07-16", None, "Unknown"),
]


@pytest.fixture
def landed(spark, lake):
    land_lines(make_table(spark, "bronze_lines", LINES), lake.bronze)
    return lake


def read_exported_rows(lake):
    return collect_sorted_rows(
        lake.export.read(), *ROUTE_DATE, "holiday_name", "destination_airport_name"
    )


def test_bronze_lines_round_trip_unchanged(spark, lake, awkward):
    land_lines(awkward.lines, lake.bronze)
    valid_lines = (
        read_lines(spark, lake.bronze).where("NOT damaged").drop("file", "damaged")
    )
    assert_same_rows(valid_lines, awkward.lines.drop("fetched_at"))


def test_bronze_read_prunes_partitions(spark, landed):
    december_lines = read_lines(spark, landed.bronze, years=[2024, 2031], months=[12])
    assert [line.route_label for line in december_lines.collect()] == ["LHR-AMS"]
    assert count_scanned_partitions(december_lines) == 1


def test_lake_without_bronze_files_produces_empty_tables(lake):
    silver.build_verified(lake)
    assert (
        lake.verified.read().isEmpty() and "first_class" in lake.verified.read().columns
    )


def test_raw_responses_are_read_from_route_folders(spark, lake, tmp_path):
    # The malformed line and the corrupt file are synthetic test data.
    files = {
        "raw/feed-2024/route:LHR-CDG/Month=07/a.json": response("2024-07-14")
        + "\nnot json\n",
        "raw/year=2023/route=LHR-CDG/month=1/b.json": response("2023-01-02"),
        "raw/year=2021/route=LHR-CDG/month=1/c.json": response("2021-01-02"),
        "raw/year=2023/route=LHR-AMS/month=1/d.json.gz": "no gzip file",
        "raw/year=2023/route=LHR-AMS/month=2/e.json": "",
        "raw/notes.txt": "filed nowhere",
    }
    for name, text in files.items():
        Path(tmp_path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, name).write_text(text)
    for _ in range(2):
        silver.build_verified(lake, route_folders=RouteFolders(str(tmp_path / "raw")))
    assert collect_sorted_rows(
        silver.reconcile_file_log(lake),
        "file",
        "status",
        "responses",
        "skipped_lines",
        "quotes",
    ) == [
        ("feed-2024/route:LHR-CDG/Month=07/a.json", "loaded", 1, 1, 1),
        ("notes.txt", "misfiled", 0, 0, 0),
        ("year=2021/route=LHR-CDG/month=1/c.json", "other_year", 0, 0, 0),
        ("year=2023/route=LHR-AMS/month=1/d.json.gz", "unreadable", 0, 0, 0),
        ("year=2023/route=LHR-AMS/month=2/e.json", "loaded", 0, 0, 0),
        ("year=2023/route=LHR-CDG/month=1/b.json", "loaded", 1, 0, 1),
    ]
    assert collect_sorted_rows(
        lake.verified.read(), "route_label", "departure_date", "economy"
    ) == [
        ("LHR-CDG", "2023-01-02", "55.10"),
        ("LHR-CDG", "2024-07-14", "55.10"),
    ]


def test_every_line_is_either_stored_or_quarantined(lake, awkward):
    silver.store_responses(lake, awkward.lines, require_data=True)
    stored_ids = (
        lake.cumulative.read()
        .select("line_id")
        .union(lake.quarantine.read().select("line_id"))
    )
    assert_same_rows(stored_ids, awkward.lines.select("line_id"))


def test_corrupt_lines_are_quarantined_with_raw_text_and_source_file(landed):
    # The corrupt lines are synthetic test data.
    record = '{"line_id":90,"route_label":"LHR-CDG","payload":"{}"}'
    corrupt_lines = [
        record[:-9],
        record * 2,
        "<html>busy</html>",
        response("2024-07-20"),
        "",
    ]
    Path(landed.bronze, "year=2024/month=07/stray.json").write_text(
        "".join(f"{line}\n" for line in [*corrupt_lines, record])
    )
    for routes in (["LHR-CDG"], None):
        silver.consolidate_bronze_files(landed, routes)
        quarantined = landed.quarantine.read().where(
            "reason = 'damaged_record' AND file LIKE '%/month=07/stray.json'"
        )
        assert collect_sorted_rows(quarantined, "payload") == [
            (line,) for line in sorted(corrupt_lines)
        ]
    source_line_count = sum(
        len(file.read_text().splitlines())
        for file in Path(landed.bronze).glob("year=2024/*/[ps]*.json")
    )
    assert (
        landed.cumulative.read().count() + landed.quarantine.read().count()
        == source_line_count
        == 12
    )


def test_reload_without_valid_lines_still_overwrites_route(spark, lake):
    # The HTML line is synthetic test data.
    silver.store_responses(lake, make_table(spark, "bronze_lines", LINES))
    for label, remaining_routes in (
        ("LHR-CDG", ["BCN-FCO", "LHR-AMS"]),
        ("BCN-FCO", ["LHR-AMS"]),
        ("LHR-AMS", []),
    ):
        silver.store_responses(
            lake,
            make_table(
                spark, "bronze_lines", [{"route_label": label, "payload": "<html>"}]
            ),
        )
        assert (
            sorted(row.route_label for row in lake.cumulative.read().collect())
            == remaining_routes
        )


def test_unquoted_amounts_keep_precision_and_duplicate_json_keys_use_last_value(spark):
    metrics = '[{"amount":1.005},{"amount":1e2},{"amount":7,"amount":8},{"amount":12345678.994}]'
    new_session = spark.newSession()
    assert new_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    lines = make_table(
        new_session,
        "bronze_lines",
        [{"payload": f'{{"data":[{{"priceMetrics":{metrics}}}]}}'}],
    )
    assert collect_sorted_rows(flatten_quotes(parse_lines(lines), []), *FARES) == [
        ("1.01", None, "8.00", "12345678.99")
    ]


def test_validation_reports_first_failure_per_route(spark):
    batches = {
        "clean": [{}, {"departure_date": None}],
        "copy": [{}, {}, {"departure_date": "2024-01-01", "economy": None}],
        "two prices": [{}, {"economy": 51}],
        "two undated": [
            {"departure_date": None},
            {"departure_date": None, "one_way": False},
        ],
        "gaps": [{"business": None, "first_class": None}],
    }
    quotes = make_table(
        spark,
        "fare_quotes",
        [row | {"origin": name} for name, rows in batches.items() for row in rows],
    )
    assert dict(collect_sorted_rows(validate_routes(quotes), "origin", "reason")) == {
        "clean": None,
        "copy": "duplicate_rows",
        "two prices": "duplicate_keys",
        "two undated": "duplicate_keys",
        "gaps": "null:Business",
    }


def test_task_output_from_uncommitted_writes_is_never_published(spark, lake, lookups):
    tables = [
        lake.cumulative,
        lake.quarantine,
        lake.verified,
        lake.enriched,
        lake.fact,
        lake.export,
    ]
    tables += [lake.dim_date, lake.dim_airport, lake.dim_holiday, lake.dim_currency]

    def run_pipeline() -> list:
        land_new_lines(make_table(spark, "bronze_lines", LINES), lake.bronze)
        run_all_layers(lake, lookups)
        outputs = [read_lines(spark, lake.bronze), *(table.read() for table in tables)]
        return [collect_sorted_rows(df.drop("file", "quote_list")) for df in outputs]

    expected = run_pipeline()
    for folder in (lake.bronze, *(table.path for table in tables)):
        simulate_crash_before_commit(folder)
    assert run_pipeline() == expected


def test_orc_lake_produces_same_parquet_export(spark, landed, lookups):
    lake = Lake(spark, landed.root, "orc")
    run_all_layers(lake, lookups)
    assert {
        file.suffix
        for table in (lake.cumulative, lake.fact)
        for file in list_data_files(table.path)
    } == {".orc"}
    assert read_exported_rows(lake) == EXPECTED_EXPORT_ROWS


def test_per_route_runs_match_full_run_including_misfiled_quotes(landed, lookups):
    run_all_layers(landed, lookups, routes=["LHR-CDG"])
    assert read_exported_rows(landed) == EXPECTED_EXPORT_ROWS[1:]
    run_all_layers(landed, lookups, routes=["LHR-AMS", "LHR-CDG"])
    assert read_exported_rows(landed) == EXPECTED_EXPORT_ROWS


def test_enrichment_appends_only_missing_duplicates(spark, lake, lookups):
    single_quote = make_table(spark, "fare_quotes", [{"origin": None}])
    lake.verified.append(single_quote)
    silver.build_enriched(lake, lookups)
    lake.verified.append(
        single_quote.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(2500)))
        ).drop("copy")
    )
    for _ in range(2):
        silver.build_enriched(lake, lookups)
        assert lake.enriched.read().count() == 2501


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_holiday_dimension_has_unique_members_and_stable_keys_across_loads(
    spark, request, tables
):
    folder = request.getfixturevalue(tables).folder
    dimension = dim_holiday(spark, folder)
    assert_same_rows(
        dimension.drop("holiday_key", "key_after_first_load"),
        run_sql(HOLIDAY_MEMBERS, folder),
    )
    rows = dimension.collect()
    assert len({row.holiday_key for row in rows} - {None}) == len(rows)
    assert all(
        row.key_after_first_load == (row.holiday_key if row.load_no == 1 else None)
        for row in rows
    )


def test_yearly_union_reports_missing_years_and_preserves_rows(lake, awkward):
    responses = awkward.responses
    silver.store_yearly_histories(lake, responses)
    merged, missing_years = silver.union_yearly_tables(
        lake, [2024, 2023, 2019], responses.schema
    )
    assert missing_years == [2024]
    assert sorted(merged.collect()) == sorted(
        responses.where("folder_year <> 2020").collect()
    )
    assert silver.union_yearly_tables(lake, [2024], responses.schema)[0].isEmpty()


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_repricing_accepts_exactly_the_routes_without_duplicate_dates(
    spark, request, tables
):
    folder = request.getfixturevalue(tables).folder
    verified = reprice_and_verify(spark, folder)
    assert_same_rows(
        verified.drop(*FARES), run_sql(QUOTES_ACCEPTED_AFTER_REPRICING, folder)
    )
    assert verified.dropna(subset=list(FARES)).count() == verified.count()


def test_synthetic_fares_are_uniform_independent_and_deterministic(medium):
    quotes = medium.quotes.select("quote_id").distinct()
    repriced = reprice_fares(quotes, ["quote_id"], seed=42)
    fares = repriced.toPandas()[list(FARES)].astype(float)
    for fare, (low, high) in PRICE_BANDS.items():
        assert fares[fare].between(low, high).all()
        bin_shares = (
            ((fares[fare] - low) * 4 // (high - low))
            .clip(upper=3)
            .value_counts(normalize=True)
        )
        assert len(bin_shares) == 4 and bin_shares.between(0.22, 0.28).all()
    assert (fares.corr().abs() > 0.05).sum().sum() == len(FARES)
    assert_same_rows(
        reprice_fares(quotes.repartition(5), ["quote_id"], seed=42), repriced
    )
    assert reprice_fares(quotes, ["quote_id"], seed=43).intersect(repriced).isEmpty()
    boundary_fares = reprice_fares(
        quotes, ["quote_id"], seed=42, bands={"economy": (1, 1.01)}
    )
    assert collect_sorted_rows(boundary_fares.select("economy").distinct()) == [
        ("1.00",),
        ("1.01",),
    ]
