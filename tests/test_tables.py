from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fareloom.jobs.current_fares import append_new_departures, merge_latest_quotes
from fareloom.jobs.migration import convert_tables
from fareloom.schema import ROUTE, ROUTE_DATE
from fareloom.sources.files import StoragePath
from fareloom.sources.layout import (
    BUCKET_BYTES_SETTING,
    BUCKETS_SETTING,
    PartitionLayout,
)
from fareloom.sources.scratch import materialize, scratch_folder, get_checkpoint_folder
from fareloom.sources.tables import (
    MonthPartitionedTable,
    RouteTable,
    AppendOnlyTable,
    VersionedFolder,
    read_table,
)
from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    count_scanned_partitions,
    make_table,
    collect_sorted_rows,
)

# Route keys that would be ambiguous as partition directory names.
EDGE_CASE_KEYS = ["LHR", "lhr", "LHR ", "", None, "a/b=c:d"]


@pytest.fixture
def quotes(spark):
    return make_table(
        spark, "fare_quotes", [{"origin": origin} for origin in EDGE_CASE_KEYS * 2]
    )


def test_append_by_key_is_idempotent(lake, quotes):
    for _ in range(2):
        lake.verified.append_new(quotes, ROUTE_DATE)
    assert_same_rows(lake.verified.read(), quotes)
    lake.verified.append(quotes)
    assert lake.verified.read().count() == 2 * quotes.count()


def test_replace_routes_only_overwrites_exact_key_matches(spark, lake, quotes):
    lake.verified.replace_routes(quotes)
    updates_df = make_table(
        spark,
        "fare_quotes",
        [{"origin": origin, "economy": 1} for origin in ("LHR", None)],
    )
    for batch_df in (updates_df, updates_df, updates_df.limit(0)):
        lake.verified.replace_routes(batch_df)
    assert_same_rows(
        lake.verified.read(), quotes.filter(F.col("origin") != "LHR").union(updates_df)
    )
    assert not list(Path(lake.verified.path, "_staging").iterdir())


@pytest.fixture
def stopped_after_renames(monkeypatch):
    """Crash the enclosed write after a given number of renames. The first rename publishes the commit marker."""

    @contextmanager
    def crash_after(max_renames: int):
        original_move = StoragePath.move_to
        remaining_renames = iter(range(max_renames))

        def move_or_crash(source, target):
            if next(remaining_renames, None) is None:
                raise Stop
            original_move(source, target)

        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(StoragePath, "move_to", move_or_crash)
            yield

    return crash_after


@pytest.mark.parametrize("renames", [0, 1, 2, 3])
def test_interrupted_load_is_atomic(
    spark, lake, quotes, stopped_after_renames, renames
):
    lake.verified.replace_routes(quotes)
    updates_df = make_table(
        spark,
        "fare_quotes",
        [{"origin": origin, "economy": 1} for origin in ("LHR", "lhr", "")],
    )
    expected_df = quotes.filter(
        ~F.col("origin").isin("LHR", "lhr", "").eqNullSafe(True)
    ).union(updates_df)
    with stopped_after_renames(renames):
        lake.verified.replace_routes(updates_df)
    assert_same_rows(lake.verified.read(), expected_df if renames else quotes)

    RouteTable(spark, lake.verified.path).replace_routes(updates_df)
    assert_same_rows(spark.read.parquet(lake.verified.path).drop("bucket"), expected_df)


def test_single_day_upsert_rewrites_one_month_partition_once(
    spark, tmp_path, monkeypatch
):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2022-01-01', DATE '2024-12-31')) AS day, 'A' AS origin, 1 AS fare"
    )
    table = MonthPartitionedTable(spark, str(tmp_path), "day", ["origin"])
    table.create(days_df)
    files_before = list_data_files(table.path)
    write_calls = []
    original_write = PartitionLayout.write
    monkeypatch.setattr(
        PartitionLayout,
        "write",
        lambda *args: write_calls.append(original_write(*args)),
    )
    table.upsert(
        days_df.filter("day = '2023-05-17'").withColumn("fare", F.lit(2)),
        ["day", "origin"],
    )
    assert [file.parts[0] for file in files_before ^ list_data_files(table.path)] == [
        "month=2023-05"
    ] * 2
    assert (len(files_before), len(write_calls)) == (36, 1)
    assert collect_sorted_rows(table.read().groupBy("fare").count()) == [
        (1, 1095),
        (2, 1),
    ]


def test_bucket_count_scales_with_table_size(spark, lake, small, settings):
    settings({BUCKET_BYTES_SETTING: 2000, BUCKETS_SETTING: 1})
    lake.verified.create(small.quotes.limit(1))
    lake.verified.replace_routes(small.quotes)
    assert lake.verified.layout().buckets > 8
    assert_same_rows(lake.verified.read_routes_of(small.quotes), small.quotes)

    spark.conf.unset(BUCKETS_SETTING)
    lake.enriched.create(small.quotes)
    assert lake.enriched.layout().buckets == -(
        -Path(small.path("fare_quotes")).stat().st_size // 2000
    )


def test_orc_migration_recovers_from_crash_and_accepts_new_loads(
    spark, lake, awkward, stopped_after_renames
):
    lake.cumulative.create(awkward.responses)
    with stopped_after_renames(5):
        convert_tables([lake.cumulative], "parquet", "orc")
    expected = sorted(awkward.responses.collect())
    assert sorted(lake.cumulative.read().collect()) == expected
    convert_tables([RouteTable(spark, lake.cumulative.path)], "parquet", "orc")
    lake.cumulative.replace_routes(awkward.responses.filter("route_label < 'R3'"))
    assert {file.suffix for file in list_data_files(lake.cumulative.path)} == {".orc"}
    assert sorted(lake.cumulative.read().collect()) == expected


def test_rewrite_is_not_committed_on_data_loss(lake, quotes, monkeypatch):
    lake.verified.create(quotes)
    original_write = PartitionLayout.write
    monkeypatch.setattr(
        PartitionLayout,
        "write",
        lambda self, df, root, **_: original_write(
            self, df.filter("quote_id > 1"), root
        ),
    )
    with pytest.raises(RuntimeError, match="differs"):
        lake.verified.rewrite(fmt="orc")
    assert lake.verified.layout().fmt == "parquet"
    assert_same_rows(lake.verified.read(), quotes)


def test_route_filter_scans_one_bucket(spark, lake, small):
    lake.verified.append(small.quotes)
    origin, destination = small.quotes.dropna().select(*ROUTE).first()
    route_df = read_table(spark, lake.verified.path, [f"{origin}-{destination}"])
    assert_same_rows(
        route_df,
        small.quotes.filter(
            (F.col("origin") == origin) & (F.col("destination") == destination)
        ),
    )
    assert count_scanned_partitions(route_df) == 1
    assert lake.verified.read([]).isEmpty()


def test_existing_table_keeps_bucket_count_after_config_change(
    spark, lake, quotes, settings
):
    lake.verified.append(quotes)
    settings({"spark.fareloom.buckets": 7})
    RouteTable(spark, lake.verified.path).replace_routes(quotes)
    assert_same_rows(lake.verified.read(), quotes)


def test_derived_table_inherits_source_bucketing(lake, quotes, settings):
    lake.verified.create(quotes)
    settings({"spark.fareloom.buckets": 7})
    lake.enriched.create(lake.verified.read().drop("economy"), like=lake.verified)
    assert_same_rows(
        lake.enriched.read(["lhr-CDG"]), quotes.filter("origin = 'lhr'").drop("economy")
    )
    assert len(lake.enriched.read().inputFiles()) == len(
        lake.verified.read().inputFiles()
    )
    with pytest.raises(FileExistsError):
        lake.verified.create(quotes)


def test_merge_aborts_when_input_changes_between_reads(lake, quotes):
    lake.verified.create(quotes)
    with pytest.raises(RuntimeError, match="changed while"):
        lake.verified.merge(
            quotes.filter("origin = 'LHR'"),
            lambda existing_df, updates_df: quotes.limit(6),
        )
    assert_same_rows(lake.verified.read(), quotes)


def test_append_rejects_schema_mismatch(lake, quotes):
    with pytest.raises(FileNotFoundError):
        lake.verified.read()
    lake.verified.append(quotes.limit(0))
    assert lake.verified.read().dtypes == quotes.dtypes
    with pytest.raises(ValueError, match="has columns"):
        lake.verified.append(quotes.drop("economy"))


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_schema_evolution_reads_new_columns_as_null_in_older_files(
    spark, tmp_path, quotes, fmt
):
    table = AppendOnlyTable(spark, str(tmp_path), fmt)
    table.append_evolving(quotes.filter("quote_id = 1").select("quote_id", "economy"))
    files_before = set(table.read().inputFiles())
    table.append_evolving(
        quotes.filter("quote_id = 2").select("business", "economy", "quote_id")
    )
    assert collect_sorted_rows(table.read(), "quote_id", "economy", "business") == [
        (1, "50.00", None),
        (2, "50.00", "250.00"),
    ]
    assert files_before < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="economy"):
        table.append_evolving(quotes.select(F.col("origin").alias("economy")))


def test_uncommitted_version_is_never_read(spark, tmp_path, quotes):
    versions = VersionedFolder(spark, str(tmp_path))
    versions.write(quotes)
    with pytest.raises(Stop), versions.new() as version:
        quotes.limit(1).write.parquet(version.path)
        raise Stop
    assert_same_rows(versions.read(), quotes)
    versions.write(quotes.limit(2))
    assert read_table(spark, str(tmp_path)).count() == 2


def test_existing_departures_are_never_updated(spark, lake):
    append_new_departures(
        lake.verified,
        make_table(
            spark, "fare_quotes", [{"fetched_at": "2025-02-01"}, {"economy": 7}]
        ),
    )
    incoming_rows = [
        {"fetched_at": "2024-01-01", "economy": 8},
        {"departure_date": None, "economy": 9},
    ]
    for _ in range(2):
        append_new_departures(
            lake.verified, make_table(spark, "fare_quotes", incoming_rows)
        )
    assert collect_sorted_rows(lake.verified.read(), "departure_date", "economy") == [
        (None, "9.00"),
        ("2024-07-10", "7.00"),
    ]


def test_current_fares_keep_latest_quote_regardless_of_load_order(spark, lake):
    quote_rows = [
        {"fetched_at": "2025-01-01"},
        {"fetched_at": "2025-03-01"},
        {"fetched_at": "2025-03-01", "economy": None},
        {"origin": None},
    ]
    quotes_df = make_table(spark, "fare_quotes", quote_rows)
    for quote_ids in ([3, 4], [1], [2, 4]):
        merge_latest_quotes(lake, quotes_df.filter(F.col("quote_id").isin(quote_ids)))
    [current] = lake.current_fares.read().collect()
    assert (current.quote_id, current.economy, str(current.first_fetched_at)) == (
        3,
        None,
        "2025-01-01 00:00:00",
    )
    assert collect_sorted_rows(lake.keyless_quotes.read(), "quote_id") == [(4,)]


def test_scratch_data_is_written_to_checkpoint_dir_and_cleaned_up(spark, quotes):
    with scratch_folder(spark) as scratch_dir:
        assert scratch_dir.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert_same_rows(materialize(quotes, scratch_dir), quotes)
    assert not scratch_dir.exists() and get_checkpoint_folder(spark).exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
