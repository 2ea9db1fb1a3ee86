"""Properties that only matter on a cluster: what plans scan, shuffle and broadcast, and how hot keys are spread."""

import re

import pytest
from pyspark.sql import functions as F

from fareloom.operators import joins, skew
from fareloom.operators.connections import find_cheaper_connections, find_cheapest_paths
from fareloom.operators.history import base_price_lookup
from fareloom.operators.holidays import enrich_holidays
from fareloom.operators.ordered import with_min_as_of
from fareloom.operators.responses import parse_lines
from fareloom.operators.tickets import lookup_market_prices
from fareloom.plans import (
    features,
    forecasts,
    holidays,
    prices,
    quality,
    silver,
    streams,
    tickets,
)
from fareloom.schema import FARES
from tests.support import (
    Stop,
    assert_same_rows,
    get_final_plan,
    make_table,
    collect_sorted_rows,
    run_sql,
    sql_of,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def lopsided(spark):
    """A third of the rows have the key 0."""
    return spark.range(0, 300_000, numPartitions=16).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 1000).otherwise(0)
    )


def test_enrichment_reads_three_columns_and_needs_no_shuffle_or_python(
    spark, small, settings
):
    settings(NO_AUTOMATIC_BROADCAST)
    plan = get_final_plan(holidays.holiday_departures(spark, small.folder))
    assert (
        "ReadSchema: struct<origin:string,destination:string,departure_date:date>"
        in plan
    )
    assert plan.count("BroadcastHashJoin") == 4
    assert "ShuffleQueryStage" not in plan and "Python" not in plan


def test_a_lookup_over_the_limit_is_not_broadcast(small, settings, monkeypatch):
    expected = enrich_holidays(small.quotes, small.lookups).toArrow()
    settings(NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    enriched = enrich_holidays(small.quotes, small.lookups)
    assert "Broadcast" not in get_final_plan(enriched)
    assert_same_rows(enriched, expected)


def test_flattening_needs_no_shuffle_and_parses_each_line_once(spark, small):
    assert "Exchange" not in get_final_plan(
        silver.flatten_responses(spark, small.folder)
    )
    plan = get_final_plan(
        parse_lines(small.table("bronze_lines")).filter(
            "is_response AND reason IS NULL"
        )
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def test_history_filters_reach_the_scan(spark, small, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    scan = re.search(
        "FileScan.*", get_final_plan(prices.monthly_average_fare(spark, small.folder))
    ).group()
    assert "GreaterThan(price,0" in scan and "IsNotNull(fare_class)" in scan
    assert "booking_date" not in scan and "received_at" not in scan


@pytest.mark.parametrize(
    "query",
    [
        prices.fare_pct_change,
        prices.robust_base_prices,
        quality.error_fare_outliers,
        tickets.request_price_percentile,
    ],
    ids=lambda query: query.__name__,
)
def test_without_large_groups_the_history_is_shuffled_once(spark, medium, query):
    assert get_final_plan(query(spark, medium.folder)).count("ShuffleQueryStage") == 1


@pytest.mark.parametrize(
    "query",
    [
        prices.fare_pct_change,
        prices.booking_curve,
        quality.error_fare_outliers,
        tickets.request_price_percentile,
        tickets.request_market_price,
        features.trip_features,
        streams.stream_price_drop_alerts,
    ],
    ids=lambda query: query.__name__,
)
def test_large_groups_get_the_same_results(spark, awkward, settings, query):
    settings({skew.LARGE_GROUP_SETTING: 3})
    assert_same_rows(
        query(spark, awkward.folder), run_sql(sql_of(query), awkward.folder)
    )


def test_market_prices_take_one_shuffle_besides_that_of_the_tickets(spark, medium):
    plan = get_final_plan(tickets.request_market_price(spark, medium.folder))
    assert plan.count("ShuffleQueryStage") == 2 and "Join" not in plan


@pytest.mark.parametrize("large_group_rows", [1, 1000], ids=["large", "small"])
def test_market_prices_with_nulls_ties_copies_and_no_rows(
    spark, settings, large_group_rows
):
    settings({skew.LARGE_GROUP_SETTING: large_group_rows})
    odd = [{"price": None}, {"origin": None}, {"booking_date": None}]
    other_days = [
        {"booking_date": "2024-06-24"},
        {"booking_date": "2024-06-27", "price": 50},
    ]
    asked = make_table(
        spark, "deal_requests", [*odd, *other_days, *[{"request_id": 6}] * 2]
    )
    tied = [{"observation_id": number} for number in (7, 6, 6)]
    offered = make_table(
        spark, "fare_observations", [*odd, {"price": 0}, {"price": 120}, *tied]
    )
    assert collect_sorted_rows(lookup_market_prices(asked, offered)) == [
        (1, 6, "100.00", 0, None),
        *((number, None, None, None, None) for number in (2, 3, 4)),
        (5, 6, "100.00", 2, True),
        (6, 6, "100.00", 0, False),
    ]
    assert (
        collect_sorted_rows(
            lookup_market_prices(asked, offered.limit(0)), "market_price"
        )
        == [(None,)] * 6
    )
    assert lookup_market_prices(asked.limit(0), offered).isEmpty()


@pytest.mark.parametrize("after", [False, True])
def test_a_sparse_lookup_still_reduces_its_hot_key_and_gives_the_same_answers(
    lopsided, after
):
    rows = lopsided.withColumn("day", F.pmod(F.hash("id"), F.lit(40)))
    probes = rows.filter("id % 97 = 0").selectExpr(
        "id", "nullif(key, 1) AS key", "nullif(day, 20) AS day"
    )
    events = rows.withColumnRenamed("id", "lowest")
    answered = with_min_as_of(
        probes, events, ["key"], "day", "lowest", after, sparse=True
    )
    assert get_final_plan(answered).count("partial_min(lowest") == 1
    assert_same_rows(
        answered, with_min_as_of(probes, events, ["key"], "day", "lowest", after)
    )


def test_a_hot_key_is_kept_out_of_the_partitioned_rows(lopsided):
    groups = skew.split_by_group_size(lopsided, ["key"])
    assert groups.large_count == 1 and groups.small.filter("key = 0").isEmpty()
    assert groups.small.count() + groups.large.count() == 300_000


def test_too_many_large_groups_are_neither_listed_nor_broadcast(
    lopsided, settings, monkeypatch
):
    settings({skew.LARGE_GROUP_SETTING: 10, **NO_AUTOMATIC_BROADCAST})
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 20)
    sized = skew.distinct_with_group_totals(lopsided, ["key"], {"count": F.count("*")})
    plan = get_final_plan(sized)
    assert "Broadcast" not in plan and "Window" not in plan
    assert_same_rows(
        sized.select("key", "count").distinct(), lopsided.groupBy("key").count()
    )


def test_a_join_to_an_aggregate_splits_its_hot_partition(lopsided, settings):
    settings(
        {
            **NO_AUTOMATIC_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    assert "skew=true" in get_final_plan(
        joins.join_by_key(lopsided, lopsided.groupBy("key").count(), ["key"])
    )


def test_a_hub_does_not_pair_all_its_arrivals_and_departures(spark):
    """Each spoke has a cheap leg to and from the hub and a dear one to the next. All pairs would be 2.5 billion."""
    legs = "struct(string(id), 'hub', 10), struct('hub', string(id), 10), struct(string(id), string(id + 1), 50)"
    fares = spark.range(50_000).selectExpr(
        f"inline(array({legs})) AS (origin, destination, price)",
        "DATE '2024-07-10' AS departure_date",
        "'EUR' AS currency_code",
        "'Economy' AS fare_class",
    )
    one_stop = find_cheaper_connections(fares.withColumnRenamed("price", "economy"))
    assert one_stop.filter("via_airport = 'hub' AND saving = 30").count() == 49_999
    assert (
        find_cheapest_paths(fares).filter("legs = 2 AND best_fare = 20").count()
        == 49_999
    )


def count_rows_per_partition(rows) -> list[int]:
    return [
        count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("count", [1_000_000, 4_000_000])
def test_the_rows_of_a_task_do_not_grow_with_the_input(spark, settings, count):
    settings({"spark.sql.shuffle.partitions": 2})
    groups = skew.split_by_group_size(
        spark.range(count).select((F.col("id") % 50_000).alias("key")), ["key"]
    )
    sizes = count_rows_per_partition(groups.small)
    assert sum(sizes) == count and max(sizes) < 300_000


def test_a_group_that_alone_overfills_a_task_is_large(spark, settings):
    settings({"spark.sql.shuffle.partitions": 2})
    rows = spark.range(1_000_000).select(
        F.when(F.col("id") >= 400_000, F.col("id") % 1000).alias("key")
    )
    groups = skew.split_by_group_size(rows, ["key"])
    assert (groups.large_count, groups.large.count(), groups.small.count()) == (
        1,
        400_000,
        600_000,
    )


def make_duplicated_observations(spark, origin: str):
    """40,000 July prices of 10 and 30. Those of 10 are delivered twice."""
    numbers = spark.range(60_000).selectExpr("id % 40000 AS observation_id")
    return numbers.selectExpr(
        "observation_id",
        f"string({origin}) AS origin",
        "'BBB' AS destination",
        "DATE '2024-07-10' AS departure_date",
        "'Economy' AS fare_class",
        "CAST(IF(observation_id < 20000, 10, 30) AS decimal(12,2)) AS price",
    )


def test_base_prices_are_totalled_in_tasks_of_bounded_size(spark, settings):
    settings({"spark.sql.shuffle.partitions": 2, skew.TASK_ROWS_SETTING: 4000})
    lookup = base_price_lookup(
        make_duplicated_observations(spark, "observation_id % 1000")
    )
    sizes = [
        size
        for _, size in lookup.groupBy(F.spark_partition_id())
        .sum("observations")
        .collect()
    ]
    assert sum(sizes) == 40_000 and max(sizes) < 6000


def test_a_busy_route_gets_the_same_base_prices_as_the_others(spark, settings):
    settings({skew.LARGE_GROUP_SETTING: 1000})
    lookup = base_price_lookup(
        make_duplicated_observations(spark, "least(observation_id % 100, 1)")
    )
    assert sorted(
        lookup.select("origin", "dep_month", "observations", "base_price").collect()
    ) == [
        (origin, month, rows if month == 7 else 0, 20)
        for origin, rows in (("0", 400), ("1", 39_600))
        for month in range(1, 13)
    ]


def make_duplicated_quotes(spark, origin: str):
    """40,000 different quotes of one departure day, a tenth of them without a currency. Half are delivered twice."""
    numbers = spark.range(60_000).selectExpr("id % 40000 AS quote_id")
    return numbers.selectExpr(
        f"string({origin}) AS origin",
        "'BBB' AS destination",
        "DATE '2024-07-10' AS departure_date",
        "IF(quote_id % 10 > 0, 'EUR', NULL) AS currency_code",
        "true AS one_way",
        *(f"CAST(quote_id AS decimal(12,2)) AS {fare}" for fare in FARES),
    )


def test_no_rows_give_no_groups(spark):
    groups = skew.split_by_group_size(spark.range(10).filter("id < 0"), ["id"])
    assert (groups.large_count, groups.large.count(), groups.small.count()) == (0, 0, 0)


@pytest.mark.parametrize(
    "query",
    [
        quality.error_fare_outliers,
        tickets.request_price_percentile,
        forecasts.train_from_flight_fact,
        forecasts.fare_feature_importance,
        forecasts.predict_with_saved_models,
        forecasts.train_fare_models,
        forecasts.backtest_fare_models,
        forecasts.tune_fare_models,
        prices.booking_curve,
        features.trip_features,
        prices.robust_base_prices,
        forecasts.forecast_price_curves,
        forecasts.score_deal_requests,
        forecasts.score_deal_requests_nearest,
        streams.stream_score_deal_requests,
    ],
    ids=lambda query: query.__name__,
)
def test_whole_groups_are_dealt_to_tasks_of_bounded_size(
    spark, medium, settings, monkeypatch, query
):
    settings({"spark.sql.shuffle.partitions": 2, "spark.fareloom.taskRows": 2000})
    sizes = []

    def measure_and_stop(small, *_):
        sizes.extend(count_rows_per_partition(small))
        raise Stop

    monkeypatch.setattr(skew, "Groups", measure_and_stop)
    with pytest.raises(Stop):
        query(spark, medium.folder)
    assert sum(sizes) > 20_000 and max(sizes) < 6000
