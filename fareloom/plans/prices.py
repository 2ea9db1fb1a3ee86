"""Queries for price levels and trends in the fare history."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs.lake import Lake
from fareloom.models.fare_index import fit_fare_index
from fareloom.operators import (
    connections,
    history,
    outliers,
    round_trips,
    sketches,
    trends,
)
from fareloom.sources.inputs import Inputs


def monthly_average_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and its spread for each route, fare class and departure month."""
    return history.monthly_averages(Inputs(spark, data_dir).observations)


def fare_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative deviation of each quote's four fares from the route's monthly averages."""
    return history.quote_deviations(Inputs(spark, data_dir).quotes)


def base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast base price for each route, fare class and calendar month."""
    return history.base_price_lookup(Inputs(spark, data_dir).observations)


def robust_base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per route and fare class after iteratively trimming all outliers."""
    return outliers.compute_trimmed_means(Inputs(spark, data_dir).observations)


def lowest_fares_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the lowest price per route and date by fare class, and add the business-to-economy price ratio."""
    return trends.lowest_fares_by_class(Inputs(spark, data_dir).observations)


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed prices by days before departure, and identify the cheapest time to book."""
    return trends.observed_booking_curve(Inputs(spark, data_dir).observations)


def cheapest_departure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest departure dates for each route, fare class and month."""
    return trends.find_cheapest_days(Inputs(spark, data_dir).observations)


def year_over_year_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly fares with the same month in the previous recorded year and in 2019."""
    return trends.yearly_comparison(Inputs(spark, data_dir).observations)


def rolling_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 28-day rolling averages of the lowest fare per departure date."""
    return trends.rolling_min_price_averages(Inputs(spark, data_dir).observations)


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's prices with validity periods, for point-in-time lookups by booking date."""
    return trends.price_validity_periods(Inputs(spark, data_dir).observations)


def one_stop_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes and dates where two economy tickets via a connecting airport cost less than the direct fare."""
    return connections.find_cheaper_connections(Inputs(spark, data_dir).quotes)


def cheapest_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each outbound fare with its cheapest return within four weeks, and identify each month's cheapest pair."""
    return round_trips.find_cheapest_round_trips(Inputs(spark, data_dir).quotes)


def cheapest_route_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest path for each route and month, allowing any number of economy legs."""
    return connections.find_cheapest_paths(Inputs(spark, data_dir).observations)


def network_fare_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's monthly price with the fitted value from its price level and the network fare index."""
    return fit_fare_index(Inputs(spark, data_dir).observations)


def approx_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles for each route and fare class."""
    return sketches.fare_quartiles(Inputs(spark, data_dir).observations)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route and trip counts per month, per year and overall from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_trip_sketches(
        Inputs(spark, data_dir).observations
    )
    return sketches.distinct_trips_by_period(
        Lake.new(spark).trip_sketches.write(monthly_sketches)
    )
