"""Recommendations for requested tickets, based only on observed prices."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import sketches, tickets
from fareloom.sources.inputs import Inputs


def baseline_deal_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deal verdicts from historical mean prices, as a fallback and baseline for the models."""
    data = Inputs(spark, data_dir)
    return tickets.historical_verdicts(data.requests, data.observations)


def request_market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticket with the latest price for the same trip as of its booking date."""
    data = Inputs(spark, data_dir)
    return tickets.lookup_market_prices(data.requests, data.observations)


def request_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's percentile rank among all observed prices for its route and class."""
    data = Inputs(spark, data_dir)
    return tickets.price_percentiles(data.requests, data.observations)


def flexible_date_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a cheaper departure within three days of each ticket's date, omitting tickets with no match."""
    data = Inputs(spark, data_dir)
    return tickets.find_cheaper_nearby_dates(data.requests, data.quotes)


def approx_top_requested_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently requested routes, to decide which to poll more often."""
    return sketches.find_frequent_routes(Inputs(spark, data_dir).requests)
