"""Feature engineering queries for model training and forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.jobs.lake import Lake
from fareloom.jobs.training import build_feature_table
from fareloom.models import features, forecast
from fareloom.operators.cleansing import deduplicate_tickets
from fareloom.schema import TRIP
from fareloom.sources.inputs import Inputs


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table with each observation's lead time, date parts, holiday flag and label."""
    inputs = Inputs(spark, data_dir)
    return build_feature_table(Lake.new(spark), inputs.observations, inputs.lookups)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observation to the train or test set using a deterministic 80/20 split."""
    observations = Inputs(spark, data_dir).observations
    return features.with_data_split(
        observations.select("observation_id", "fare_class").distinct()
    )


def impute_and_scale_features(
    spark: SparkSession, data_dir: str, first_test_year: int = 2024
) -> DataFrame:
    """Impute and standardise features using only statistics from departures before ``first_test_year``."""
    inputs = Inputs(spark, data_dir)
    features_df = features.with_trip_features(
        inputs.observations.select("observation_id", *TRIP, "booking_date").distinct(),
        inputs.lookups,
    ).withColumn("is_train", (F.col("dep_year") < first_test_year).eqNullSafe(True))
    scaled_df = features.standardize_features(features_df, F.col("is_train"))
    return scaled_df.select(
        "observation_id", "fare_class", "is_train", *features.SCALED_FEATURES.values()
    )


def expand_request_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each request into five forecast horizons, each with its booking date and features."""
    inputs = Inputs(spark, data_dir)
    return forecast.expand_horizons(
        deduplicate_tickets(inputs.requests), inputs.lookups
    )


def optimal_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the forecast formula to every observed price."""
    inputs = Inputs(spark, data_dir)
    return forecast.observed_optimal_prices(inputs.observations, inputs.lookups)
