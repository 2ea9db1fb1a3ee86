"""Price forecasts at fixed horizons before departure, and the deal verdicts derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null, first_matching_reason
from fareloom.functions.dates import date_parts, lead_days, month_start, nearest_horizon
from fareloom.functions.money import clip, deal_verdict, mean_from_sum, relative_change
from fareloom.models.forest import FareModels
from fareloom.operators.cleansing import ticket_validation_checks
from fareloom.operators.history import (
    pooled_mean,
    aggregate_price_totals,
    get_price_history,
)
from fareloom.operators.holidays import with_holiday_flag
from fareloom.operators.joins import broadcast_by_row_count, join_by_key
from fareloom.schema import FARE_CLASSES, HORIZONS, ROUTE_CLASS, ROUTE_CLASS_MONTH
from fareloom.sources.lookups import Lookups

CURVE_KEY = ("fare_class", "dep_month", "day_of_week", "holiday_flag")


@dataclass(frozen=True)
class ForecastRules:
    """Settings for converting a predicted change into a price.

    The holiday flag is also a model feature, so with an adjustment of 0 any holiday effect comes
    from the model alone. ``optimal`` selects the horizon used for the optimal price: the
    ``cheapest`` one, or the one ``nearest`` to the ticket's lead time.
    """

    horizons: Sequence[int] = HORIZONS
    holiday_adjustment: float = 0.1
    lowest_change: float = -0.5
    highest_change: float = 0.5
    optimal: Literal["cheapest", "nearest"] = "cheapest"

    def increase(self, change: Column) -> Column:
        """Add the holiday adjustment to ``change`` and clip the result to the configured bounds."""
        return clip(
            change + self.holiday_adjustment * F.col("holiday_flag"),
            self.lowest_change,
            self.highest_change,
        )


@dataclass(frozen=True)
class Forecaster:
    """Forecasts prices and scores batch or streaming tickets by joining them to two lookup tables.

    ``changes`` holds precomputed predictions for the 672 ``CURVE_KEY`` combinations, and ``base_prices``
    holds the base price per route, class and calendar month. No model inference runs per ticket.
    """

    changes: DataFrame
    base_prices: DataFrame
    lookups: Lookups
    rules: ForecastRules = ForecastRules()

    @classmethod
    def of(
        cls,
        models: FareModels,
        lookups: Lookups,
        rules: ForecastRules = ForecastRules(),
    ) -> "Forecaster":
        if models.base_prices is None:
            raise ValueError("the models come without base prices; train them again")
        changes = build_forecast_curves(models.base_prices.sparkSession, models, rules)
        return cls(changes, broadcast_by_row_count(models.base_prices), lookups, rules)

    def curves(self, tickets: DataFrame) -> DataFrame:
        """Return one forecast row per horizon for each ticket that can be scored."""
        return (
            self._matched(tickets)
            .filter(F.isnull("reason"))
            .select(
                "request_id",
                "fare_class",
                "holiday_flag",
                "base_price",
                F.inline("curve"),
            )
            .select(
                "request_id",
                "horizon_days",
                "fare_class",
                "holiday_flag",
                "base_price",
                "predicted_change",
                "forecasted_increase",
                _apply_pct_change(F.col("forecasted_increase")).alias(
                    "predicted_price"
                ),
            )
        )

    def verdicts(self, tickets: DataFrame) -> DataFrame:
        """Add ``optimal_price``, its components and the ``verdict``, or a ``reason`` if the ticket cannot be scored."""
        if self.rules.optimal == "nearest":
            ticket_horizon = nearest_horizon(lead_days(), self.rules.horizons)
            best_point = F.get(
                F.filter(
                    "curve", lambda point: point["horizon_days"] == ticket_horizon
                ),
                0,
            )
        else:
            best_point = F.col("cheapest")
        optimal_price = _apply_pct_change(best_point["forecasted_increase"])
        output_exprs = {
            "base_price": F.col("base_price"),
            "holiday_flag": F.col("holiday_flag"),
            "predicted_change": best_point["predicted_change"],
            "optimal_price": optimal_price,
            "best_horizon": best_point["horizon_days"],
            "verdict": deal_verdict(F.col("price"), optimal_price),
        }
        output_columns = (
            F.when(F.isnull("reason"), value).alias(name)
            for name, value in output_exprs.items()
        )
        return self._matched(tickets).select(
            *tickets.columns, "reason", *output_columns
        )

    def _matched(self, tickets: DataFrame) -> DataFrame:
        enriched = with_holiday_flag(tickets, self.lookups).withColumns(date_parts())
        join_key = [*ROUTE_CLASS, "dep_month"]
        with_base_price = join_by_key(
            enriched, self.base_prices.select(*join_key, "base_price"), join_key
        )
        checks = ticket_validation_checks() | {"no_history": F.isnull("base_price")}
        forecast = with_base_price.join(
            F.broadcast(self.changes), list(CURVE_KEY), "left"
        )
        return forecast.withColumn("reason", first_matching_reason(checks))


def build_forecast_curves(
    spark: SparkSession, models: FareModels, rules: ForecastRules
) -> DataFrame:
    """Build the forecast ``curve`` and its ``cheapest`` point for each class, month, weekday and holiday flag.

    Returns 4 x 12 x 7 x 2 = 672 rows. Ties for the cheapest point are broken by the smallest horizon.
    """
    dimensions = {
        "fare_class": list(FARE_CLASSES),
        "dep_month": list(range(1, 13)),
        "day_of_week": list(range(1, 8)),
        "holiday_flag": [0, 1],
        "days_until_departure": list(rules.horizons),
    }
    grid = spark.range(0, 1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(values)))
    point = F.struct(
        rules.increase(F.col("predicted_change")).alias("forecasted_increase"),
        F.col("days_until_departure").alias("horizon_days"),
        "predicted_change",
    )
    predictions = models.predict_or_zero(grid)
    curves = predictions.groupBy(*CURVE_KEY).agg(
        F.sort_array(F.collect_list(point)).alias("curve")
    )
    return curves.withColumn("cheapest", F.get("curve", 0))


def expand_horizons(
    tickets: DataFrame, lookups: Lookups, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Explode each ticket that has a departure date into one row per horizon.

    Each row has the horizon's date, whether it is on or after the booking date, and the features.
    """
    enriched = with_holiday_flag(
        tickets.filter(all_not_null("departure_date")), lookups
    ).withColumns(date_parts())
    window_date = F.date_sub("departure_date", "horizon_days")
    return enriched.withColumn("horizon_days", F.explode(F.lit(list(horizons)))).select(
        "request_id",
        "horizon_days",
        window_date.alias("window_date"),
        (window_date >= F.col("booking_date")).alias("still_ahead"),
        "dep_month",
        "day_of_week",
        "holiday_flag",
    )


def observed_optimal_prices(
    observations: DataFrame, lookups: Lookups, rules: ForecastRules = ForecastRules()
) -> DataFrame:
    """Apply the forecast formula to each observation's actual deviation instead of a predicted one."""
    history = get_price_history(observations).withColumn("month_start", month_start())
    monthly_means = aggregate_price_totals(history, *ROUTE_CLASS_MONTH).select(
        *ROUTE_CLASS_MONTH,
        mean_from_sum(F.col("price_total") * 100, F.col("observations")).alias(
            "mean_cents"
        ),
        pooled_mean(*ROUTE_CLASS, F.month("month_start")).alias("base_price"),
    )
    change = relative_change(F.col("price"), F.col("mean_cents"))
    return with_holiday_flag(
        join_by_key(history, monthly_means, ROUTE_CLASS_MONTH), lookups
    ).select(
        "observation_id",
        change.alias("pct_change"),
        "holiday_flag",
        rules.increase(change).alias("forecasted_increase"),
        "base_price",
        _apply_pct_change(rules.increase(change)).alias("optimal_price"),
    )


def _apply_pct_change(pct_change: Column) -> Column:
    return F.col("base_price") * (1 + pct_change)
