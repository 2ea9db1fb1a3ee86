"""DuckDB SQL equivalents of the queries in ``fareloom.plans.features``."""

from fareloom.plans.shared_sql import (
    CLASSES,
    MONTHLY_WINDOW,
    PRICED_CTE,
    TICKETS_CTE,
    holiday_enrichment_cte,
)

_FEATURES_CTE = """features AS (
    SELECT *, CAST(departure_date - booking_date AS INTEGER) AS days_until_departure,
        CAST(month(departure_date) AS INTEGER) AS dep_month,
        CAST(dayofweek(departure_date) + 1 AS INTEGER) AS day_of_week,
        CAST(year(departure_date) AS INTEGER) AS dep_year, is_holiday_route AS holiday_flag
    FROM enriched
)"""

_OBSERVED_FEATURES_CTE = f"{holiday_enrichment_cte('(SELECT DISTINCT * FROM fare_observations)')}, {_FEATURES_CTE}"

TRIP_FEATURES = f"""
WITH {PRICED_CTE}, {_OBSERVED_FEATURES_CTE},
    labels AS (SELECT observation_id, price / avg(price) OVER ({MONTHLY_WINDOW}) - 1 AS pct_change FROM priced)
SELECT observation_id, fare_class, days_until_departure, dep_month, day_of_week, dep_year, holiday_flag, pct_change
FROM features LEFT JOIN labels USING (observation_id)
"""


def _impute_and_centre_sql(feature: str) -> str:
    mean = f"avg({feature}) FILTER (dep_year < 2024) OVER (PARTITION BY fare_class)"
    return f"coalesce({feature}, {mean}) - {mean} AS centred_{feature}"


def _scale_feature_sql(feature: str) -> str:
    stddev = f"stddev_pop(centred_{feature}) FILTER (is_train) OVER (PARTITION BY fare_class)"
    return f"centred_{feature} / coalesce(nullif({stddev}, 0), 1)"


IMPUTE_AND_SCALE_FEATURES = f"""
WITH {_OBSERVED_FEATURES_CTE}, centred AS (
    SELECT observation_id, fare_class, coalesce(dep_year < 2024, false) AS is_train, {_impute_and_centre_sql("days_until_departure")},
        {_impute_and_centre_sql("dep_month")}, {_impute_and_centre_sql("day_of_week")}, {_impute_and_centre_sql("holiday_flag")}
    FROM features WHERE fare_class IN {CLASSES}
)
SELECT observation_id, fare_class, is_train, {_scale_feature_sql("days_until_departure")} AS scaled_days,
    {_scale_feature_sql("dep_month")} AS scaled_month, {_scale_feature_sql("day_of_week")} AS scaled_day_of_week,
    {_scale_feature_sql("holiday_flag")} AS scaled_holiday_flag
FROM centred
"""

EXPAND_REQUEST_HORIZONS = f"""
WITH {TICKETS_CTE}, {holiday_enrichment_cte("tickets")}, {_FEATURES_CTE},
    windows AS (SELECT *, unnest([0, 15, 45, 60, 90]) AS horizon_days FROM features WHERE departure_date IS NOT NULL)
SELECT request_id, horizon_days, departure_date - horizon_days AS window_date,
    window_date >= booking_date AS still_ahead,
    dep_month, day_of_week, holiday_flag
FROM windows
"""

OPTIMAL_PRICE_HISTORY = f"""
WITH {PRICED_CTE}, {holiday_enrichment_cte("priced")}, changes AS (
    SELECT observation_id, price / avg(price) OVER ({MONTHLY_WINDOW}) - 1 AS pct_change, is_holiday_route AS holiday_flag,
        avg(price) OVER (PARTITION BY origin, destination, fare_class, month(departure_date)) AS base_price
    FROM enriched
)
SELECT observation_id, pct_change, holiday_flag,
    least(greatest(pct_change + 0.1 * holiday_flag, -0.5), 0.5) AS forecasted_increase, base_price,
    base_price * (1 + forecasted_increase) AS optimal_price
FROM changes
"""
