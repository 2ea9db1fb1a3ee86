"""DuckDB SQL equivalents of the ``fareloom.plans.forecasts`` output columns that do not depend on a fitted model."""

from fareloom.plans.shared_sql import (
    CLASSES,
    DATED_CTE,
    FARES,
    MONTHLY_WINDOW,
    PRICED_CTE,
    QUOTE_FIELDS,
    TICKETS_CTE,
    TRIP,
    holiday_enrichment_cte,
)

_LABELS_CTE = f"""{PRICED_CTE}, labels AS (
    SELECT *, price / avg(price) OVER ({MONTHLY_WINDOW}) - 1 AS pct_change, year(departure_date) AS dep_year
    FROM priced WHERE fare_class IN {CLASSES}
)"""


def _validated_tickets_cte(history_relation: str) -> str:
    return f"""{PRICED_CTE}, {TICKETS_CTE}, {holiday_enrichment_cte("tickets")}, based AS (
        SELECT t.*, (
            SELECT coalesce(avg(price) FILTER (month(departure_date) = month(t.departure_date)), avg(price))
            FROM {history_relation} WHERE origin = t.origin AND destination = t.destination AND fare_class = t.fare_class
        ) AS base_price
        FROM enriched t
    ), checked AS (
        SELECT *, CASE
            WHEN origin IS NULL OR destination IS NULL OR fare_class IS NULL OR booking_date IS NULL
                OR departure_date IS NULL OR price IS NULL THEN 'missing_field'
            WHEN price <= 0 THEN 'bad_price' WHEN booking_date > departure_date THEN 'booked_after_departure'
            WHEN fare_class NOT IN {CLASSES} THEN 'unknown_class'
            WHEN base_price IS NULL THEN 'no_history' END AS reason
        FROM based
    )"""


TRAINING_LABELS = (
    f"WITH {_LABELS_CTE} SELECT observation_id, fare_class, pct_change FROM labels"
)

REQUEST_FEATURES = f"""
WITH {TICKETS_CTE}, {holiday_enrichment_cte("tickets")}
SELECT request_id, fare_class, CAST(departure_date - booking_date AS INTEGER) AS days_until_departure,
    CAST(month(departure_date) AS INTEGER) AS dep_month, CAST(dayofweek(departure_date) + 1 AS INTEGER) AS day_of_week,
    is_holiday_route AS holiday_flag
FROM enriched
"""

FORECAST_WINDOWS = f"""
WITH {_validated_tickets_cte("priced")}
SELECT request_id, unnest([0, 15, 45, 60, 90]) AS horizon_days, fare_class, is_holiday_route AS holiday_flag, base_price
FROM checked WHERE reason IS NULL
"""

REQUEST_REASONS = f"""
WITH {_validated_tickets_cte("priced")}
SELECT request_id, price, reason, CASE WHEN reason IS NULL THEN base_price END AS base_price FROM checked
"""

LATER_PRICES = f"""
WITH {_validated_tickets_cte("(SELECT * FROM priced WHERE year(departure_date) < 2024)")}
SELECT request_id, price, (
    SELECT min(price) FROM priced WHERE origin = t.origin AND destination = t.destination AND fare_class = t.fare_class
        AND departure_date = t.departure_date AND booking_date > t.booking_date AND booking_date <= departure_date
) AS later_price
FROM checked t WHERE reason IS NULL AND year(departure_date) = 2024
"""

BASELINE_ERRORS = f"""
WITH {_LABELS_CTE}, trained AS (
    SELECT fare_class, test_year, count(*) AS train_rows, avg(pct_change) AS guess
    FROM (SELECT *, unnest([2023, 2024]) AS test_year FROM labels) WHERE dep_year < test_year GROUP BY ALL
)
SELECT fare_class, test_year, train_rows, count(*) AS test_rows, avg(abs(pct_change - guess)) AS baseline_mae,
    sqrt(avg(pow(pct_change - guess, 2))) AS baseline_rmse
FROM trained JOIN labels USING (fare_class) WHERE dep_year = test_year GROUP BY ALL
"""

VALIDATION_BASELINES = f"""
WITH {_LABELS_CTE}, trained AS (SELECT fare_class, avg(pct_change) AS guess FROM labels WHERE dep_year < 2024 GROUP BY ALL)
SELECT fare_class, unnest([3, 5, 8]) AS max_depth, count(*) AS validation_rows,
    avg(abs(pct_change - guess)) AS baseline_mae
FROM trained JOIN labels USING (fare_class) WHERE dep_year >= 2024 GROUP BY fare_class
"""

ROUTE_PROFILES = f"""
WITH {DATED_CTE}, changes AS (SELECT *, price / avg(price) OVER ({MONTHLY_WINDOW}) - 1 AS change FROM dated)
SELECT origin, destination,
    {", ".join(f"avg(change) FILTER (horizon_days = {days}) AS change_{days}" for days in (0, 15, 45, 60, 90))}
FROM changes GROUP BY ALL HAVING count(DISTINCT horizon_days) = 5
"""

_FACT_SUBQUERY = f"(SELECT DISTINCT {QUOTE_FIELDS} FROM fare_quotes)"

FACT_LABELS = f"""
WITH {holiday_enrichment_cte(_FACT_SUBQUERY)}, fares AS (
    SELECT *, unnest(list_value{CLASSES}) AS fare_class, unnest([{FARES}]) AS price FROM enriched
)
SELECT {TRIP}, price, CAST(departure_date - DATE '2019-01-01' AS INTEGER) AS days_until_departure,
    is_holiday_route AS holiday_flag, price / avg(price) OVER ({MONTHLY_WINDOW}) - 1 AS pct_change
FROM fares WHERE price > 0 AND origin IS NOT NULL AND destination IS NOT NULL AND departure_date IS NOT NULL
"""

# Observations are unioned with the requests and identified by a null submit_year.
REQUEST_FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT DISTINCT *, CAST(year(submitted_at) AS INTEGER) AS submit_year FROM deal_requests
    UNION ALL SELECT DISTINCT *, NULL FROM fare_observations
), {holiday_enrichment_cte("sides")}, binned AS (
    SELECT fare_class, submit_year,
        unnest(['days_until_departure', 'month', 'day_of_week', 'holiday_flag']) AS feature,
        unnest([5, 12, 7, 2]) AS bins,
        unnest([len([edge FOR edge IN [7, 30, 52, 75] IF departure_date - booking_date > edge]),
            month(departure_date) - 1, dayofweek(departure_date), is_holiday_route]) AS own_bin
    FROM enriched WHERE price > 0 AND booking_date <= departure_date AND fare_class IN {CLASSES}
        AND origin IS NOT NULL AND destination IS NOT NULL
), shares AS (
    SELECT fare_class, submit_year, feature, bin, count(*) AS total,
        (count(*) FILTER (bin = own_bin) + 0.5) / (count(*) + max(bins) / 2) AS share
    FROM (SELECT *, unnest(range(bins)) AS bin FROM binned) GROUP BY ALL
)
SELECT fare_class, r.submit_year, feature, r.total AS request_rows, h.total AS history_rows,
    sum((r.share - h.share) * ln(r.share / h.share)) AS drift_index
FROM shares r JOIN shares h USING (fare_class, feature, bin)
WHERE r.submit_year IS NOT NULL AND h.submit_year IS NULL GROUP BY ALL
"""
