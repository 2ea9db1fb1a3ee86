"""DuckDB reference queries that compute the final tables of ``fareloom.plans.streams`` from the full input."""

from fareloom.plans.shared_sql import (
    DATED_CTE,
    HAS_NULL_FARE,
    PRICED_CTE,
    QUOTE_FIELDS,
    RAW_QUOTES_CTE,
    TICKETS_CTE,
    TRIP,
    airport_name,
    holiday_enrichment_cte,
)

STREAM_BRONZE_TO_QUOTES = (
    f"WITH {RAW_QUOTES_CTE} SELECT * EXCLUDE (folder_year) FROM raw_quotes"
)

STREAM_ENRICH_QUOTES = f"""
WITH {holiday_enrichment_cte("(SELECT DISTINCT * FROM fare_quotes)")}
SELECT quote_id, {QUOTE_FIELDS}, is_holiday_route, holiday_name, {airport_name("origin")}, {airport_name("destination")}
FROM enriched
"""

STREAM_QUALITY_GATE = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY origin, destination, departure_date ORDER BY fetched_at) AS date_no
    FROM fare_quotes
), routes AS (
    SELECT origin, destination, count(*) AS total_rows, count(*) FILTER (date_no = 2) AS duplicate_dates,
        count(*) FILTER ({HAS_NULL_FARE}) AS incomplete_rows,
        min(fetched_at) FILTER (date_no > 1 OR {HAS_NULL_FARE}) AS failed_at
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (failed_at), CASE WHEN duplicate_dates + incomplete_rows = 0 THEN 'passed' ELSE 'failed' END AS status,
    failed_at
FROM routes
"""

STREAM_LATEST_FARES = f"""
WITH {DATED_CTE}
SELECT {TRIP}, observation_id, booking_date, price, min(price) OVER (PARTITION BY {TRIP}) AS lowest_price,
    max(price) OVER (PARTITION BY {TRIP}) AS highest_price
FROM dated
QUALIFY row_number() OVER (PARTITION BY {TRIP} ORDER BY booking_date DESC, received_at DESC, observation_id DESC) = 1
"""

STREAM_PRICE_DROP_ALERTS = f"""
WITH {DATED_CTE}, fresh AS (
    SELECT * FROM dated
    QUALIFY booking_date = max(booking_date) OVER (PARTITION BY {TRIP} ORDER BY received_at, observation_id)
)
SELECT observation_id, {TRIP}, booking_date, price,
    lag(price) OVER (PARTITION BY {TRIP} ORDER BY received_at, observation_id) AS previous_price,
    CAST(previous_price - price AS DECIMAL(12, 2)) AS price_drop
FROM fresh QUALIFY price <= 0.9 * previous_price
"""

STREAM_MONTHLY_AVERAGE_FARE = f"""
WITH {PRICED_CTE}
SELECT origin, destination, fare_class, CAST(date_trunc('month', departure_date) AS DATE) AS month_start,
    count(*) AS observations, CAST(sum(price) AS DECIMAL(22, 2)) AS price_total, avg(price) AS avg_price
FROM priced GROUP BY ALL
"""

STREAM_WEEKLY_FEED_WINDOWS = f"""
WITH {DATED_CTE}, delivered AS (
    SELECT *, CAST(date_trunc('week', booking_date) AS DATE) AS week_start, received_at >= week_start + 14 AS late
    FROM fare_observations WHERE observation_id IN (SELECT observation_id FROM dated)
)
SELECT week_start, origin, fare_class, count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
    min(price) FILTER (NOT late) AS min_price, avg(price) FILTER (NOT late) AS avg_price
FROM delivered GROUP BY ALL
"""

STREAM_CHEAPER_FARE_MATCHES = f"""
WITH {TICKETS_CTE}
SELECT request_id, observation_id, received_at, o.price AS offer_price,
    CAST(t.price - o.price AS DECIMAL(12, 2)) AS saving
FROM tickets t JOIN fare_observations o USING ({TRIP})
WHERE o.price > 0 AND o.price < t.price AND received_at > submitted_at AND received_at <= submitted_at + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, observation_id) = 1
"""
