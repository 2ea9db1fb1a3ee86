"""DuckDB reference queries for ``fareloom.plans.tickets``."""

from fareloom.plans.shared_sql import DATED_CTE, TICKETS_CTE, rounded_mean_sql

BASELINE_DEAL_VERDICTS = f"""
WITH {DATED_CTE}, {TICKETS_CTE}, curve AS (
    SELECT origin, destination, fare_class, horizon_days, {rounded_mean_sql("price")} AS optimal_price
    FROM dated GROUP BY origin, destination, fare_class, horizon_days
), nearest AS (
    SELECT request_id, horizon_days, optimal_price,
        CASE WHEN price < optimal_price THEN 'Good Deal' ELSE 'Not a Good Deal' END AS verdict
    FROM tickets JOIN curve USING (origin, destination, fare_class) WHERE price > 0 AND booking_date <= departure_date
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY abs(departure_date - booking_date - horizon_days), horizon_days) = 1
)
SELECT request_id, price, horizon_days, optimal_price, verdict FROM tickets LEFT JOIN nearest USING (request_id)
"""

REQUEST_MARKET_PRICE = f"""
WITH {TICKETS_CTE}
SELECT request_id, observation_id, o.price AS market_price,
    CAST(t.booking_date - o.booking_date AS INTEGER) AS age_days,
    t.price < o.price AS below_market
FROM tickets t LEFT JOIN fare_observations o ON o.origin = t.origin AND o.destination = t.destination
    AND o.departure_date = t.departure_date AND o.fare_class = t.fare_class
    AND o.booking_date <= t.booking_date AND o.price > 0
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY o.booking_date DESC, o.price, observation_id) = 1
"""

REQUEST_PRICE_PERCENTILE = f"""
WITH {TICKETS_CTE}, seen AS (SELECT DISTINCT * FROM fare_observations WHERE price > 0)
SELECT request_id, count(o.price) AS history_count, count(*) FILTER (o.price < t.price) AS cheaper_count,
    count(*) FILTER (o.price = t.price) AS equal_count,
    (cheaper_count + equal_count / 2) / nullif(history_count, 0) AS price_percentile
FROM tickets t LEFT JOIN seen o USING (origin, destination, fare_class) WHERE t.price IS NOT NULL GROUP BY request_id
"""

FLEXIBLE_DATE_SAVINGS = f"""
WITH {TICKETS_CTE}, newest AS (
    SELECT * FROM fare_quotes QUALIFY row_number() OVER (
        PARTITION BY origin, destination, departure_date ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT request_id, q.departure_date AS alternative_date,
    CASE fare_class WHEN 'Economy' THEN economy WHEN 'PremiumEconomy' THEN premium_economy
        WHEN 'Business' THEN business WHEN 'First' THEN first_class END AS alternative_fare,
    CAST(q.departure_date - t.departure_date AS INTEGER) AS shift_days,
    CAST(price - alternative_fare AS DECIMAL(12, 2)) AS saving
FROM tickets t JOIN newest q USING (origin, destination)
WHERE abs(shift_days) BETWEEN 1 AND 3 AND q.departure_date >= booking_date
    AND alternative_fare > 0 AND alternative_fare < price
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY alternative_fare, abs(shift_days), shift_days) = 1
"""
