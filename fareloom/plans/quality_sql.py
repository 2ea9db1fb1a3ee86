"""DuckDB reference queries for ``fareloom.plans.quality``."""

from string import ascii_lowercase, ascii_uppercase

from fareloom.plans.shared_sql import (
    CLASSES,
    FARES,
    HAS_NULL_FARE,
    MONTHLY_WINDOW,
    PRICED_CTE,
    QUOTE_FIELDS,
    TICKETS_CTE,
    TRIP,
    rounded_mean_sql,
)

QUALITY_GATE_REPORT = f"""
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY {QUOTE_FIELDS}) AS copy_no,
        row_number() OVER (PARTITION BY origin, destination, departure_date) AS date_no
    FROM fare_quotes
), routes AS (
    SELECT origin, destination, count(*) AS total_rows, count(*) FILTER (copy_no > 1) AS duplicate_rows,
        count(*) FILTER (date_no = 2) AS duplicate_dates, count(*) - count(economy) AS null_economy,
        count(*) - count(premium_economy) AS null_premium_economy, count(*) - count(business) AS null_business,
        count(*) - count(first_class) AS null_first_class
    FROM counted GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN duplicate_rows > 0 THEN 'duplicate_rows' WHEN duplicate_dates > 0 THEN 'duplicate_keys'
        WHEN null_economy > 0 THEN 'null:Economy' WHEN null_premium_economy > 0 THEN 'null:PremiumEconomy'
        WHEN null_business > 0 THEN 'null:Business' WHEN null_first_class > 0 THEN 'null:First' END AS reason
    FROM routes
)
SELECT * EXCLUDE (reason), CASE WHEN reason IS NULL THEN 'passed' ELSE 'failed' END AS status, reason,
    CASE WHEN reason IS NULL THEN total_rows ELSE 0 END AS saved_rows
FROM judged
"""

ROUTE_NULL_COUNTS = f"""
SELECT origin, destination, count(*) AS total_rows,
    {", ".join(f"count(*) - count({name}) AS null_{name}" for name in QUOTE_FIELDS.split(", ")[2:])}
FROM fare_quotes GROUP BY origin, destination
"""

DUPLICATE_DEPARTURE_KEYS = f"""
SELECT origin, destination, departure_date, count(*) AS row_count, count(DISTINCT quote_id) AS quote_ids,
    count(DISTINCT [{FARES}]) AS fare_versions, fare_versions > 1 AS is_conflict,
    min(economy) AS min_economy, max(economy) AS max_economy
FROM fare_quotes GROUP BY origin, destination, departure_date HAVING count(*) > 1
"""

FARE_CLASS_INVERSIONS = f"""
WITH fares AS (
    SELECT DISTINCT quote_id, origin, destination, departure_date, unnest([1, 2, 3, 4]) AS step,
        unnest(list_value{CLASSES}) AS higher_class, unnest([{FARES}]) AS higher_fare
    FROM fare_quotes
)
SELECT quote_id, higher_class, lag(higher_class) OVER upwards AS lower_class, origin, destination, departure_date,
    lag(higher_fare) OVER upwards AS lower_fare, higher_fare
FROM fares WHERE higher_fare IS NOT NULL
WINDOW upwards AS (PARTITION BY quote_id ORDER BY step) QUALIFY higher_fare < lower_fare
"""

DEPARTURE_COVERAGE_GAPS = f"""
WITH covered AS (
    SELECT DISTINCT origin, destination, departure_date FROM fare_quotes
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND departure_date IS NOT NULL AND NOT {HAS_NULL_FARE}
), gaps AS (
    SELECT origin, destination, departure_date + 1 AS gap_start,
        lead(departure_date) OVER (PARTITION BY origin, destination, year(departure_date) ORDER BY departure_date) - 1
            AS gap_end
    FROM covered
)
SELECT *, CAST(gap_end - gap_start + 1 AS INTEGER) AS gap_days,
    (SELECT CAST(count(DISTINCT departure_date) AS INTEGER) FROM fare_quotes q WHERE q.origin = g.origin
        AND q.destination = g.destination AND departure_date BETWEEN gap_start AND gap_end) AS incomplete_days
FROM gaps g WHERE gap_start <= gap_end
"""

DEDUPE_FARES = f"""
SELECT {TRIP}, observation_id, booking_date, price, count(*) OVER (PARTITION BY {TRIP}) - 1 AS rows_removed
FROM fare_observations WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {TRIP} ORDER BY price, booking_date NULLS LAST, observation_id) = 1
"""

CLEANSE_QUOTES = f"""
SELECT quote_id, origin, destination, departure_date, coalesce(currency_code, 'EUR') AS currency_code,
    coalesce(one_way, true) AS one_way, {FARES}
FROM fare_quotes
WHERE origin IS NOT NULL AND destination IS NOT NULL AND departure_date IS NOT NULL AND NOT {HAS_NULL_FARE}
QUALIFY row_number() OVER (PARTITION BY origin, destination, departure_date ORDER BY fetched_at DESC, quote_id DESC) = 1
"""


def _impute_fare_sql(fare: str) -> str:
    monthly_mean = rounded_mean_sql(
        fare,
        "OVER (PARTITION BY origin, destination, date_trunc('month', departure_date))",
    )
    route_mean = rounded_mean_sql(fare, "OVER (PARTITION BY origin, destination)")
    return f"""coalesce({fare}, CASE WHEN departure_date IS NOT NULL THEN {monthly_mean} END, {route_mean},
        {rounded_mean_sql(fare, "OVER ()")}) AS {fare}"""


FILL_MISSING_FARES = f"""
WITH filled AS (
    SELECT quote_id, origin, destination, departure_date, list_count([{FARES}]) AS had,
        {", ".join(map(_impute_fare_sql, FARES.split(", ")))}
    FROM (SELECT DISTINCT * FROM fare_quotes)
)
SELECT * EXCLUDE (had), CAST(list_count([{FARES}]) - had AS INTEGER) AS filled_fares FROM filled
"""


def _ascii_upper_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"


STANDARDIZE_DEAL_REQUESTS = f"""
WITH {TICKETS_CTE}, tidy AS (
    SELECT request_id, nullif({_ascii_upper_sql("trim(origin, ' ')")}, '') AS origin,
        nullif({_ascii_upper_sql("trim(destination, ' ')")}, '') AS destination, fare_class AS typed_class,
        CASE {_ascii_upper_sql("replace(fare_class, ' ', '')")} WHEN 'ECONOMY' THEN 'Economy' WHEN 'BUSINESS' THEN 'Business'
            WHEN 'PREMIUMECONOMY' THEN 'PremiumEconomy' WHEN 'FIRST' THEN 'First' END AS fare_class,
        booking_date, departure_date, price
    FROM tickets
)
SELECT * EXCLUDE (typed_class), CASE
    WHEN origin IS NULL OR destination IS NULL OR typed_class IS NULL OR booking_date IS NULL
        OR departure_date IS NULL OR price IS NULL THEN 'missing_field'
    WHEN price <= 0 THEN 'bad_price' WHEN booking_date > departure_date THEN 'booked_after_departure'
    WHEN fare_class IS NULL THEN 'unknown_class'
    WHEN origin NOT IN (SELECT iata_code FROM airports) OR destination NOT IN (SELECT iata_code FROM airports)
        THEN 'unknown_airport' END AS reason
FROM tidy
"""

ERROR_FARE_OUTLIERS = f"""
WITH {PRICED_CTE}, centred AS (
    SELECT *, quantile_disc(price, 0.5) OVER ({MONTHLY_WINDOW}) AS median_price FROM priced
    QUALIFY count(*) OVER ({MONTHLY_WINDOW}) >= 8
)
SELECT observation_id, price, median_price,
    CAST(quantile_disc(abs(price - median_price), 0.5) OVER ({MONTHLY_WINDOW}) AS DECIMAL(12, 2)) AS median_deviation,
    CASE WHEN price < median_price THEN 'low' ELSE 'high' END AS direction
FROM centred QUALIFY abs(price - median_price) > 6 * median_deviation AND 2 * abs(price - median_price) > median_price
"""
