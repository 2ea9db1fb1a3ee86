"""DuckDB reference queries for ``fareloom.plans.prices``."""

from fareloom.plans.shared_sql import (
    CLASSES,
    DATED_CTE,
    FARES,
    MONTHLY_WINDOW,
    PRICED_CTE,
    TRIP,
    rounded_mean_sql,
)

_MONTHS_CTE = f"""{PRICED_CTE}, months AS (
    SELECT origin, destination, fare_class, CAST(year(departure_date) AS INTEGER) AS dep_year,
        CAST(month(departure_date) AS INTEGER) AS dep_month, count(*) AS observations, avg(price) AS avg_price,
        min(price) AS min_price, max(price) AS max_price, stddev_samp(price) AS stddev_price
    FROM priced GROUP BY ALL
)"""

_DAILY_MIN_PRICES_CTE = f"{PRICED_CTE}, lows AS (SELECT {TRIP}, min(price) AS lowest_price FROM priced GROUP BY ALL)"

MONTHLY_AVERAGE_FARE = f"WITH {_MONTHS_CTE} SELECT * FROM months"


def _pct_change_sql(fare: str) -> str:
    return f"""CASE WHEN origin IS NOT NULL AND destination IS NOT NULL AND departure_date IS NOT NULL
        THEN {fare} / nullif(avg({fare}) OVER monthly, 0) - 1 END AS pct_change_{fare}"""


FARE_PCT_CHANGE = f"""
SELECT quote_id, origin, destination, departure_date, {", ".join(map(_pct_change_sql, FARES.split(", ")))}
FROM (SELECT DISTINCT * FROM fare_quotes)
WINDOW monthly AS (PARTITION BY origin, destination, date_trunc('month', departure_date))
"""

BASE_PRICES = f"""
WITH {PRICED_CTE}, repeated AS (
    SELECT *, CAST(unnest(range(1, 13)) AS INTEGER) AS dep_month FROM priced WHERE fare_class IN {CLASSES}
)
SELECT origin, destination, fare_class, dep_month, count(*) FILTER (month(departure_date) = dep_month) AS observations,
    coalesce(avg(price) FILTER (month(departure_date) = dep_month), avg(price)) AS base_price,
    CASE WHEN observations > 0 THEN 'month' ELSE 'route' END AS basis
FROM repeated GROUP BY origin, destination, fare_class, dep_month
"""

LOWEST_FARES_WIDE = f"""
WITH {PRICED_CTE}
SELECT origin, destination, departure_date, min(price) FILTER (fare_class = 'Economy') AS economy,
    min(price) FILTER (fare_class = 'PremiumEconomy') AS premium_economy,
    min(price) FILTER (fare_class = 'Business') AS business, min(price) FILTER (fare_class = 'First') AS first_class,
    CAST(count(DISTINCT fare_class) AS INTEGER) AS classes_offered,
    CAST(business AS DOUBLE) / economy AS business_multiple
FROM priced WHERE fare_class IN {CLASSES} GROUP BY origin, destination, departure_date
"""

BOOKING_CURVE = f"""
WITH {DATED_CTE}, points AS (
    SELECT origin, destination, fare_class, horizon_days, count(*) AS observations,
        {rounded_mean_sql("price")} AS avg_price, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM dated WHERE lead_days >= 0 GROUP BY origin, destination, fare_class, horizon_days
)
SELECT *, row_number() OVER by_price = 1 AS is_cheapest,
    CAST(avg_price - min(avg_price) OVER by_price AS DECIMAL(12, 2)) AS extra_cost
FROM points WINDOW by_price AS (PARTITION BY origin, destination, fare_class ORDER BY avg_price, horizon_days)
"""

CHEAPEST_DEPARTURE_DAYS = f"""
WITH {_DAILY_MIN_PRICES_CTE}
SELECT origin, destination, fare_class, CAST(date_trunc('month', departure_date) AS DATE) AS month_start,
    CAST(row_number() OVER ({MONTHLY_WINDOW} ORDER BY lowest_price, departure_date) AS INTEGER) AS price_rank,
    departure_date, lowest_price
FROM lows QUALIFY price_rank <= 3
"""

YEAR_OVER_YEAR_FARES = f"""
WITH {_MONTHS_CTE}
SELECT origin, destination, fare_class, m.dep_year, dep_month, m.avg_price,
    max(o.dep_year) FILTER (o.dep_year < m.dep_year) AS previous_year,
    m.avg_price / arg_max(o.avg_price, o.dep_year) FILTER (o.dep_year < m.dep_year) AS ratio_to_previous,
    m.avg_price / max(o.avg_price) FILTER (o.dep_year = 2019) AS ratio_to_2019
FROM months m JOIN months o USING (origin, destination, fare_class, dep_month)
GROUP BY origin, destination, fare_class, m.dep_year, dep_month, m.avg_price
"""

ROLLING_FARE_TREND = f"""
WITH {_DAILY_MIN_PRICES_CTE}
SELECT origin, destination, fare_class, d.departure_date, d.lowest_price,
    avg(o.lowest_price) FILTER (d.departure_date - o.departure_date < 7) AS avg_7d, avg(o.lowest_price) AS avg_28d,
    CAST(count(*) AS INTEGER) AS days_28d, min(o.lowest_price) = d.lowest_price AS is_28d_low
FROM lows d JOIN lows o USING (origin, destination, fare_class)
WHERE d.departure_date - o.departure_date BETWEEN 0 AND 27
GROUP BY origin, destination, fare_class, d.departure_date, d.lowest_price
"""

PRICE_CHANGE_HISTORY = f"""
WITH {DATED_CTE}, days AS (SELECT {TRIP}, booking_date, min(price) AS price FROM dated GROUP BY ALL), marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY {TRIP} ORDER BY booking_date) AS changed FROM days
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY {TRIP} ORDER BY booking_date) AS period_no FROM marked
), periods AS (
    SELECT {TRIP}, period_no, price, min(booking_date) AS valid_from, CAST(count(*) AS INTEGER) AS days_observed
    FROM numbered GROUP BY ALL
)
SELECT {TRIP}, valid_from, lead(valid_from) OVER in_order AS valid_to, price,
    lag(price) OVER in_order AS previous_price, days_observed
FROM periods WINDOW in_order AS (PARTITION BY {TRIP} ORDER BY period_no)
"""

ONE_STOP_SAVINGS = """
WITH legs AS (
    SELECT origin, destination, departure_date, currency_code, min(economy) AS fare FROM fare_quotes
    WHERE origin <> destination AND economy > 0 GROUP BY ALL
)
SELECT d.origin, d.destination, d.departure_date, d.currency_code, d.fare AS direct_fare, a.destination AS via_airport,
    CAST(a.fare + b.fare AS DECIMAL(12, 2)) AS via_fare, CAST(d.fare - a.fare - b.fare AS DECIMAL(12, 2)) AS saving
FROM legs d
JOIN legs a ON a.origin = d.origin AND a.departure_date = d.departure_date AND a.currency_code = d.currency_code
JOIN legs b ON b.origin = a.destination AND b.destination = d.destination
    AND b.departure_date = d.departure_date AND b.currency_code = d.currency_code
WHERE a.fare + b.fare < d.fare
QUALIFY row_number() OVER (
    PARTITION BY d.origin, d.destination, d.departure_date, d.currency_code ORDER BY via_fare, via_airport) = 1
"""

CHEAPEST_ROUND_TRIPS = f"""
WITH newest AS (
    SELECT * FROM fare_quotes
    WHERE one_way AND origin <> destination AND departure_date IS NOT NULL AND currency_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, destination, departure_date, currency_code ORDER BY fetched_at DESC, quote_id DESC) = 1
), legs AS (
    SELECT * FROM (SELECT *, unnest(list_value{CLASSES}) AS fare_class, unnest([{FARES}]) AS fare FROM newest)
    WHERE fare > 0
), pairs AS (
    SELECT o.origin, o.destination, o.departure_date, o.currency_code, o.fare_class, o.fare AS outbound_fare,
        CAST(count(*) AS INTEGER) AS return_options,
        first(r.departure_date ORDER BY r.fare, r.departure_date) AS return_date, min(r.fare) AS return_fare
    FROM legs o JOIN legs r ON r.origin = o.destination AND r.destination = o.origin AND r.fare_class = o.fare_class
        AND r.currency_code = o.currency_code AND r.departure_date - o.departure_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, CAST(outbound_fare + return_fare AS DECIMAL(13, 2)) AS total_fare, row_number() OVER (
    PARTITION BY origin, destination, currency_code, fare_class, date_trunc('month', departure_date)
    ORDER BY outbound_fare + return_fare, departure_date) = 1 AS is_cheapest
FROM pairs
"""
