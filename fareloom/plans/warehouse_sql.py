"""DuckDB reference queries for ``fareloom.plans.warehouse``."""

from fareloom.plans.shared_sql import (
    CLASSES,
    FARES,
    PRICED_CTE,
    QUOTE_FIELDS,
    VERIFIED_CTE,
    airport_name,
    holiday_enrichment_cte,
)


def _fact_cte(source: str) -> str:
    return f"""{holiday_enrichment_cte(f"(SELECT DISTINCT {QUOTE_FIELDS} FROM {source})")}, fact AS (
        SELECT *, origin AS origin_code, {airport_name("origin")},
            destination AS destination_code, {airport_name("destination")}
        FROM enriched
    )"""


BUILD_STAR_SCHEMA = f"WITH {_fact_cte('fare_quotes')} SELECT * FROM fact"

STAR_SCHEMA_INTEGRITY = f"""
WITH {_fact_cte("fare_quotes")}, uses AS (
    SELECT 'date' AS dimension, [CAST(departure_date AS VARCHAR)] AS member FROM fact
    UNION ALL SELECT 'airport', [unnest([origin, destination])] FROM fact
    UNION ALL SELECT 'currency', [currency_code] FROM fact
    UNION ALL SELECT 'holiday', [CAST(departure_date AS VARCHAR), origin_holiday_name, destination_holiday_name]
        FROM fact WHERE is_holiday_route = 1
)
SELECT dimension, count(DISTINCT member) AS members, CAST(0 AS BIGINT) AS repeated_members,
    CAST(0 AS BIGINT) AS unused_members, CAST(0 AS BIGINT) AS missing_members, count(member) AS fact_uses
FROM (SELECT unnest(['date', 'airport', 'currency', 'holiday']) AS dimension) LEFT JOIN uses USING (dimension)
GROUP BY dimension
"""

BRONZE_TO_GOLD_RUN = f"WITH {VERIFIED_CTE}, {_fact_cte('verified')} SELECT * FROM fact"

DIM_CURRENCY = """
SELECT currency_code, count(DISTINCT quote_id) AS quote_count,
    count(DISTINCT (origin, destination)) FILTER (origin IS NOT NULL AND destination IS NOT NULL) AS route_count,
    min(departure_date) AS first_departure, max(departure_date) AS last_departure
FROM fare_quotes GROUP BY currency_code
"""

EXPORT_FACT_PARQUET = f"""
WITH {_fact_cte("fare_quotes")}
SELECT origin, destination, count(*) AS fact_rows, count(holiday_name) AS holiday_rows,
    min(departure_date) AS first_departure, max(departure_date) AS last_departure,
    {", ".join(f"CAST(sum({fare}) AS DECIMAL(22, 2)) AS {fare}_total" for fare in FARES.split(", "))}
FROM fact GROUP BY origin, destination
"""

LOAD_FACT_TO_DATABASE = f"""
WITH {_fact_cte("fare_quotes")}
SELECT {QUOTE_FIELDS}, is_holiday_route, holiday_name, origin_airport_name, destination_airport_name FROM fact
"""

EXTRACT_TRAINING_HISTORY = f"""
WITH {PRICED_CTE}
SELECT * EXCLUDE (received_at), CAST(departure_date - booking_date AS INTEGER) AS days_until_departure
FROM priced WHERE fare_class IN {CLASSES}
"""

FARE_DASHBOARD_ROLLUP = f"""
WITH {_fact_cte("fare_quotes")}, prices AS (
    SELECT currency_code, origin, holiday_name, CAST(year(departure_date) AS INTEGER) AS dep_year,
        coalesce(country_code, 'Unknown') AS country_code,
        unnest(list_value{CLASSES}) AS fare_class, unnest([{FARES}]) AS price
    FROM fact LEFT JOIN airports ON iata_code = origin
    WHERE origin IS NOT NULL AND departure_date IS NOT NULL AND currency_code IS NOT NULL
)
SELECT currency_code, fare_class,
    CAST(3 - bit_count(grouping(dep_year, country_code, origin)) AS INTEGER) AS detail_level,
    dep_year, country_code, origin, count(*) AS price_count, min(price) AS min_price, max(price) AS max_price,
    avg(price) AS avg_price, avg(price) FILTER (holiday_name IS NOT NULL) AS holiday_avg_price
FROM prices WHERE price IS NOT NULL GROUP BY currency_code, fare_class, ROLLUP (dep_year, country_code, origin)
"""
