"""DuckDB SQL equivalents of the queries in ``fareloom.plans.loads``."""

from fareloom.plans.shared_sql import FARES, QUOTE_FIELDS, holiday_enrichment_cte
from fareloom.plans.silver_sql import FLATTEN_RESPONSES

LOADS_CTE = """loads AS (
    SELECT *, CASE WHEN fetched_at < TIMESTAMP '2025-04-01' THEN 1 ELSE 2 END AS load_no FROM fare_quotes
)"""
ROUTE_DATE_WINDOW = "PARTITION BY origin, destination, departure_date"

OVERWRITE_RELOADED_ROUTES = f"""
WITH {LOADS_CTE}
SELECT quote_id, {QUOTE_FIELDS}, load_no FROM loads
QUALIFY load_no = max(load_no) OVER (PARTITION BY origin, destination)
"""

UPSERT_LATEST_QUOTES = f"""
SELECT *, min(fetched_at) OVER ({ROUTE_DATE_WINDOW}) AS first_fetched_at FROM fare_quotes
WHERE origin IS NOT NULL AND destination IS NOT NULL AND departure_date IS NOT NULL
QUALIFY row_number() OVER ({ROUTE_DATE_WINDOW} ORDER BY fetched_at DESC, quote_id DESC) = 1
"""

DIM_DATE = """
SELECT DISTINCT departure_date, strftime(departure_date, '%Y-%m-%d') AS date_text,
    CAST(dayofweek(departure_date) + 1 AS INTEGER) AS day_of_week, CAST(month(departure_date) AS INTEGER) AS dep_month,
    CAST(year(departure_date) AS INTEGER) AS dep_year
FROM fare_quotes
"""

DIM_AIRPORT = """
WITH codes AS (SELECT origin AS iata_code FROM fare_quotes UNION SELECT destination FROM fare_quotes)
SELECT iata_code, coalesce(airport_name, 'Unknown') AS airport_name FROM codes LEFT JOIN airports USING (iata_code)
"""

# The holiday dimension without its two surrogate key columns, whose values are arbitrary.
HOLIDAY_MEMBERS = f"""
WITH {LOADS_CTE}, {holiday_enrichment_cte("loads")}
SELECT departure_date AS holiday_date, origin_holiday_name, destination_holiday_name, holiday_name,
    min(load_no) AS load_no
FROM enriched WHERE holiday_name IS NOT NULL GROUP BY ALL
"""

MIGRATE_ROUTE_TABLES = f"""
WITH responses AS (SELECT *, fetched_at >= TIMESTAMP '2025-04-01' AS is_later FROM nested_responses), held AS (
    SELECT 'flat' AS table_name, * FROM responses
    UNION ALL SELECT 'cumulative', * FROM responses QUALIFY is_later = max(is_later) OVER (PARTITION BY route_label)
)
SELECT table_name, route_label,
    CASE table_name WHEN 'flat' THEN count(*) ELSE count(DISTINCT response_id) END AS stored_rows,
    count(quote_no) AS quotes, CAST(sum(list_sum([{FARES}])) AS DECIMAL(24, 2)) AS fare_total,
    max(fetched_at) AS last_fetched_at
FROM held LEFT JOIN ({FLATTEN_RESPONSES}) USING (response_id)
WHERE table_name = 'cumulative' OR quote_no IS NOT NULL GROUP BY table_name, route_label
"""
