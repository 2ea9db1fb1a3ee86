"""DuckDB SQL equivalents of the queries in ``fareloom.plans.holidays``."""

from fareloom.plans.shared_sql import MONTHLY_WINDOW, PRICED_CTE, holiday_enrichment_cte

HOLIDAY_DEPARTURES = f"""
WITH {holiday_enrichment_cte("fare_quotes")}
SELECT origin, destination, departure_date, is_holiday_route, holiday_name FROM enriched WHERE holiday_name IS NOT NULL
"""

VERIFIED_TO_ENRICHED = f"WITH {holiday_enrichment_cte('fare_quotes')} SELECT * EXCLUDE (fetched_at) FROM enriched"

# Every rule is evaluated against every day of the year. Easter Sundays are hardcoded from the published dates.
HOLIDAY_CALENDAR_FROM_RULES = """
WITH years AS (
    SELECT CAST(unnest(['2019-04-21', '2020-04-12', '2021-04-04', '2022-04-17', '2023-04-09', '2024-03-31',
        '2025-04-20']) AS DATE) AS easter, year(easter) AS y
), days AS (
    SELECT y, easter,
        CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
    FROM years
), dates AS (
    SELECT DISTINCT country_code, holiday_name, d + CASE WHEN rule_kind = 'easter' THEN easter_offset
        WHEN rule_kind = 'fixed' AND dayofweek(d) = 0 THEN coalesce(sunday_shift, 0) ELSE 0 END AS holiday_date
    FROM holiday_rules JOIN days ON y BETWEEN coalesce(first_year, y) AND coalesce(last_year, y)
    WHERE CASE rule_kind WHEN 'easter' THEN d = easter WHEN 'fixed' THEN month(d) = rule_month AND day(d) = rule_day
        WHEN 'weekday' THEN month(d) = rule_month AND dayofweek(d) + 1 = day_of_week
            AND (week_no = (day(d) + 6) // 7 OR (week_no = -1 AND d + 7 > last_day(d))) END
)
SELECT country_code, holiday_date, string_agg(holiday_name, '; ' ORDER BY holiday_name) AS holiday_name,
    CAST(count(*) AS INTEGER) AS holiday_count
FROM dates WHERE holiday_date IS NOT NULL GROUP BY ALL
"""

ROUTE_HOLIDAY_CALENDAR = f"""
WITH route_days AS (
    SELECT *,
        CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS departure_date
    FROM (SELECT DISTINCT origin, destination FROM fare_quotes WHERE origin IS NOT NULL AND destination IS NOT NULL)
), {holiday_enrichment_cte("route_days")}
SELECT origin, destination, departure_date AS holiday_date, origin_holiday_name, destination_holiday_name, holiday_name
FROM enriched WHERE holiday_name IS NOT NULL
"""

HOLIDAY_PRICE_PREMIUM = f"""
WITH {PRICED_CTE}, {holiday_enrichment_cte("priced")}, ratios AS (
    SELECT *, price / avg(price) FILTER (holiday_name IS NULL) OVER ({MONTHLY_WINDOW}) AS ratio FROM enriched
)
SELECT holiday_name, fare_class, count(*) AS observations, count(DISTINCT (origin, destination)) AS routes,
    avg(ratio) AS price_ratio
FROM ratios WHERE holiday_name IS NOT NULL AND ratio IS NOT NULL GROUP BY ALL
"""

HOLIDAY_PROXIMITY_EFFECT = f"""
WITH {PRICED_CTE}, ends AS (
    SELECT observation_id, departure_date, unnest([origin, destination]) AS iata_code FROM priced
), nearest AS (
    SELECT observation_id, CAST(departure_date - holiday_date AS INTEGER) AS offset_days
    FROM ends JOIN airports USING (iata_code) JOIN holiday_dates USING (country_code) WHERE abs(offset_days) <= 7
    QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY abs(offset_days), holiday_date DESC) = 1
), ratios AS (SELECT *, price / avg(price) OVER ({MONTHLY_WINDOW}) AS ratio FROM priced)
SELECT fare_class, offset_days, count(*) AS observations, avg(ratio) AS price_ratio
FROM ratios LEFT JOIN nearest USING (observation_id) GROUP BY ALL
"""
