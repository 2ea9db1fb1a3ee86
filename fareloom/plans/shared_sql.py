"""DuckDB common table expressions (CTEs) and SQL fragments shared by the ``*_sql`` modules.

The SQL deliberately prioritizes simplicity over scalability, so that it validates the Spark plans
independently instead of mirroring their implementation.
"""

CLASSES = "('Economy', 'PremiumEconomy', 'Business', 'First')"
YEARS = "(2019, 2022, 2023, 2024)"
FARES = "economy, premium_economy, business, first_class"
QUOTE_FIELDS = f"origin, destination, departure_date, currency_code, one_way, {FARES}"
HAS_NULL_FARE = "(economy IS NULL OR premium_economy IS NULL OR business IS NULL OR first_class IS NULL)"
TRIP = "origin, destination, departure_date, fare_class"
MONTHLY_WINDOW = (
    "PARTITION BY origin, destination, fare_class, date_trunc('month', departure_date)"
)

PRICED_CTE = """priced AS (
    SELECT DISTINCT * FROM fare_observations
    WHERE price > 0 AND origin IS NOT NULL AND destination IS NOT NULL
        AND departure_date IS NOT NULL AND fare_class IS NOT NULL
)"""

DATED_CTE = f"""{PRICED_CTE}, dated AS (
    SELECT *, CAST(departure_date - booking_date AS INTEGER) AS lead_days,
        CASE WHEN lead_days <= 7 THEN 0 WHEN lead_days <= 30 THEN 15 WHEN lead_days <= 52 THEN 45
            WHEN lead_days <= 75 THEN 60 ELSE 90 END AS horizon_days
    FROM priced WHERE booking_date IS NOT NULL
)"""

TICKETS_CTE = "tickets AS (SELECT DISTINCT * FROM deal_requests)"

DOCUMENTS_CTE = """documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN CAST(payload AS JSON) END END AS document
    FROM bronze_lines
), parsed AS (
    SELECT *, CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]') END AS items
    FROM documents
), elements AS (
    SELECT line_id, route_label, folder_year, unnest(items) AS quote,
        CAST(generate_subscripts(items, 1) AS INTEGER) AS quote_no
    FROM parsed
)"""


def parse_date_sql(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {format_check} THEN TRY_CAST({expr} AS DATE) END"


def parse_amount_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({expr} AS DECIMAL(12, 2)) END"


def json_string_sql(path: str) -> str:
    return f"CASE WHEN json_type(quote, '$.{path}') = 'VARCHAR' THEN json_extract_string(quote, '$.{path}') END"


def rounded_mean_sql(column: str, over_clause: str = "") -> str:
    """Build SQL for a mean rounded to cents (half away from zero) using integer arithmetic."""
    total_cents = f"CAST(sum({column}) {over_clause} * 100 AS HUGEINT)"
    count = f"count({column}) {over_clause}"
    mean_cents = (
        f"sign({total_cents}) * ((2 * abs({total_cents}) + {count}) // (2 * {count}))"
    )
    return f"CAST(CAST({mean_cents} AS BIGINT) * 0.01 AS DECIMAL(12, 2))"


def holiday_enrichment_cte(source: str) -> str:
    """Build the ``enriched`` CTE, which adds the six holiday columns to ``source``."""
    subquery = """(SELECT holiday_name FROM airports JOIN holiday_dates USING (country_code)
        WHERE iata_code = s.{} AND holiday_date = s.departure_date)"""
    return f"""named AS (
        SELECT s.*, {subquery.format("origin")} AS at_origin, {subquery.format("destination")} AS at_destination FROM {source} s
    ), enriched AS (
        SELECT * EXCLUDE (at_origin, at_destination),
            at_origin IS NOT NULL AS is_origin_holiday, at_destination IS NOT NULL AS is_destination_holiday,
            at_origin AS origin_holiday_name, at_destination AS destination_holiday_name,
            CASE WHEN at_origin IS NULL AND at_destination IS NULL THEN 0 ELSE 1 END AS is_holiday_route,
            coalesce(at_origin, at_destination) AS holiday_name
        FROM named
    )"""


def airport_name(code_column: str) -> str:
    subquery = f"(SELECT airport_name FROM airports WHERE iata_code = {code_column})"
    return f"CASE WHEN {code_column} IS NOT NULL THEN coalesce({subquery}, 'Unknown') END AS {code_column}_airport_name"


_RAW_FARES = ", ".join(
    parse_amount_sql(f"json_extract_string(quote, '$.priceMetrics[{position}].amount')")
    + f" AS {fare}"
    for position, fare in enumerate(FARES.split(", "))
)

RAW_QUOTES_CTE = f"""{DOCUMENTS_CTE}, raw_quotes AS (
    SELECT line_id, quote_no, route_label, folder_year,
        {json_string_sql("origin.iataCode")} AS origin,
        {json_string_sql("destination.iataCode")} AS destination,
        {parse_date_sql(json_string_sql("departureDate"))} AS departure_date,
        {json_string_sql("currencyCode")} AS currency_code,
        CASE WHEN json_type(quote, '$.oneWay') = 'BOOLEAN' THEN json_extract_string(quote, '$.oneWay') = 'true' END
            AS one_way,
        {_RAW_FARES}
    FROM elements
)"""

VERIFIED_CTE = f"""{RAW_QUOTES_CTE}, loaded AS (
    SELECT *, count(*) OVER (PARTITION BY route_label, departure_date) AS on_date
    FROM raw_quotes WHERE folder_year IN {YEARS}
), verified AS (
    SELECT route_label, {QUOTE_FIELDS} FROM loaded
    WHERE route_label NOT IN (SELECT route_label FROM loaded WHERE on_date > 1 OR {HAS_NULL_FARE})
)"""
