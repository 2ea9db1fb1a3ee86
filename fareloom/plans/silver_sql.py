"""DuckDB reference queries for ``fareloom.plans.silver``."""

from fareloom.plans.shared_sql import (
    CLASSES,
    DOCUMENTS_CTE,
    FARES,
    VERIFIED_CTE,
    YEARS,
    parse_amount_sql,
    parse_date_sql,
)

CONSOLIDATE_ROUTE_HISTORY = f"""
WITH {DOCUMENTS_CTE}
SELECT route_label, count(*) AS responses, CAST(coalesce(sum(len(items)), 0) AS BIGINT) AS quotes,
    count(*) FILTER (coalesce(len(items), 0) = 0) AS empty_responses,
    CAST(count(DISTINCT (folder_year, folder_month)) AS INTEGER) AS month_count
FROM parsed WHERE document IS NOT NULL AND folder_year IN {YEARS} GROUP BY route_label
"""

BRONZE_TO_VERIFIED = f"WITH {VERIFIED_CTE} SELECT * FROM verified"

MERGE_YEARLY_HISTORIES = """
WITH quotes AS (SELECT response_id, unnest(quote_list) AS quote FROM nested_responses),
    metrics AS (SELECT response_id, unnest(quote.pricemetrics) AS metric FROM quotes)
SELECT response_id, route_label, folder_year, CAST(coalesce(len(quote_list), 0) AS INTEGER) AS quote_count,
    (SELECT CAST(count(metric.amount) AS INTEGER) FROM metrics m WHERE m.response_id = r.response_id) AS amount_count
FROM nested_responses r WHERE folder_year IN (2023, 2024)
"""

FLATTEN_RESPONSES = f"""
WITH quotes AS (
    SELECT response_id, CAST(generate_subscripts(quote_list, 1) AS INTEGER) AS quote_no, unnest(quote_list) AS quote
    FROM nested_responses
)
SELECT response_id, quote_no, quote.origin.iatacode AS origin, quote.destination.iatacode AS destination,
    {parse_date_sql("quote.departuredate")} AS departure_date, quote.currencycode AS currency_code, quote.oneway AS one_way,
    {parse_amount_sql("quote.pricemetrics[1].amount")} AS economy,
    {parse_amount_sql("quote.pricemetrics[2].amount")} AS premium_economy,
    {parse_amount_sql("quote.pricemetrics[3].amount")} AS business,
    {parse_amount_sql("quote.pricemetrics[4].amount")} AS first_class
FROM quotes
"""

# Expected rows of the repriced table. Fares are excluded because they are randomly generated.
QUOTES_ACCEPTED_AFTER_REPRICING = f"""
WITH flat AS (
    SELECT route_label, origin, destination, departure_date, currency_code, one_way
    FROM ({FLATTEN_RESPONSES}) JOIN nested_responses USING (response_id) WHERE folder_year IN {YEARS}
)
SELECT * FROM flat
WHERE route_label NOT IN (SELECT route_label FROM flat GROUP BY route_label, departure_date HAVING count(*) > 1)
"""

FARES_LONG = f"""
SELECT quote_id, origin, destination, departure_date, currency_code,
    unnest(list_value{CLASSES}) AS fare_class, unnest([{FARES}]) AS price
FROM fare_quotes
"""
