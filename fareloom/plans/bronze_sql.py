"""DuckDB SQL equivalents of the queries in ``fareloom.plans.bronze``."""

from fareloom.plans.shared_sql import (
    DOCUMENTS_CTE,
    VERIFIED_CTE,
    YEARS,
    json_string_sql,
    parse_date_sql,
)

REQUEST_GRID = """
SELECT DISTINCT origin, destination,
    CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS departure_date
FROM watched_routes WHERE origin IS NOT NULL AND destination IS NOT NULL AND start_date <= end_date
"""

INGEST_FARES_TO_BRONZE = f"""
WITH RECURSIVE requests AS ({REQUEST_GRID}), answers AS (
    SELECT * FROM api_calls WHERE http_status = 200 AND attempt_no <= 11
    QUALIFY row_number()
        OVER (PARTITION BY origin, destination, departure_date, page_no ORDER BY attempt_no, call_id) = 1
), chain AS (
    SELECT * FROM answers WHERE page_no = 1
    UNION ALL
    SELECT a.* FROM chain c JOIN answers a ON a.origin = c.origin AND a.destination = c.destination
        AND a.departure_date = c.departure_date AND a.page_no = c.page_no + 1
    WHERE c.has_next
), followed AS (
    SELECT origin, destination, departure_date, count(*) AS pages, bool_or(has_next IS NOT TRUE) AS ended,
        count(payload) AS payloads, coalesce(sum(strlen(payload)), 0) AS size
    FROM chain GROUP BY ALL
)
SELECT origin, destination, departure_date, CASE WHEN ended THEN 'complete' ELSE 'failed' END AS status,
    CAST(coalesce(pages, 0) AS INTEGER) AS pages,
    CAST(CASE WHEN ended THEN payloads ELSE 0 END AS INTEGER) AS landed_lines,
    CAST(CASE WHEN ended THEN size ELSE 0 END AS BIGINT) AS landed_bytes
FROM requests LEFT JOIN followed USING (origin, destination, departure_date)
"""

API_CALL_HEALTH = """
WITH page_calls AS (
    SELECT CAST(min(called_at) AS DATE) AS call_date, count(*) AS tries,
        count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (http_status IS NULL) AS timed_out,
        min(attempt_no) FILTER (http_status = 200) AS success
    FROM api_calls GROUP BY origin, destination, departure_date, page_no
)
SELECT call_date, count(*) AS pages, CAST(sum(tries) AS BIGINT) AS calls,
    CAST(sum(throttled) AS BIGINT) AS throttled_calls, CAST(sum(timed_out) AS BIGINT) AS timed_out_calls,
    count(*) FILTER (success <= 1) AS first_try_pages, count(*) FILTER (success BETWEEN 2 AND 11) AS retried_pages,
    count(*) FILTER (success IS NULL OR success > 11) AS lost_pages
FROM page_calls GROUP BY call_date
"""

QUARANTINE_CORRUPT_LINES = rf"""
WITH {DOCUMENTS_CTE}
SELECT line_id, route_label, folder_year, folder_month,
    CASE WHEN regexp_full_match(payload, '\s*') THEN 'blank' WHEN document IS NULL THEN 'corrupt'
        WHEN json_type(document, '$.errors') <> 'NULL' THEN 'service_error' ELSE 'no_data' END AS reason,
    payload
FROM parsed WHERE items IS NULL
"""

MISSING_MONTH_FOLDERS = f"""
WITH {DOCUMENTS_CTE}, expected AS (
    SELECT route_label, folder_year, CAST(unnest(range(1, 13)) AS INTEGER) AS folder_month
    FROM (SELECT DISTINCT route_label, unnest(list_value{YEARS}) AS folder_year FROM bronze_lines)
)
SELECT route_label, folder_year, folder_month,
    CASE WHEN count(line_id) = 0 THEN 'absent' WHEN count(document) = 0 THEN 'unreadable' ELSE 'empty' END AS status,
    count(line_id) AS line_count
FROM expected LEFT JOIN parsed USING (route_label, folder_year, folder_month)
GROUP BY route_label, folder_year, folder_month HAVING coalesce(max(len(items)), 0) = 0
"""


def _field_check_sql(field_name: str, json_type: str, valid_condition: str) -> str:
    return f"""SELECT folder_year, '{field_name}' AS field_name, coalesce(json_type(quote, '$.{field_name}'), 'NULL') AS found,
        '{json_type}' AS wanted, coalesce({valid_condition}, false) AS valid FROM elements"""


def _is_code_sql(path: str) -> str:
    return f"regexp_full_match({json_string_sql(path)}, '[A-Z]{{3}}')"


VALIDATE_RESPONSE_SCHEMA = f"""
WITH {DOCUMENTS_CTE}, checks AS (
    {_field_check_sql("currencyCode", "VARCHAR", _is_code_sql("currencyCode"))}
    UNION ALL {_field_check_sql("departureDate", "VARCHAR", parse_date_sql(json_string_sql("departureDate")) + " IS NOT NULL")}
    UNION ALL {_field_check_sql("oneWay", "BOOLEAN", "true")}
    UNION ALL {_field_check_sql("origin", "OBJECT", _is_code_sql("origin.iataCode"))}
    UNION ALL {_field_check_sql("destination", "OBJECT", _is_code_sql("destination.iataCode"))}
    UNION ALL {_field_check_sql("priceMetrics", "ARRAY", "json_array_length(quote, '$.priceMetrics') >= 4")}
)
SELECT folder_year, field_name, count(*) AS checked, count(*) FILTER (found = 'NULL') AS missing,
    count(*) FILTER (found NOT IN ('NULL', wanted)) AS mistyped,
    count(*) FILTER (found = wanted AND NOT valid) AS invalid
FROM checks GROUP BY ALL
"""

RESPONSE_SCHEMA_DRIFT = rf"""
WITH {DOCUMENTS_CTE}, nodes AS (
    SELECT folder_year, line_id,
        regexp_replace(replace(substr(node.fullkey, 3), '"', ''), '\[[0-9]+\]', '[]', 'g') AS json_path,
        CASE WHEN node.type = 'VARCHAR' THEN 'string' WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type
    FROM documents, LATERAL json_tree(document) node WHERE node.fullkey <> '$'
)
SELECT folder_year, json_path, json_type, count(*) AS value_count, count(DISTINCT line_id) AS line_count
FROM nodes GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""
WITH {VERIFIED_CTE}
SELECT route_label, count(*) AS raw_lines, count(*) FILTER (folder_year NOT IN {YEARS}) AS other_year_lines,
    count(*) FILTER (folder_year IN {YEARS} AND document IS NULL) AS skipped_lines,
    count(document) FILTER (folder_year IN {YEARS}) AS responses,
    (SELECT count(*) FROM loaded q WHERE q.route_label = d.route_label) AS quotes,
    (SELECT count(*) FROM loaded q WHERE q.route_label = d.route_label
        AND (origin || '-' || destination) IS DISTINCT FROM q.route_label) AS misfiled_quotes,
    (SELECT count(*) FROM verified v WHERE v.route_label = d.route_label) AS verified_rows
FROM documents d GROUP BY route_label
"""
