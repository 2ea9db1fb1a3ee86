"""Data quality audits of raw responses: completeness, schema validation and row count reconciliation."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null, first_matching_reason
from fareloom.functions.dates import parse_date
from fareloom.functions.json_values import (
    as_array,
    as_boolean,
    as_object,
    as_string,
    is_missing,
    get_field,
)
from fareloom.functions.routes import AIRPORT_CODE_PATTERN
from fareloom.operators.responses import (
    flatten_quotes,
    parse_lines,
    with_parsed_document,
)
from fareloom.schema import FARES, HISTORY_YEARS

FOLDER_KEY = ("route_label", "folder_year", "folder_month")

# These patterns match keys (with their colon), string values and numbers in well-formed JSON. Replacing
# matches with their capture groups preserves keys and empties strings; numbers are replaced with "0".
_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = rf'("{_STRING_PATTERN}"\s*+:)|("){_STRING_PATTERN}(")'
_NEXT_NUMBER_PATTERN = rf'\G((?:"{_STRING_PATTERN}"|[^"0-9-]++)*+)[0-9-][0-9eE.+-]*+'

_PATH_COUNTS_SCHEMA = (
    "array<struct<json_path: string, json_type: string, values: bigint>>"
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def find_folders_without_quotes(
    lines: DataFrame, years: Sequence[int] = HISTORY_YEARS
) -> DataFrame:
    """Return each known route's monthly folders in ``years`` that are 'absent', 'unreadable' or 'empty'."""
    is_expected_year = F.col("folder_year").isin(list(years))
    folder_counts = (
        with_parsed_document(
            lines.withColumn("payload", F.when(is_expected_year, F.col("payload")))
        )
        .groupBy(*FOLDER_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count("document").alias("responses"),
            F.count_if(F.array_size(_data_elements()) > 0).alias("with_quotes"),
        )
    )
    expected_folders = (
        lines.select("route_label")
        .distinct()
        .withColumn("folder_year", F.explode(F.lit(sorted(set(years)))))
        .withColumn("folder_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    status = first_matching_reason(
        {
            "absent": F.col("line_count") == 0,
            "unreadable": F.col("responses") == 0,
            "empty": F.col("with_quotes") == 0,
        }
    )
    folders = (
        expected_folders.join(folder_counts, list(FOLDER_KEY), "left")
        .fillna(0)
        .withColumn("status", status)
    )
    return folders.where(all_not_null("status")).select(
        *FOLDER_KEY, "status", "line_count"
    )


def reconcile_layers(
    lines: DataFrame, years: Sequence[int] = HISTORY_YEARS
) -> DataFrame:
    """Reconcile line and quote counts per route, from raw input to verified rows.

    Lines and quotes are counted in one pass by counting each line on its first exploded row.
    """
    is_loaded = F.col("folder_year").isin(list(years))
    parsed = parse_lines(
        lines.withColumns(
            {"payload": F.when(is_loaded, F.col("payload")), "loaded": is_loaded}
        )
    )
    flattened = flatten_quotes(
        parsed, ["route_label", "loaded", "is_response"], keep_empty=True
    )
    is_quote = F.col("quote_no").isNotNull()
    is_first_in_line = ~is_quote | (F.col("quote_no") == 1)
    matches_route_label = F.concat("origin", F.lit("-"), "destination").eqNullSafe(
        F.col("route_label")
    )
    count_conditions = {
        "raw_lines": is_first_in_line,
        "other_year_lines": ~F.col("loaded"),
        "skipped_lines": F.col("loaded") & ~F.col("is_response"),
        "responses": is_first_in_line & F.col("is_response"),
        "quotes": is_quote,
        "misfiled_quotes": is_quote & ~matches_route_label,
    }
    daily_counts = flattened.groupBy("route_label", "departure_date").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.bool_or(is_quote & ~all_not_null(*FARES)).alias("lacks_fare"),
    )
    fails_verification = F.bool_or(F.col("lacks_fare") | (F.col("quotes") > 1))
    return daily_counts.groupBy("route_label").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.when(fails_verification, 0).otherwise(F.sum("quotes")).alias("verified_rows"),
    )


def validate_quote_fields(lines: DataFrame) -> DataFrame:
    """Count missing, mistyped and invalid values per year and expected quote field."""

    def is_valid_code(text: Column) -> Column:
        return text.rlike(AIRPORT_CODE_PATTERN)

    def has_valid_iata_code(airport: Column) -> Column:
        return is_valid_code(as_string(airport["iataCode"]))

    # Maps each field to its cast function and a validator for the cast value.
    field_rules = {
        "currencyCode": (as_string, is_valid_code),
        "departureDate": (as_string, lambda text: parse_date(text).isNotNull()),
        "oneWay": (as_boolean, lambda flag: flag.isNotNull()),
        "origin": (as_object, has_valid_iata_code),
        "destination": (as_object, has_valid_iata_code),
        "priceMetrics": (as_array, lambda metrics: F.array_size(metrics) >= len(FARES)),
    }

    def validate_field(name: str) -> Column:
        cast_value, is_valid = field_rules[name]
        value = get_field(F.col("quote"), name)
        checks = {
            "missing": is_missing(value),
            "mistyped": cast_value(value).isNull(),
            "invalid": ~is_valid(cast_value(value)).eqNullSafe(True),
        }
        return first_matching_reason(checks).alias(name)

    quotes = with_parsed_document(lines).select(
        "folder_year", F.explode(_data_elements()).alias("quote")
    )
    results = quotes.select("folder_year", *map(validate_field, field_rules)).unpivot(
        "folder_year", None, "field_name", "fault"
    )
    return results.groupBy("folder_year", "field_name").agg(
        F.count("*").alias("checked"),
        *(
            F.count_if(F.col("fault") == reason).alias(reason)
            for reason in ("missing", "mistyped", "invalid")
        ),
    )


def discover_json_paths(lines: DataFrame) -> DataFrame:
    """Count occurrences of every JSON path and type in the responses per year, at any nesting depth.

    Responses are normalized to their shape by blanking strings and zeroing numbers, then counted
    per shape in the JVM. Only the few distinct shapes are traversed in Python.
    """
    count_paths_udf = F.pandas_udf(
        lambda shapes: shapes.map(_count_paths), _PATH_COUNTS_SCHEMA
    )
    blanked_payload = F.regexp_replace("payload", _KEY_OR_STRING_PATTERN, "$1$2$3")
    shape = F.regexp_replace(blanked_payload, _NEXT_NUMBER_PATTERN, r"$1\0")
    responses = with_parsed_document(lines).where(all_not_null("document"))
    shape_counts = responses.groupBy("folder_year", shape.alias("shape")).agg(
        F.count("*").alias("lines")
    )
    return (
        shape_counts.select("folder_year", "lines", F.inline(count_paths_udf("shape")))
        .groupBy("folder_year", "json_path", "json_type")
        .agg(
            F.sum(F.col("values") * F.col("lines")).alias("value_count"),
            F.sum("lines").alias("line_count"),
        )
    )


def _data_elements() -> Column:
    return as_array(get_field(F.col("document"), "data"))


def _count_paths(shape: str) -> list[dict]:
    counts = Counter()
    stack = list(json.loads(shape).items())
    while stack:
        path, value = stack.pop()
        counts[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", child) for name, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", child) for child in value)
    return [
        {"json_path": path, "json_type": json_type, "values": count}
        for (path, json_type), count in counts.items()
    ]
