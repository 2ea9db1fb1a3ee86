"""Generate small, low-cardinality input tables with many nulls, ties, duplicates and boundary values.

All data is synthetic, including the malformed JSON.
"""

import datetime
import json
import random

from pyspark.sql import SparkSession

from fareloom.schema import FARE_CLASSES, FARES
from tests.support import day, make_table

AIRPORT_CODES = (
    ["AAA"] * 6
    + ["BBB"] * 6
    + ["CCC"] * 3
    + ["DDD", "EEE", "aaa", " AAA", "", "A-B", None]
)
CLASSES = ["Economy"] * 8 + [
    *FARE_CLASSES,
    "economy",
    "First ",
    "Premium Economy",
    "Économie",
    "Busineß",
    "",
    None,
]
DEPARTURE_DATES = [
    f"2024-02-{day_of_month}" for day_of_month in (20, 24, 25, 26, 28, 29)
] * 2 + [
    *(
        "2019-02-25",
        "2022-02-25",
        "2023-02-25",
        "2023-12-27",
        "2023-12-31",
        "2024-01-01",
        "2024-01-04",
        "2024-03-01",
    ),
    None,
]
LEAD_DAYS = [-1, 0, 7, 8, 30, 31, 52, 53, 75, 76, 200, None]
PRICES = [
    *["100.00"] * 5,
    *(
        "90.00",
        "90.01",
        "81.00",
        "99.99",
        "100.01",
        "45.00",
        "0.01",
        "0.00",
        "-5.00",
        "5000.00",
        None,
    ),
]
FETCH_TIMES = [
    "2025-01-05",
    "2025-02-28 23:59:59",
    "2025-03-01",
    "2025-03-31 23:59:59.999999",
    "2025-04-01",
    "2025-05-01",
]
CURRENCIES = ["EUR"] * 8 + ["eur", "GBP", "", None]
AMOUNTS = [
    *("55.1", "160", "240.505", "0.004", "-3.005", "9999999999.99"),
    *("9999999999.995", "n/a", "", "83,52", "1e2", " 5", None),
]
DATE_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "2024-2-3",
    "29/02/2024",
    "2024-02-03T10:00",
    " 2024-02-03",
    "",
    None,
]
MALFORMED_LINES = [
    *(
        "",
        "  ",
        "\t",
        "<html>busy</html>",
        "null",
        "7",
        '"text"',
        '[{"data":[]}]',
        "{'data':[]}",
        '{"data":[{"a":1',
    ),
    *(
        '{"data":[]} trailing',
        '{"data":[]}{"data":[]}',
        '{"data":[]},{"data":[]}',
        '{"data":[]}]',
        '{"data":[]},1] x',
    ),
]
LINES_WITHOUT_QUOTES = [
    *(
        "{}",
        ' { "data" : [ ] } ',
        '{"data":null}',
        '{"data":"[1]"}',
        '{"data":{"a":-1.5e3}}',
        '{"Data":[{}]}',
    ),
    *(
        '{"errors":[{"status":429}]}',
        '{"errors":null}',
        '{"errors":false}',
        '{"data":[],"errors":[1]}',
    ),
    r'{"note":"a \"quoted\": 1, {text} \\","v2":[[1,"x"],[null,true]],"é":{"deep":{"er":[{"still":0}]}}}',
]
FOLDERS = [
    *["raw/fares-2024/route:AAA-BBB/Month=02", "raw/fares-2019/route:a b+%41é/Month=12"]
    * 5,
    *(
        "raw/fares-2020/route:AAA-BBB/Month=02",
        "raw/fares-2024/route:/Month=02",
        "raw/fares-2024/route:AAA-BBB",
    ),
    *(
        f"raw/fares-2024/route:AAA-BBB/{month}"
        for month in ("Month=2", "Month=13", "month=02", "Month=02/_old")
    ),
]
HOLIDAYS = [
    ("XA", "2024-02-25", "Feast"),
    ("XB", "2024-02-25", "Fair; Fête"),
    ("XB", "2024-02-27", "Feast"),
    ("XA", "2024-01-01", "New Year"),
    ("XA", "2025-01-01", "New Year"),
    ("XB", "2025-01-01", "Nouvel An"),
    ("XB", "2025-12-31", "Eve"),
]
AIRPORTS = [
    ("AAA", 'Å, "Field" ', "XA"),
    ("BBB", "Long–" * 80, "XB"),
    ("CCC", None, "XC"),
    ("DDD", "Nowhere", None),
]


def write_edge_case_tables(spark: SparkSession, output_dir: str, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        "fare_observations": _add_ids_and_duplicates(
            rng,
            "observation_id",
            [_random_ticket(rng, "received_at") for _ in range(1500)],
        ),
        "deal_requests": _add_ids_and_duplicates(
            rng, "request_id", [_random_ticket(rng, "submitted_at") for _ in range(400)]
        ),
        "fare_quotes": _add_ids_and_duplicates(
            rng, "quote_id", [_random_quote(rng) for _ in range(700)]
        )
        + _make_clean_route_quotes(),
        "bronze_lines": _random_bronze_lines(rng),
        "nested_responses": [_random_nested_response(rng) for _ in range(120)],
        "watched_routes": [_random_route_watch(rng) for _ in range(40)],
        "api_calls": [_random_service_call(rng) for _ in range(500)],
        "holiday_rules": [_random_holiday_rule(rng) for _ in range(300)],
        "holiday_dates": [
            dict(zip(("country_code", "holiday_date", "holiday_name"), row))
            for row in HOLIDAYS
        ],
        "airports": [
            dict(zip(("iata_code", "airport_name", "country_code"), row))
            for row in AIRPORTS
        ],
        "bronze_files": [_file(rng) for _ in range(80)],
    }
    for name, rows in tables.items():
        make_table(spark, name, rows).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def _add_ids_and_duplicates(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    rows_with_ids = [{id_column: row_id, **row} for row_id, row in enumerate(rows, -10)]
    return rows_with_ids + rng.choices(rows_with_ids, k=len(rows) // 8)


def _random_route(rng: random.Random) -> dict:
    return {
        "origin": rng.choice(AIRPORT_CODES),
        "destination": rng.choice(AIRPORT_CODES),
    }


def _random_ticket(rng: random.Random, time_column: str) -> dict:
    departure_date = rng.choice(DEPARTURE_DATES)
    lead_days = rng.choice(LEAD_DAYS)
    booking_date = (
        None
        if lead_days is None
        else day(departure_date or "2024-02-01") - datetime.timedelta(lead_days)
    )
    time_offset = datetime.timedelta(
        days=rng.randrange(20) / 2, microseconds=rng.choice([0, 0, 1])
    )
    return _random_route(rng) | {
        "departure_date": departure_date,
        "booking_date": booking_date,
        "fare_class": rng.choice(CLASSES),
        "price": rng.choice(PRICES),
        time_column: datetime.datetime(2024, 2, 20) + time_offset,
    }


def _random_quote(rng: random.Random) -> dict:
    return _random_route(rng) | {
        "departure_date": rng.choice(DEPARTURE_DATES),
        "currency_code": rng.choice(CURRENCIES),
        "one_way": rng.choice([True, True, False, None]),
        "fetched_at": rng.choice(FETCH_TIMES),
        **{fare: rng.choice(PRICES) for fare in FARES},
    }


def _make_clean_route_quotes() -> list[dict]:
    return [
        {
            "quote_id": 10_000 + i,
            "origin": None,
            "destination": "FFF",
            "departure_date": date,
        }
        for i, date in enumerate(["2024-02-25", "2024-02-29", None])
    ]


def _random_raw_quote(
    rng: random.Random, origin: str, destination: str, date: str, corruption_rate: float
):
    def maybe_corrupt(value, *replacements):
        return rng.choice(replacements) if rng.random() < corruption_rate else value

    metrics = [
        maybe_corrupt(
            {"amount": maybe_corrupt(amount, *AMOUNTS, True, [1])}, None, 5, {}
        )
        for amount in ("50.005", 150, 250.5, "400")
    ]
    fields = {
        "currencyCode": rng.choice(
            ["EUR"] * 6 + ["eur", "EURO", 978, None, {"code": "EUR"}]
        ),
        "departureDate": maybe_corrupt(date, *DATE_STRINGS, 20240229),
        "oneWay": rng.choice([True, True, False, "true", 1, None]),
        "origin": rng.choice(
            [{"iataCode": origin}] * 8
            + [origin, None, {}, {"iataCode": 5}, {"iataCode": "aaa"}, []]
        ),
        "destination": {"iataCode": destination},
        "priceMetrics": maybe_corrupt(
            metrics + rng.choice([[], [{"amount": "x"}]]),
            metrics[:2],
            [],
            None,
            "none",
            {},
        ),
    }
    return maybe_corrupt(
        dict(rng.sample(sorted(fields.items()), maybe_corrupt(6, 5))),
        None,
        3,
        "quote",
        [],
    )


def _random_bronze_lines(rng: random.Random) -> list[dict]:
    lines = []
    for label, corruption_rate in {
        "AAA-BBB": 0,
        "BBB-AAA": 0,
        "aaa-BBB": 0,
        "AAA-CCC": 0.3,
        "CCC-DDD": 0.02,
        "": 0,
    }.items():
        dates = (
            str(day("2024-02-20") + datetime.timedelta(offset))
            for offset in range(1000)
        )
        responses = [
            [
                _random_raw_quote(
                    rng, label[:3], label[4:], next(dates), corruption_rate
                )
                for _ in range(rng.randint(1, 3))
            ]
            for _ in range(30)
        ]
        payloads = (
            [json.dumps({"data": quotes}) for quotes in responses]
            + MALFORMED_LINES
            + LINES_WITHOUT_QUOTES
        )
        for payload in payloads:
            partition = {
                "folder_year": rng.choice([2019, 2020, 2023, 2024]),
                "folder_month": rng.randint(1, 12),
            }
            lines.append(
                {
                    "route_label": label,
                    "payload": payload,
                    "fetched_at": rng.choice(FETCH_TIMES),
                    **partition,
                }
            )
    return lines + [
        {"route_label": "OLD-OLD", "folder_year": 2020, "payload": "{}"},
        {"route_label": "BAD-BAD", "payload": ""},
    ]


def _file(rng: random.Random) -> dict:
    lines = rng.choices(
        [*MALFORMED_LINES, *LINES_WITHOUT_QUOTES, *['{"data":[{},null,3]}'] * 9],
        k=rng.randint(0, 5),
    )
    text = rng.choice(["\n", "\r\n", "\r"]).join(lines)
    return {
        "folder_path": rng.choice(FOLDERS),
        "file_text": rng.choice([text] * 7 + [None]),
    }


def _random_nested_response(rng: random.Random) -> dict:
    def make_quote():
        return {
            "currencycode": rng.choice(CURRENCIES),
            "departuredate": rng.choice(DATE_STRINGS + DEPARTURE_DATES),
            "oneway": rng.choice([True, None]),
            "origin": rng.choice([{"iatacode": rng.choice(AIRPORT_CODES)}, None]),
            "destination": {"iatacode": rng.choice(AIRPORT_CODES)},
            "pricemetrics": [
                rng.choice([{"amount": rng.choice(AMOUNTS)}] * 5 + [None])
                for _ in range(rng.randint(0, 5))
            ]
            or None,
        }

    quotes = [rng.choice([make_quote()] * 9 + [None]) for _ in range(rng.randint(0, 3))]
    return {
        "route_label": f"R{rng.randrange(60)}-BBB",
        "folder_year": rng.choice([2019, 2020, 2023]),
        "quote_list": rng.choice([quotes] * 9 + [None]),
    }


def _random_route_watch(rng: random.Random) -> dict:
    dates = [f"2024-02-{day_of_month}" for day_of_month in range(20, 30)] + [None]
    return _random_route(rng) | {
        "start_date": rng.choice(dates),
        "end_date": rng.choice(dates),
    }


def _random_service_call(rng: random.Random) -> dict:
    return {
        "origin": rng.choice(["AAA", "BBB"]),
        "destination": rng.choice(["AAA", "BBB"]),
        "departure_date": f"2024-02-{rng.randrange(20, 30)}",
        "page_no": rng.choice([0, 1, 1, 1, 2, 2, 3, 4, 6]),
        "attempt_no": rng.choice([0, 1, 1, 2, 11, 12]),
        "called_at": rng.choice(FETCH_TIMES),
        "http_status": rng.choice([200, 200, 200, 429, 503, None]),
        "has_next": rng.choice([True, True, False, None]),
        "payload": rng.choice(['{"data":[]}', '{"note":"é€"}', '{"data":[', "", None]),
    }


def _random_holiday_rule(rng: random.Random) -> dict:
    choices = {
        "country_code": ["XA", "XB", "xa"],
        "holiday_name": ["Feast", "Fair", "fair", "Été", "Zenith"],
        "rule_kind": [
            "fixed",
            "fixed",
            "weekday",
            "weekday",
            "easter",
            "lunar",
            "Fixed",
        ],
        "rule_month": [1, 2, 2, 12, 0, 13, None],
        "rule_day": [1, 29, 30, 31, 0, None],
        "day_of_week": [1, 2, 7, 0, 8, None],
        "week_no": [1, 4, 5, -1, -1, 0, -2, 6, None],
        "easter_offset": [-120, -2, 0, 300, None],
        "sunday_shift": [-1, 1, 2, None],
        "first_year": [None, None, 2000, 2023, 2030],
        "last_year": [None, None, 2018, 2023],
    }
    return {name: rng.choice(values) for name, values in choices.items()}
