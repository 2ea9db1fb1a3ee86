"""Column groups, data types and constants shared by all layers."""

MONEY = "decimal(12,2)"

ROUTE = ("origin", "destination")
ROUTE_LABEL = ("route_label",)
ROUTE_DATE = (*ROUTE, "departure_date")
ROUTE_CLASS = (*ROUTE, "fare_class")
ROUTE_CLASS_MONTH = (*ROUTE_CLASS, "month_start")
TRIP = (*ROUTE_DATE, "fare_class")
TICKET = (*TRIP, "booking_date", "price")

# Fare classes from lowest to highest, mapped to their column names in wide-format quotes.
FARE_COLUMNS = {
    "Economy": "economy",
    "PremiumEconomy": "premium_economy",
    "Business": "business",
    "First": "first_class",
}
FARE_CLASSES = tuple(FARE_COLUMNS)
FARES = tuple(FARE_COLUMNS.values())
QUOTE_FIELDS = (*ROUTE_DATE, "currency_code", "one_way", *FARES)

HOLIDAY_FIELDS = (
    "is_origin_holiday",
    "is_destination_holiday",
    "origin_holiday_name",
    "destination_holiday_name",
    "is_holiday_route",
    "holiday_name",
)

# Departure years loaded by default.
HISTORY_YEARS = (2019, 2022, 2023, 2024)

# Forecast horizons, in days before departure.
HORIZONS = (0, 15, 45, 60, 90)


def normalize_column_name(name: str) -> str:
    """Lowercase a column name and remove underscores, treating fare class names as aliases for their columns."""
    normalized = name.replace("_", "").lower()
    return next(
        (
            column.replace("_", "")
            for alias, column in FARE_COLUMNS.items()
            if alias.lower() == normalized
        ),
        normalized,
    )
