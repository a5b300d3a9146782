"""Price validation rules and price change calculations shared across the library."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import round_to, rounded_quotient

# Valid price range: the floor is exclusive and the ceiling is inclusive.
PRICE_FLOOR = 0
PRICE_CEILING = 100_000

PRICE_PLACES = 2
CHANGE_PLACES = 4

DIRECTIONS = ("up", "down", "flat")

# Below this limit, a price difference in cents times 1e6 is exactly representable as a double.
_INTEGER_PRICE_LIMIT = 1e7


def is_valid_price(
    column: str = "price",
    lower_bound: float = PRICE_FLOOR,
    upper_bound: float = PRICE_CEILING,
) -> Column:
    """Check that a price is in ``(lower_bound, upper_bound]``; false for NaN, null for null."""
    return (F.col(column) > lower_bound) & (F.col(column) <= upper_bound)


def change_direction(column: str = "change_pct") -> Column:
    """Label a change "up" if positive or NaN, "down" if negative, or "flat" if zero or null."""
    return (
        F.when(F.col(column) > 0, "up")
        .when(F.col(column) < 0, "down")
        .otherwise("flat")
    )


def change_pct_or_zero() -> Column:
    """Coalesce ``change_pct`` to 0, since the metric table stores zero as null."""
    return F.coalesce("change_pct", F.lit(0.0))


def change_pct(price: Column, previous_close: Column) -> Column:
    """Compute the percent change between two whole-cent prices, exact to four decimal places.

    Return null if the previous close is zero. Typical prices use integer arithmetic for speed,
    larger prices up to 1e22 use decimals, and doubles are the fallback when decimals do not fit.
    """
    price_cents, close_cents = (
        F.rint(value * 100).cast("bigint") for value in (price, previous_close)
    )
    integer_result = (
        rounded_quotient((price_cents - close_cents) * 1_000_000, close_cents) / 10_000
    )
    price_dec, close_dec = (
        value.try_cast("decimal(24,2)") for value in (price, previous_close)
    )
    numerator = (price_dec - close_dec) * 100
    truncated_pct = (
        numerator - numerator % (close_dec * F.expr(f"1e-{CHANGE_PLACES + 1}BD"))
    ) / close_dec
    decimal_result = round_to(truncated_pct, CHANGE_PLACES).cast("double")
    double_result = round_to((price / previous_close - 1) * 100, CHANGE_PLACES)
    return (
        F.when(previous_close == 0, None)
        .when(
            F.greatest(F.abs(price), F.abs(previous_close)) < _INTEGER_PRICE_LIMIT,
            integer_result,
        )
        .otherwise(F.coalesce(decimal_result, double_result))
    )
