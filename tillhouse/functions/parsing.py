"""Strict parsers for trimmed feed values. Invalid input yields null and never fails the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import PRICE_TYPE

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A{_DIGITS}\z"
_NUMBER = rf"\A({_DIGITS})(?:[eE]([+-]?[0-9]++))?\z"


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Leading zeros in the month and day are optional.

    The pattern is checked first because a cast alone also accepts `2024` and trailing text.
    """
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def is_number(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(_NUMBER)


def parse_price(text: Column) -> Column:
    """Parse a price, rounding to cents half away from zero. Return null on overflow."""
    number = F.when(text.rlike(_PLAIN_NUMBER), text).when(
        is_number(text), _clamp_exponent(text)
    )
    return number.try_cast(PRICE_TYPE)


def _clamp_exponent(number: Column) -> Column:
    """Clamp the exponent to a range that is safe to cast, without changing the parsed price.

    Even `try_cast` fails or hangs on `1e-999999999`. Once the decimal point shifts ten places past
    all the digits, the price rounds to zero or overflows, so further shifts make no difference.
    """
    mantissa = F.regexp_extract(number, _NUMBER, 1)
    exponent = F.regexp_extract(number, _NUMBER, 2).try_cast("double")
    limit = F.when(mantissa.rlike("[1-9]"), F.length(number) + 10).otherwise(0)
    return F.concat_ws(
        "e", mantissa, F.greatest(-limit, F.least(exponent, limit)).cast("int")
    )
