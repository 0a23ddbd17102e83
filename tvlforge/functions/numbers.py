"""Exact decimal helpers.

Money is kept in decimals end to end.  Spark caps decimal precision at 38 and,
when a product would need more, silently drops scale down to 6 places; the
helpers below keep every intermediate type small enough that products stay
exact, and round half up only once, at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A JSON number: optional minus, integer part without leading zeros, optional
# fraction and exponent.  JSON white space is space, tab, line feed and return.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
JSON_SPACE = r"[ \t\n\r]*"
INTEGER_TEXT = r"^-?[0-9]+$"


def json_number_text(text: Column) -> Column:
    """The number when ``text`` is exactly one JSON number (white space around allowed), else null."""
    whole = f"^{JSON_SPACE}({JSON_NUMBER}){JSON_SPACE}$"
    return F.when(text.rlike(whole), F.regexp_extract(text, whole, 1))


def to_decimal(text: Column, precision: int = 38, scale: int = 8) -> Column:
    """Decimal text (exponent form allowed) rounded half up; null when it does not parse or fit."""
    return text.try_cast(DecimalType(precision, scale))


def integer_decimal(text: Column) -> Column:
    """An integer text as an exact ``decimal(38,0)``; null when not an integer text or too long."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(DecimalType(38, 0)))


def double_to_decimal(value: Column, precision: int, scale: int) -> Column:
    """A double taken as its shortest decimal text, rounded half up; null if it does not fit."""
    return value.try_cast(DecimalType(precision, scale))


_WHOLE = DecimalType(38, 0)
_E18 = Decimal(10**18)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _times(value: Column) -> Column:
    """How many whole times 10^18 fits into an integer decimal, towards zero."""
    return ((value - value % _E18) / _E18).cast(_WHOLE)


def exact_usd(quantity: Column, decimals: Column, price: Column) -> Column:
    """``quantity / 10^decimals * price`` without rounding, as ``units`` and ``rest``.

    The value is ``units + rest / 10^18`` hundred-millionths of a dollar, so sums of both parts are
    exact too; ``usd`` rounds them.  ``quantity`` is an integer decimal, ``price`` a ``decimal(20,8)``,
    and both may be negative.  ``decimals`` goes from 0 to 36; beyond 18 digits cut off less than
    10^-26 USD.  Null when ``units`` needs more than 38 digits or ``decimals`` is out of range.
    """
    text = F.ltrim(quantity.cast("string"), F.lit("-"))  # abs() keeps only 34 digits of a negative number
    digits = F.lpad(text, F.greatest(F.length(text), decimals + 1), F.lit("0"))
    cents = (F.abs(price) * F.lit(10**8).cast(DecimalType(9, 0))).cast(DecimalType(20, 0))
    sign = (F.signum(quantity) * F.signum(price)).cast(DecimalType(1, 0))

    def split(x: Column) -> Column:
        point = F.length(x["digits"]) - decimals
        fraction = F.rpad(F.substring(x["digits"], point + 1, decimals), 36, "0")
        limb = lambda at: F.substring(fraction, at, 18).cast(DecimalType(18, 0)) * x["cents"]
        tokens = F.substring(x["digits"], F.lit(1), point).cast(_WHOLE)
        return F.struct(F.try_multiply(tokens, x["cents"]).cast(_WHOLE).alias("whole"), (limb(1).cast(_WHOLE) + let(limb(19), _times)).cast(_WHOLE).alias("part"))

    join = lambda y: F.struct(F.try_add(y["whole"], _times(y["part"])).alias("units"), (y["part"] % _E18).alias("rest"))
    signed = lambda z: F.when(z["units"].isNotNull(), F.struct((z["units"] * sign).cast(_WHOLE).alias("units"), (z["rest"] * sign).cast(_WHOLE).alias("rest")))
    parts = F.struct(digits.alias("digits"), cents.alias("cents"))
    return F.when(decimals.between(0, 36), let(let(let(parts, split), join), signed))


def usd(units: Column, rest: Column) -> Column:
    """Dollars from the (summed) parts of ``exact_usd``, rounded half up to 8 places."""
    half = F.lit(5 * 10**17).cast(DecimalType(18, 0))

    def carry(x: Column) -> Column:
        over = (x["rest"] % _E18 + _E18) % _E18
        return F.struct(over.alias("over"), F.try_add(x["units"], ((x["rest"] - over) / _E18).cast(_WHOLE)).alias("units"))

    up = lambda y: F.when((y["over"] > half) | ((y["over"] == half) & (y["units"] >= 0)), 1).otherwise(0).cast(DecimalType(1, 0))
    rounded = lambda y: F.concat(F.try_add(y["units"], up(y)).cast("string"), F.lit("E-8")).try_cast(DecimalType(38, 8))
    return let(let(F.struct(units.alias("units"), rest.alias("rest")), carry), rounded)


def scaled_usd(quantity: Column, decimals: Column, price: Column) -> Column:
    """Exact ``quantity / 10^decimals * price`` rounded half up to 8 places, as ``decimal(38,8)``; null from 10^30 USD."""
    return let(exact_usd(quantity, decimals, price), lambda v: usd(v["units"], v["rest"]))


def lovelace_usd(quantity: Column, ada_price: Column) -> Column:
    """Exact ``lovelace / 10^6 * price`` rounded half up to 8 places; null from 10^28 USD.

    Every amount is valued with it, so it takes few steps: whole coins times the price is exact at
    8 places, and only the last coin's fraction is rounded.
    """
    amount = F.concat(quantity.cast("string"), F.lit("E-6")).try_cast(DecimalType(38, 8))
    one = F.lit(1).cast(DecimalType(1, 0))
    coins = (amount - amount % one).cast(DecimalType(30, 0))
    price_int = (ada_price - ada_price % one).cast(DecimalType(12, 0))
    price_frac = ((ada_price % one) * F.lit(10**8).cast(DecimalType(9, 0))).cast(DecimalType(8, 0))
    whole = F.try_multiply(coins, price_int).try_cast(DecimalType(37, 8))
    part = F.concat(F.try_multiply(coins, price_frac).cast("string"), F.lit("E-8")).try_cast(DecimalType(36, 8))
    rest = F.round((amount % one) * ada_price, 8).cast(DecimalType(36, 8))
    return (whole + (part + rest)).cast(DecimalType(38, 8))
