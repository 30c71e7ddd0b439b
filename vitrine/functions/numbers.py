"""Number parsing and arithmetic used by the fact and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import strip_ws

MONEY = "decimal(18,4)"

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Numbers as exports write them. Others may have a huge exponent or very many digits; turning those into an
# exact decimal takes minutes, so their size is judged first.
USUAL_DECIMAL_PATTERN = r"^[+-]?([0-9]{1,30}\.?[0-9]{0,30}|\.[0-9]{1,30})([eE][+-]?[0-9]{1,3})?$"
LONG_NUMBER = 1000


def parse_decimal_comma(c: Column, to_type: str = MONEY) -> Column:
    """Parse text that may use a decimal comma into an exact decimal.

    White space (Unicode) is removed at both ends, every ',' becomes '.', empty text and 'nan'
    (any case) give null, and anything that is not a plain decimal number gives null. So
    ``' 49,9 '`` is 49.9, ``'1.234'`` is 1.234 and ``'1.234,56'`` is null. The value never passes
    through binary floating point.
    """
    s = F.translate(strip_ws(c), ",", ".")
    return F.when(s.rlike(USUAL_DECIMAL_PATTERN), s.try_cast(to_type)).when(s.rlike(DECIMAL_TEXT_PATTERN), _settled(s, to_type))


def _settled(s: Column, to_type: str) -> Column:
    """An unusual number: 0 when tiny, null when too large for ``to_type``.

    Others lose leading zeros and all but 30 digits after the point, which no supported type holds. With an
    exponent they are read up to ``LONG_NUMBER`` characters.
    """
    size = F.abs(s.cast("double"))
    return (F.when(size < 1e-30, F.lit(0).cast(to_type))
            .when((size < 1e38) & ~s.rlike("[eE]"), F.regexp_replace(s, r"^([+-]?)0*([0-9]*\.?[0-9]{0,30}).*$", "$1$2").try_cast(to_type))
            .when((size < 1e38) & (F.length(s) <= LONG_NUMBER), s.try_cast(to_type)))


PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}$"
ZERO_FRACTION_PATTERN = r"^[+-]?[0-9]+\.?0*$"
EXPONENT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"


def parse_whole_text(c: Column, to_type: str = "bigint") -> Column:
    """Text such as '123' or '123.0' as a whole number; other text gives null.

    Digits after a point must all be 0, however many there are. With an exponent ('1.2e3'), it must move
    the point past the last digit that is not 0.
    """
    return (F.when(c.rlike(PLAIN_INTEGER_PATTERN), c.try_cast(to_type))
            .when(c.rlike(ZERO_FRACTION_PATTERN), F.substring_index(c, ".", 1).try_cast(to_type))
            .when(c.rlike(EXPONENT_PATTERN), _whole_with_exponent(c, to_type)))


def _whole_with_exponent(c: Column, to_type: str) -> Column:
    decimals = F.length(F.regexp_extract(c, r"\.([0-9]*[1-9])0*[eE]", 1))
    zeros = F.length(F.regexp_extract(c, r"(0*)\.?0*[eE]", 1))  # at the end, before the point
    exponent = F.regexp_extract(c, "[eE](.+)$", 1).try_cast("int")
    whole = exponent >= F.when(decimals > 0, decimals).otherwise(-zeros)
    return (F.when(c.rlike(r"^[+-]?[0.]+[eE]"), F.lit(0).cast(to_type))
            .when(whole & (exponent < LONG_NUMBER) & (F.length(c) < LONG_NUMBER), c.try_cast("decimal(38,0)").try_cast(to_type)))


def net_revenue(total: Column, shipping_fee: Column) -> Column:
    """Order revenue: total minus shipping fee, exact in decimals; null when either is null."""
    return total - shipping_fee


def pct_change(current: Column, previous: Column) -> Column:
    """Percentage change (current - previous) / previous * 100, and 0 when previous is 0.

    The divisor keeps its sign, so (50, -100) gives -150.
    """
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.when(prev == 0, F.lit(0.0)).otherwise((cur - prev) / prev * 100.0)


def share_pct_rounded(n: Column, total: Column) -> Column:
    """``n * 100 / total`` rounded to 2 places, exact halves to the even digit, as a double.

    Integer arithmetic keeps the rounding exact: hundredths of a percent are ``n * 10000 / total``,
    split into an exact quotient and remainder. Both inputs are non-negative counts.
    """
    num = n.cast("bigint") * F.lit(10000)
    den = total.cast("bigint")
    rem = num % den
    quotient = ((num - rem).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("bigint")
    bump = F.when(rem * 2 > den, 1).when((rem * 2 == den) & (quotient % 2 == 1), 1).otherwise(0)
    return F.when(den != 0, (quotient + bump).cast("double") / 100.0)
