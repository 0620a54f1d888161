"""The text-to-number rule shared by sensor messages and device requests.

A value converts to a double when, after trimming white space, it is a decimal
number with an optional sign, fraction and exponent, with optional single
underscores between digits, or one of nan, inf, infinity (any case, optional
sign). Everything else, including empty text, ``abc``, ``-``, ``1d`` and hex
forms, does not convert. Spark's own cast accepts ``1d`` and hex literals, so
the cast only runs behind the pattern check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive, so that very long numbers need no backtracking stack.
_DIGITS = r"[0-9](?:_?[0-9])*+"
_DECIMAL = rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
# A decimal number between optional (Unicode) white space; group 1 is the number.
DECIMAL_PATTERN = rf"(?U)^\s*({_DECIMAL})\s*$"
# nan, inf or infinity in any case with an optional sign; group 1 is the word.
SPECIAL_PATTERN = r"(?U)^\s*([+-]?(?:[nN][aA][nN]|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?))\s*$"
_NAN_WORDS = ["nan", "+nan", "-nan"]
_POS_INF_WORDS = ["inf", "+inf", "infinity", "+infinity"]
_NEG_INF_WORDS = ["-inf", "-infinity"]


def decimal_text(text: Column) -> Column:
    """The decimal number in ``text`` without surrounding space; empty when there is none."""
    return F.regexp_extract(text, DECIMAL_PATTERN, 1)


def decimal_to_double(decimal: Column) -> Column:
    """A matched decimal (from ``decimal_text``) as a double."""
    return F.replace(decimal, F.lit("_"), F.lit("")).try_cast("double")


def special_to_double(text: Column) -> Column:
    """NaN or a signed infinity when ``text`` names one, else null."""
    word = F.lower(F.regexp_extract(text, SPECIAL_PATTERN, 1))
    return (F.when(word.isin(*_NAN_WORDS), F.lit(float("nan")))
            .when(word.isin(*_POS_INF_WORDS), F.lit(float("inf")))
            .when(word.isin(*_NEG_INF_WORDS), F.lit(float("-inf"))))


_PLAIN_TEXT = r"^[0-9.eE+-]+\z"


def is_plain_number_text(text: Column) -> Column:
    """True when the text uses only digits, ``.``, ``e``, ``E``, ``+`` and ``-``.

    On that alphabet Spark's cast and the shared rule accept exactly the same
    strings, so such text can be cast directly without a regular expression.
    """
    return text.rlike(_PLAIN_TEXT)


def text_to_double(text: Column) -> Column:
    """Convert text to a double by the shared rule; null when it does not convert.

    Plain numbers, the common case, take a direct cast; text with spaces,
    underscores or words goes through the pattern checks.
    """
    dec = decimal_text(text)
    slow = F.when(dec != "", decimal_to_double(dec)).otherwise(special_to_double(text))
    return F.when(is_plain_number_text(text), text.try_cast("double")).otherwise(slow)


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
