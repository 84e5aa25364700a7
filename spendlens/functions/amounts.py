"""Column expressions for the obligated-amount text.

Downloads carry the amount as raw text ('1234.56', '$1,000', 'N/A', ' 12 ',
'1e19', 'inf', ...). Parsing stays a JVM-side expression: a regular-expression
guard decides what counts as a number, and ``try_cast`` converts it, so the
whole cleaning step runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schema import AMOUNT_CAP

# What counts as a number: optional sign, digits with an optional fraction or
# a dot and digits, optional exponent; or a signed 'inf' / 'infinity' (any case).
NUMBER_PATTERN = r"^[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity))$"

# White space removed around the text before parsing.
_WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c: str | Column) -> Column:
    return F.trim(_col(c), F.lit(_WHITE_SPACE))


def parse_amount(c: str | Column) -> Column:
    """Text to double; anything that is not a plain number becomes NULL.

    '$1,000', '1,000', '(5)', 'NaN', '1d' and '1f' are NULL; '+5', '.5', '1e3'
    and ' 12 ' parse; 'inf' and 'infinity' become signed infinity.
    """
    text = trim_white_space(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_unparseable(c: str | Column) -> Column:
    """Present (not NULL, not blank) text that does not parse as a number."""
    text = trim_white_space(c)
    return text.isNotNull() & (text != "") & ~text.rlike(NUMBER_PATTERN)


def is_missing(c: str | Column) -> Column:
    """NULL, empty or white space only."""
    text = trim_white_space(c)
    return text.isNull() | (text == "")


def fill_zero(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0.0))


def cap(c: str | Column, upper: float = AMOUNT_CAP) -> Column:
    """Clamp from above only; negatives and NULL pass through unchanged."""
    value = _col(c)
    return F.when(value > F.lit(upper), F.lit(upper)).otherwise(value)


def dashboard_amount(c: str | Column, upper: float = AMOUNT_CAP) -> Column:
    """The dashboard cleaning: parse, missing becomes 0, clamp at the cap."""
    return cap(fill_zero(parse_amount(c)), upper)
