"""Strict parsing of landed text into dates and cents.

Landed values are text exactly as exported. A value either parses completely
or is rejected; rejection is reported per row so that a whole batch can be
refused before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow import schemas as S

# Accepted date spellings: day first with '/' or '-', or ISO; each is a full-text pattern
# paired with the Spark datetime format that reads it.
DATE_FORMATS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "d-M-yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
]

# An amount: optional blanks, optional sign, digits with an optional decimal part, optional blanks.
MONEY_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
# The same number shape without the decimal-places rule, for the sign split of signed amounts.
NUMBER_PATTERN = MONEY_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """The calendar date a text names, or NULL when it matches no accepted form."""
    c = _col(c)
    options = [F.when(c.rlike(pattern), F.try_to_date(c, fmt)) for pattern, fmt in formats]
    return F.coalesce(*options)


def date_is_valid(c, formats=DATE_FORMATS) -> Column:
    """True when the text is a real date in an accepted form ('' and NULL are not)."""
    return F.coalesce(parse_date(c, formats).isNotNull(), F.lit(False))


def parse_money(c) -> Column:
    """Text to decimal(19,2), rounding half away from zero; NULL for '' or anything malformed."""
    c = _col(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(S.MONEY))


def money_is_valid(c) -> Column:
    """'' (and NULL) are valid missing amounts; other text must parse and fit decimal(19,2)."""
    c = _col(c)
    return F.coalesce(c.isNull() | (c == "") | parse_money(c).isNotNull(), F.lit(False))


def number_sign_test(c) -> tuple[Column, Column]:
    """(is credit, is debit) for a signed amount text, tested on the full value.

    Zero, including '-0.00', is a credit; '-0.004' is a debit. Text that is not a
    number is neither.
    """
    c = _col(c)
    number = F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
    return number >= 0, number < 0
