"""Parsing of flight text fields into typed values.

Every rule is a built-in Spark expression (regular expression guard plus a
``try_cast``), so parsing stays inside whole-stage code generation and never
raises under ANSI mode: text that does not follow a rule becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: $ would also match before a final line break.
# Optionally signed whole decimal number: '805', '0805', '-3', '+12'.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# Optionally signed decimal number: '0', '-5.00', '12.', '.5'; no exponent, no spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A decimal number whose value is zero: '0', '0.00', '-0.0', '.0'.
ZERO_PATTERN = r"^[+-]?(0+(\.0*)?|\.0+)\z"
# Calendar date text shape checked before the strict yyyy-MM-dd parse.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Clock time as hhmm, leading zeros optional: '0805', '805', '5'; 2400 is midnight at the day's end.
CLOCK_PATTERN = r"^(([01]?[0-9]|2[0-3])[0-5][0-9]|[0-5]?[0-9]|2400)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole(c) -> Column:
    """Integer value of whole-number text, else null ('0805' is 805, '2400' stays 2400)."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_PATTERN), c.try_cast("int"))


def parse_decimal(c) -> Column:
    """Double value of decimal-number text, else null ('NA', '1e3' and 'NaN' are null)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_date(c) -> Column:
    """Date of valid yyyy-MM-dd text, else null ('2008-02-30' and 'n/a' are null)."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_clock(c) -> Column:
    """Minutes after midnight of clock text such as '805', else null ('2400' is 1440, '1260' is null)."""
    c = _col(c)
    hhmm = F.when(c.rlike(CLOCK_PATTERN), c.try_cast("int"))
    return F.floor(hhmm / 100).cast("int") * 60 + hhmm % 100


def is_zero_text(c) -> Column:
    """True when the text parses as a number equal to zero; null text never matches.

    ``rlike`` is null-intolerant, so Catalyst infers ``IsNotNull`` on the column and
    pushes it to the Parquet scan.
    """
    return _col(c).rlike(ZERO_PATTERN)


def flight_label(carrier="UniqueCarrier", number="FlightNum") -> Column:
    """Carrier code followed directly by the flight number; null if either is null."""
    return F.concat(_col(carrier), _col(number))


def day_month_label(date) -> Column:
    """A date formatted as dd/MM, the trip table's day key."""
    return F.date_format(_col(date), "dd/MM")
