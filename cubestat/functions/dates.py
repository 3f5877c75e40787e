"""Date parsing and formatting as Column expressions.

All parsing is strict: text that does not have the expected shape, or names
an impossible date such as 31 February, becomes NULL instead of failing the
job, so a bad row can be quarantined rather than stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit day, English three-letter month in any letter case, four-digit year.
DMY_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$"
DMY_PATTERN = "dd-MMM-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(text: Column | str) -> Column:
    """Parse ``dd-MMM-yyyy`` text such as ``05-Mar-2020`` or ``05-MAR-2020``.

    Outer blanks are removed first.  One-digit days, ISO dates, other text,
    impossible dates and NULL give NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DMY_SHAPE), F.try_to_date(t, DMY_PATTERN))


def parse_date(text: Column | str, pattern: str) -> Column:
    """Parse text with a Spark datetime pattern; unparsable text gives NULL.

    Note that Spark patterns are case-sensitive: ``MM`` is the month and
    ``mm`` the minute, so a day/month/year text needs ``dd/MM/yyyy``.
    """
    return F.try_to_date(_col(text), pattern)


def format_dmy_long(date: Column | str, pad: bool = True) -> Column:
    """Render a date as ``DD-MONTH-YYYY`` with the month in upper case.

    With ``pad`` the month is right-padded with spaces to nine characters
    (the length of SEPTEMBER), as fixed-width reports print it:
    2017-12-02 gives ``02-DECEMBER -2017``.
    """
    d = _col(date)
    month = F.upper(F.date_format(d, "MMMM"))
    if pad:
        month = F.rpad(month, 9, " ")
    return F.concat_ws("-", F.date_format(d, "dd"), month, F.date_format(d, "yyyy"))
