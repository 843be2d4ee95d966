"""Strict parsing of the raw time texts.

The raw extracts carry times as text.  Only two layouts are accepted:
``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DD`` (midnight), each naming a real
calendar date and time.  Anything else (empty, ``not-a-date``, month 00 or 13,
February 30, stray spaces) becomes NULL and never raises, also under ANSI mode.
Spark's datetime parser is strict about ranges but takes a signed year of more than
four digits, so the text's length is checked as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts of a raw time text.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(c: Column | str) -> Column:
    """Timestamp of a raw time text, or NULL when it is not one of the two layouts."""
    text = _col(c)
    return F.coalesce(*[F.when(F.length(text) == len(fmt), F.try_to_timestamp(text, F.lit(fmt)))
                        for fmt in TIME_FORMATS])


def parse_date_text(c: Column | str) -> Column:
    """Calendar date of a raw time text (see :func:`parse_time_text`)."""
    return F.to_date(parse_time_text(c))


def is_malformed_time(c: Column | str) -> Column:
    """True for text that is present, not blank, and still does not parse."""
    text = _col(c)
    return (text.isNotNull() & ~text.rlike(r"^\s*$") & parse_time_text(text).isNull())


def delivery_days(delivered: Column | str, purchased: Column | str) -> Column:
    """Calendar days from the purchase date to the delivery date.

    Dates, not durations, are compared: 23:59 to 00:01 the next day is one day.
    NULL when either side is NULL; negative values are kept.
    """
    return F.datediff(F.to_date(_col(delivered)), F.to_date(_col(purchased)))
