"""Strict parsing of day/month/two-digit-year dates and day spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/M/yy: day and month of one or two ASCII digits, a two-digit year, '/' between, nothing else.
DAY_MONTH_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year(text: Column | str, century: int = 20) -> Column:
    """Parse ``d/M/yy`` text into a date in ``century``; anything else gives null.

    ISO dates, four-digit years, padded text, impossible days such as
    ``31/2/13`` and empty text all give null, whatever the session's ANSI
    setting: the text is checked with a regular expression and then rebuilt as
    ``yyyy-MM-dd`` for ``try_to_date``, which rejects impossible calendar days.
    """
    t = _col(text)
    day = F.regexp_extract(t, DAY_MONTH_YEAR, 1)
    month = F.regexp_extract(t, DAY_MONTH_YEAR, 2)
    year = F.regexp_extract(t, DAY_MONTH_YEAR, 3)
    iso = F.concat(F.lit(str(century)), year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"))
    return F.when(t.rlike(DAY_MONTH_YEAR), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_date(text: Column | str, fmt: str = "d/M/yy") -> Column:
    """Parse date text in ``fmt``; unparseable text gives null under any ANSI setting.

    ``d/M/yy`` uses the strict parser above (20yy years, exact shape); any
    other pattern goes to ``try_to_date``.
    """
    if fmt == "d/M/yy":
        return parse_day_month_year(text)
    return F.try_to_date(_col(text), fmt)


def span_days(start: Column | str, end: Column | str, default: int = 0) -> Column:
    """Whole days from ``start`` to ``end``; ``default`` when either is null. Negative spans stay."""
    return F.coalesce(F.datediff(_col(end), _col(start)), F.lit(default))
