"""Numeric and flag helpers that stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal such as 0.85, .5, 1 or 0. with optional white space around it.
DECIMAL_TEXT = r"^[\t\n\r\f\x0B ]*([0-9]+\.?[0-9]*|\.[0-9]+)[\t\n\r\f\x0B ]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(text: Column | str, default: float | None = 0.0) -> Column:
    """The number an ASCII decimal text writes; ``default`` for null, empty or any other text.

    Never raises under ANSI mode: only text that matches the decimal pattern is
    cast, so words, ``1,0``, non-ASCII digits and exponents give ``default``.
    """
    t = _col(text)
    fallback = F.lit(None).cast("double") if default is None else F.lit(float(default))
    return F.when(t.rlike(DECIMAL_TEXT), F.regexp_extract(t, DECIMAL_TEXT, 1).try_cast("double")).otherwise(fallback)


def guarded_ratio(num: Column | str, den: Column | str, default: float = 0.0) -> Column:
    """``num / den`` as a double when ``den > 0``, else ``default``."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(float(default)))


def log_count(count: Column | str) -> Column:
    """Natural log of one plus a count: ``ln(1 + x)``, 0.0 for a zero count."""
    return F.log1p(_col(count).cast("double"))


def flag_above(value: Column | str, threshold: float = 0) -> Column:
    """1.0 when ``value`` is strictly above ``threshold``, else 0.0 (null gives 0.0)."""
    return F.when(_col(value) > threshold, F.lit(1.0)).otherwise(F.lit(0.0))


def flag_equals(value: Column | str, expected: str) -> Column:
    """1.0 on an exact, case-sensitive match, else 0.0 (null gives 0.0)."""
    return F.when(_col(value) == F.lit(expected), F.lit(1.0)).otherwise(F.lit(0.0))


def nan_to_null(value: Column | str) -> Column:
    """A double column with NaN turned into null, so every null policy treats both alike."""
    v = _col(value).cast("double")
    return F.when(~F.isnan(v), v)
