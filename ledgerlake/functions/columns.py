"""Column expressions shared by the statement, feature and report jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The filing's scale flag that marks amounts stated in thousands.
THOUSANDS = "MIL"
# The filing's order flag for the current period (the other value is the prior year).
CURRENT_PERIOD = "ÚLTIMO"
PRIOR_PERIOD = "PENÚLTIMO"
# The scale flag for amounts stated in units.
UNITS = "UNIDADE"

DATE_FORMAT = "yyyy-MM-dd"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (day-first, impossible dates, blanks) is null."""
    return F.try_to_date(col_or_name(c), DATE_FORMAT)


def period_months(start: Column | str, end: Column | str) -> Column:
    """Length of a period in whole months, rounded half up.

    Spark's ``months_between`` counts whole months plus the day difference divided by 31, and
    returns whole months when both days are equal or both are month ends: 1 Jan to 31 Mar gives
    2.97, which rounds to 3. Null when either date is null.
    """
    return F.round(F.months_between(col_or_name(end), col_or_name(start)), 0).cast("int")


def quarter_index_date(c: Column | str) -> Column:
    """Income-statement period date: the year of ``c`` with its quarter number used as the month.

    2021-09-30 gives 2021-03-01. It is an index for ordering, not a calendar date.
    """
    c = col_or_name(c)
    return F.make_date(F.year(c), F.quarter(c), F.lit(1))


def month_start_date(c: Column | str) -> Column:
    """First day of the month of ``c``: 2021-09-30 gives 2021-09-01."""
    return F.trunc(col_or_name(c), "month")


def scale_amount(amount: Column | str, scale: Column | str) -> Column:
    """Amount in units: times 1000 when the scale is exactly ``MIL``, otherwise unchanged.

    The multiplier is a ``decimal(4,0)`` so a ``decimal(29,10)`` amount keeps all ten places.
    """
    amount = col_or_name(amount)
    return F.when(
        col_or_name(scale) == F.lit(THOUSANDS), amount * F.lit(1000).cast("decimal(4,0)")
    ).otherwise(amount)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole``, rounded half up to two places.

    Null when ``whole`` is 0 or either is null; a negative ``whole`` flips the sign, as the formula
    says. Both inputs must be decimals of scale 2. The quotient is computed exactly in integer cents
    (a decimal division would round at six places first and could misround near a tie).
    """
    d = (col_or_name(part) * 100).cast("decimal(38,0)")
    b = (col_or_name(whole) * 100).cast("decimal(38,0)")
    num = F.abs(d) * F.lit(20000).cast("decimal(5,0)") + F.abs(b)
    den = F.abs(b) * F.lit(2).cast("decimal(1,0)")
    whole_steps = ((num - num % den) / den).cast("decimal(38,0)")
    signed = whole_steps * F.signum(d).cast("decimal(1,0)") * F.signum(b).cast("decimal(1,0)")
    return F.when(b != 0, (signed / 100).cast("decimal(38,2)"))


def pct_change(now: Column | str, before: Column | str) -> Column:
    """Growth in percent, ``(now - before) * 100 / before``, by the rules of ``percentage``."""
    now, before = col_or_name(now), col_or_name(before)
    return percentage(now - before, before)


def sector_label(c: Column | str) -> Column:
    """Registry sector to a label: upper case, the characters ``_():;,.!?-`` deleted, each run
    of ASCII white space replaced by ``_``. Accents stay and nothing is trimmed."""
    c = F.upper(col_or_name(c))
    c = F.regexp_replace(c, r"[_():;,.!?\-]", "")
    return F.regexp_replace(c, r"[ \t\n\x0B\f\r]+", "_")


def control_label(c: Column | str) -> Column:
    """Registry control type to a label: upper case, each run of ASCII white space to ``_``."""
    return F.regexp_replace(F.upper(col_or_name(c)), r"[ \t\n\x0B\f\r]+", "_")


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every character above U+007F: ``Ação`` gives ``Ao``."""
    return F.regexp_replace(col_or_name(c), r"[^\x00-\x7F]", "")


def rescale(c: Column | str, unit: float | int) -> Column:
    """An amount in a chosen unit (1000 for thousands), as a double."""
    return col_or_name(c).cast("double") / F.lit(float(unit))
