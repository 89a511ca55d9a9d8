"""Lenient day-first date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = r"^\s*(\d{1,2})[-/](\d{1,2})[-/](\d{4})(?:[ T]\d{1,2}:\d{2}(?::\d{2})?)?\s*$"


def day_first_date(text: Column) -> Column:
    """``dd-mm-yyyy`` or ``dd/mm/yyyy``, optionally with a time, as a date.

    Anything else, including impossible dates, gives NULL.
    """
    day = F.regexp_extract(text, DAY_FIRST, 1)
    month = F.regexp_extract(text, DAY_FIRST, 2)
    year = F.regexp_extract(text, DAY_FIRST, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd"))
    return F.when(F.length(year) == 4, parsed.cast("date"))


def lenient_double(text: Column) -> Column:
    """Numeric text as a double; anything non-numeric (or NaN) is NULL."""
    value = F.trim(text).try_cast("double")
    return F.when(~F.isnan(value), value)
