"""Expressions over codes and labels found in prescribing and lookup data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drug categories by leading characters of the hierarchical drug code, in the
# order they are tried; the first match wins, so 0601 (diabetes) must come
# before 06 (endocrine).  Codes matching none of them are "other".
DRUG_CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("0403", "antidepressants"),
    ("0402", "antipsychotics"),
    ("0401", "hypnotics_anxiolytics"),
    ("0404", "cns_stimulants"),
    ("0408", "antiepileptics"),
    ("0407", "analgesics"),
    ("02", "cardiovascular"),
    ("0601", "diabetes"),
    ("06", "endocrine"),
    ("03", "respiratory"),
    ("01", "gastro_intestinal"),
    ("10", "musculoskeletal"),
    ("05", "infections"),
    ("09", "nutrition_blood"),
    ("13", "dermatology"),
)
DEFAULT_CATEGORY = "other"

# Substrings that mark a commissioning-region column by its name.
REGION_COLUMN_MARKERS: tuple[str, ...] = ("icb", "commissioner")


def prefix_category(
    code: Column,
    rules: Sequence[tuple[str, str]] = DRUG_CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Ordered first-match prefix classification; NULL codes get ``default``.

    Compiles to one CASE expression, so it stays inside whole-stage codegen.
    """
    expr = None
    for prefix, label in rules:
        cond = code.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def period_year(period: Column) -> Column:
    """Year from ``YYYYMM`` or ``YYYY-MM`` text: the first four characters."""
    return F.substring(period, 1, 4).try_cast("int")


def period_month(period: Column) -> Column:
    """Month from ``YYYYMM`` or ``YYYY-MM`` text: the last two characters."""
    return F.right(period, F.lit(2)).try_cast("int")


def lookup_key(value: Column) -> Column:
    """Outer white space removed and upper-cased; blank becomes NULL.

    Inner spaces are kept, so ``AB1 2CD`` and ``AB12CD`` stay different keys.
    ``trim`` only removes spaces, hence the regular expression.
    """
    stripped = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.nullif(F.upper(stripped), F.lit(""))


def region_columns(columns: Iterable[str], markers: Sequence[str] = REGION_COLUMN_MARKERS) -> list[str]:
    """Names of columns whose name contains any marker, ignoring case."""
    return [c for c in columns if any(m.lower() in c.lower() for m in markers)]


def mentions_any(columns: Sequence[str], keywords: Sequence[str]) -> Column:
    """True when any column, lower-cased, contains any keyword.

    NULL values never match; with no columns the predicate is false.
    """
    pred = F.lit(False)
    for c in columns:
        text = F.lower(F.col(f"`{c}`").cast("string"))
        for k in keywords:
            pred = pred | F.coalesce(text.contains(k.lower()), F.lit(False))
    return pred


def sanitize_name(name: str) -> str:
    """File-system safe unit name: every non-word character becomes ``_``."""
    import re

    return re.sub(r"\W", "_", name)
