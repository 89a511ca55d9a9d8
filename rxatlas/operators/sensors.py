"""Parsing raw air-quality station files held as (file_name, body) rows.

Each file is one row, so usability checks, header discovery and column
resolution are per-row array expressions (no shuffle); the daily lines are
then exploded and only the monthly means are aggregated.  This suits many
station-year files; a single enormous file would be one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.functions.dates import day_first_date, lenient_double
from rxatlas.operators.aggregate import monthly_means

# Header aliases of each pollutant, matched as case-insensitive substrings of
# the trimmed header name; the first matching column from the left wins.
POLLUTANT_ALIASES: Mapping[str, Sequence[str]] = {
    "NO2": ("NO2", "Nitrogen dioxide"),
    "PM25": ("PM2.5", "PM25", "Particulate matter < 2.5", "PM2.5 particulate"),
}

PREAMBLE_LINES = 4


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def station_of(file_name: Column) -> Column:
    """Station code: the file name before its first underscore."""
    return F.substring_index(file_name, "_", 1)


def usable_files(files: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Files that can be parsed, with their non-blank lines and header fields.

    Skipped: an empty body, one starting with ``<!`` (an HTML error page), a
    header (the first non-blank line after the preamble) with under two
    comma-separated fields, or nothing after the header.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    trimmed = _strip(body)
    lines = F.filter(F.split(body, r"\r?\n"), lambda ln: ln.rlike(r"\S"))
    header = F.try_element_at(lines, F.lit(preamble + 1))
    fields = F.transform(F.split(header, ","), lambda f: _strip(f))
    usable = (
        (F.length(trimmed) > 0)
        & ~F.lower(trimmed).startswith("<!")
        & (F.size(lines) > F.lit(preamble + 1))
        & (F.size(fields) >= 2)
    )
    return (
        files.select("file_name", lines.alias("lines"), fields.alias("header"), usable.alias("_usable"))
        .where(F.col("_usable"))
        .drop("_usable")
    )


def header_columns(usable: DataFrame) -> DataFrame:
    """One row per header field of each usable file (position from 1)."""
    return usable.select("file_name", F.posexplode("header").alias("_pos", "column_name")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("position"), "column_name"
    )


def _first_match(header: Column, aliases: Sequence[str]) -> Column:
    """1-based position of the first field (after the date) naming an alias."""

    def matches(f: Column) -> Column:
        low = F.lower(f)
        pred = F.lit(False)
        for a in aliases:
            pred = pred | low.contains(a.lower())
        return pred

    hits = F.transform(header, lambda f, i: F.when((i > 0) & matches(f), i + 1))
    return F.array_min(F.filter(hits, lambda h: h.isNotNull()))


def with_measure_positions(usable: DataFrame, aliases: Mapping[str, Sequence[str]] = POLLUTANT_ALIASES) -> DataFrame:
    """Add one ``pos_<pollutant>`` column per pollutant (NULL when absent)."""
    out = usable
    for code, names in aliases.items():
        out = out.withColumn(f"pos_{code}", _first_match(F.col("header"), names))
    return out


def resolve_measures(usable: DataFrame, aliases: Mapping[str, Sequence[str]] = POLLUTANT_ALIASES) -> DataFrame:
    """One row per file and found pollutant: the chosen column and its position."""
    pos = with_measure_positions(usable, aliases)
    stack = ", ".join(f"'{code}', pos_{code}" for code in aliases)
    long = pos.selectExpr("file_name", "header", f"stack({len(aliases)}, {stack}) as (pollutant, position)")
    return long.where(F.col("position").isNotNull()).select(
        "file_name",
        "pollutant",
        F.col("position").cast("int").alias("position"),
        F.element_at(F.col("header"), F.col("position")).alias("column_name"),
    )


def parse_readings(
    usable: DataFrame,
    aliases: Mapping[str, Sequence[str]] = POLLUTANT_ALIASES,
    preamble: int = PREAMBLE_LINES,
) -> DataFrame:
    """Dated readings, one row per data line whose first field is a day-first date.

    Values that are not numeric (such as ``No data``) are NULL, as is a
    pollutant whose column the file lacks.
    """
    pos = with_measure_positions(usable, aliases)
    data = F.slice(F.col("lines"), preamble + 2, F.lit(2**31 - 1))
    exploded = pos.select(
        "file_name",
        *[f"pos_{code}" for code in aliases],
        F.explode(data).alias("_line"),
    ).withColumn("_fields", F.split(F.col("_line"), ","))
    date = day_first_date(F.element_at(F.col("_fields"), 1))
    values = [
        lenient_double(F.try_element_at(F.col("_fields"), F.col(f"pos_{code}"))).alias(code.lower())
        for code in aliases
    ]
    parsed = exploded.select("file_name", date.alias("reading_date"), *values).where(
        F.col("reading_date").isNotNull()
    )
    return parsed.select(
        "file_name",
        station_of(F.col("file_name")).alias("station"),
        "reading_date",
        F.year("reading_date").alias("year"),
        F.month("reading_date").alias("month"),
        *[code.lower() for code in aliases],
    )


def readings_long(readings: DataFrame, pollutants: Sequence[str] = tuple(POLLUTANT_ALIASES)) -> DataFrame:
    """Unpivot the per-pollutant value columns to (station, pollutant, year, month, value)."""
    stack = ", ".join(f"'{p}', {p.lower()}" for p in pollutants)
    return readings.selectExpr("station", "year", "month", f"stack({len(pollutants)}, {stack}) as (pollutant, value)")


def station_monthly_means(files: DataFrame, aliases: Mapping[str, Sequence[str]] = POLLUTANT_ALIASES) -> DataFrame:
    """Measured monthly means per station and pollutant from raw files."""
    readings = parse_readings(usable_files(files), aliases)
    return monthly_means(readings_long(readings, tuple(aliases))).select(
        "station", "pollutant", "year", "month", "mean_concentration", "is_synthetic"
    )
