"""Cleaning of raw observation exports into the typed, deduplicated clean table.

The clean table is what every report reads: the value as a double, the time as a
timestamp, coordinates as doubles, four calendar columns, and no row twice. The steps are
plain projections and filters that Catalyst fuses into one codegen stage, followed by one
aggregation for the deduplication (partial aggregation removes repeats before the shuffle).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.values import (
    is_usable_number,
    lenient_text,
    parse_coordinate,
    parse_foreign_timestamp,
    parse_number,
    parse_timestamp,
)
from sensorflow.layout import DEFAULT_LAYOUT, Layout

# Cell texts that spell a missing value when an export is published. These are the
# default missing-value markers of the pandas CSV reader.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add columns, or replace existing ones in place, in a single projection."""
    return df.withColumns(dict(exprs))


def parse_readings(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Replace the value and time texts by a double and a timestamp (NULL when unusable)."""
    return df.withColumns(
        {
            layout.value: parse_number(F.col(layout.value)),
            layout.time: parse_timestamp(F.col(layout.time), layout.time_pattern),
        }
    )


def usable_reading(layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Predicate on parsed rows: a value that is neither NULL nor NaN and a time."""
    return is_usable_number(F.col(layout.value)) & F.col(layout.time).isNotNull()


def drop_incomplete(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Keep parsed rows with a usable value and time; infinite values stay."""
    return df.filter(usable_reading(layout))


def drop_incomplete_raw(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Keep raw text rows, unchanged, whose value and time would survive the cleaning."""
    value = parse_number(F.col(layout.value))
    time = parse_timestamp(F.col(layout.time), layout.time_pattern)
    return raw.filter(is_usable_number(value) & time.isNotNull())


def filter_sensor(df: DataFrame, column: str, token: str = "PRECIPITACI") -> DataFrame:
    """Rows whose sensor text contains ``token`` literally and case-sensitively."""
    return df.filter(F.col(column).contains(token))


def cast_coordinates(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Latitude and longitude as doubles, only when both columns exist; rows are kept."""
    coords = layout.coordinates
    if coords is None or not all(c in df.columns for c in coords):
        return df
    return df.withColumns({c: parse_coordinate(F.col(c)) for c in coords})


def calendar_parts(df: DataFrame, time: str, prefix: str = "") -> DataFrame:
    """Add year, month, day of month and hour (0-23) of ``time`` in the session zone."""
    t = F.col(time)
    return df.withColumns(
        {
            f"{prefix}year": F.year(t),
            f"{prefix}month": F.month(t),
            f"{prefix}day": F.dayofmonth(t),
            f"{prefix}hour": F.hour(t),
        }
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row of each set of rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def clean_observations(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Raw export rows to the clean table.

    Parse value and time, drop incomplete rows, cast coordinates when both exist, drop rows
    equal in every column, and add the calendar parts. Calendar parts are a function of the
    time, so they are added after the deduplication to keep the shuffle narrow.
    """
    parsed = cast_coordinates(drop_incomplete(parse_readings(raw, layout), layout), layout)
    return calendar_parts(dedupe_rows(parsed), layout.time)


def recovered_observations(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Clean rows of the readings whose time :func:`clean_observations` can't read.

    Times with Spanish months and ISO times are read instead; all else is cleaned alike.
    """
    time = F.col(layout.time)
    lost = raw.where(parse_timestamp(time, layout.time_pattern).isNull())
    parsed = lost.withColumns({layout.value: parse_number(F.col(layout.value)), layout.time: parse_foreign_timestamp(time, layout.time_pattern)})
    return calendar_parts(dedupe_rows(cast_coordinates(drop_incomplete(parsed, layout), layout)), layout.time)


def nullify_missing(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Turn string cells whose whole text is a missing-value token into NULL.

    Matching is exact: case and surrounding blanks count. NaN in float columns becomes NULL.
    """
    tokens = list(tokens)
    exprs = {}
    for field in df.schema.fields:
        c = F.col(field.name)
        type_name = field.dataType.typeName()
        if type_name == "string":
            exprs[field.name] = F.when(~c.isin(tokens) | c.isNull(), c)
        elif type_name in ("double", "float"):
            exprs[field.name] = F.nanvl(c, F.lit(None).cast(field.dataType))
    return df.withColumns(exprs) if exprs else df


def lenient_values(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse the value leniently: ``value`` holds the number, ``value_text`` the leftover.

    No row is dropped. Unparsable text is kept, without its commas, in ``value_text``.
    """
    text = F.col(layout.value)
    value = parse_number(text)
    return df.select(text.alias(layout.value), value.alias("value"), lenient_text(text, value).alias("value_text"))
