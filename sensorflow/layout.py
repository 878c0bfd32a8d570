"""Column roles and schemas of the observation data.

An observation is one value measured by one sensor at one station and time. Station and
place attributes repeat on every row; no key is declared. ``Layout`` names the columns that
play each role so that operators work on exports whose columns are named differently or
that lack some columns (for example, no coordinates).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# The thirteen columns of an observation export, in export order.
READING_COLUMNS: tuple[str, ...] = (
    "CodigoEstacion",
    "CodigoSensor",
    "FechaObservacion",
    "ValorObservado",
    "NombreEstacion",
    "Departamento",
    "Municipio",
    "ZonaHidrografica",
    "Latitud",
    "Longitud",
    "DescripcionSensor",
    "UnidadMedida",
    "Entidad",
)

# Calendar columns added by the cleaning.
CALENDAR_COLUMNS: tuple[str, ...] = ("year", "month", "day", "hour")


@dataclass(frozen=True)
class Layout:
    """Names of the columns that carry each role, plus the text formats."""

    station: str = "CodigoEstacion"
    sensor_code: str = "CodigoSensor"
    time: str = "FechaObservacion"
    value: str = "ValorObservado"
    station_name: str = "NombreEstacion"
    region: str = "Departamento"
    municipality: str = "Municipio"
    zone: str = "ZonaHidrografica"
    latitude: str | None = "Latitud"
    longitude: str | None = "Longitud"
    sensor: str = "DescripcionSensor"
    unit: str = "UnidadMedida"
    entity: str = "Entidad"
    # Observation times are local wall-clock text such as "2025 Jan 05 02:37:00 PM".
    time_pattern: str = "yyyy MMM dd hh:mm:ss a"
    # Substring that marks a precipitation sensor; it precedes the accent of
    # "PRECIPITACIÓN", so accented and plain spellings both match.
    precipitation_token: str = "PRECIPITACI"

    def without_coordinates(self) -> "Layout":
        return replace(self, latitude=None, longitude=None)

    @property
    def coordinates(self) -> tuple[str, str] | None:
        if self.latitude and self.longitude:
            return (self.latitude, self.longitude)
        return None


DEFAULT_LAYOUT = Layout()

# Raw exports are read as text so that codes keep their leading zeros.
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in READING_COLUMNS])

# Narrow exports carry no station codes and no coordinates.
NARROW_COLUMNS: tuple[str, ...] = (
    "FechaObservacion",
    "ValorObservado",
    "DescripcionSensor",
    "Departamento",
    "Municipio",
    "UnidadMedida",
)
NARROW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in NARROW_COLUMNS])

# One message on the wire: the export row with the value already a JSON number.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c == "ValorObservado" else T.StringType(), True)
        for c in READING_COLUMNS
    ]
)

# Columns of a message as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.LongType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
