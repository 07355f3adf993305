"""Column layouts of by-city monthly temperature readings.

Every by-city CSV file starts with the header line below and holds seven
comma-separated fields per line. Columns bind by position; only the measure is
numeric, and dates and coordinates stay opaque text.
"""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import types as T

# The header line of every by-city file, and the seven column names it gives, in file order.
HEADER = "dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude"
COLUMNS: tuple[str, ...] = tuple(HEADER.split(","))

# The measure and the composite group key.
MEASURE = "AverageTemperature"
KEYS: tuple[str, ...] = ("City", "Country")

# The names a lenient loader declares for the same seven positions, in file order.
LENIENT_COLUMNS: tuple[str, ...] = ("dt", "avg_temp", "avg_temp_uncert", "city", "country", "lat", "longi")
LENIENT_MEASURE = "avg_temp"
LENIENT_KEYS: tuple[str, ...] = ("city", "country")

MEASURE_POSITION = 1


def reading_schema(names: typing.Sequence[str] = COLUMNS, measure_position: int = MEASURE_POSITION) -> T.StructType:
    """Seven nullable columns: the measure as a double, every other column as text."""
    return T.StructType(
        [
            T.StructField(name, T.DoubleType() if i == measure_position else T.StringType(), True)
            for i, name in enumerate(names)
        ]
    )


def text_schema(names: typing.Sequence[str] = COLUMNS) -> T.StructType:
    """The same positions, every column kept as text."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in names])


READING_SCHEMA = reading_schema()
TEXT_SCHEMA = text_schema()
LENIENT_SCHEMA = reading_schema(LENIENT_COLUMNS)


@dataclasses.dataclass
class WeatherMeasurement:
    """One reading as a typed record with lower camel-case property names.

    The measure is a primitive double: it is never null and starts at 0.0.
    """

    dt: str | None = None
    averageTemperature: float = 0.0
    averageTemperatureUncertainty: str | None = None
    city: str | None = None
    country: str | None = None
    latitude: str | None = None
    longitude: str | None = None


_PY_TO_SPARK = {float: T.DoubleType(), int: T.LongType(), str: T.StringType(), bool: T.BooleanType()}


def record_schema(record_type: type = WeatherMeasurement) -> T.StructType:
    """Spark schema of a record class, properties in alphabetical order.

    A property annotated with a bare primitive type is non-nullable; one that
    admits ``None`` is nullable.
    """
    hints = typing.get_type_hints(record_type)
    out = []
    for field in sorted(dataclasses.fields(record_type), key=lambda f: f.name):
        hint = hints[field.name]
        args = [a for a in typing.get_args(hint) if a is not type(None)]
        nullable = bool(typing.get_args(hint)) and len(args) < len(typing.get_args(hint))
        base = args[0] if nullable else hint
        out.append(T.StructField(field.name, _PY_TO_SPARK[base], nullable))
    return T.StructType(out)


def to_ddl(schema: T.StructType) -> str:
    """DDL text of a flat schema, with names quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
