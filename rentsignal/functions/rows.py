"""Row-level column expressions: dates, geometry, ratios, labels and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASSES = ("low", "medium", "high")  # ordinal order of the interest label
CLASSES_ALPHA = ("high", "low", "medium")  # alphabetical order, used by tree ensembles
CITY_CENTRE = (40.7128, -74.0060)  # latitude, longitude of the city centre
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_SEED = 11080


def parse_time(col: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``; anything else becomes null."""
    return F.try_to_timestamp(col, F.lit(TIMESTAMP_FORMAT))


def label_code(col: Column, levels=CLASSES) -> Column:
    """1-based position of a label in ``levels``; null when absent."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), col), F.lit(0)).cast("int")


def weekend(ts: Column) -> Column:
    return F.dayofweek(ts).isin(1, 7)


def time_of_day(hour: Column) -> Column:
    """Right-closed bins: 0-6, 7-12, 13-18, 19-23."""
    return (F.when(hour.isNull(), F.lit(None).cast("string"))
            .when(hour <= 6, "00-06")
            .when(hour <= 12, "06-12")
            .when(hour <= 18, "12-18")
            .otherwise("18-23"))


def distance_to(lat: Column, lon: Column, centre=CITY_CENTRE) -> Column:
    """Euclidean distance in raw degrees; null when a coordinate is null."""
    return F.sqrt((lat - F.lit(centre[0])) ** 2 + (lon - F.lit(centre[1])) ** 2)


def list_length(col: Column) -> Column:
    return F.coalesce(F.size(col), F.lit(0)).cast("int")


def per_unit(value: Column, units: Column) -> Column:
    """value / units, or value itself when units is 0."""
    return F.when(units == 0, value).otherwise(F.try_divide(value, units))


def log1p(col: Column) -> Column:
    return F.log1p(col)


def seeded_uniform(seed: int | Column, key: Column, salt: str = "") -> Column:
    """Uniform in [0, 1) from the first 13 hex digits of md5(seed:key).

    Depends only on the seed and the key, never on partitioning or row order.
    """
    tag = F.concat_ws(":", F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string"),
                      *( [F.lit(salt)] if salt else []), key.cast("string"))
    as_int = F.conv(F.substring(F.md5(tag), 1, 13), 16, 10).cast("double")
    return as_int / F.lit(float(2 ** 52))
