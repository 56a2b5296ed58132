"""Solar position, based on Meeus, Astronomical Algorithms (2nd ed.), chapters 15, 25 and 28."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions.times import DAY_SECONDS

# Altitude of the sun's centre at sunrise and sunset, allowing for its radius and refraction.
HORIZON_DEGREES = -0.833

SECONDS_PER_DEGREE = DAY_SECONDS / 360

_J2000_EPOCH_SECONDS = 946_728_000
_CENTURY_SECONDS = 36_525 * DAY_SECONDS


def sun_position(epoch_seconds: Column) -> tuple[Column, Column]:
    """Return the solar declination in radians and the equation of time in seconds."""
    centuries = (epoch_seconds - _J2000_EPOCH_SECONDS) / _CENTURY_SECONDS
    mean_longitude = 280.46646 + 36000.76983 * centuries
    anomaly = F.radians(357.52911 + 35999.05029 * centuries)
    equation_of_centre = (1.914602 - 0.004817 * centuries) * F.sin(
        anomaly
    ) + 0.019993 * F.sin(2 * anomaly)
    longitude = F.radians(mean_longitude + equation_of_centre - 0.00569)
    obliquity = F.radians(23.439291 - 0.0130042 * centuries)

    declination = F.asin(F.sin(obliquity) * F.sin(longitude))
    right_ascension = F.degrees(
        F.atan2(F.cos(obliquity) * F.sin(longitude), F.cos(longitude))
    )
    equation_of_time = (
        F.pmod(mean_longitude - 0.0057183 - right_ascension + 180, F.lit(360.0)) - 180
    )
    return declination, equation_of_time * SECONDS_PER_DEGREE


def horizon_terms(latitude: Column) -> tuple[Column, Column]:
    """Compute the latitude-dependent terms of `half_day_seconds` from a latitude in degrees."""
    latitude_rad = F.radians(latitude)
    return math.sin(math.radians(HORIZON_DEGREES)) / F.cos(latitude_rad), F.tan(
        latitude_rad
    )


def half_day_seconds(
    horizon_term: Column,
    tan_latitude: Column,
    sec_declination: Column,
    tan_declination: Column,
) -> Column:
    """Return the seconds from sunrise to solar noon; NaN during polar day and polar night."""
    hour_angle = F.acos(horizon_term * sec_declination - tan_latitude * tan_declination)
    return hour_angle * (DAY_SECONDS / math.tau)
