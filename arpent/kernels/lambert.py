"""Conversion between Lambert-93 (EPSG:2154) and longitude and latitude (EPSG:4326), without a datum shift.

The formulas (Snyder 1987) call functions from the module passed as `maths`, so the same code works on NumPy arrays of
polygon vertices and on Spark columns of single points.
"""

import math

import numpy as np

# The GRS80 ellipsoid and the parameters that define Lambert-93.
SEMI_MAJOR_AXIS = 6_378_137.0
FLATTENING = 1 / 298.257222101
STANDARD_PARALLELS = 44.0, 49.0
ORIGIN_LON, ORIGIN_LAT = 3.0, 46.5
ORIGIN_X, ORIGIN_Y = 700_000.0, 6_600_000.0

ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))


def _isometric_latitude(lat, maths=math):
    sin_lat = maths.sin(maths.radians(lat))
    return maths.atanh(sin_lat) - ECCENTRICITY * maths.atanh(ECCENTRICITY * sin_lat)


def _parallel_radius(lat: float) -> float:
    lat_rad = math.radians(lat)
    return (
        SEMI_MAJOR_AXIS
        * math.cos(lat_rad)
        / math.sqrt(1 - (ECCENTRICITY * math.sin(lat_rad)) ** 2)
    )


def _conformal_series(n: float) -> tuple[float, ...]:
    """Return the conformal-to-geodetic latitude coefficients of sin 2χ, sin 4χ, ... for third flattening `n`."""
    return (
        2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4,
        7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4,
        56 / 15 * n**3 - 136 / 35 * n**4,
        4279 / 630 * n**4,
    )


_SOUTH, _NORTH = STANDARD_PARALLELS
CONE_CONSTANT = math.log(_parallel_radius(_SOUTH) / _parallel_radius(_NORTH)) / (
    _isometric_latitude(_NORTH) - _isometric_latitude(_SOUTH)
)
EQUATOR_RADIUS = (
    _parallel_radius(_SOUTH)
    / CONE_CONSTANT
    * math.exp(CONE_CONSTANT * _isometric_latitude(_SOUTH))
)
APEX_Y = ORIGIN_Y + EQUATOR_RADIUS * math.exp(
    -CONE_CONSTANT * _isometric_latitude(ORIGIN_LAT)
)
CONFORMAL_SERIES_COEFFS = _conformal_series(FLATTENING / (2 - FLATTENING))


def to_degrees(x, y, maths=np):
    """Convert Lambert-93 coordinates to longitude and latitude in degrees."""
    dx, dy = x - ORIGIN_X, APEX_Y - y
    conformal_lat = math.pi / 2 - 2 * maths.atan(
        (maths.hypot(dx, dy) / EQUATOR_RADIUS) ** (1 / CONE_CONSTANT)
    )
    lat = conformal_lat + sum(
        coeff * maths.sin(2 * k * conformal_lat)
        for k, coeff in enumerate(CONFORMAL_SERIES_COEFFS, 1)
    )
    return ORIGIN_LON + maths.degrees(
        maths.atan2(dx, dy) / CONE_CONSTANT
    ), maths.degrees(lat)


def to_metres(lon, lat, maths=np):
    """Project longitude and latitude in degrees to Lambert-93 x and y."""
    radius = EQUATOR_RADIUS * maths.exp(
        -CONE_CONSTANT * _isometric_latitude(lat, maths)
    )
    angle = CONE_CONSTANT * maths.radians(lon - ORIGIN_LON)
    return ORIGIN_X + radius * maths.sin(angle), APEX_Y - radius * maths.cos(angle)
