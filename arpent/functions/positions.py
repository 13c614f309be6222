"""Single points: envelope midpoints, their longitude and latitude, and the web-map tiles they fall in."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    atan,
    degrees,
    floor,
    radians,
    sinh,
    tan,
)

from arpent.functions.columns import ColumnOrName, as_column
from arpent.kernels import lambert

BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def bbox_center(box: ColumnOrName) -> tuple[Column, Column]:
    """The middle of a box struct, in doubles."""
    xmin, ymin, xmax, ymax = (
        as_column(box)[side].cast("double") for side in BBOX_FIELDS
    )
    return (xmin + xmax) / 2, (ymin + ymax) / 2


def to_lon_lat(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Longitude and latitude of a Lambert-93 point, as built-in expressions."""
    return lambert.to_degrees(as_column(x), as_column(y), F)


def tile_x(lon: Column, zoom: Column | int) -> Column:
    """The column of the web-map tile at a longitude."""
    return floor(F.pow(2.0, zoom) * (lon + 180) / 360).cast("int")


def tile_y(lat: Column, zoom: Column | int) -> Column:
    """The row of the web-map tile at a latitude, counted from the north."""
    return floor(F.pow(2.0, zoom) * (1 - asinh(tan(radians(lat))) / math.pi) / 2).cast(
        "int"
    )


def tile_bounds(x: Column, y: Column, zoom: Column) -> list[Column]:
    """West, south, east and north of a web-map tile, in degrees."""
    across = F.pow(2.0, zoom)
    west, east = (column / across * 360 - 180 for column in (x, x + 1))
    north, south = (
        degrees(atan(sinh(math.pi * (1 - 2 * row / across)))) for row in (y, y + 1)
    )
    return [west, south, east, north]


def spatial_sort_keys(x: Column, y: Column) -> list[Column]:
    """Sort keys that keep nearby points together: squares of 64 km, within them of 8 km, within them of 1 km."""
    return [floor(axis / side) for side in (64_000, 8_000, 1_000) for axis in (x, y)]


def hilbert_index(x: Column, y: Column, n_bits: int = 25) -> Column:
    """A point's place, to the metre, on a Hilbert curve around the origin. Any stretch of that curve is compact."""

    def place(*axes: pa.Array) -> pa.Array:
        half = 1 << n_bits - 1
        x, y = (
            np.asarray(axis.fill_null(0)).clip(-half, half - 1).astype(np.int64) + half
            for axis in axes
        )
        steps = np.zeros_like(x)
        for bit in reversed(range(n_bits)):
            is_east, is_north = x >> bit & 1, y >> bit & 1
            steps = 4 * steps + (3 * is_east ^ is_north)
            x, y = np.where(is_north, (x, y), np.where(is_east, (~y, ~x), (y, x)))
        return pa.array(steps)

    return arrow_udf(place, "long")(x, y)
