"""Functions on WKB polygon columns. Null or unparseable input returns null unless stated otherwise.

Each is a vectorized Arrow UDF that processes a whole batch. Spark evaluates nested calls, such as
`measure_geometry(snap_to_grid(reproject_geometry("geom")))`, in one round trip to the Python worker.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, flatten, forall, get, isnotnull, size, when

from arpent.functions.columns import ColumnOrName, as_column
from arpent.functions.positions import BBOX_FIELDS
from arpent.kernels import clipping, lambert, thinning, tracing, validity, wkb
from arpent.kernels.arrays import chunk_by_size, to_list_array, offsets, parent_indices
from arpent.kernels.shapes import Shapes

LAMBERT_93, WGS_84 = "EPSG:2154", "EPSG:4326"

# Web map defaults: simplification tolerance in metres, and grid size in degrees (about one metre).
WEB_TOLERANCE = 10.0
WEB_GRID_SIZE = 0.00001

_CRS_TRANSFORMS = {
    (LAMBERT_93, WGS_84): lambert.to_degrees,
    (WGS_84, LAMBERT_93): lambert.to_metres,
}
_BOUNDS_SCHEMA = "xmin double, ymin double, xmax double, ymax double"
_MEASURES_SCHEMA = (
    f"n_rings int, n_points int, area double, perimeter double, {_BOUNDS_SCHEMA}"
)


def get_parse_error(geom: ColumnOrName) -> Column:
    """Return the reason a value cannot be parsed as a polygon, or null if it parses or is null."""
    return _udf(
        lambda batch: _codes_to_reasons(wkb.decode(batch)[1], wkb.REASONS),
        "string",
        geom,
    )


def validate_geometry(geom: ColumnOrName) -> Column:
    """Return a `status` (missing, unreadable, empty, invalid or valid) for every value, and any failure `reason`."""

    def validate(batch):
        shapes, parse_code = wkb.decode(batch)
        validity_code = validity.find_shape_faults(shapes)
        conditions = [
            parse_code == wkb.MISSING,
            parse_code != wkb.READABLE,
            shapes.total(1) == 0,
            validity_code != validity.VALID,
        ]
        status = np.select(
            conditions, ["missing", "unreadable", "empty", "invalid"], "valid"
        )
        reason = pc.coalesce(
            _codes_to_reasons(parse_code, wkb.REASONS),
            _codes_to_reasons(validity_code, validity.FAULT_REASONS),
        )
        return _to_struct_array({"status": status, "reason": reason})

    return _udf(validate, "status string, reason string", geom)


def decoded(geom: ColumnOrName) -> Column:
    """Decode WKB into its geometry `type` and its `polygons`, as arrays of rings of [x, y] points."""

    def decode(batch):
        shapes, parse_code = wkb.decode(batch)
        points = to_list_array(
            shapes.points.view(np.float64), np.full(len(shapes.points), 2)
        )
        polygons = to_list_array(
            to_list_array(to_list_array(points, shapes.ring_size), shapes.polygon_size),
            shapes.total(shapes.is_shell),
        )
        geom_type = pc.if_else(shapes.is_multi, "MultiPolygon", "Polygon")
        return _to_struct_array(
            {"type": geom_type, "polygons": polygons}, parse_code != wkb.READABLE
        )

    return _udf(
        decode, "type string, polygons array<array<array<array<double>>>>", geom
    )


def coordinates_to_wkb(polygons: ColumnOrName) -> Column:
    """Encode arrays of rings of [x, y] points as WKB; null if a ring has under four points or a missing coordinate."""

    def encode(batch):
        parts = batch.flatten()
        rings = parts.flatten()
        sizes = (
            np.asarray(level.value_lengths().fill_null(0), np.int64)
            for level in (batch, parts, rings)
        )
        n_parts, n_rings, ring_size = sizes
        x, y = (np.asarray(pc.list_element(rings.flatten(), axis)) for axis in (0, 1))
        is_shell = np.diff(parent_indices(n_rings), prepend=-1) > 0
        shapes = Shapes(
            x + 1j * y,
            ring_size,
            parent_indices(n_parts).repeat(n_rings),
            is_shell,
            n_parts > 1,
        )
        return wkb.encode(shapes, np.asarray(batch.is_null()))

    def is_ring(ring: Column) -> Column:
        return (size(ring) >= 4) & forall(
            ring, lambda point: isnotnull(get(point, 0) + get(point, 1))
        )

    return _udf(
        encode, "binary", when(forall(flatten(polygons), is_ring), as_column(polygons))
    )


def segments(geom: ColumnOrName) -> Column:
    """Return ring segments of non-zero length, smaller endpoint first to normalize direction. Never returns null."""

    def extract_segments(batch):
        shapes = wkb.decode(batch)[0].without_repeats()
        tail, head, _ = shapes.edges()
        start = np.minimum(tail, head)
        end = np.maximum(tail, head)
        endpoints = _to_struct_array(
            {"x0": start.real, "y0": start.imag, "x1": end.real, "y1": end.imag}
        )
        return to_list_array(endpoints, shapes.total(shapes.ring_size - 1))

    return _udf(
        extract_segments,
        "array<struct<x0 double, y0 double, x1 double, y1 double>>",
        geom,
    )


def measure_geometry(geom: ColumnOrName, keep_geom: bool = False) -> Column:
    """Return `n_rings`, `n_points`, `area` (shells minus holes), `perimeter` and bounds, plus `geom` if `keep_geom`."""

    def measure(batch):
        shapes, parse_code = wkb.decode(batch)
        fields = {
            "n_rings": shapes.total(1).astype(np.int32),
            "n_points": shapes.total(shapes.ring_size).astype(np.int32),
            "area": shapes.areas(),
            "perimeter": shapes.total(shapes.ring_lengths()),
            **{
                name: pa.array(values, from_pandas=True)
                for name, values in zip(BBOX_FIELDS, shapes.bounds())
            },
        }
        return _to_struct_array(
            fields | ({"geom": batch} if keep_geom else {}), parse_code != wkb.READABLE
        )

    return _udf(
        measure, _MEASURES_SCHEMA + (", geom binary" if keep_geom else ""), geom
    )


def count_simplified_points(geom: ColumnOrName, tolerances: Sequence[float]) -> Column:
    """Return the original point count, then the Douglas-Peucker count at each tolerance (at least four per ring)."""

    def count_points(batch):
        shapes, parse_code = wkb.decode(batch)
        prominence = thinning.prominence(
            shapes.points, shapes.ring_start, shapes.ring_size, min(tolerances)
        )
        simplified_sizes = [
            np.maximum(shapes.keep_points(prominence > tolerance).ring_size, 4)
            for tolerance in tolerances
        ]
        counts = np.column_stack(
            [shapes.total(sizes) for sizes in (shapes.ring_size, *simplified_sizes)]
        )
        return pc.if_else(
            parse_code == wkb.READABLE,
            to_list_array(
                counts.ravel(), np.full(len(counts), len(simplified_sizes) + 1)
            ),
            None,
        )

    return _udf(count_points, "array<bigint>", geom)


def reproject_geometry(
    geom: ColumnOrName, source: str = LAMBERT_93, target: str = WGS_84
) -> Column:
    """Reproject a geometry between Lambert-93 (metres) and WGS 84 (degrees, longitude first)."""
    if (source, target) not in _CRS_TRANSFORMS:
        raise ValueError(
            f"Cannot convert {source} to {target}; only {LAMBERT_93} and {WGS_84} are known"
        )
    return _transform_geometry(
        lambda shapes: shapes.moved(_CRS_TRANSFORMS[source, target]), geom
    )


def repair_geometry(geom: ColumnOrName) -> Column:
    """Repair invalid geometries using the even-odd rule. Valid geometries are preserved byte for byte."""

    def repair(batch):
        shapes, parse_code = wkb.decode(batch)
        is_invalid = validity.find_shape_faults(shapes) != validity.VALID
        repaired = wkb.encode(
            tracing.repair(shapes, np.flatnonzero(is_invalid)),
            parse_code != wkb.READABLE,
        )
        return pc.if_else(is_invalid | (parse_code != wkb.READABLE), repaired, batch)

    return _udf(repair, "binary", geom)


def simplify_geometry(geom: ColumnOrName, tolerance: float = WEB_TOLERANCE) -> Column:
    """Remove points within `tolerance` of the segment that replaces them. Valid geometries stay valid."""
    return _transform_geometry(
        lambda shapes: thinning.simplify(shapes, tolerance)[0], geom
    )


def snap_to_grid(geom: ColumnOrName, grid: float = WEB_GRID_SIZE) -> Column:
    """Snap coordinates to multiples of `grid`. The result is valid, or empty if the geometry collapses."""
    return _transform_geometry(
        lambda shapes: tracing.snap(shapes, _grid_scale(grid)), geom
    )


def web_ready(
    geom: ColumnOrName, tolerance: float = WEB_TOLERANCE, grid: float = WEB_GRID_SIZE
) -> Column:
    """Simplify, repair, reproject to WGS 84 and snap to the grid, which repairs the geometry again.

    The steps share one validity check instead of each running their own.
    """

    def prepare(shapes):
        simplified, invalid_rows = thinning.simplify(shapes, tolerance)
        return tracing.snap(
            tracing.repair(simplified, invalid_rows).moved(lambert.to_degrees),
            _grid_scale(grid),
        )

    return _transform_geometry(prepare, geom)


def clip_to_box(geom: ColumnOrName, bbox: Sequence[Column], grid: Column) -> Column:
    """Clip a valid, grid-aligned geometry to `bbox` (xmin, ymin, xmax, ymax), snapping the result to the same grid."""

    def clip(shapes, grid_sizes, *clip_bounds):
        clip_bounds = np.array(clip_bounds)
        bounds = shapes.bounds()
        needs_clip = (
            (bounds[:2] < clip_bounds[:2]) | (bounds[2:] > clip_bounds[2:])
        ).any(axis=0)
        for grid_size in np.unique(grid_sizes[needs_clip]):
            rows = np.flatnonzero(needs_clip & (grid_sizes == grid_size))
            shapes = shapes.put(
                rows,
                tracing.snap(
                    clipping.clip(shapes.take(rows), clip_bounds[:, rows]),
                    _grid_scale(grid_size),
                ),
            )
        return shapes

    return _transform_geometry(clip, geom, grid, *bbox)


def normalize_geometry(geom: ColumnOrName) -> Column:
    """Repair a geometry, remove repeated points, and orient shells anticlockwise and holes clockwise."""
    return _transform_geometry(
        lambda shapes: tracing.to_oriented_regions(shapes).without_repeats(), geom
    )


def subdivide_geometry(geom: ColumnOrName, max_width: float) -> Column:
    """Split a geometry into parts at most `max_width` across, each with its `geom` and bounds. Never returns null."""

    def subdivide(batch):
        parts, source_idx = clipping.subdivide(
            tracing.to_oriented_regions(wkb.decode(batch)[0]), 0, (max_width, max_width)
        )
        fields = dict(zip(BBOX_FIELDS, parts.bounds()), geom=wkb.encode(parts))
        return to_list_array(
            _to_struct_array(fields), np.bincount(source_idx, minlength=len(batch))
        )

    return _udf(
        _with_chunking(subdivide), f"array<struct<{_BOUNDS_SCHEMA}, geom binary>>", geom
    )


def subtract_from_box(geom: ColumnOrName, bbox: Sequence[Column]) -> Column:
    """Return the polygons of `bbox` (xmin, ymin, xmax, ymax) minus a valid geometry; the whole box if it is null."""

    def subtract(batch, *bounds):
        (west, south, east, north), rows = map(np.asarray, bounds), np.arange(
            len(batch)
        )
        corners = (
            np.array((west, east, east, west, west))
            + 1j * np.array((south, south, north, north, south))
        ).T
        boxes = Shapes(
            corners.ravel(), np.full(len(rows), 5), rows, rows >= 0, rows < 0
        )
        # Rings with reversed orientation subtract their area in the merge.
        shapes = wkb.decode(batch)[0]
        inverted = shapes._replace(is_shell=~shapes.is_shell).oriented()
        difference = tracing.merge(
            boxes.followed_by(inverted), np.tile(rows, 2), len(rows)
        )
        return to_list_array(
            wkb.encode(difference.polygons()), difference.total(difference.is_shell)
        )

    return _udf(_with_chunking(subtract), "array<binary>", geom, *bbox)


def split_for_spatial_join(
    geom: ColumnOrName, max_points: int, widths: tuple[float, float]
) -> Column:
    """Subdivide a geometry into simpler parts for spatial joins. Never returns null.

    Each part has its bounds, the `region_area` of the whole geometry, and its ring coordinates in `xs` and `ys`.
    Rings are oriented with the interior on the left, and each is terminated by a null.
    """

    def subdivide(batch):
        regions = tracing.to_oriented_regions(wkb.decode(batch)[0])
        parts, source_idx = clipping.subdivide(regions, max_points, widths)
        points = np.insert(
            parts.points, np.cumsum(parts.ring_size), complex(np.nan, np.nan)
        )
        fields = dict(
            zip(BBOX_FIELDS, parts.bounds()), region_area=regions.areas()[source_idx]
        )
        for name, coords in (("xs", points.real), ("ys", points.imag)):
            fields[name] = to_list_array(
                pa.array(coords, from_pandas=True), parts.total(parts.ring_size + 1)
            )
        return to_list_array(
            _to_struct_array(fields), np.bincount(source_idx, minlength=len(batch))
        )

    return _udf(
        subdivide,
        f"array<struct<{_BOUNDS_SCHEMA}, region_area double, xs array<double>, ys array<double>>>",
        geom,
    )


def simplify_with_fixed_points(
    geom: ColumnOrName, pins: ColumnOrName, tolerance: float
) -> Column:
    """Simplify a normalized geometry while preserving `pins`, an array of zero-based ring and point indices.

    Returns the simplified `geom`, its `n_points` and `demands`. If the geometry needed more points than the tolerance
    requires in order to stay valid, `demands` holds all its retained points; otherwise it is empty.
    """

    def simplify(batch, pin_lists):
        shapes, parse_code = wkb.decode(batch)
        ring_idx, point_idx = map(np.asarray, pin_lists.flatten().flatten())
        ring_offset = np.repeat(
            offsets(shapes.total(1))[:-1], pc.list_value_length(pin_lists).fill_null(0)
        )
        is_pinned = np.zeros(len(shapes.points), bool)
        is_pinned[shapes.ring_start[ring_offset + ring_idx] + point_idx] = True

        simplified, has_extra_points = thinning.simplify_between(
            shapes, is_pinned, tolerance
        )
        n_points = simplified.total(simplified.ring_size)
        required_points = simplified.points[np.repeat(has_extra_points, n_points)]
        required_lists = to_list_array(
            _to_struct_array({"x": required_points.real, "y": required_points.imag}),
            n_points * has_extra_points,
        )
        fields = {
            "geom": wkb.encode(simplified),
            "n_points": n_points.astype(np.int32),
            "demands": required_lists,
        }
        return _to_struct_array(fields, parse_code != wkb.READABLE)

    return _udf(
        simplify,
        "geom binary, n_points int, demands array<struct<x double, y double>>",
        geom,
        pins,
    )


def _transform_geometry(
    transform: Callable[..., Shapes], geom: ColumnOrName, *numeric_cols: Column
) -> Column:
    def apply_transform(batch, *args):
        shapes, parse_code = wkb.decode(batch)
        return wkb.encode(
            transform(shapes, *map(np.asarray, args)), parse_code != wkb.READABLE
        )

    return _udf(apply_transform, "binary", geom, *numeric_cols)


def _with_chunking(func: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap `func` to process a batch of any size in chunks of roughly `tracing.BYTES_AT_ONCE` bytes of WKB."""

    def apply_in_chunks(batch, *args):
        sizes = np.asarray(pc.binary_length(batch).fill_null(0))
        chunks = chunk_by_size(sizes, tracing.BYTES_AT_ONCE) or [slice(0)]
        return pa.concat_arrays(
            [func(*(values[chunk] for values in (batch, *args))) for chunk in chunks]
        )

    return apply_in_chunks


def _udf(
    func: Callable[..., pa.Array], return_type: str, *columns: ColumnOrName
) -> Column:
    # The UDFs are pure. They are marked nondeterministic only so the optimizer does not re-evaluate them in filters.
    return arrow_udf(func, return_type).asNondeterministic()(*columns)


def _grid_scale(grid: float) -> float:
    """Return the grid cells per unit, rounded to remove floating-point error such as that in 1 / 0.00001."""
    return float(f"{1 / grid:.15g}")


def _codes_to_reasons(codes: np.ndarray, reasons: dict[int, str]) -> pa.Array:
    return pa.array([reasons.get(code) for code in range(max(reasons) + 1)]).take(codes)


def _to_struct_array(fields: dict, is_null: np.ndarray | None = None) -> pa.StructArray:
    mask = None if is_null is None else pa.array(is_null)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields), mask=mask)
