"""Vectorized conversion between Arrow columns of well-known binary (WKB) and `Shapes`."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arpent.kernels.arrays import to_list_array, offsets, parent_indices, concat_ranges
from arpent.kernels.shapes import Shapes

# Type codes and byte sizes defined by the WKB format.
POLYGON, MULTIPOLYGON = 3, 6
HEADER_BYTES, COUNT_BYTES, POINT_BYTES = 9, 4, 16

(
    READABLE,
    MISSING,
    CUT_SHORT,
    WRONG_TYPE,
    TRAILING_BYTES,
    SHORT_RING,
    OPEN_RING,
    NOT_FINITE,
) = range(8)
REASONS = {
    CUT_SHORT: "the value is cut short",
    WRONG_TYPE: "not a 2-D Polygon or MultiPolygon",
    TRAILING_BYTES: "bytes follow the geometry",
    SHORT_RING: "a ring has fewer than four points",
    OPEN_RING: "a ring is not closed",
    NOT_FINITE: "a coordinate is not finite",
}


def decode(column: pa.Array) -> tuple[Shapes, np.ndarray]:
    """Decode a WKB column into shapes and a fault code per row. Rows with a fault become empty shapes."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, value_buffer = column.buffers()
    value_offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    # Pad the buffer so that a header can be read first and bounds-checked afterwards.
    data = np.concatenate(
        (
            np.frombuffer(value_buffer or b"", np.uint8),
            np.zeros(2 * POINT_BYTES, np.uint8),
        )
    )
    fault = np.where(column.is_null().to_numpy(zero_copy_only=False), MISSING, READABLE)
    is_multi, (row, position, size, is_shell, big_endian) = _find_rings(
        data, value_offsets[:-1], value_offsets[1:], fault
    )

    points = _unaligned_view(data, "<c16")[concat_ranges(position, size, POINT_BYTES)]
    start = offsets(size)[:-1]
    swap_indices = concat_ranges(start[big_endian == 1], size[big_endian == 1])
    points[swap_indices] = points[swap_indices].byteswap()
    _record_fault(
        fault, row[~np.logical_and.reduceat(np.isfinite(points), start)], NOT_FINITE
    )
    _record_fault(fault, row[points[start] != points[start + size - 1]], OPEN_RING)
    return (
        Shapes(points, size, row, is_shell == 1, is_multi).keep_rings(
            fault[row] == READABLE
        ),
        fault,
    )


def encode(shapes: Shapes, is_null: np.ndarray | None = None) -> pa.Array:
    """Encode each shape as little-endian WKB."""
    starts_member = shapes.is_shell & shapes.is_multi[shapes.ring_shape]
    ring_bytes = (
        HEADER_BYTES * starts_member + COUNT_BYTES + POINT_BYTES * shapes.ring_size
    )
    value_offsets = offsets(HEADER_BYTES + shapes.total(ring_bytes))
    ring_offsets = offsets(ring_bytes)[:-1] + HEADER_BYTES * (
        shapes.ring_shape + 1 + starts_member
    )
    n_children = np.where(
        shapes.is_multi, shapes.total(shapes.is_shell), shapes.total(1)
    )

    data = np.zeros(value_offsets[-1] + POINT_BYTES, np.uint8)
    words = _unaligned_view(data, "<u4")
    for offset, geom_type, count in (
        (
            value_offsets[:-1],
            np.where(shapes.is_multi, MULTIPOLYGON, POLYGON),
            n_children,
        ),
        (
            ring_offsets[starts_member] - HEADER_BYTES,
            POLYGON,
            shapes.polygon_size[starts_member[shapes.is_shell]],
        ),
    ):
        data[offset], words[offset + 1], words[offset + 5] = 1, geom_type, count
    words[ring_offsets] = shapes.ring_size
    _unaligned_view(data, "<c16")[
        concat_ranges(ring_offsets + COUNT_BYTES, shapes.ring_size, POINT_BYTES)
    ] = shapes.points

    validity_bitmap = None if is_null is None else pa.array(~is_null).buffers()[1]
    buffers = [validity_bitmap, pa.py_buffer(value_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), shapes.n_shapes, buffers).cast(
        pa.binary()
    )


def join_rings(
    rings: pa.Array, is_shell: np.ndarray, ring_counts: np.ndarray
) -> pa.Array:
    """Combine single-ring, little-endian WKB polygons into WKB shapes with `ring_counts` rings each."""
    shells = np.flatnonzero(is_shell)
    shape = parent_indices(ring_counts)[shells]
    n_polygons = np.bincount(shape, minlength=len(ring_counts))
    headers = np.full(len(rings), b"", object)
    headers[shells] = [
        struct.pack("<BII", 1, POLYGON, n)
        for n in np.diff(shells, append=len(rings)).tolist()
    ]
    for first, count in zip(
        offsets(ring_counts)[:-1][n_polygons > 1], n_polygons[n_polygons > 1]
    ):
        headers[first] = struct.pack("<BII", 1, MULTIPOLYGON, count) + headers[first]

    parts = pc.binary_replace_slice(rings.cast(pa.binary()), 0, HEADER_BYTES, b"")
    parts = pc.binary_join_element_wise(pa.array(headers, pa.binary()), parts, b"")
    parts = pc.binary_join(to_list_array(parts, ring_counts), b"")
    return pc.if_else(ring_counts > 0, parts, struct.pack("<BII", 1, POLYGON, 0))


class _WkbParseError(Exception):
    """Raised for a malformed WKB value, with the fault code in `args`."""


def _find_rings(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, fault: np.ndarray
):
    """Return a MultiPolygon mask and each ring's row, position, size, shell flag and byte order. Updates `fault`.

    Nearly all values are one ring after one or two headers and take a vectorized path. The rest are parsed row by row.
    """
    _, geom_type, n_members = _read_header(data, start)
    is_multi = geom_type == MULTIPOLYGON
    polygon_start = start + HEADER_BYTES * is_multi
    big_endian, geom_type, n_rings = _read_header(data, polygon_start)
    size = _read_count(data, polygon_start + HEADER_BYTES, big_endian)
    position = polygon_start + HEADER_BYTES + COUNT_BYTES
    is_single_ring = (
        (n_members == 1) & (geom_type == POLYGON) & (n_rings == 1) & (fault == READABLE)
    )
    is_single_ring &= (size >= 4) & (position + POINT_BYTES * size == end)
    single_rings = np.array(
        (np.arange(len(start)), position, size, is_single_ring, big_endian)
    )[:, is_single_ring]

    parsed_rings = []
    for row in np.flatnonzero(~is_single_ring & (fault == READABLE)).tolist():
        try:
            parsed_rings += [
                (row, *ring)
                for ring in _iter_rings(data.data[: end[row]], int(start[row]))
            ]
        except struct.error:
            fault[row] = CUT_SHORT
        except _WkbParseError as error:
            fault[row] = error.args[0]
    rings = np.concatenate(
        (
            single_rings,
            np.array(parsed_rings, np.int64).reshape(-1, len(single_rings)).T,
        ),
        axis=1,
    )
    return is_multi, rings[:, np.argsort(rings[0], kind="stable")]


def _iter_rings(data: memoryview, offset: int) -> Iterator[tuple[int, int, bool, bool]]:
    """Yield the position, size, shell flag and byte order of each ring in the WKB value `data[offset:]`."""

    def parse_header(*allowed_types: int) -> tuple[str, int, int]:
        byte_order = {0: ">", 1: "<"}.get(struct.unpack_from("B", data, offset)[0])
        geom_type, count = struct.unpack_from(
            f"{byte_order or '<'}II", data, offset + 1
        )
        if not byte_order or geom_type not in allowed_types:
            raise _WkbParseError(WRONG_TYPE)
        return byte_order, geom_type, count

    _, geom_type, count = parse_header(POLYGON, MULTIPOLYGON)
    offset += HEADER_BYTES if geom_type == MULTIPOLYGON else 0
    for _ in range(count if geom_type == MULTIPOLYGON else 1):
        byte_order, _, n_rings = parse_header(POLYGON)
        offset += HEADER_BYTES
        for ring_index in range(n_rings):
            (size,) = struct.unpack_from(f"{byte_order}I", data, offset)
            if size < 4:
                raise _WkbParseError(SHORT_RING)
            yield offset + COUNT_BYTES, size, ring_index == 0, byte_order == ">"
            offset += COUNT_BYTES + POINT_BYTES * size
    if offset != len(data):
        raise _WkbParseError(CUT_SHORT if offset > len(data) else TRAILING_BYTES)


def _read_header(data: np.ndarray, offset: np.ndarray):
    """Read the byte order, geometry type (0 if the byte order is invalid) and child count at each offset."""
    big_endian = data[offset] == 0
    return (
        big_endian,
        _read_count(data, offset + 1, big_endian) * (data[offset] <= 1),
        _read_count(data, offset + 5, big_endian),
    )


def _read_count(
    data: np.ndarray, offset: np.ndarray, big_endian: np.ndarray
) -> np.ndarray:
    words = _unaligned_view(data, "<u4")[offset]
    return np.where(big_endian, words.byteswap(), words).astype(np.int64)


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose item i is the value starting at byte i, since WKB fields are not aligned."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _record_fault(fault: np.ndarray, rows: np.ndarray, code: int) -> None:
    fault[rows[fault[rows] == READABLE]] = code
